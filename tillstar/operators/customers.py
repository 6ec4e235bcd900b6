"""Customer reports. Order lines require a matching order and customer, but no product or region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import MONEY_TYPE, average, percent, total
from tillstar.operators.facts import (
    customer_totals,
    join_parent,
    order_totals,
    filter_by_parent,
)
from tillstar.operators.ranking import with_row_number, with_running_totals
from tillstar.operators.rfm import AT_RISK, customer_rfm
from tillstar.operators.rows import union_all
from tillstar.sources.scratch import materialize
from tillstar.star import Star


def segment_comparison(star: Star) -> DataFrame:
    """Return customer and order counts, revenue, and mean lifetime and order value per segment."""
    return (
        customer_totals(star)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("total_orders").alias("orders"),
            total("lifetime_value").alias("revenue"),
        )
        .withColumn("avg_lifetime_value", average("revenue", "customers"))
        .withColumn("avg_order_value", average("revenue", "orders"))
    )


def customer_concentration(star: Star, k: int = 5) -> DataFrame:
    """Return a single-row summary of the revenue share of the top ``k`` customers."""
    all_customers = customer_totals(star).select("lifetime_value")
    top_customers = (
        all_customers.orderBy(F.desc("lifetime_value")).limit(k).toDF("top_value")
    )
    return (
        union_all([all_customers, top_customers])
        .agg(
            F.count("top_value").alias("top_customers"),
            total("top_value").alias("top_revenue"),
            F.count("lifetime_value").alias("total_customers"),
            total("lifetime_value").alias("total_revenue"),
        )
        .withColumn("pct_of_revenue", percent("top_revenue", "total_revenue"))
        .withColumn(
            "pct_of_customers",
            percent("top_customers", "total_customers", places=8, precision=26),
        )
    )


def customer_pareto(star: Star, vip_percent: int = 1) -> DataFrame:
    """Return cumulative revenue by descending customer lifetime value.

    The top ``vip_percent`` percent of customers are flagged as VIPs.
    """
    lifetime_values = materialize(
        customer_totals(star).select("customer_id", "lifetime_value")
    )
    grand_totals = lifetime_values.selectExpr(
        "struct(count(*) AS customers, sum(lifetime_value) AS revenue)"
    )
    pareto_curve = with_running_totals(
        lifetime_values,
        order=["-lifetime_value", "customer_id"],
        totals={"position": "1", "cumulative_revenue": "lifetime_value"},
    )
    return pareto_curve.withColumn("overall", grand_totals.scalar()).select(
        *lifetime_values.columns,
        "position",
        F.col("cumulative_revenue").cast(MONEY_TYPE),
        percent("cumulative_revenue", "overall.revenue", places=3).alias(
            "cumulative_pct"
        ),
        F.expr(f"100 * (position - 1) < {vip_percent:d} * overall.customers").alias(
            "vip"
        ),
    )


def cohort_retention(star: Star) -> DataFrame:
    """Return active customers and revenue by first-purchase month and months elapsed."""
    monthly_activity = (
        order_totals(star.order_items, star.orders)
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(total("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return (
        filter_by_parent(monthly_activity, star, "customers")
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"), total("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            F.first("active_customers").over(cohort_window).alias("cohort_size"),
            "active_customers",
            "revenue",
        )
        .withColumn("retention_pct", percent("active_customers", "cohort_size"))
    )


def win_back_list(star: Star) -> DataFrame:
    """Rank At Risk customers by descending spend, with their latest address and top category."""
    at_risk = materialize(
        customer_rfm(star)
        .filter(F.col("rfm_segment") == AT_RISK)
        .select(
            "customer_id",
            "customer_name",
            "segment",
            "recency_days",
            "frequency",
            "monetary",
        )
    )
    top_category_sql = (
        "min_by(category, struct(-spent, category)) FILTER (WHERE category IS NOT NULL)"
    )
    at_risk_orders = filter_by_parent(
        star.orders, star.replace(customers=at_risk), "customers"
    )
    at_risk_lines = join_parent(star.order_items, star, at_risk_orders, "order_id")
    purchase_summary = (
        join_parent(at_risk_lines, star, star.products, "product_id", "left")
        .groupBy("customer_id", "category")
        .agg(
            F.sum("sales").alias("spent"),
            F.max(F.struct("order_date", "order_id", "state", "city")).alias("last"),
        )
        .groupBy("customer_id")
        .agg(
            F.max("last").alias("last"), F.expr(top_category_sql).alias("top_category")
        )
    )
    return (
        with_row_number(at_risk, ["-monetary", "customer_id"], "priority")
        .join(purchase_summary, "customer_id")
        .select(
            *at_risk.columns,
            F.col("last.order_date").alias("last_order_date"),
            F.col("last.state").alias("last_state"),
            F.col("last.city").alias("last_city"),
            "top_category",
            "priority",
        )
    )
