"""The KPI views behind the dashboard.

Each view joins only the tables it needs, so their totals differ where foreign keys are broken.
:func:`tillstar.operators.integrity.reconcile_revenue` explains the differences.

Window functions run directly only over months, states and sub-categories, whose cardinality does
not grow with sales volume. Customers and products are ranked by :mod:`tillstar.operators.ranking`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import (
    CENTS_TYPE,
    MONEY_TYPE,
    average,
    percent_change,
    percent,
    total,
)
from tillstar.functions.text import collation_key
from tillstar.operators.facts import (
    join_complete_lines,
    complete_order_totals,
    customer_totals,
    join_parent,
    order_totals,
    join_orders_to_regions,
    product_totals,
    filter_by_parent,
)
from tillstar.operators.ranking import with_row_number, with_ranks
from tillstar.operators.rows import enable_shuffle_reuse
from tillstar.sources.scratch import materialize
from tillstar.star import Star


def order_revenue(star: Star) -> DataFrame:
    """Denormalize lines that match all four parent tables and add calendar columns."""
    attribute_cols = (
        "customer_id",
        "customer_name",
        "segment",
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "region_name",
        "state",
        "city",
        "ship_mode",
    )
    id_cols = ("order_item_id", "order_id", "order_date")
    return join_complete_lines(
        star, *id_cols, *attribute_cols, "ship_date", "sales"
    ).select(
        *id_cols,
        F.year("order_date").alias("order_year"),
        F.month("order_date").alias("order_month"),
        truncate_to_month("order_date").cast("string").alias("order_month_start"),
        *attribute_cols,
        F.datediff("ship_date", "order_date").alias("days_to_ship"),
        "sales",
    )


def monthly_revenue(star: Star) -> DataFrame:
    """Compute revenue, orders, active customers and growth per month, excluding orphaned lines."""
    return monthly_trend(monthly_totals(star))


def monthly_totals(star: Star) -> DataFrame:
    """Aggregate the metrics for each ``month`` that do not depend on other months."""
    return (
        complete_order_totals(star)
        .groupBy(truncate_to_month("order_date").alias("month"))
        .agg(
            total("revenue").alias("monthly_revenue"),
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def monthly_trend(totals: DataFrame) -> DataFrame:
    """Compare each row of :func:`monthly_totals` with the most recent prior month with sales."""
    prev_revenue = F.lag("monthly_revenue").over(Window.orderBy("month"))
    return totals.withColumn("prev_month_revenue", prev_revenue).select(
        F.year("month").alias("order_year"),
        F.month("month").alias("order_month"),
        F.col("month").cast("string").alias("month_start"),
        "monthly_revenue",
        "order_count",
        "active_customers",
        average("monthly_revenue", "order_count", places=8, precision=26).alias(
            "avg_order_value"
        ),
        "prev_month_revenue",
        percent_change("monthly_revenue", "prev_month_revenue").alias("mom_growth_pct"),
    )


def top_customers(star: Star, lazy: bool = False) -> DataFrame:
    """Rank customers with purchases by lifetime value: overall rank and dense rank per segment.

    Set ``lazy`` to skip materializing intermediate results, as required for a view.
    """
    totals = customer_totals(star)
    ranked = with_ranks(
        enable_shuffle_reuse(totals) if lazy else materialize(totals),
        value="-lifetime_value",
        row_id="customer_id",
        group="segment",
        overall="overall_rank",
        dense_in_group="rank_within_segment",
    )
    return ranked.select(
        "customer_id",
        "customer_name",
        "segment",
        "total_orders",
        "lifetime_value",
        average("lifetime_value", "line_count").alias("avg_line_value"),
        average("lifetime_value", "total_orders").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        "overall_rank",
        "rank_within_segment",
    )


def category_performance(star: Star) -> DataFrame:
    """Compute revenue per sub-category, with its running total and share within the category."""
    totals = (
        filter_by_parent(
            star.order_items, star, "products", ("category", "sub_category")
        )
        .groupBy("category", "sub_category")
        .agg(
            F.count_distinct("order_id").alias("orders_containing"),
            F.count("*").alias("line_items_sold"),
            total("sales").alias("revenue"),
        )
    )
    category_window = Window.partitionBy("category")
    ordered_window = category_window.orderBy(F.desc("revenue"), "sub_category")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return totals.withColumn(
        "category_revenue", F.sum("revenue").over(category_window)
    ).select(
        *totals.columns,
        average("revenue", "line_items_sold").alias("avg_line_value"),
        F.sum("revenue")
        .over(running_window)
        .cast(MONEY_TYPE)
        .alias("running_revenue_in_category"),
        percent("revenue", "category_revenue").alias("pct_of_category"),
    )


def regional_sales(star: Star) -> DataFrame:
    """Compute revenue, orders and customers per state, with regional rank and national share."""
    state_totals = (
        order_totals(star.order_items, join_orders_to_regions(star))
        .groupBy("region_name", "state")
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            total("revenue").alias("revenue"),
        )
    )
    return _add_state_metrics(state_totals)


def regional_sales_collated(star: Star) -> DataFrame:
    """Compute :func:`regional_sales`, ignoring case, accents and trailing spaces in string keys.

    Each merged group is labelled with the spelling that sorts first.
    """
    lines = star.order_items.withColumn("order_id", collation_key("order_id"))
    regions = star.regions.withColumn("region_key", collation_key("region_name"))
    orders = join_parent(star.orders, star, regions, "region_id").withColumns(
        {key: collation_key(key) for key in ("order_id", "customer_id")}
    )
    group_cols = ["region_key", "state_key"]
    display_cols = ["region_name", "state"]
    grains = [["order_id"], ["customer_id"], display_cols]
    # min() on strings needs a sort aggregate, so defer it until there is one row per spelling.
    state_totals = (
        order_totals(lines, orders)
        .withColumn("state_key", collation_key("state"))
        .groupingSets(
            [group_cols + grain for grain in grains], *group_cols, *sum(grains, [])
        )
        .agg(total("revenue").alias("revenue"))
        .groupBy(*group_cols, *display_cols)
        .agg(
            F.count("order_id").alias("orders"),
            F.count("customer_id").alias("customers"),
            total("if(state IS NULL, NULL, revenue)").alias("revenue"),
        )
        .groupBy(*group_cols)
        .agg(
            *(F.min(name).alias(name) for name in display_cols),
            F.sum("orders").alias("order_count"),
            F.sum("customers").alias("unique_customers"),
            total("revenue").alias("revenue"),
        )
    )
    return _add_state_metrics(state_totals, region="region_key").drop(*group_cols)


def _add_state_metrics(totals: DataFrame, region: str = "region_name") -> DataFrame:
    region_window = Window.partitionBy(region).orderBy(F.desc("revenue"))
    return totals.withColumn(
        "national", F.sum("revenue").over(Window.partitionBy())
    ).select(
        *totals.columns,
        average("revenue", "order_count").alias("avg_order_value"),
        F.rank().over(region_window).cast("bigint").alias("state_rank_in_region"),
        percent("revenue", "national", places=3).alias("pct_of_national_revenue"),
    )


def top_products_per_category(star: Star, lazy: bool = False) -> DataFrame:
    """Rank every sold product by revenue within its category, breaking ties by product id.

    Set ``lazy`` to skip materializing intermediate results, as required for a view.
    """
    totals = product_totals(star)
    return with_row_number(
        enable_shuffle_reuse(totals) if lazy else materialize(totals),
        order=["-revenue", "product_id"],
        name="rank_in_category",
        within=["category"],
    )


def kpi_summary(star: Star) -> DataFrame:
    """Return one row of headline KPIs over lines with a matching order, customer and product."""
    return kpi_cards(aggregate_kpi_card_totals(join_kpi_card_lines(star)))


def join_kpi_card_lines(star: Star) -> DataFrame:
    """Return the lines included in the KPI cards. A matching region is not required."""
    lines = filter_by_parent(star.order_items, star, "products")
    return join_parent(
        lines, star, filter_by_parent(star.orders, star, "customers"), "order_id"
    ).select("order_id", "customer_id", "product_id", "order_date", "sales")


def aggregate_kpi_card_totals(lines: DataFrame, *by: str) -> DataFrame:
    """Compute unrounded revenue, distinct counts and date range from :func:`join_kpi_card_lines`.

    Lines are pre-aggregated by order and by product, so only customers need a distinct count.
    """
    order_cols = ["order_id", "customer_id", "order_date"]
    totals = lines.groupingSets(
        [[*by, *order_cols], [*by, "product_id"]], *by, *order_cols, "product_id"
    )
    totals = totals.agg(total("sales").alias("sales"))
    return totals.groupBy(*by).agg(
        total("nvl2(order_id, sales, NULL)").alias("revenue"),
        F.count("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count("product_id").alias("total_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def kpi_cards(totals: DataFrame, *by: str) -> DataFrame:
    """Format the output of :func:`aggregate_kpi_card_totals` for the KPI cards."""
    return totals.select(
        *by,
        F.col("revenue").cast(CENTS_TYPE).alias("total_revenue"),
        "total_orders",
        "total_customers",
        "total_products",
        average("revenue", "total_orders").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )
