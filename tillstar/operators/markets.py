"""Reports on revenue by geography and category, and on shipping delays.

Windows here run over geography or category aggregates, never over individual orders or customers.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import (
    CENTS_TYPE,
    average,
    percent_change,
    zero_if_null,
    percent,
    total,
    integer_divide_sql,
)
from tillstar.operators.facts import (
    join_complete_lines,
    order_totals,
    join_orders_to_regions,
    filter_orders_with_lines,
)
from tillstar.operators.slicing import ALL
from tillstar.star import Star


def revenue_share(star: Star, by: Mapping[str, str]) -> DataFrame:
    """Compute revenue and share of total for each ``dimension: column`` in ``by``, in one pass."""
    stack_args = ", ".join(
        f"'{dimension}', string({column})" for dimension, column in by.items()
    )
    return (
        join_complete_lines(star, *by.values(), "sales")
        .groupBy(*by.values())
        .agg(total("sales").alias("revenue"))
        .selectExpr(f"stack({len(by)}, {stack_args}) AS (dimension, member)", "revenue")
        .groupBy("dimension", "member")
        .agg(total("revenue").alias("revenue"))
        .withColumn("overall", F.sum("revenue").over(Window.partitionBy("dimension")))
        .withColumn("pct_of_total", percent("revenue", "overall"))
        .drop("overall")
    )


def geography_drilldown(star: Star) -> DataFrame:
    """Roll up sales by city, state, region and nation, with each row's share of parent revenue."""
    geo_cols = ["region_name", "state", "city"]
    sibling_window = Window.partitionBy(
        "depth", F.expr("slice(array(region_name, state), 1, greatest(depth - 1, 0))")
    )
    return (
        order_totals(star.order_items, join_orders_to_regions(star))
        .groupBy(*geo_cols, "customer_id")
        .agg(total("revenue").alias("revenue"), F.count("*").alias("order_count"))
        .rollup(*geo_cols)
        .agg(
            (len(geo_cols) - F.bit_count(F.grouping_id())).alias("depth"),
            total("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .withColumn(
            "parent", F.when(F.col("depth") > 0, F.sum("revenue").over(sibling_window))
        )
        .fillna(ALL, geo_cols)
        .select(
            F.expr("array('nation', 'region', 'state', 'city')[depth]").alias("level"),
            *geo_cols,
            "revenue",
            "order_count",
            "unique_customers",
            percent("revenue", "parent").alias("pct_of_parent"),
        )
    )


def growth_opportunities(star: Star) -> DataFrame:
    """Compute the latest year's growth and gap to the national mix, per state and category.

    ``mix_gap`` is the category's expected revenue in the state at its national share, minus its
    actual revenue. Each state gets a row for every category, including those with no sales there.
    """
    state_cols = ("region_name", "state")
    national_window = Window.partitionBy()
    state_category_totals = (
        join_complete_lines(star, *state_cols, "category", "order_date", "sales")
        .groupBy(
            *state_cols,
            F.col("category").alias("sold"),
            F.year("order_date").alias("year"),
        )
        .agg(total("sales").alias("sales"))
        .withColumn("age", F.max("year").over(national_window) - F.col("year"))
        .filter("age <= 1")
        .withColumn("categories", F.collect_set("sold").over(national_window))
        .withColumn("category", F.explode("categories"))
        .groupBy(*state_cols, "category")
        .agg(
            zero_if_null("sum(if(sold = category AND age = 0, sales, NULL))").alias(
                "revenue"
            ),
            zero_if_null("sum(if(sold = category AND age = 1, sales, NULL))").alias(
                "prev_year_revenue"
            ),
        )
    )
    # Scale amounts to integer ten-thousandths so multiplying them does not lose precision.
    mix_gap_sql = integer_divide_sql(
        "in_state * in_category - units * in_nation", "in_nation"
    )
    return (
        state_category_totals.withColumn(
            "units", F.expr("CAST(revenue * 10000 AS decimal(22,0))")
        )
        .withColumn("in_nation", F.sum("units").over(national_window))
        .withColumn("in_state", F.sum("units").over(Window.partitionBy(*state_cols)))
        .withColumn("in_category", F.sum("units").over(Window.partitionBy("category")))
        .select(
            *state_category_totals.columns,
            percent_change("revenue", "prev_year_revenue").alias("yoy_growth_pct"),
            F.expr(f"CAST({mix_gap_sql} * 0.0001BD AS {CENTS_TYPE})").alias("mix_gap"),
        )
    )


def shipping_delay(star: Star) -> DataFrame:
    """Summarize days from order to shipment per region and ship mode, for orders with lines.

    The exact median and 95th percentile are computed from a histogram of whole days.
    """
    group_cols = ("region_name", "ship_mode")
    group_window = Window.partitionBy(*group_cols)
    return (
        filter_orders_with_lines(join_orders_to_regions(star), star.order_items)
        .groupBy(*group_cols, F.datediff("ship_date", "order_date").alias("days"))
        .agg(F.count("*").alias("n"))
        .withColumn("reached", F.sum("n").over(group_window.orderBy("days")))
        .withColumn("orders", F.sum("n").over(group_window))
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("order_count"),
            average("sum(n * days)", "sum(n)").alias("avg_days"),
            F.expr("min(days) FILTER (WHERE 100 * reached >= 50 * orders)").alias(
                "median_days"
            ),
            F.expr("min(days) FILTER (WHERE 100 * reached >= 95 * orders)").alias(
                "p95_days"
            ),
            F.max("days").alias("max_days"),
            F.expr("sum(if(days < 0, n, 0))").alias("shipped_early"),
        )
    )
