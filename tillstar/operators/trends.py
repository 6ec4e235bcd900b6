"""Revenue trends over time. Only order lines that match all four parent tables are included.

Window functions run over totals per period and region or category, so their input size depends on
the date range rather than the number of order lines.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import (
    MONEY_TYPE,
    percent_change,
    zero_if_null,
    percent,
    ratio,
    total,
)
from tillstar.operators.facts import join_complete_lines, complete_order_totals
from tillstar.star import Star


def seasonality(star: Star) -> DataFrame:
    """Return revenue per quarter, with its rank and share within the year."""
    year_window = Window.partitionBy("order_year")
    return (
        complete_order_totals(star)
        .groupBy(
            F.year("order_date").alias("order_year"),
            F.quarter("order_date").alias("order_quarter"),
        )
        .agg(total("revenue").alias("revenue"))
        .withColumn(
            "rank_in_year",
            F.rank().over(year_window.orderBy(F.desc("revenue"))).cast("bigint"),
        )
        .withColumn("year_revenue", F.sum("revenue").over(year_window))
        .withColumn("pct_of_year", percent("revenue", "year_revenue"))
        .drop("year_revenue")
    )


def seasonal_index(star: Star) -> DataFrame:
    """Return the monthly seasonal index per sub-category across all years (average month = 1)."""
    group_cols = ("category", "sub_category")
    return (
        join_complete_lines(star, *group_cols, "order_date", "sales")
        .groupBy(*group_cols, F.month("order_date").alias("month"))
        .agg(total("sales").alias("revenue"))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "months"
            ),
            total("revenue").alias("whole_year"),
        )
        .withColumn("calendar_month", F.expr("explode(sequence(1, 12))"))
        .withColumn("revenue", zero_if_null("months[calendar_month]"))
        .withColumn(
            "preceding", zero_if_null("months[pmod(calendar_month - 2, 12) + 1]")
        )
        .select(
            *group_cols,
            "calendar_month",
            "revenue",
            ratio("12 * revenue", "whole_year", places=3).alias("seasonal_index"),
            percent_change("revenue", "preceding").alias("change_pct"),
        )
    )


def daily_revenue_trend(star: Star, window_days: int = 28) -> DataFrame:
    """Return gap-filled daily revenue per region, with year-to-date and rolling metrics.

    The rolling distinct customer count is exact without exploding each purchase across the window.
    A purchase emits +1 on its order date and -1 when it expires or the same customer buys again.
    """
    purchases_df = (
        complete_order_totals(star, ["region_name"])
        .groupBy("region_name", "customer_id", "order_date")
        .agg(total("revenue").alias("revenue"))
    )
    customer_window = Window.partitionBy("region_name", "customer_id").orderBy(
        "order_date"
    )
    expiry_sql = f"least(date_add(order_date, {window_days:d}), next)"
    events_sql = f"""inline(array(
        struct(order_date AS day, 1 AS change, revenue),
        struct({expiry_sql} AS day, -1 AS change, NULL AS revenue)))"""
    events_df = (
        purchases_df.withColumn("next", F.lead("order_date").over(customer_window))
        .selectExpr("region_name", events_sql)
        .groupBy("region_name", "day")
        .agg(F.sum("change").alias("change"), total("revenue").alias("revenue"))
    )

    region_window = Window.partitionBy("region_name").orderBy("order_date")
    ytd_window = Window.partitionBy("region_name", F.year("order_date")).orderBy(
        "order_date"
    )
    rolling_window = region_window.rowsBetween(1 - window_days, Window.currentRow)
    return _fill_calendar(events_df).select(
        "region_name",
        "order_date",
        "revenue",
        F.sum("revenue").over(ytd_window).cast(MONEY_TYPE).alias("revenue_ytd"),
        F.sum("revenue")
        .over(rolling_window)
        .cast(MONEY_TYPE)
        .alias(f"revenue_{window_days}d"),
        F.sum("change").over(region_window).alias(f"active_customers_{window_days}d"),
    )


def _fill_calendar(events_df: DataFrame) -> DataFrame:
    """Fill in each region's missing dates, from the first to the last sale across all regions."""
    sale_day = F.expr("if(revenue IS NULL, NULL, unix_date(day))")
    region_window = Window.partitionBy("region_name").orderBy("day")
    date_range_sql = "sequence(if(is_first, first, unix_date(day)), coalesce(unix_date(next) - 1, last))"
    return (
        events_df.withColumn("first", F.min(sale_day).over(Window.partitionBy()))
        .withColumn("last", F.max(sale_day).over(Window.partitionBy()))
        .filter("unix_date(day) <= last")
        .withColumn("is_first", F.lag("day").over(region_window).isNull())
        .withColumn("next", F.lead("day").over(region_window))
        .withColumn("number", F.explode(F.expr(date_range_sql)))
        .select(
            "region_name",
            F.date_from_unix_date("number").alias("order_date"),
            zero_if_null("if(number = unix_date(day), revenue, NULL)").alias("revenue"),
            F.expr("if(number = unix_date(day), change, 0)").alias("change"),
        )
    )
