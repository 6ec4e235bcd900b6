"""Forecast monthly revenue per region and category using a linear trend and annual seasonality.

The model is fitted on monthly aggregates, so its input grows with the date range rather than with
the number of order lines.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.functions.money import zero_if_null, total
from tillstar.operators.facts import join_complete_lines
from tillstar.star import Star

SERIES_KEYS = ("region_name", "category")
# A series' own seasonal index only gets weight when it differs from the pooled index by more than
# this many standard errors.
SEASONALITY_Z_THRESHOLD = 3


def revenue_forecast(
    star: Star, months: int = 12, one_off_factor: float = 5
) -> DataFrame:
    """Backtest the last ``months`` months and forecast the same number of months ahead.

    The backtest is fitted on earlier months only and includes ``actual_revenue``, so it can be used
    to assess forecast accuracy.

    Peaks that recur in the same month of another year are kept, regardless of size. A month whose
    ratio to its year's median exceeds ``one_off_factor`` times that month's ratio in every other
    year is treated as an outlier and imputed from those years. Pass infinity to disable this.
    """
    return (
        _fit_forecast(_remove_outliers(_monthly_grid(star, months), one_off_factor))
        .filter(f"month > until - {months:d}")
        .select(
            *SERIES_KEYS,
            F.expr("make_date(int(month div 12), month % 12 + 1, 1)").alias(
                "month_start"
            ),
            F.expr("if(month <= latest, revenue, NULL)").alias("actual_revenue"),
            "forecast_revenue",
        )
    )


def _monthly_grid(star: Star, months: int) -> DataFrame:
    """Build a zero-filled monthly grid per series, once for the backtest and once for the forecast.

    ``origin`` is the last training month and ``until`` is the last month to predict.
    """
    global_window = Window.partitionBy()
    # Exclude a trailing partial month from training, as it would look like a drop in revenue.
    last_complete_month = "latest - int(last_sale < last_day(last_sale))"
    forecast_ranges_sql = f"""inline(array(
        struct(latest - {months:d} AS origin, latest AS until),
        struct({last_complete_month} AS origin, latest + {months:d} AS until)))"""
    return (
        join_complete_lines(star, *SERIES_KEYS, "order_date", "sales")
        .groupBy(
            *SERIES_KEYS,
            F.expr("12 * year(order_date) + month(order_date) - 1").alias("month"),
        )
        .agg(total("sales").alias("revenue"), F.max("order_date").alias("last_sale"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "revenue"))).alias(
                "revenues"
            ),
            F.min("month").alias("earliest"),
            F.max("month").alias("latest"),
            F.max("last_sale").alias("last_sale"),
        )
        .withColumns(
            {name: F.max(name).over(global_window) for name in ("latest", "last_sale")}
        )
        .filter(f"earliest <= latest - {months:d}")
        .selectExpr("*", forecast_ranges_sql)
        .withColumn("month", F.expr("explode(sequence(earliest, until))"))
        .withColumn("revenue", zero_if_null("revenues[month]"))
    )


def _remove_outliers(grid: DataFrame, outlier_factor: float) -> DataFrame:
    """Add ``known``, the training revenue with outliers replaced by their expected values.

    ``height`` is the ratio of a month's revenue to the median monthly revenue of its year.
    """
    year_window = Window.partitionBy(
        "until", *SERIES_KEYS, F.expr("(origin - month) div 12")
    )
    month_window = Window.partitionBy(
        "until", *SERIES_KEYS, F.expr("month % 12")
    ).orderBy("month")
    prior_years = month_window.rowsBetween(Window.unboundedPreceding, -1)
    later_years = month_window.rowsBetween(1, Window.unboundedFollowing)
    other_years_max = F.greatest(
        F.max("height").over(prior_years), F.max("height").over(later_years)
    )
    expected_ratio = F.greatest("elsewhere", F.lit(1))
    is_outlier = F.isnotnull("elsewhere") & (
        F.col("height") > outlier_factor * expected_ratio
    )
    return (
        grid.withColumn("known", F.expr("if(month <= origin, double(revenue), NULL)"))
        .withColumn(
            "usual", F.expr("median(if(known > 0, known, NULL))").over(year_window)
        )
        .withColumn("height", F.expr("known / usual"))
        .withColumn("elsewhere", other_years_max)
        .withColumn(
            "known",
            F.coalesce(F.when(is_outlier, expected_ratio * F.col("usual")), "known"),
        )
    )


def _fit_forecast(grid: DataFrame) -> DataFrame:
    """Fit the trend and seasonality, and add ``forecast_revenue``.

    The trend passes through the mean of the last twelve training months with the mean
    year-over-year slope, so neither level nor slope is biased by seasonality. Seasonal indices are
    pooled across series to stabilise the small ones. Each series' own index is shrunk toward the
    pooled one, with less shrinkage when the difference is consistent across years.
    """
    series_window = Window.partitionBy("until", *SERIES_KEYS)
    pooled_month_window = Window.partitionBy("until", F.expr("month % 12"))
    series_month_window = Window.partitionBy(
        "until", F.expr("month % 12"), *SERIES_KEYS
    )
    in_last_year = F.expr("month > origin - 12 AND month <= origin")
    ratio = F.try_divide("known", "trend")
    shrinkage_sql = (
        f"try_divide({SEASONALITY_Z_THRESHOLD**2} * variance, pow(own - common, 2))"
    )

    def seasonal_index(window: WindowSpec) -> Column:
        trend_total = F.expr("sum(if(known IS NULL, NULL, trend))").over(window)
        return F.try_divide(F.sum("known").over(window), trend_total)

    return (
        grid.withColumn(
            "gain",
            F.col("known") - F.lag("known", 12).over(series_window.orderBy("month")),
        )
        .withColumns(
            {
                "level": F.avg(F.when(in_last_year, F.col("known"))).over(
                    series_window
                ),
                "centre": F.avg(F.when(in_last_year, F.col("month"))).over(
                    series_window
                ),
                "slope": F.avg("gain").over(series_window) / 12,
            }
        )
        .withColumn(
            "trend",
            F.expr("greatest(level + coalesce(slope, 0) * (month - centre), 0)"),
        )
        .withColumns(
            {
                "common": seasonal_index(pooled_month_window),
                "own": seasonal_index(series_month_window),
                "variance": F.try_divide(
                    F.var_samp(ratio).over(series_month_window),
                    F.count(ratio).over(series_month_window),
                ),
            }
        )
        .withColumn(
            "cycle",
            F.expr(f"common + (own - common) * greatest(1 - {shrinkage_sql}, 0)"),
        )
        .withColumn(
            "forecast_revenue",
            F.expr("greatest(trend * coalesce(cycle, common, 1), 0)"),
        )
    )
