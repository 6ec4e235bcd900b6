"""Recency, frequency and monetary (RFM) scores, and reports on the resulting segments."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.money import CENTS_TYPE, average, zero_if_null, total
from tillstar.functions.text import array_sql
from tillstar.operators.facts import (
    customer_totals,
    latest_order_date,
    order_totals,
    filter_by_parent,
)
from tillstar.operators.ranking import with_ntiles
from tillstar.operators.rows import enable_shuffle_reuse
from tillstar.sources.scratch import materialize
from tillstar.star import Star

MAX_SCORE = 5
SCORE_SUM = "r_score + f_score + m_score"
# Minimum total RFM score for each segment, in descending order.
SEGMENT_MIN_SCORES = {
    "Champions": 14,
    "Loyal": 11,
    "Potential": 8,
    "At Risk": 5,
    "Hibernating": 3,
}
AT_RISK = "At Risk"
NEW_CUSTOMER = "New"


def label(score_sum: str = SCORE_SUM) -> Column:
    """Return the segment label for a total score, or null if the score is null."""
    return F.expr(segment_label_sql(score_sum))


def segment_label_sql(score_sum: str = SCORE_SUM) -> str:
    min_score = min(SEGMENT_MIN_SCORES.values())
    labels_by_score = [
        next(
            name for name, threshold in SEGMENT_MIN_SCORES.items() if score >= threshold
        )
        for score in range(min_score, 3 * MAX_SCORE + 1)
    ]
    return f"get({array_sql(labels_by_score)}, {score_sum} - {min_score})"


def rfm_measures(star: Star) -> DataFrame:
    """Return days since the last order, order count and unrounded spend per purchasing customer."""
    return customer_totals(star).select(
        "customer_id",
        "customer_name",
        "segment",
        F.datediff(latest_order_date(star), "last_order_date").alias("recency_days"),
        F.col("total_orders").alias("frequency"),
        F.col("lifetime_value").alias("monetary"),
    )


def customer_rfm(star: Star, lazy: bool = False) -> DataFrame:
    """Score every purchasing customer by quintile on each measure, from 1 (worst) to 5 (best).

    Quintiles are exact, so equal values can get different scores. Ties are broken by customer ID.
    ``lazy`` skips materializing intermediate results, as required for a view.
    """
    measures_df = rfm_measures(star)
    sort_exprs = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    measures_df = (
        enable_shuffle_reuse(measures_df) if lazy else materialize(measures_df)
    )
    scored_df = with_ntiles(measures_df, sort_exprs, "customer_id", MAX_SCORE)
    return scored_df.withColumns(
        {
            "monetary": F.col("monetary").cast(CENTS_TYPE),
            "rfm_cell": F.concat(*sort_exprs),
            "rfm_segment": label(),
        }
    )


def rfm_heatmap(scored_df: DataFrame) -> DataFrame:
    """Aggregate customers and revenue from :func:`customer_rfm` by recency and frequency score."""
    return scored_df.groupBy("r_score", "f_score").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").cast(CENTS_TYPE).alias("revenue"),
    )


def rfm_segment_summary(scored_df: DataFrame) -> DataFrame:
    """Return size, revenue, and average recency and frequency per :func:`customer_rfm` segment."""
    return scored_df.groupBy("rfm_segment").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").cast(CENTS_TYPE).alias("revenue"),
        average("sum(recency_days)", "count(*)").alias("avg_recency_days"),
        average("sum(frequency)", "count(*)").alias("avg_frequency"),
    )


def rfm_migration(star: Star, lookback_days: int = 365) -> DataFrame:
    """Return customer count and revenue per segment transition over the last ``lookback_days``.

    The measures for both dates are computed in a single pass over the order lines.
    """
    orders_df = order_totals(star.order_items, star.orders).withColumn(
        "age", F.datediff(latest_order_date(star), "order_date")
    )
    cutoff_filter = f"age >= {lookback_days:d}"
    measures_df = orders_df.groupBy("customer_id").agg(
        F.min("age").alias("age_now"),
        F.count("*").alias("orders_now"),
        total("revenue").alias("spend_now"),
        F.expr(f"min(age) FILTER (WHERE {cutoff_filter})").alias("age_then"),
        F.expr(f"sum(1) FILTER (WHERE {cutoff_filter})").alias("orders_then"),
        total(f"if({cutoff_filter}, revenue, NULL)").alias("spend_then"),
    )
    sort_exprs = {
        f"{score}_{period}": f"{measure}_{period}"
        for period in ("now", "then")
        for score, measure in (("r", "-age"), ("f", "orders"), ("m", "spend"))
    }
    matched_df = materialize(filter_by_parent(measures_df, star, "customers"))
    return (
        with_ntiles(matched_df, sort_exprs, "customer_id", MAX_SCORE)
        .groupBy(
            F.coalesce(label("r_then + f_then + m_then"), F.lit(NEW_CUSTOMER)).alias(
                "from_segment"
            ),
            label("r_now + f_now + m_now").alias("to_segment"),
        )
        .agg(
            F.count("*").alias("customers"),
            zero_if_null("sum(spend_now - coalesce(spend_then, 0))").alias(
                "revenue_since"
            ),
        )
    )


def project_segments(migration_df: DataFrame, years: int = 5) -> DataFrame:
    """Project customers per segment by applying the :func:`rfm_migration` transitions every year.

    This is a Markov chain whose transition matrix has at most 30 entries and fits in one row.
    """
    transition_rate = F.col("customers") / F.sum("customers").over(
        Window.partitionBy("from_segment")
    )
    transitions_df = migration_df.withColumn("rate", transition_rate).agg(
        F.collect_list(
            F.struct("from_segment", "to_segment", "customers", "rate")
        ).alias("moves")
    )
    labels_sql = array_sql(SEGMENT_MIN_SCORES)

    def build_segment_sizes_sql(initial_sql: str, inflow_sql: str) -> str:
        inbound_sql = "filter(moves, move -> move.to_segment = label)"
        size_sql = f"aggregate({inbound_sql}, {initial_sql}, (so_far, move) -> so_far + {inflow_sql})"
        return f"map_from_arrays({labels_sql}, transform({labels_sql}, label -> {size_sql}))"

    current_sizes_sql = build_segment_sizes_sql("0D", "move.customers")
    next_sizes_sql = build_segment_sizes_sql(
        "if(array_contains(moves.from_segment, label), 0D, sizes[label])",
        "coalesce(sizes[move.from_segment] * move.rate, 0D)",
    )
    projected_sizes_sql = f"aggregate(array_repeat(0, years_ahead), {current_sizes_sql}, (sizes, _) -> {next_sizes_sql})"
    return transitions_df.selectExpr(
        "moves", f"explode(sequence(0, {years:d})) AS years_ahead"
    ).selectExpr(
        "years_ahead",
        f"explode({projected_sizes_sql}) AS (rfm_segment, expected_customers)",
    )
