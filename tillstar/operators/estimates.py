"""Approximate reports with known error bounds, computed from sketches and samples."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.dates import month_label
from tillstar.functions.money import CENTS_TYPE, MONEY_TYPE, zero_if_null, total
from tillstar.functions.sampling import hash_to_unit_interval
from tillstar.operators.facts import (
    complete_order_totals,
    join_parent,
    order_totals,
    filter_orders_with_lines,
    filter_by_parent,
)
from tillstar.operators.rfm import MAX_SCORE, label, rfm_measures
from tillstar.operators.rows import union_all
from tillstar.operators.slicing import ALL
from tillstar.sources.scratch import materialize
from tillstar.star import Star

# 2**15 HyperLogLog buckets take 32 KiB and have a standard error of 0.6%.
SKETCH_BITS = 15
# Quantiles have a relative rank error of at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A frequent-items sketch overcounts by at most this factor * input rows / tracked items.
_FREQUENT_ITEMS_ERROR = 3.5
# Merge per-task sketches into this many groups first, so no single task has to merge them all.
_MERGE_GROUPS = 64


def monthly_summaries(star: Star) -> DataFrame:
    """Aggregate revenue and HyperLogLog sketches of customers and orders by month and region."""
    return (
        complete_order_totals(star, ["region_name"])
        .groupBy(month_label("order_date").alias("month"), "region_name")
        .agg(
            total("revenue").alias("revenue"),
            F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        )
    )


def roll_up_summaries(summaries: DataFrame) -> DataFrame:
    """Merge the sketches to estimate distinct customers and orders per month, year and overall."""
    return (
        summaries.withColumn(
            "period",
            F.expr(f"explode(array(month, substring_index(month, '-', 1), '{ALL}'))"),
        )
        .withColumn("region_name", F.expr(f"explode(array(region_name, '{ALL}'))"))
        .groupBy("period", "region_name")
        .agg(
            total("revenue").alias("revenue"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "approx_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        )
    )


def approx_rfm_scores(star: Star) -> DataFrame:
    """Compute RFM scores from approximate quintile boundaries. Equal values get equal scores."""
    measures = materialize(
        rfm_measures(star).select(
            "customer_id",
            "recency_days",
            "frequency",
            F.col("monetary").cast(CENTS_TYPE),
        )
    )
    sort_exprs = {
        "r_score": "-recency_days",
        "f_score": "frequency",
        "m_score": "monetary",
    }
    boundary_indices = range(MAX_SCORE - 1)
    probabilities = [(i + 1) / MAX_SCORE for i in boundary_indices]
    boundaries = measures.agg(
        F.struct(
            *(
                F.percentile_approx(
                    F.expr(expr), probabilities, QUANTILE_ACCURACY // 10
                ).alias(score)
                for score, expr in sort_exprs.items()
            )
        )
    )
    score_exprs = [
        f"1 + {' + '.join(f'int({expr} > boundaries.{score}[{i}])' for i in boundary_indices)} AS {score}"
        for score, expr in sort_exprs.items()
    ]
    return (
        measures.withColumn("boundaries", boundaries.scalar())
        .selectExpr(*measures.columns, *score_exprs)
        .withColumn("rfm_segment", label())
    )


def approx_order_value_quantiles(star: Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order values per year and segment."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "revenue", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        order_totals(
            star.order_items,
            filter_by_parent(star.orders, star, "customers", ["segment"]),
        )
        .groupBy(F.year("order_date").alias("order_year"), "segment")
        .agg(
            F.count("*").alias("order_count"),
            *(
                quantiles[i].cast(MONEY_TYPE).alias(name)
                for i, name in enumerate(probabilities)
            ),
        )
    )


def approx_best_sellers(
    lines: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find products that appear on at least ``min_share`` of the lines, using bounded memory.

    Counts come from a frequent-items sketch. It never undercounts, and overcounts by at most
    ``error`` of all lines, so products within that margin below the threshold may be included.
    """
    if not 0 < 2 * error <= min_share:
        raise ValueError("error must be positive and at most half of min_share")
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / error)
    top_k = math.ceil(1 / (min_share - error))
    return (
        lines.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("lines"),
        )
        .groupBy(F.lit(ALL).alias("merge_group"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
            F.sum("lines").alias("total_lines"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_lines")
        .toDF("product_id", "approx_lines", "total_lines")
        .filter(F.col("approx_lines") >= F.col("total_lines") * Decimal(str(min_share)))
    )


def sample_orders(star: Star, share: float = 0.1, seed: int = 0) -> Star:
    """Sample orders that have lines and a known region, keeping all lines of each sampled order.

    Sampling hashes the order id, so it is deterministic and each table is filtered at scan time.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be above 0 and at most 1")
    is_sampled = hash_to_unit_interval("order_id", f"{seed:d}") < share
    orders = filter_by_parent(star.orders.filter(is_sampled), star, "regions")
    lines = star.order_items.filter(is_sampled)
    matched_lines = join_parent(lines, star, orders, "order_id", "left_semi")
    return star.replace(
        orders=filter_orders_with_lines(orders, lines).select(*star.orders.columns),
        order_items=matched_lines.select(*star.order_items.columns),
    )


def estimate_regional_revenue(
    star: Star, sample: Star, share: float = 0.1
) -> DataFrame:
    """Return each region's exact order count and its revenue extrapolated from a sample."""
    orders_with_lines = filter_orders_with_lines(star.orders, star.order_items)
    sample_totals = order_totals(sample.order_items, sample.orders)
    combined = union_all(
        [
            orders_with_lines.select("region_id", "order_id"),
            sample_totals.select("region_id", "revenue"),
        ]
    )
    return (
        filter_by_parent(combined, star, "regions", ["region_name"])
        .groupBy("region_name")
        .agg(
            F.count("order_id").alias("total_orders"),
            F.count("revenue").alias("sampled_orders"),
            zero_if_null(f"sum(revenue) / {share!r}BD").alias("estimated_revenue"),
        )
    )
