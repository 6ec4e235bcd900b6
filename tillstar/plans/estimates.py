"""Approximate queries for when exact results are too expensive to compute."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import estimates
from tillstar.sources.store import open_store
from tillstar.sources.tables import read_star, read_star_table


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist compact monthly sketches and use them to estimate customers and orders per period."""
    with open_store(spark, output, "sketches").transaction() as store:
        store.replace(
            "monthly_summaries", estimates.monthly_summaries(read_star(spark, data_dir))
        )
    return estimates.roll_up_summaries(store.read("monthly_summaries"))


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer RFM scores using approximate quintile boundaries."""
    return estimates.approx_rfm_scores(read_star(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per year and segment."""
    return estimates.approx_order_value_quantiles(read_star(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequently sold products using bounded memory."""
    return estimates.approx_best_sellers(
        read_star_table(spark, data_dir, "order_items")
    )


def sampled_revenue_preview(
    spark: SparkSession, data_dir: str, output: str | None = None, share: float = 0.1
) -> DataFrame:
    """Persist a deterministic sample of whole orders and use it to estimate regional revenue."""
    star = read_star(spark, data_dir)
    sample = estimates.sample_orders(star, share)
    tables = ("orders", "order_items")
    with open_store(spark, output, "sample").transaction() as store:
        store.replace_all({table: sample[table] for table in tables})
    persisted_sample = star.replace(**{table: store.read(table) for table in tables})
    return estimates.estimate_regional_revenue(star, persisted_sample, share)
