"""Backfill each streaming job from a stored table and return its output table.

The input is replayed in several batches, and the job restarts from its checkpoint for each one.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.scratch import new_output_path
from tillstar.sources.store import TableStore
from tillstar.sources.tables import (
    read_export_archive,
    read_feed,
    read_regions,
    read_star,
    read_star_table,
)
from tillstar.streaming import feed, intake, lines
from tillstar.streaming.replay import replay_archive, replay_tables


def stream_csv_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage CSV exports from a landing directory and count each file's records by outcome."""
    output_dir = new_output_path(spark, "intake")
    job = partial(
        intake.watch_exports, regions=read_regions(spark, data_dir), folder=output_dir
    )
    replay_archive(read_export_archive(spark, data_dir), job)
    return intake.intake_report(TableStore(spark, output_dir))


def stream_upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's latest valid feed record into the stored order headers."""
    output_dir = new_output_path(spark, "orders")
    feed.seed_orders(read_star_table(spark, data_dir, "orders"), output_dir)
    job = partial(
        feed.upsert_orders, regions=read_regions(spark, data_dir), folder=output_dir
    )
    replay_tables([read_feed(spark, data_dir)], job)
    return TableStore(spark, output_dir).read(feed.ORDERS)


def stream_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the most frequent name of each product in the feed."""
    return _backfill(
        feed.track_product_names, feed.PRODUCT_NAMES, read_feed(spark, data_dir)
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate feed revenue by day and region, with corrections replacing earlier order lines."""
    job = partial(feed.track_daily_revenue, regions=read_regions(spark, data_dir))
    return _backfill(job, feed.DAILY_REVENUE, read_feed(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed rows received each day and how many fail schema validation."""
    job = partial(feed.monitor_quality, regions=read_regions(spark, data_dir))
    return _backfill(job, feed.DAILY_QUALITY, read_feed(spark, data_dir))


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact monthly revenue metrics as order lines arrive."""
    star = read_star(spark, data_dir)
    job = partial(lines.track_monthly_revenue, star=star)
    return _backfill(job, lines.MONTHLY_REVENUE, star.order_items)


def stream_kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact KPI card metrics as order lines arrive."""
    star = read_star(spark, data_dir)
    job = partial(lines.track_kpi_cards, star=star)
    return _backfill(job, lines.KPI_CARDS, star.order_items).drop("revenue")


def stream_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain exact lifetime metrics for each customer as order lines arrive."""
    star = read_star(spark, data_dir)
    job = partial(lines.track_customer_value, star=star)
    return _backfill(job, lines.CUSTOMER_VALUE, star.order_items)


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order header and order line streams, keeping unmatched records from both."""
    tables = [
        read_star_table(spark, data_dir, table) for table in ("orders", "order_items")
    ]
    return _backfill(lines.match_orders, lines.ORDER_TOTALS, *tables)


def _backfill(job, output_table: str, *tables: DataFrame) -> DataFrame:
    spark = tables[0].sparkSession
    output_dir = new_output_path(spark, output_table)
    replay_tables(tables, partial(job, folder=output_dir))
    return TableStore(spark, output_dir).read(output_table)
