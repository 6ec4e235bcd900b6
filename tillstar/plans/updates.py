"""Apply the feed to a stored copy of the star schema. Tables in ``data_dir`` are never modified."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.jobs import updates
from tillstar.operators.rows import union_all
from tillstar.schema import TABLES
from tillstar.session import sized_for
from tillstar.sources.store import TableStore, open_store
from tillstar.sources.tables import read_feed, read_star_table


def append_extract_to_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Attempt an atomic append of the feed, then a second one that skips existing keys."""
    store = _seed_store(spark, data_dir, output)
    incoming_tables = updates.offer_feed(read_feed(spark, data_dir), store)
    attempts = [
        updates.append_tables(incoming_tables, store),
        updates.append_tables(incoming_tables, store, only_new=True),
    ]
    return union_all(
        result_df.select(F.lit(attempt_no).alias("attempt"), "*")
        for attempt_no, result_df in enumerate(attempts, start=1)
    )


def merge_extract_into_star(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into four tables and count the inserted, updated and unchanged keys."""
    return updates.merge_feed(
        read_feed(spark, data_dir), _seed_store(spark, data_dir, output)
    )


def upsert_order_items(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the feed into ``order_items`` and return every row with its change status."""
    store = _seed_store(spark, data_dir, output, ["regions", "order_items"])
    return updates.upsert_lines(read_feed(spark, data_dir), store)


def refresh_monthly_revenue(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the feed and return the refreshed summary with each month's pre-merge revenue."""
    store = _seed_store(spark, data_dir, output)
    join_keys = ["order_year", "order_month"]
    feed_df = read_feed(spark, data_dir)
    with sized_for(
        feed_df, *(read_star_table(spark, data_dir, table) for table in TABLES)
    ):
        updates.store_monthly_summary(store)
        pre_merge_df = store.read(updates.MONTHLY_SUMMARY).selectExpr(
            *join_keys, "monthly_revenue AS revenue_before"
        )
        updates.merge_and_refresh(feed_df, store)
    return store.read(updates.MONTHLY_SUMMARY).join(pre_merge_df, join_keys, "left")


def _seed_store(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    tables: Iterable[str] = TABLES,
) -> TableStore:
    """Open a store and seed any missing ``tables``, preserving those from earlier runs."""
    store = open_store(spark, output, "star")
    missing_tables = [table for table in tables if table not in store]
    with store.transaction():
        store.replace_all(
            {table: read_star_table(spark, data_dir, table) for table in missing_tables}
        )
    return store
