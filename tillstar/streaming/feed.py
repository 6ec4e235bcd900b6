"""Streaming jobs for the order feed, which contains late, duplicate and corrected records.

Each job consumes the feed as a stream and maintains tables in the store at ``folder``. There is no
watermark, because late data must never be dropped. Conflicts are resolved by the highest
``record_no``, regardless of arrival order.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import to_utc_date
from tillstar.functions.money import percent, total
from tillstar.jobs.load import QUARANTINE
from tillstar.operators.cleaning import (
    VALID,
    VERDICT_BY_RULE_KIND,
    clean_sales,
    invalid_rows,
    validate_rows,
    valid_rows,
)
from tillstar.operators.rows import latest_per_key, union_all, with_previous
from tillstar.operators.screening import FEED_ORDER
from tillstar.schema import TABLES
from tillstar.session import run_in_parallel
from tillstar.sources.scratch import cached
from tillstar.sources.store import TableStore
from tillstar.streaming.sink import (
    AVAILABLE_NOW,
    ChainedQuery,
    Trigger,
    deduplicate_stream,
    start_store_sink,
    start_chained_query,
)

ORDERS = "orders"
PRODUCT_NAMES = "product_names"
DAILY_REVENUE = "daily_revenue"
DAILY_QUALITY = "daily_quality"


def seed_orders(orders: DataFrame, folder: str) -> None:
    """Seed the target table of :func:`upsert_orders` with ``orders``, unless it already exists."""
    store = TableStore(orders.sparkSession, folder)
    if ORDERS not in store:
        with store.transaction():
            store.replace(
                ORDERS,
                orders.withColumn("source_record_no", F.lit(None).cast("bigint")),
            )


def upsert_orders(
    feed: DataFrame, regions: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each order's latest valid header into ``orders`` and quarantine invalid rows."""
    key, *value_columns = [*TABLES["orders"], "source_record_no"]

    def upsert_batch(batch_df: DataFrame, store: TableStore) -> None:
        with cached(validate_rows(batch_df, regions)) as validated_df:
            valid_df = valid_rows(validated_df).withColumn(
                "source_record_no", F.col("record_no")
            )
            latest_df = latest_per_key(valid_df, [key], value_columns, FEED_ORDER)
            stored_df = store.read_or_empty(ORDERS, latest_df).filter(
                "source_record_no IS NOT NULL"
            )
            changes_df = _filter_newer_rows(
                latest_df, stored_df, key, "source_record_no"
            ).drop("previous")
            run_in_parallel(
                store.spark,
                [
                    partial(store.upsert, ORDERS, changes_df, [key]),
                    partial(store.append, QUARANTINE, invalid_rows(validated_df)),
                ],
            )

    return start_store_sink(feed, folder, upsert_batch, trigger)


def track_product_names(
    feed: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> ChainedQuery:
    """Maintain each product's most frequent name in ``product_names``, ignoring duplicate records.

    The first query counts rows per product and name, with the product total under a null name.
    Counts only increase, so the second query only needs to track each product's top name. Both
    queries use Spark's state store.
    """
    key_columns = ["product_id", "product_name"]
    counts_df = (
        _deduplicate_within_batches(
            clean_sales(feed).select("record_no", *key_columns).dropna()
        )
        .dropDuplicates(["record_no"])
        .withColumn("product_name", F.expr("explode(array(product_name, NULL))"))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("n"), F.min("record_no").alias("first_seen"))
    )

    def upsert_batch(batch_df: DataFrame, store: TableStore) -> None:
        store.upsert(PRODUCT_NAMES, batch_df, ["product_id"])

    def start_top_name_query(updates_df: DataFrame) -> StreamingQuery:
        variants_df = updates_df.selectExpr(
            "product_id", "product_name AS variant"
        ).dropDuplicates()
        top_name_expr = (
            "min(nvl2(product_name, struct(-n, first_seen, product_name, n), NULL))"
        )
        products_df = (
            union_all([updates_df, variants_df])
            .groupBy("product_id")
            .agg(
                F.expr(f"{top_name_expr}.product_name").alias("product_name"),
                F.expr(f"{top_name_expr}.n").alias("name_rows"),
                F.max("n").alias("total_rows"),
                F.count("variant").alias("name_variants"),
            )
        )
        return start_store_sink(products_df, folder, upsert_batch, trigger)

    def write_batch(batch_df: DataFrame, path: str) -> None:
        batch_df.write.parquet(path)

    return start_chained_query(
        counts_df, folder, write_batch, counts_df.schema, start_top_name_query, trigger
    )


def track_daily_revenue(
    feed: DataFrame,
    regions: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    late_after_days: int = 7,
) -> StreamingQuery:
    """Maintain ``daily_revenue`` by order date and region. Corrections replace earlier lines."""
    key = "order_item_id"
    value_columns = ["record_no", "order_date", "region_name", "sales", "late"]
    is_late = F.datediff(to_utc_date("received_at"), "order_date") > late_after_days

    def to_deltas(lines_df: DataFrame, sign: int) -> DataFrame:
        return lines_df.selectExpr(
            "order_date",
            "region_name",
            f"{sign}L AS line_count",
            f"{sign} * sales AS revenue",
            f"{sign} * bigint(late) AS late_lines",
        )

    def update_revenue(batch_df: DataFrame, store: TableStore) -> None:
        with cached(validate_rows(batch_df, regions)) as validated_df:
            valid_df = valid_rows(validated_df).withColumn("late", is_late)
            latest_df = latest_per_key(valid_df, [key], value_columns, FEED_ORDER)
            stored_df = store.read_or_empty("lines", latest_df).select(
                key, *value_columns
            )
            changes_df = store.upsert(
                "lines",
                _filter_newer_rows(latest_df, stored_df, key, "record_no"),
                [key],
            )
        added_df = to_deltas(changes_df, 1)
        retracted_df = to_deltas(
            changes_df.filter("previous IS NOT NULL").select("previous.*"), -1
        )
        daily_df = (
            union_all(
                [store.read_or_empty(DAILY_REVENUE, added_df), added_df, retracted_df]
            )
            .groupBy("order_date", "region_name")
            .agg(
                F.sum("line_count").alias("line_count"),
                total("revenue").alias("revenue"),
                F.sum("late_lines").alias("late_lines"),
            )
        )
        store.replace(DAILY_REVENUE, daily_df.filter("line_count > 0"))

    return start_store_sink(feed, folder, update_revenue, trigger)


def monitor_quality(
    feed: DataFrame, regions: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``daily_quality``: deduplicated row counts by UTC arrival date and verdict."""
    verdicts = [*dict.fromkeys(VERDICT_BY_RULE_KIND.values()), VALID]

    def update_counts(batch_df: DataFrame, store: TableStore) -> None:
        added_df = batch_df.selectExpr(
            "received_day",
            "1L AS row_count",
            *(
                f"bigint(verdict = '{verdict}') AS {verdict}_rows"
                for verdict in verdicts
            ),
        )
        daily_df = (
            union_all([store.read_or_empty(DAILY_QUALITY, added_df), added_df])
            .groupBy("received_day")
            .agg(*(F.sum(column).alias(column) for column in added_df.columns[1:]))
        )
        reject_pct = percent("row_count - valid_rows", "row_count")
        store.replace(DAILY_QUALITY, daily_df.withColumn("reject_pct", reject_pct))

    validated_df = validate_rows(feed, regions).select(
        "record_no", to_utc_date("received_at").alias("received_day"), "verdict"
    )
    return start_store_sink(
        deduplicate_stream(validated_df), folder, update_counts, trigger
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch so that heavily duplicated keys don't skew the next shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _filter_newer_rows(
    incoming_df: DataFrame, stored_df: DataFrame, key: str, version_column: str
) -> DataFrame:
    """Return incoming rows that have a new key or supersede the ``previous`` stored version."""
    return with_previous(incoming_df, stored_df, [key]).filter(
        f"previous IS NULL OR {version_column} > previous.{version_column}"
    )
