"""Streaming KPI aggregations over order lines.

Each job reads a stream of order lines and maintains tables in the store at ``folder``. The first
query joins each micro-batch to the static tables as a batch job, which allows pre-aggregation and
salting. The second keeps the running totals, and the ids already counted, in Spark's state store.
Distinct counts therefore stay exact, and a batch touches only the state of its own keys.

A state lookup is expensive relative to the size of a single id. For a few large groups, such as
months, ids are therefore hashed into buckets, with one state row per bucket.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.functions.dates import truncate_to_month
from tillstar.functions.money import zero_if_null, total
from tillstar.operators.facts import (
    complete_order_totals,
    order_totals,
    filter_by_parent,
)
from tillstar.operators.kpis import join_kpi_card_lines, kpi_cards, monthly_trend
from tillstar.operators.rows import filter_matching_rows, union_all
from tillstar.schema import FOREIGN_KEYS
from tillstar.session import fits_broadcast, overriding
from tillstar.sources.scratch import cached
from tillstar.sources.store import TableStore
from tillstar.star import Star
from tillstar.streaming.sink import (
    AVAILABLE_NOW,
    ChainedQuery,
    Trigger,
    start_store_sink,
    start_chained_query,
)

MONTHLY_REVENUE = "monthly_revenue"
KPI_CARDS = "kpi_cards"
CUSTOMER_VALUE = "customer_value"
ORDER_TOTALS = "order_totals"
# Disabled unless set in the session: tracking row counts costs an extra lookup per id written.
_COUNT_STATE_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
_BUCKET_TOTALS = "bucket_totals"
# Larger buckets reduce lookups for large batches, but increase write amplification for small ones.
_ORDERS_PER_BUCKET = 128
# Leave headroom for a job that starts on small tables and is restarted on larger ones.
_MIN_BUCKETS = 64


@dataclass(frozen=True)
class _AggregationSpec:
    """Aggregations over the rows that ``join`` builds from order lines, grouped by ``within``.

    ``counts`` maps id columns, including ``order_id``, to the names of their distinct counts.
    ``measures`` maps columns to aggregate functions that can also merge their own partial results.
    """

    join: Callable[[Star], DataFrame]
    within: Sequence[str]
    counts: Mapping[str, str]
    measures: Mapping[str, Callable[[str], Column]]

    def per_id(self, star: Star) -> DataFrame:
        """Pre-aggregate a batch to one row per group and id, avoiding repeated state updates.

        Sorting the ids improves compression and speeds up lookups when state has one row per id.
        """
        grouping_sets = [[*self.within, column] for column in self.counts]
        grouped = self.join(star).groupingSets(
            grouping_sets, *self.within, *self.counts
        )
        return grouped.agg(*self._aggregates()).sortWithinPartitions(
            *self.within, *self.counts
        )

    def so_far(self, id_totals: DataFrame) -> DataFrame:
        """Compute running totals from a stream of :meth:`per_id` rows."""
        distinct_ids = id_totals.select(*self.within, *self.counts).dropDuplicates()
        measures = id_totals.filter("order_id IS NOT NULL").select(
            *self.within, *self.measures
        )
        counts = [F.count(column).alias(name) for column, name in self.counts.items()]
        return (
            union_all([distinct_ids, measures])
            .groupBy(*self.within)
            .agg(*self._aggregates(), *counts)
        )

    def per_bucket(self, id_totals: DataFrame, num_buckets: int) -> DataFrame:
        """Like :meth:`so_far`, but split each group into hash buckets of one state row each.

        Buckets store the actual ids, so hash collisions do not affect distinct counts.
        """
        bucket = F.xxhash64(
            *self.within, F.pmod(F.xxhash64(*self.counts), F.lit(num_buckets))
        )
        measures = {
            name: F.expr(f"if(order_id IS NULL, NULL, {name})")
            for name in self.measures
        }
        counts = [
            F.size(F.collect_set(column)).alias(name)
            for column, name in self.counts.items()
        ]
        group_cols = ["bucket", *self.within]
        return (
            id_totals.withColumns({"bucket": bucket, **measures})
            # Shuffle first: a task has too few ids per bucket to benefit from map-side aggregation.
            .repartition(*group_cols)
            .groupBy(*group_cols)
            .agg(*self._aggregates(), *counts)
            # Build a single upsert key that is non-null even when a grouping column is null.
            .withColumn("bucket", F.to_json(F.struct(*group_cols)))
        )

    def of_buckets(self, bucket_totals: DataFrame) -> DataFrame:
        """Roll up :meth:`per_bucket` rows. A group's buckets are disjoint, so counts add up."""
        counts = [
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in self.counts.values()
        ]
        return bucket_totals.groupBy(*self.within).agg(*self._aggregates(), *counts)

    def _aggregates(self) -> list[Column]:
        return [
            aggregate(name).alias(name) for name, aggregate in self.measures.items()
        ]


_DATE_SPAN_AGGS = {"first_order_date": F.min, "last_order_date": F.max}


def track_monthly_revenue(
    lines: DataFrame, star: Star, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> ChainedQuery:
    """Incrementally materialize the ``monthly_revenue`` view over all lines received."""

    def join(batch_star: Star) -> DataFrame:
        orders = _with_month(complete_order_totals(batch_star))
        return orders.withColumnRenamed("revenue", "monthly_revenue")

    def save(monthly_totals: DataFrame, store: TableStore) -> None:
        store.replace(MONTHLY_REVENUE, monthly_trend(monthly_totals))

    counts = {"order_id": "order_count", "customer_id": "active_customers"}
    spec = _AggregationSpec(join, ["month"], counts, {"monthly_revenue": total})
    return _start_aggregation(lines, star, folder, trigger, spec, save, "complete")


def track_kpi_cards(
    lines: DataFrame, star: Star, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> ChainedQuery:
    """Maintain the running KPI summary in ``kpi_cards``, plus the unrounded ``revenue``."""

    def join(batch_star: Star) -> DataFrame:
        return _with_date_span(join_kpi_card_lines(batch_star)).withColumnRenamed(
            "sales", "revenue"
        )

    def save(metrics: DataFrame, store: TableStore) -> None:
        store.replace(KPI_CARDS, kpi_cards(metrics, "revenue"))

    counts = {
        "order_id": "total_orders",
        "customer_id": "total_customers",
        "product_id": "total_products",
    }
    spec = _AggregationSpec(join, [], counts, {"revenue": total, **_DATE_SPAN_AGGS})
    return _start_aggregation(lines, star, folder, trigger, spec, save, "complete")


def track_customer_value(
    lines: DataFrame, star: Star, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> ChainedQuery:
    """Maintain lifetime metrics in ``customer_value``, upserting only each batch's customers."""
    customer_cols = ["customer_id", "segment"]

    def join(batch_star: Star) -> DataFrame:
        matched_orders = filter_by_parent(
            batch_star.orders, batch_star, "customers", customer_cols
        )
        orders = order_totals(batch_star.order_items, matched_orders)
        return _with_date_span(orders).withColumnRenamed("revenue", "lifetime_value")

    def save(updates: DataFrame, store: TableStore) -> None:
        columns = [
            *customer_cols,
            "line_count",
            "total_orders",
            "lifetime_value",
            *_DATE_SPAN_AGGS,
        ]
        store.upsert(CUSTOMER_VALUE, updates.select(*columns), ["customer_id"])

    measures = {"line_count": F.sum, "lifetime_value": total, **_DATE_SPAN_AGGS}
    spec = _AggregationSpec(join, customer_cols, {"order_id": "total_orders"}, measures)
    return _start_aggregation(lines, star, folder, trigger, spec, save, "update")


def match_orders(
    headers: DataFrame, lines: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain ``order_totals`` from the header and line streams, regardless of arrival order.

    Aggregating the union of both needs one state row per order. A stream-stream join would buffer
    every line, and could not emit unmatched ones without a watermark.
    """
    events = union_all(
        [
            headers.select("order_id", "customer_id", "order_date"),
            lines.select("order_id", "sales"),
        ]
    )
    status = "if(customer_id IS NULL, 'no_header', if(line_count = 0, 'no_lines', 'matched'))"
    orders = (
        events.groupBy("order_id")
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("order_date").alias("order_date"),
            F.count("sales").alias("line_count"),
            zero_if_null("sum(sales)").alias("order_total"),
        )
        .withColumn("status", F.expr(status))
    )

    def upsert(updates: DataFrame, store: TableStore) -> None:
        store.upsert(ORDER_TOTALS, updates, ["order_id"])

    return start_store_sink(orders, folder, upsert, trigger)


def _start_aggregation(
    lines: DataFrame,
    star: Star,
    folder: str,
    trigger: Trigger,
    spec: _AggregationSpec,
    save: Callable[[DataFrame, TableStore], None],
    output_mode: str,
) -> ChainedQuery:
    """Start the chained join and aggregation queries.

    ``save`` receives every group in complete mode, which suits low-cardinality keys. Otherwise it
    receives only the updated groups.
    """
    num_buckets = (
        _bucket_count(star, folder, spec.within) if output_mode == "complete" else None
    )

    def join_batch(batch: DataFrame, path: str) -> None:
        """Write per-id totals. Small batches prefilter large tables to avoid shuffling them."""
        batch_star = star.replace(order_items=batch)
        with ExitStack() as caches:
            for child, key, parent in FOREIGN_KEYS:
                if fits_broadcast(batch) and not fits_broadcast(star[parent]):
                    filtered_parent = cached(
                        filter_matching_rows(star[parent], batch_star[child], [key])
                    )
                    batch_star = batch_star.replace(
                        **{parent: caches.enter_context(filtered_parent)}
                    )
            spec.per_id(batch_star).write.parquet(path)

    def save_buckets(updates: DataFrame, store: TableStore) -> None:
        store.notes["buckets"] = num_buckets
        store.upsert(_BUCKET_TOTALS, updates, ["bucket"])
        save(spec.of_buckets(store.read(_BUCKET_TOTALS)), store)

    def start_totals_query(id_totals: DataFrame) -> StreamingQuery:
        spark = id_totals.sparkSession
        with overriding(
            spark, {_COUNT_STATE_ROWS: spark.conf.get(_COUNT_STATE_ROWS, "false")}
        ):
            if num_buckets:
                return start_store_sink(
                    spec.per_bucket(id_totals, num_buckets),
                    folder,
                    save_buckets,
                    trigger,
                )
            return start_store_sink(
                spec.so_far(id_totals), folder, save, trigger, output_mode
            )

    return start_chained_query(
        lines, folder, join_batch, spec.per_id(star).schema, start_totals_query, trigger
    )


def _bucket_count(star: Star, folder: str, within: Sequence[str]) -> int | None:
    """Return a bucket count sized for the group with the most orders.

    An id must always hash to the same bucket, so a job reuses the count committed with its first
    batch. A job that started without bucketing stays unbucketed.
    """
    store = TableStore(star.spark, folder)
    if "batch_id" in store.notes:
        return store.notes.get("buckets")
    order_counts = _with_month(star.orders).groupBy(*within).count()
    max_orders = order_counts.agg(F.max("count")).first()[0] or 0
    return max(max_orders // _ORDERS_PER_BUCKET, _MIN_BUCKETS)


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", truncate_to_month("order_date"))


def _with_date_span(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(_DATE_SPAN_AGGS, F.col("order_date")))
