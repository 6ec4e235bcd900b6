"""Spark session defaults, partition sizing and concurrent job submission."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# These settings only affect performance. Results do not depend on them.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed bytes per task. Rows of ids expand roughly 20x in a sort or a hash table.
TASK_BYTES = 16 << 20
# On-disk bytes per shuffle partition. Shuffled rows are several times larger than in Parquet.
PARTITION_BYTES = 4 << 20


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. ``master`` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tillstar")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def sized_for(*tables: DataFrame) -> Iterator[None]:
    """Temporarily scale partition counts with the size of ``tables`` to keep tasks small.

    Spark uses a fixed number of shuffle partitions and sizes tasks by compressed bytes, so sorts
    and hash tables would otherwise grow until they spill. Session settings that already give
    smaller partitions are preserved.
    """
    spark = tables[0].sparkSession
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    min_partitions = sum(map(estimated_bytes, tables)) // PARTITION_BYTES
    settings = {
        "spark.sql.shuffle.partitions": max(shuffle_partitions(spark), min_partitions),
        "spark.sql.files.maxPartitionBytes": min(
            max_partition_bytes(spark), TASK_BYTES
        ),
        advisory_key: min(
            parse_bytes(spark.conf.get(advisory_key, str(TASK_BYTES))), TASK_BYTES
        ),
    }
    with overriding(spark, {name: str(value) for name, value in settings.items()}):
        yield


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def max_partition_bytes(spark: SparkSession) -> int:
    """Return the maximum number of bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. For a stored table, this is its total file size."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= conf.autoBroadcastJoinThreshold()


def run_in_parallel(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
