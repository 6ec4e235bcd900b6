"""Replay stored tables through a streaming job for backfills or testing."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.session import (
    estimated_bytes,
    run_in_parallel,
    overriding,
    shuffle_partitions,
)
from tillstar.sources import files
from tillstar.sources.archive import unpack_archive
from tillstar.sources.scratch import make_scratch_folder

DEFAULT_BATCH_COUNT = 3
_MIN_BYTES_PER_PARTITION = 4 << 20


def replay_tables(
    tables: Sequence[DataFrame],
    start_query: Callable[..., StreamingQuery],
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Replay all rows in ``deliveries`` batches. ``start_query`` receives one stream per table.

    The job is started once per batch and resumes from its checkpoint, like a scheduled run.
    """
    spark = tables[0].sparkSession
    tables_by_folder = {make_scratch_folder(spark): rows for rows in tables}
    run_in_parallel(
        spark,
        [
            partial(_stage_batches, *item, deliveries)
            for item in tables_by_folder.items()
        ],
    )
    for batch_number in range(deliveries):
        streams = [
            _publish_batch(folder, rows, batch_number)
            for folder, rows in tables_by_folder.items()
        ]
        with overriding(
            spark, {"spark.sql.shuffle.partitions": str(_state_partition_count(tables))}
        ):
            query = start_query(*streams)
        query.awaitTermination()


def replay_archive(
    archive: DataFrame,
    start_query: Callable[[str], StreamingQuery],
    deliveries: int = DEFAULT_BATCH_COUNT,
) -> None:
    """Like :func:`replay_tables` for archived CSV exports. ``start_query`` receives their folder."""
    input_folder = make_scratch_folder(archive.sparkSession)
    for batch_number in range(deliveries):
        unpack_archive(
            archive.filter(_batch_number(archive, deliveries) == batch_number),
            input_folder,
        )
        start_query(input_folder).awaitTermination()


def _state_partition_count(tables: Sequence[DataFrame]) -> int:
    """Choose the partition count from the input size, as Spark never coalesces state partitions."""
    spark = tables[0].sparkSession
    partitions_by_size = sum(map(estimated_bytes, tables)) // _MIN_BYTES_PER_PARTITION
    return min(
        shuffle_partitions(spark),
        max(partitions_by_size, spark.sparkContext.defaultParallelism),
    )


def _batch_number(rows: DataFrame, deliveries: int) -> Column:
    """Assign each row to exactly one batch by hashing its first column."""
    return F.pmod(F.xxhash64(rows.columns[0]), F.lit(deliveries))


def _stage_batches(folder: str, rows: DataFrame, deliveries: int) -> None:
    batched = rows.withColumn("delivery", _batch_number(rows, deliveries))
    batched.write.partitionBy("delivery").parquet(f"{folder}/packed")


def _publish_batch(folder: str, rows: DataFrame, batch_number: int) -> DataFrame:
    """Move a staged batch into the input folder and return a stream that reads that folder."""
    spark = rows.sparkSession
    input_folder = files.make_folder(spark, f"{folder}/inbox")
    if not files.move(
        spark,
        f"{folder}/packed/delivery={batch_number}",
        f"{input_folder}/{batch_number}",
    ):
        rows.limit(0).write.parquet(f"{input_folder}/{batch_number}")
    return spark.readStream.schema(rows.schema).parquet(
        input_folder, recursiveFileLookup=True
    )
