"""Streaming ingestion of CSV exports from a watched folder."""

import warnings
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.errors import LoadRejectedError
from tillstar.functions.money import MONEY_TYPE, zero_if_null
from tillstar.jobs.load import QUARANTINE
from tillstar.operators.cleaning import (
    MALFORMED,
    invalid_rows,
    validate_rows,
    valid_rows,
)
from tillstar.operators.rows import union_all
from tillstar.session import run_in_parallel
from tillstar.sources.exports import Exports
from tillstar.sources.scratch import cached
from tillstar.sources.splits import find_files
from tillstar.sources.store import TableStore
from tillstar.streaming.sink import AVAILABLE_NOW, Trigger, start_store_sink

STAGED = "staged"
# Files without an explicit id get synthetic ids starting at this value, in arrival order.
FIRST_SYNTHETIC_ID = 10**15 + 1


def watch_exports(
    source: str,
    regions: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int = 10_000,
) -> StreamingQuery:
    """Append each new file's valid records to ``staged`` and invalid ones to ``quarantine``.

    The stream carries only file paths, at most ``files_per_batch`` per micro-batch. The files are
    read by the batch reader, which can split large files. Spark treats files with a leading
    underscore as still being written, so they are skipped until renamed. A warning is issued for
    each such file found at startup.
    """
    spark = regions.sparkSession
    for path in find_files(spark, source):
        if path.rpartition("/")[2].startswith("_"):
            warnings.warn(
                f"{path} is not taken until it loses its underscore", stacklevel=2
            )

    def stage_batch(batch_df: DataFrame, store: TableStore) -> None:
        paths = [row.path for row in batch_df.collect()]
        if not paths:
            return
        with cached(
            validate_rows(_assign_file_ids(paths, store).records(), regions)
        ) as validated_df:
            outputs = {
                STAGED: valid_rows(validated_df),
                QUARANTINE: invalid_rows(validated_df),
            }
            run_in_parallel(
                spark, [partial(store.append, *output) for output in outputs.items()]
            )

    files_df = (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        # Ingest exports regardless of their modification time.
        .option("maxFileAge", "36500d")
        .load(source)
    )
    return start_store_sink(files_df.select("path"), folder, stage_batch, trigger)


def _assign_file_ids(paths: list[str], store: TableStore) -> Exports:
    """Assign synthetic ids to files that have no explicit id.

    Synthetic ids start far above typical explicit ids. Raise ``LoadRejectedError`` if an explicit
    id could collide with a previously assigned synthetic id.
    """
    first_id = store.notes.get("next_file_id", FIRST_SYNTHETIC_ID)
    exports = Exports(store.spark, paths, first_id)
    for name, file_id in exports.stated_ids.items():
        if (
            store.notes.get("has_made_up_ids")
            and FIRST_SYNTHETIC_ID <= file_id < first_id
        ):
            raise LoadRejectedError(
                f"{name} states an id that another file may have been given"
            )
    max_id = max(
        [first_id - 1, *exports.stated_ids.values(), *exports.made_up_ids.values()]
    )
    store.notes["next_file_id"] = max_id + 1
    if exports.made_up_ids:
        store.notes["has_made_up_ids"] = True
    return exports


def intake_report(store: TableStore) -> DataFrame:
    """Return record counts by validation outcome and total valid sales for each ingested file."""
    empty_df = store.spark.range(0).selectExpr(
        "id AS file_id",
        "'' AS source_file",
        f"CAST(0 AS {MONEY_TYPE}) AS sales",
        "'' AS verdict",
    )
    records_df = union_all(
        [
            store.read_or_empty(STAGED, empty_df).select(
                "file_id", "source_file", "sales"
            ),
            store.read_or_empty(QUARANTINE, empty_df).select(
                "file_id", "source_file", "verdict"
            ),
        ]
    )
    file_stats_df = records_df.groupBy("file_id", "source_file").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("verdict") == MALFORMED).alias("malformed_records"),
        F.count_if(F.col("verdict") != MALFORMED).alias("invalid_records"),
        F.count("sales").alias("valid_records"),
        zero_if_null("sum(sales)").alias("valid_sales"),
    )
    return file_stats_df.drop("source_file")
