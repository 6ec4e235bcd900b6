"""Write a stream to a :class:`TableStore` with exactly-once semantics."""

import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillstar.session import overriding
from tillstar.sources import files
from tillstar.sources.store import TableStore

# Keyword arguments of `DataStreamWriter.trigger`.
Trigger = Mapping[str, str | bool]
# Process all available data, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}

# Applied unless set in the session. State is unbounded without a watermark, so it must be off-heap.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


def start_store_sink(
    stream: DataFrame,
    folder: str,
    apply_batch: Callable[[DataFrame, TableStore], None],
    trigger: Trigger = AVAILABLE_NOW,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls ``apply_batch`` on each batch to update the store in ``folder``.

    Changes are committed together with the batch id, so a batch that Spark retries after a restart
    is not applied twice.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, folder)
        last_batch_id = store.notes.get("batch_id", -1)
        if batch_id < last_batch_id:
            raise RuntimeError(f"the checkpoint in {folder} is older than its tables")
        if batch_id == last_batch_id:
            _drain_batch(batch)
            return
        with store.transaction(batch_id=batch_id):
            apply_batch(batch, store)

    return _start(stream, f"{folder}/_checkpoint", process_batch, trigger, output_mode)


class ChainedQuery(NamedTuple):
    """Two queries that run as one job, with the second reading the output of the first."""

    first: StreamingQuery
    second: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait until the job ends. If either query fails, stop both and raise its error."""
        try:
            while not self.second.awaitTermination(1):
                if error := self.first.exception():
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self:
            query.stop()


def start_chained_query(
    stream: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], None],
    schema: StructType,
    start_downstream: Callable[[DataFrame], StreamingQuery],
    trigger: Trigger = AVAILABLE_NOW,
) -> ChainedQuery:
    """Chain two queries via intermediate files, for steps that one streaming plan cannot combine.

    ``write_batch`` writes Parquet matching ``schema`` to the staging folder it is given. The folder
    is then renamed to the batch id, so a batch that Spark retries is published only once.
    """
    spark = stream.sparkSession
    output_folder = files.make_folder(spark, f"{folder}/handover/batches")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if files.exists(spark, f"{output_folder}/{batch_id}"):
            _drain_batch(batch)
            return
        staging_path = f"{folder}/handover/drafts/{uuid.uuid4().hex}"
        write_batch(batch, staging_path)
        files.move(spark, staging_path, f"{output_folder}/{batch_id}")

    upstream = _start(
        stream, f"{folder}/handover/_checkpoint", process_batch, trigger, "update"
    )
    if trigger == AVAILABLE_NOW:
        upstream.awaitTermination()
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return ChainedQuery(
        upstream, start_downstream(reader.parquet(files.escape_glob(output_folder)))
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears.

    ``dropDuplicates`` would send all copies of a row to one task. An aggregation merges them before
    the shuffle. A row is new if all its occurrences have the same batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def _start(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
    output_mode: str,
) -> StreamingQuery:
    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, value) for name, value in _DEFAULT_SETTINGS.items()
    }
    with overriding(spark, settings):
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()


def _drain_batch(batch: DataFrame) -> None:
    """Consume the batch with a no-op write, as Spark only updates state when a batch is read."""
    batch.write.format("noop").mode("append").save()
