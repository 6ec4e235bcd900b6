"""Exact deduplication of a growing folder of Parquet files, as a stateful stream.

Texts are duplicates if they are identical after removing ASCII whitespace. The streaming state is
keyed by the digest of the normalized text. It stores the id of the first document seen with that
digest (the anchor) and its locator (file path and row index). The state is held in RocksDB, stores
no text and never expires, so duplicates are detected however late they arrive.

To guard against hash collisions, each digest match is verified by reading both texts back through
their locators and comparing them in full. Source files must therefore not be moved or modified.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstar.operators.prefilter import prefilter_by_keys
from tillstar.operators.skew import lookup_join
from tillstar.session import overriding
from tillstar.sources.files import escape_glob
from tillstar.sources.scratch import materialize, temporary_workspace
from tillstar.sources.store import TableStore
from tillstar.streaming.sink import AVAILABLE_NOW, Trigger, start_store_sink

Digest = Callable[[Column], Column]

SOURCE_SCHEMA = "doc_id bigint, text string"
# One row per input row. `is_new` marks anchors. `variant` holds the normalized text on a hash
# collision and is null otherwise, so (digest, variant) always identifies a duplicate group.
OCCURRENCES_TABLE = "sightings"
OCCURRENCES_SCHEMA = "doc_id bigint, digest string, n_chars int, anchor_id bigint, is_new boolean, variant string"

# All state stores on an executor share one memory limit, unless the session overrides it.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
}
_UNLOAD_STATE_CONF_KEY = "spark.sql.streaming.stateStore.unloadOnCommit"


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def start_dedup_stream(
    spark: SparkSession,
    source: str,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW,
    files_per_batch: int = 10_000,
    digest: Digest = sha256,
) -> StreamingQuery:
    """Record each document from ``source`` (a file or folder) once in the store at ``folder``.

    Restarting with the same ``folder`` resumes from the unprocessed files. Rows are partially
    aggregated per task before they reach the state store, so a text can have any number of
    duplicates.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMA).option(
        "maxFilesPerTrigger", files_per_batch
    )
    doc = F.struct(
        "doc_id", _row_locator(), F.zeroifnull(F.length("text")).alias("n_chars")
    )
    # Streaming reads accept a single file only as a glob, so append empty braces to make it one.
    pattern = escape_glob(source.rstrip("/")) + "{}"
    incoming = reader.parquet(pattern).select(
        digest(_normalized_text()).alias("digest"), doc.alias("doc")
    )
    # Both branches below reuse this exchange, so the texts are read and hashed only once.
    incoming = incoming.repartition("doc")
    anchors = (
        incoming.withColumn("batch_time", F.current_timestamp())
        .groupBy("digest")
        .agg(F.min(F.struct("batch_time", "doc"))["doc"].alias("doc"))
    )
    combined = incoming.withColumn("is_anchor", F.lit(False)).unionByName(
        anchors.withColumn("is_anchor", F.lit(True))
    )
    defaults = {
        **_STATE_STORE_CONF,
        _UNLOAD_STATE_CONF_KEY: str(trigger == AVAILABLE_NOW).lower(),
    }
    with overriding(
        spark, {name: spark.conf.get(name, value) for name, value in defaults.items()}
    ):
        return start_store_sink(combined, folder, _record_batch, trigger)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per ingested row.

    Each duplicate group keeps the text with the most code points before normalization, with ties
    broken by smallest id, so the result is independent of arrival order. Null text is treated as
    empty and null ids sort last. Repeated rows are each counted and get the same ``kept`` value.
    Texts are compared in full, other columns are ignored, and an empty source returns no rows.
    """
    store = TableStore(spark, folder)
    occurrences = store.read_or_empty(
        OCCURRENCES_TABLE, spark.createDataFrame([], OCCURRENCES_SCHEMA)
    )
    occurrences = occurrences.withColumn(
        "content", F.concat_ws(" ", "digest", "variant")
    )
    sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id")
    groups = occurrences.groupBy("content").agg(
        F.min(sort_key)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    return lookup_join(occurrences, groups, "content", "doc_id").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def find_duplicates_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Return :func:`duplicate_groups` for the current files at ``source``, retaining no state."""
    with temporary_workspace(spark) as folder:
        start_dedup_stream(spark, source, folder).awaitTermination()
        return materialize(duplicate_groups(spark, folder))


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Return :func:`duplicate_groups` for a DataFrame, staged as Parquet so rows have locators."""
    with temporary_workspace(docs.sparkSession) as folder:
        typed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        typed_docs.write.parquet(f"{folder}/documents")
        return find_duplicates_in_files(docs.sparkSession, f"{folder}/documents")


def _record_batch(batch: DataFrame, store: TableStore) -> None:
    with temporary_workspace(store.spark) as folder:
        # Read the batch back in the store's session so the joins use adaptive query execution.
        batch.write.parquet(f"{folder}/batch")
        staged = store.spark.read.schema(batch.schema).parquet(
            escape_glob(f"{folder}/batch")
        )
        incoming = staged.filter("NOT is_anchor").select("digest", "doc.*")
        anchors = staged.filter("is_anchor").selectExpr(
            "digest", "doc.doc_id AS anchor_id", "doc.locator AS anchor"
        )
        incoming = materialize(
            lookup_join(incoming, anchors, "digest", "locator"), folder
        )
        collisions = materialize(
            _find_hash_collisions(incoming.filter("locator != anchor"), folder), folder
        )
        occurrences = incoming.join(collisions, "locator", "left").selectExpr(
            "doc_id",
            "digest",
            "n_chars",
            "anchor_id",
            "locator = anchor AS is_new",
            "variant",
        )
        store.append(OCCURRENCES_TABLE, occurrences)


def _find_hash_collisions(matches: DataFrame, folder: str) -> DataFrame:
    """Return digest matches whose content differs from the anchor. Reads only referenced files."""
    locators = matches.select(F.explode(F.array("locator", "anchor")).alias("locator"))
    # This collect is bounded by the list of processed files that the stream already tracks.
    files = [row.file for row in locators.select("locator.file").distinct().collect()]
    if not files:
        return matches.select("locator", F.lit(None).cast("string").alias("variant"))
    texts = (
        matches.sparkSession.read.schema(SOURCE_SCHEMA)
        .parquet(*(escape_glob(unquote(file)) for file in files))
        .select(_row_locator(), "text")
    )
    texts = prefilter_by_keys(texts, locators, "locator")
    contents = materialize(
        texts.select("locator", _normalized_text().alias("variant")), folder
    )
    candidates = matches.select("locator", "anchor").join(contents, "locator")
    return (
        lookup_join(
            candidates,
            contents.toDF("anchor", "expected"),
            "anchor",
            "locator",
            source=matches,
        )
        .filter("variant != expected")
        .select("locator", "variant")
    )


def _normalized_text() -> Column:
    return F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")


def _row_locator() -> Column:
    return F.expr(
        "struct(_metadata.file_path AS file, _metadata.row_index AS row) AS locator"
    )
