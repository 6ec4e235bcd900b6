"""Count the tokens of each document in flat token files that have no index.

Each file is a sequence of token ids of one integer type, with a separator id after each document.
Files are split into blocks that are scanned independently. A prefix scan over one summary row per
block then gives each block its number of preceding documents and its first document's start offset.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.files import list_files
from tillstar.operators.scan import with_prefix_aggregates
from tillstar.session import shuffle_partitions
from tillstar.sources.scratch import materialize
from tillstar.workers import resolve_arrow_path, distribute_package


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    dtype: str = "<u2",
    block_tokens: int = 4 << 20,
) -> DataFrame:
    """Return ``file``, ``doc_no``, ``start``, ``n_tokens`` and ``terminated`` for each document.

    ``doc_no`` is zero-based within each file, ``start`` is a token offset, and ``n_tokens``
    excludes the separator. Consecutive separators delimit an empty document. Tokens after a file's
    last separator form a document with ``terminated`` set to false. Documents can span blocks but
    not files, and are not deduplicated. An empty file or directory produces no rows. A file that
    ends in the middle of an id raises an error, since this usually means ``dtype`` is wrong.
    """
    distribute_package(spark)
    id_type = np.dtype(dtype)
    separator = id_type.type(separator)
    block_bytes = block_tokens * id_type.itemsize

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                yield _find_document_ends(
                    **block, block_bytes=block_bytes, id_type=id_type, wanted=separator
                )

    block_boundaries = materialize(
        list_files(spark, path)
        .filter("length > 0")
        .withColumn(
            "block", F.expr(f"explode(sequence(0L, (length - 1) div {block_bytes}))")
        )
        .repartition(shuffle_partitions(spark), "path", "block")
        .mapInArrow(
            scan_blocks, "file string, block long, file_tokens long, ends array<long>"
        )
        .selectExpr("*", "size(ends) AS documents", "array_max(ends) AS last_end")
    )
    summaries = block_boundaries.select("file", "block", "documents", "last_end")
    prefix_aggregates = with_prefix_aggregates(
        summaries, "file", sums=["documents"], maxima=["last_end"]
    )
    previous_end = "coalesce(get(ends, at - 1), last_end_before, -1)"
    documents_expr = f"""transform(ends, (stop, at) -> struct(
        documents_before + at AS doc_no,
        {previous_end} + 1 AS start,
        stop - {previous_end} - 1 AS n_tokens,
        stop < file_tokens AS terminated))"""
    return block_boundaries.join(prefix_aggregates, ["file", "block"]).selectExpr(
        "file", f"inline({documents_expr})"
    )


def summarize_files(documents: DataFrame) -> DataFrame:
    """Aggregate :func:`count_document_tokens` output by ``file``, with a null-file grand total."""
    return documents.rollup("file").agg(
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
        F.max("n_tokens").alias("longest"),
        F.count_if(F.col("n_tokens") == 0).alias("n_empty"),
        F.count_if(~F.col("terminated")).alias("n_unterminated"),
    )


def _find_document_ends(
    path: str,
    length: int,
    block: int,
    block_bytes: int,
    id_type: np.dtype,
    wanted: np.integer,
) -> pa.RecordBatch:
    """Return the file-relative token offsets of the document ends in this block."""
    file_tokens, trailing_bytes = divmod(length, id_type.itemsize)
    if trailing_bytes:
        raise ValueError(f"{path} does not hold a whole number of {id_type} ids")
    filesystem, file_path = resolve_arrow_path(path)
    start = block * block_bytes
    with filesystem.open_input_file(file_path) as file:
        ids = np.frombuffer(
            file.read_at(min(block_bytes, length - start), start), id_type
        )
    ends = np.flatnonzero(ids == wanted) + start // id_type.itemsize
    if start + block_bytes >= length and ids[-1] != wanted:
        ends = np.append(ends, file_tokens)
    row = {"file": [path], "block": [block], "file_tokens": [file_tokens]}
    return pa.record_batch(
        {**row, "ends": pa.ListArray.from_arrays([0, len(ends)], ends)}
    )
