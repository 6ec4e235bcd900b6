"""Apply NumPy functions to a text column in batches of a few megabytes.

Variable-length values are represented as one flat array and its ``offsets``: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``. This matches Arrow's memory layout, allowing zero-copy access.
"""

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.workers import distribute_package

SLICE_BYTES = 1 << 20


def sanitize_text(column: str = "text") -> Column:
    """Sanitize text for Python UDFs: nulls become empty strings, invalid UTF-8 becomes U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        "text"
    )


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.col("doc_id").cast("bigint"), sanitize_text())


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    sized_by: str = "text",
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to slices of each Arrow batch."""
    distribute_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_into_slices(batch[sized_by]):
                yield pa.record_batch(list(func(batch[row_slice])), schema=arrow_schema)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, schema)


def split_into_slices(values: pa.Array) -> list[slice]:
    """Split on value boundaries into slices of at most ``SLICE_BYTES`` plus their last value."""
    _, offsets = flat_bytes(values)
    slice_starts = np.flatnonzero(np.diff(offsets[:-1] // SLICE_BYTES, prepend=-1))
    return [
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    ]


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each value."""
    byte_offsets = pa.array(offsets * flat.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(flat)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of the texts, each padded with a space on both sides."""
    padded = [f" {text} " for text in texts.to_pylist()]
    flat = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return flat, lengths_to_offsets([len(text) for text in padded])


def character_table(map_char: Callable[[str], str]) -> np.ndarray:
    """Build a lookup table from every code point to its replacement under ``map_char``."""
    all_codes = range(sys.maxunicode + 1)
    return np.fromiter(
        (ord(map_char(chr(code))) for code in all_codes), "<u4", len(all_codes)
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent value for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def local_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each flattened element within its parent value."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
