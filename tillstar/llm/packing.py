"""Pack documents into training sequences that each follow the target mixture of sources.

Each source is a queue of tokens, with its documents in pseudo-random order. Deficit round-robin
(:mod:`.mixture`) interleaves the queues into one stream, which is split into context windows.
Only the last window can be short. Texts are tokenised once, and token ids are shuffled once.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillstar.functions.sampling import hash_to_unit_interval
from tillstar.llm.batches import binary_array, flat_bytes, map_slices, sanitize_text
from tillstar.llm.mixture import Schedule
from tillstar.llm.tokenizing import ID_TYPE, Encoder, append_end_token
from tillstar.operators.scan import with_prefix_aggregates
from tillstar.session import shuffle_partitions
from tillstar.sources.scratch import materialize

PIECES_SCHEMA = (
    "doc_id long, source string, start long, length long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)
# Approximate size limit for a queue's blocks. Affects only load balancing, never results.
MAX_BLOCK_TOKENS = 2_000_000
BLOCKS_PER_PARTITION = 8


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. ``shares`` is the fraction of each window a source fills until exhausted.

    Unlisted sources split the remainder in proportion to their size, so by default every window
    matches the corpus distribution. Beyond ``max_queues``, the smallest sources share one
    overflow queue.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    max_queues: int = 256
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shares.values(), default=1) <= 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must be positive and add up to at most 1")
        if len(self.shares) >= self.max_queues:
            raise ValueError("max_queues must exceed the number of shares")


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    window: int = 4096,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Tokenise documents, append ``end_id`` and pack them into sequences of ``window`` tokens.

    Each output row is a piece: ``length`` of a document's ``doc_tokens`` tokens from ``start``,
    placed at ``offset`` in sequence ``sequence_id``. ``ids`` holds the token ids as little-endian
    uint32. Every token belongs to exactly one piece, and the result is independent of partitioning.

    Null text is treated as empty and yields only ``end_id``. A null ``source`` becomes the empty
    string. Rows with null or duplicate ids are packed normally, and long texts span as many
    sequences as needed. Sources of equal size are scheduled in name order. Other columns are
    ignored, and empty input returns no rows.
    """
    spark = docs.sparkSession
    max_token_id = max(
        end_id, *Tokenizer.from_str(encoder.definition).get_vocab().values()
    )
    storage_dtype = np.min_scalar_type(max_token_id)
    tokens = materialize(_tokenize(docs, encoder, end_id, storage_dtype))
    queue_sizes = _count_queue_tokens(tokens, mixture)
    if not queue_sizes:
        return spark.createDataFrame([], PIECES_SCHEMA)
    schedule = spark.sparkContext.broadcast(
        Schedule.plan(
            list(queue_sizes.values()),
            _compute_queue_weights(queue_sizes, mixture.shares),
            window,
        )
    )

    queued_docs = _assign_queue_blocks(tokens, queue_sizes, mixture.seed)
    block_sizes = queued_docs.groupBy("queue", "block").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    block_offsets = materialize(
        with_prefix_aggregates(block_sizes, "queue", sums=["tokens"]).drop("tokens")
    )
    return (
        queued_docs.join(block_offsets, ["queue", "block"])
        .groupBy("queue", "block")
        .applyInArrow(
            lambda block: _split_into_pieces(
                block, schedule.value, window, storage_dtype
            ),
            PIECES_SCHEMA,
        )
    )


def assemble_sequences(pieces: DataFrame, pad_id: int, window: int = 4096) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``ids`` and ``piece_offsets``.

    A short sequence is padded to ``window``, unless its length is a power of two.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    n_tokens = F.col("n_tokens")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(window - n_tokens).cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    )
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "n_tokens",
            F.concat(token_ids, padding).alias("ids"),
            F.col("parts.offset").alias("piece_offsets"),
        )
    )


def _tokenize(
    docs: DataFrame, encoder: Encoder, end_id: int, storage_dtype: np.dtype
) -> DataFrame:
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        ids, offsets = append_end_token(
            *broadcast_encoder.value.encode(batch["text"]), end_id
        )
        id_bytes = binary_array(ids.astype(storage_dtype), offsets)
        return [batch["doc_id"], batch["source"], np.diff(offsets), id_bytes]

    source = sanitize_text("source").alias("source")
    sanitized_docs = docs.select(F.col("doc_id").cast("long"), source, sanitize_text())
    schema = "doc_id long, source string, doc_tokens long, ids binary"
    return map_slices(sanitized_docs, tokenize_batch, schema)


def _count_queue_tokens(
    tokens: DataFrame, mixture: MixtureConfig
) -> dict[str | None, int]:
    """Return token counts per queue in scheduling order. The key None is the overflow queue."""
    sort_keys = [
        F.isnull("source"),
        F.col("source").isin(list(mixture.shares)),
        F.col("tokens"),
    ]
    queue_sizes = dict(
        tokens.rollup("source")
        .agg(F.sum("doc_tokens").alias("tokens"))
        .orderBy(*(column.desc() for column in sort_keys), "source")
        .limit(mixture.max_queues)
        .collect()
    )
    overflow_size = (queue_sizes.pop(None, 0) or 0) - sum(queue_sizes.values())
    return queue_sizes | {None: overflow_size} if overflow_size else queue_sizes


def _compute_queue_weights(
    queue_sizes: Mapping[str | None, int], shares: Mapping[str, float]
) -> list[float]:
    """Return queue weights. If shares sum to 1, unlisted sources wait until listed ones run out."""
    remaining_share = max(
        1 - sum(shares.get(source, 0) for source in queue_sizes), 1e-12
    )
    unlisted_tokens = sum(
        size for source, size in queue_sizes.items() if source not in shares
    )
    return [
        shares.get(source) or remaining_share * size / unlisted_tokens
        for source, size in queue_sizes.items()
    ]


def _assign_queue_blocks(
    tokens: DataFrame, queue_sizes: Mapping[str | None, int], seed: int
) -> DataFrame:
    """Assign each document a queue, a pseudo-random sort key (``draw``) and a block.

    The number of blocks in a queue scales with its token count.
    """
    target_blocks = BLOCKS_PER_PARTITION * shuffle_partitions(tokens.sparkSession)
    block_tokens = min(MAX_BLOCK_TOKENS, sum(queue_sizes.values()) // target_blocks + 1)
    block_counts = _literal_array(
        [size // block_tokens + 1 for size in queue_sizes.values()]
    )
    # array_position returns 0 for a missing source, which wraps to the last (overflow) queue.
    position = F.array_position(
        _literal_array(list(queue_sizes)).cast("array<string>"), F.col("source")
    )
    queue = F.pmod(position - 1, F.lit(len(queue_sizes))).cast("int")
    return tokens.withColumns(
        {
            "queue": queue,
            "draw": hash_to_unit_interval("doc_id", "doc_tokens", str(seed)),
        }
    ).withColumn("block", F.floor(F.col("draw") * block_counts[F.col("queue")]))


def _literal_array(values: list) -> Column:
    return F.array(*map(F.lit, values))


def _split_into_pieces(
    block: pa.Table, schedule: Schedule, window: int, storage_dtype: np.dtype
) -> pa.Table:
    """Split one block of a queue at document, round-robin turn and window boundaries."""
    docs = block.sort_by(
        [(name, "ascending") for name in ("draw", "doc_id", "source", "ids")]
    )
    data, offsets = flat_bytes(docs["ids"].combine_chunks())
    start = docs["tokens_before"][0].as_py()
    doc_starts = start + offsets // storage_dtype.itemsize
    stop = doc_starts[-1]

    turn_starts, stream_offsets = schedule.turns(docs["queue"][0].as_py(), start, stop)
    window_starts = np.minimum(
        turn_starts + -stream_offsets % window, np.append(turn_starts[1:], stop)
    )
    boundaries = np.unique(
        np.concatenate([doc_starts, turn_starts, window_starts]).clip(start, stop)
    )
    piece_starts = boundaries[:-1]
    doc_idx = np.searchsorted(doc_starts, piece_starts, side="right") - 1
    turn_idx = np.searchsorted(turn_starts, piece_starts, side="right") - 1
    sequence_id, offset = np.divmod(
        stream_offsets[turn_idx] + piece_starts - turn_starts[turn_idx], window
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"].take(doc_idx),
            "source": docs["source"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": np.diff(boundaries),
            "doc_tokens": docs["doc_tokens"].take(doc_idx),
            "sequence_id": sequence_id,
            "offset": offset,
            "ids": binary_array(
                data.view(storage_dtype).astype(ID_TYPE), boundaries - start
            ),
        }
    )
