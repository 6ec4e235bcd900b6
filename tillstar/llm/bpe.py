"""Byte-level BPE encoding and decoding, using a segment tree to select the next merge."""

import json
import re
from collections.abc import Mapping
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tillstar.llm.batches import (
    binary_array,
    flat_bytes,
    select_id_and_text,
    map_slices,
    lengths_to_offsets,
)
from tillstar.llm.tokenizing import ID_TYPE, Encoder

_NO_MERGE = 1 << 62
_ID_BITS = 32

# Printable bytes map to themselves in a byte-level vocabulary. The rest map to U+0100 onward.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_VISIBLE_BYTES)))
}


def merge_pairs(
    ids: list[int], ranks: Mapping[int, int], merged_ids: list[int]
) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no ranked pair remains.

    ``ranks`` is keyed by ``left << 32 | right``, and ``merged_ids[rank]`` is the merged token ID.
    Leaf ``i`` of the segment tree holds ``rank * size + i`` for the pair starting at position
    ``i``, and each internal node holds the minimum of its children, so the root is the next merge.
    Each merge updates three leaves, so a word of n bytes takes O(n log n) time.
    """
    size = len(ids)
    if size < 2:
        return ids
    # -1 is a sentinel that marks the end of the word and positions removed by merges.
    ids = [*ids, -1]
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    def get_priority(pos: int) -> int:
        rank = ranks.get(ids[pos] << _ID_BITS | ids[next_pos[pos]])
        return _NO_MERGE if rank is None else rank * size + pos

    def update_tree(pos: int, priority: int) -> None:
        node = size + pos
        while node and tree[node] != priority:
            tree[node] = priority
            if tree[node ^ 1] < priority:
                priority = tree[node ^ 1]
            node >>= 1

    tree = [_NO_MERGE] * size + list(map(get_priority, range(size)))
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != _NO_MERGE:
        rank, pos = divmod(tree[1], size)
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos] = merged_ids[rank], -1
        next_pos[pos] = next_pos[removed_pos]
        prev_pos[next_pos[removed_pos]] = pos
        update_tree(removed_pos, _NO_MERGE)
        if pos:
            update_tree(prev_pos[pos], get_priority(prev_pos[pos]))
        update_tree(pos, get_priority(pos))
    return [token_id for token_id in ids if token_id >= 0]


class ByteBpe(Encoder):
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    The library is used only for pre-tokenization, so both implementations use the same character
    classes. Vocabularies that require normalization, subword markers or dropout are rejected.
    """

    splits_at_words = True

    def __init__(self, path: str, match_special_tokens: bool = True):
        super().__init__(path, match_special_tokens)
        config = json.loads(self.definition)
        _require_plain_byte_level(config)
        vocabulary = config["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self.byte_ids = {char: vocabulary[char] for char in _CHAR_TO_BYTE}
        self.merged_ids = [vocabulary[left + right] for left, right in merges]
        self.ranks = {
            vocabulary[left] << _ID_BITS | vocabulary[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self.special_ids = {
            token["content"]: token["id"]
            for token in config["added_tokens"]
            if match_special_tokens or not token["special"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)

        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: _token_bytes(token)
            for token, token_id in (vocabulary | added_tokens).items()
        }
        # The last entry is an empty placeholder for out-of-range token IDs.
        self.spellings = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)]
        )

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = list(map(self._encode_word, words))
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        data, byte_offsets = flat_bytes(
            self.spellings.take(np.minimum(ids, len(self.spellings) - 1))
        )
        return [
            str(data[start:stop], "utf-8", "replace")
            for start, stop in pairwise(byte_offsets[offsets])
        ]

    def _encode_word(self, word: str) -> list[int]:
        ids = []
        for part in self._special.split(word):
            if part in self.special_ids:
                ids.append(self.special_ids[part])
                continue
            for pre_token, _ in self._splitter.pre_tokenize_str(part):
                byte_token_ids = [self.byte_ids[char] for char in pre_token]
                ids += merge_pairs(byte_token_ids, self.ranks, self.merged_ids)
        return ids


def encode_texts(docs_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and ``ids`` packed as little-endian uint32.

    Produces one row per input row, even for null or duplicate document IDs, without a shuffle.
    Null text is treated as empty and yields no tokens. Texts and words may have any length. Other
    columns are ignored, and empty input produces empty output.
    """
    broadcast_tokenizer = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            binary_array(*broadcast_tokenizer.value.encode(batch["text"])),
        ]

    return map_slices(
        select_id_and_text(docs_df), encode_batch, "doc_id long, ids binary"
    )


def decode_texts(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null ``ids`` are treated as empty.
    """
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(batch: pa.RecordBatch) -> list:
        data, offsets = flat_bytes(batch["ids"])
        texts = broadcast_tokenizer.value.decode(
            data.view(ID_TYPE), offsets // ID_TYPE.itemsize
        )
        return [batch["doc_id"], batch["ids"], texts]

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_slices(
        ids_df, decode_batch, "doc_id long, ids binary, text string", sized_by="ids"
    )


def _token_bytes(token: str) -> bytes:
    if all(char in _CHAR_TO_BYTE for char in token):
        return bytes(_CHAR_TO_BYTE[char] for char in token)
    return token.encode()


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only a plain byte-level BPE vocabulary can be used")
