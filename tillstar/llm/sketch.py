"""Vectorised shingling and similarity sketching for batches of texts.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import (
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
    local_indices,
)
from tillstar.llm.hashing import hash_values, mix_bits

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])

# 2**64 divided by the golden ratio.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

# Coordinates store the round number in the high bits, so later rounds never overwrite earlier ones.
_ROUND_BITS = 16
_EMPTY_BIN = np.iinfo(np.uint64).max
MAX_COORDINATES = (1 << _ROUND_BITS) // 2 - 1


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, with offsets.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer than ``width``
    words yields a single shingle of all its words. A text without words yields no shingles.
    """
    word_hashes, word_offsets = _word_hashes(texts)
    word_counts = np.diff(word_offsets)

    # Zero-pad each text so that a short text's shingle cannot extend into the next text.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[np.arange(len(word_hashes)) + width * parent_indices(word_offsets)] = (
        word_hashes
    )
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for step in range(width):
        window_hashes = (
            window_hashes * np.uint64(_GOLDEN_RATIO_64)
            + padded[step : step + len(window_hashes)]
        )

    offsets = lengths_to_offsets(np.maximum(word_counts - width + 1, word_counts > 0))
    text_idx = parent_indices(offsets)
    position = local_indices(offsets)
    shingles = mix_bits(window_hashes[padded_offsets[text_idx] + position])
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_first], lengths_to_offsets(
        np.bincount(text_idx[is_first], minlength=len(word_counts))
    )


def similarity_sketches(
    elements: np.ndarray, offsets: np.ndarray, size: int
) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates per set, for estimating Jaccard similarity.

    Each round hashes every element to one bin, which keeps its minimum value. A set is finished
    once all its bins are filled, so it costs O(n + size log size) hashes, not n * size. After
    ``size`` random rounds, each further round maps all elements to one fixed bin, so no bin of a
    non-empty set stays empty. Two sketches match at a coordinate with probability equal to the
    sets' Jaccard similarity, and the number of matches satisfies Chernoff bounds.
    """
    sketches = np.full((len(offsets) - 1, size), _EMPTY_BIN, np.uint64)
    unfilled = np.diff(offsets) > 0
    set_idx = parent_indices(offsets)
    for round_idx in range(2 * size):
        if not len(elements):
            break
        hashes = mix_bits(
            elements + np.uint64((round_idx + 1) * _GOLDEN_RATIO_64 % 2**64)
        )
        bins = (
            (hashes % np.uint64(size)).astype(np.int64)
            if round_idx < size
            else round_idx - size
        )
        values = np.uint64(round_idx << (64 - _ROUND_BITS)) | hashes >> np.uint64(
            _ROUND_BITS
        )
        np.minimum.at(sketches.reshape(-1), set_idx * size + bins, values)
        unfilled[unfilled] = (sketches[unfilled] == _EMPTY_BIN).any(axis=1)
        is_active = unfilled[set_idx]
        elements = elements[is_active]
        set_idx = set_idx[is_active]
    return sketches


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH bucket key per sketch and band by hashing the band's index and coordinates."""
    keys = np.tile(
        mix_bits(np.arange(1, bands + 1, dtype=np.uint64)), (len(sketches), 1)
    )
    for coordinates in np.split(sketches, sketches.shape[1] // bands, axis=1):
        keys = mix_bits(keys + coordinates)
    return keys


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(texts)
    in_word = _IS_WORD_BYTE[data]
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = _ASCII_LOWER[data[in_word]]
    boundaries = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    return hash_values(word_bytes, boundaries), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )
