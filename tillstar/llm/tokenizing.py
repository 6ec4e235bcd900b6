"""Tokenize batches of texts, encoding each distinct word only once."""

import os
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillstar.llm.batches import binary_array, flat_bytes, lengths_to_offsets
from tillstar.llm.hashing import hash_values

# Token ids are stored in binary columns as packed integers of this dtype.
ID_TYPE = np.dtype("<u4")
CACHE_BYTES = 36 << 20
CACHE_SLOTS = 1 << 22
WORDS_PER_CALL = 4096

_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_STOP = np.array([byte in b".," for byte in range(256)])
_PROBE = "It's  a test, Ünïcode.\n\n12 345 done. \tnew york, new line   end "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _BinaryBuffer:
    """Append-only buffer of binary values. Index 0 holds the empty value."""

    def __init__(self):
        self._data = bytearray()
        self._offsets = array("i", [0, 0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._offsets) * self._offsets.itemsize

    def extend(self, values: pa.Array) -> None:
        data, offsets = flat_bytes(values)
        self._offsets.extend((offsets[1:] + len(self._data)).tolist())
        self._data += data.data

    def take(self, places: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers).take(places)


class WordCache:
    """Direct-mapped cache of token ids by word, using about a quarter of the memory of a dict.

    Each word hashes to one slot, which points to the word most recently inserted there. Lookups
    compare the words themselves, so a hash collision only causes a word to be re-encoded.
    """

    def __init__(self):
        self._clear()

    def look_up(
        self,
        words: pa.Array,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
    ) -> pa.Array:
        """Return each word's token ids as a binary value, calling ``encode`` on cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._clear()
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        slots = (hash_values(*flat_bytes(distinct_words)) % len(self._places)).astype(
            np.intp
        )
        entry_indices = self._places[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(entry_indices), distinct_words)
        )

        for start in range(0, len(misses), WORDS_PER_CALL):
            batch = misses[start : start + WORDS_PER_CALL]
            new_words = distinct_words.take(batch)
            new_ids = binary_array(*encode(new_words.cast(pa.string()).to_pylist()))
            entry_indices[batch] = self._places[slots[batch]] = len(
                self._words
            ) + np.arange(len(batch))
            self._words.extend(new_words)
            self._ids.extend(new_ids)
        return self._ids.take(entry_indices).take(dict_encoded.indices)

    def _clear(self) -> None:
        """Reset every slot to the empty word, which has no token ids."""
        self._places = np.zeros(CACHE_SLOTS, np.int32)
        self._words, self._ids = _BinaryBuffer(), _BinaryBuffer()


class Encoder:
    """Encoder that matches the tokenizers library, with no added special tokens, truncation or padding.

    Broadcast the encoder so that workers reuse it and its word cache across tasks. If
    ``match_special_tokens`` is false, special token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str, match_special_tokens: bool = True):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.match_special_tokens = match_special_tokens

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = not self.match_special_tokens
        return tokenizer

    @cached_property
    def splits_at_words(self) -> bool:
        """Whether splitting a probe text at :func:`find_word_boundaries` preserves its tokens.

        If not, tokens may span word boundaries, so texts are encoded without splitting.
        """
        data, offsets = flat_bytes(pa.array([_PROBE]))
        words = (
            binary_array(data, find_word_boundaries(data, offsets))
            .cast(pa.string())
            .to_pylist()
        )
        return np.array_equal(
            self.encode_words(words)[0], self.encode_words([_PROBE])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flattened token ids and per-text offsets."""
        data, offsets = flat_bytes(texts)
        boundaries = (
            find_word_boundaries(data, offsets)
            if self.splits_at_words
            else np.unique(offsets)
        )
        ids = self._cache.look_up(binary_array(data, boundaries), self.encode_words)
        id_bytes, word_offsets = flat_bytes(ids)
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)]
        return id_bytes.view(ID_TYPE), text_offsets // ID_TYPE.itemsize

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached words and return the flattened token ids and per-word offsets."""
        ids, counts = [], []
        for batch in batched(words, 256):
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return np.array(ids, ID_TYPE), lengths_to_offsets(np.concatenate(counts))

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache()


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where texts can be split without affecting common pre-tokenizers.

    Splits occur at text boundaries, where whitespace starts, and between a letter and a comma or
    period.
    """
    candidates = np.flatnonzero((_IS_SPACE | _IS_STOP)[data])
    prev1, prev2, prev3 = (data[np.maximum(candidates - lag, 0)] for lag in (1, 2, 3))
    # In UTF-8, every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
    after_multibyte_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    after_space = (prev1 <= ord(" ")) | after_multibyte_space
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        _IS_STOP[data[candidates]], _IS_LETTER[prev1], ~after_space
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def append_end_token(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each text's token ids."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
