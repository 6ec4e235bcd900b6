import hashlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    generate_words,
    with_clashing_columns,
)
from tests.support import to_multiset, physical_plan
from tillstar.llm import queries, tokenizing
from tillstar.llm.bpe import ByteBpe, decode_texts, encode_texts, merge_pairs
from tillstar.llm.tables import read_documents
from tillstar.llm.tokenizing import Encoder, tokenizer_path

FRAGMENTS = [
    *"aZé1'.,!Σ\u0301😀 \n\t\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
)


@cache
def library(name=queries.BYTE_VOCABULARY):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(kind=ByteBpe, name=queries.BYTE_VOCABULARY):
    return kind(tokenizer_path(name))


def encode(tokenizer, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), unique=True),
)
def test_merge_pairs_merges_leftmost_lowest_rank_first(ids, pairs):
    expected = list(ids)
    while candidates := [
        (pairs.index(p), i) for i, p in enumerate(pairwise(expected)) if p in pairs
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [3 + rank]
    ranks = {left << 32 | right: rank for rank, (left, right) in enumerate(pairs)}
    assert merge_pairs(ids, ranks, list(range(3, 3 + len(pairs)))) == expected


@pytest.mark.parametrize(
    "kind, name",
    [
        (ByteBpe, queries.BYTE_VOCABULARY),
        (Encoder, queries.BYTE_VOCABULARY),
        (Encoder, queries.PACKING_VOCABULARY),
    ],
)
@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS)
def test_encode_matches_reference_tokenizer(kind, name, texts):
    expected = [
        library(name).encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encode(encoder(kind, name), texts) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_000, 50_300)))
def test_decode_matches_reference_tokenizer(ids):
    decoded = encoder().decode(np.array(ids, np.uint32), np.array([0, len(ids)]))
    assert decoded == [library().decode(ids, skip_special_tokens=False)]


def test_cache_collisions_and_overflow_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", 16)
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    small_cache_encoder = Encoder(tokenizer_path(queries.BYTE_VOCABULARY))
    for text in (" ".join(generate_words(seed, 30)) for seed in range(30)):
        assert encode(small_cache_encoder, [text]) == [library().encode(text).ids]


@pytest.mark.parametrize("kind", [ByteBpe, Encoder])
def test_special_token_matching_can_be_disabled(kind):
    tokenizer = kind(
        tokenizer_path(queries.BYTE_VOCABULARY), match_special_tokens=False
    )
    (ids,) = encode(tokenizer, ["<|endoftext|>"])
    assert len(ids) > 1 and library().decode(ids) == "<|endoftext|>"


def test_text_is_not_split_when_vocabulary_merges_across_spaces(tmp_path):
    path = str(tmp_path / "vocabulary.json")
    Tokenizer(models.BPE({"a": 0, " ": 1, "a ": 2}, [("a", " ")])).save(path)
    assert encode(Encoder(path), ["a a", ""]) == [[2, 0], []]
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(path)


def test_edge_case_rows_round_trip_without_shuffle(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "same"), (9, "same"), (9, "same")]
    rows += [
        (10, "".join(generate_words(1, 40_000))),
        (11, " ".join(generate_words(2, 200_000))),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result = decode_texts(encode_texts(docs, encoder()), encoder())
    actual = result.collect()
    assert to_multiset([(row.doc_id, row.text) for row in actual]) == to_multiset(
        [(doc_id, text or "") for doc_id, text in rows]
    )
    assert all(
        unpack_token_ids(row.ids) == library().encode(row.text).ids for row in actual
    )
    assert "Exchange" not in physical_plan(result)


def test_round_trip_digests_match_reference_tokenizer(spark, small_dir):
    def build_expected_row(doc_id, text):
        ids = np.array(library().encode(text, add_special_tokens=False).ids, "<u4")
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    docs = read_documents(spark, small_dir).select("doc_id", "text").collect()
    assert to_multiset(queries.bpe_round_trip(spark, small_dir)) == to_multiset(
        [build_expected_row(*doc) for doc in docs]
    )
