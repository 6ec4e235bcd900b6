import hashlib

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.llm.corpus import documents, with_clashing_columns
from tests.support import to_multiset, collect_as_dict
from tillstar.llm import exact_dedup
from tillstar.llm.exact_dedup import (
    duplicate_groups,
    find_duplicates,
    start_dedup_stream,
)
from tillstar.llm.selection import filter_documents
from tillstar.sources.store import TableStore


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes texts to a new source file and runs the stream to completion."""

    def ingest_batch(texts, **options):
        source_dir = str(tmp_path / "in coming")
        documents(spark, texts).coalesce(1).write.mode("append").parquet(source_dir)
        query = start_dedup_stream(
            spark, source_dir, str(tmp_path / "store"), **options
        )
        query.awaitTermination()
        return query

    return ingest_batch


def test_state_retains_first_document_across_restarts(spark, tmp_path, deliver):
    deliver({5: "one two", 6: "three"})
    query = deliver({1: "onetwo", 7: " one  two ", 8: "four"})
    store_dir = str(tmp_path / "store")

    occurrences = TableStore(spark, store_dir).read(exact_dedup.OCCURRENCES_TABLE)
    assert collect_as_dict(occurrences, "doc_id", "anchor_id") == {
        5: 5,
        6: 6,
        1: 5,
        7: 5,
        8: 8,
    }
    assert to_multiset(
        duplicate_groups(spark, store_dir).drop("text_sha256")
    ) == to_multiset(
        [
            (5, 7, 3, False),
            (1, 7, 3, False),
            (7, 7, 3, True),
            (6, 6, 1, True),
            (8, 8, 1, True),
        ]
    )
    progress = query.recentProgress[0]
    (state,) = progress.stateOperators
    assert state.numRowsTotal == 3 and "rocksdbPutCount" in state.customMetrics
    assert progress.numInputRows == 3


def test_hash_collisions_are_resolved_by_byte_comparison(spark, tmp_path, deliver):
    def hash_by_first_letter(content):
        return F.left(content, F.lit(1))

    deliver({1: "apple", 2: "apricot", 3: "berry"}, digest=hash_by_first_letter)
    deliver({4: "ap ricot", 5: "apple", 6: "avocado"}, digest=hash_by_first_letter)
    groups = duplicate_groups(spark, str(tmp_path / "store"))
    assert collect_as_dict(groups, "doc_id", "keep_id") == {
        1: 1,
        5: 1,
        2: 4,
        4: 4,
        3: 3,
        6: 6,
    }


def test_failed_batch_is_counted_exactly_once_after_restart(
    spark, tmp_path, deliver, monkeypatch
):
    original_append = TableStore.append

    def append_and_fail(*args):
        original_append(*args)
        raise OSError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableStore, "append", append_and_fail)
        deliver({1: "same", 2: "same"})
    deliver({3: "same"})
    groups = duplicate_groups(spark, str(tmp_path / "store"))
    assert to_multiset(groups.select("doc_id", "keep_id", "group_size")) == to_multiset(
        [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
    )


def test_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None),
        (2, ""),
        (3, "\n"),
        (None, "a"),
        (4, "a"),
        (4, "a"),
        (5, "a\xa0"),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, (6, long_text + "x"), (7, long_text + "y")])
    )
    groups = find_duplicates(docs)
    assert to_multiset(groups.select("doc_id", "keep_id", "group_size")) == to_multiset(
        [(1, 3, 3), (2, 3, 3), (3, 3, 3), (None, 4, 3), (4, 4, 3), (4, 4, 3)]
        + [(doc_id, doc_id, 1) for doc_id in (5, 6, 7)]
    )
    assert (
        collect_as_dict(groups, "doc_id", "text_sha256")[1]
        == hashlib.sha256().hexdigest()
    )
    assert to_multiset(filter_documents(docs, groups)) == to_multiset(
        docs.filter("doc_id >= 3").distinct()
    )
