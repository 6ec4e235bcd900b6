"""Test the standard queries against their reference SQL and on edge-case and empty tables."""

import pytest

from tests.support import to_multiset, connect_duckdb
from tillstar.llm import queries, queries_sql
from tillstar.llm.__main__ import main

PER_DOCUMENT_QUERIES = [
    queries.document_languages,
    queries.bpe_round_trip,
    queries.toxicity_scores,
]
REFERENCE_SQL = {
    queries.near_duplicates: (queries_sql.NEAR_DUPLICATES, "*"),
    queries.exact_duplicates: (queries_sql.EXACT_DUPLICATES, "*"),
    queries.archived_pages: (queries_sql.ARCHIVED_PAGES, "*"),
    queries.url_verdicts: (
        queries_sql.SITE_RULE_VERDICTS,
        "* EXCEPT (verdict, pattern); nvl2(rule, verdict, NULL) AS verdict",
    ),
    queries.document_quality: (
        queries_sql.WORD_STATISTICS,
        "* EXCEPT (kept, log_ratio)",
    ),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_corpus_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    sql, select_exprs = REFERENCE_SQL[query]
    expected = connect_duckdb(data_dir).execute(sql)
    result = query(spark, data_dir).selectExpr(*select_exprs.split(";"))
    assert result.columns == [column[0] for column in expected.description]
    assert to_multiset(result) == to_multiset(expected.fetchall())


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_returns_one_row_without_nulls_per_edge_case_document(
    spark, odd_corpus_dir, query
):
    rows = query(spark, odd_corpus_dir).collect()
    expected_ids = (
        connect_duckdb(odd_corpus_dir)
        .execute("SELECT doc_id FROM documents")
        .fetchall()
    )
    assert to_multiset([row[:1] for row in rows]) == to_multiset(expected_ids)
    assert all(None not in tuple(row) for row in rows)


@pytest.mark.parametrize(
    "query", [*PER_DOCUMENT_QUERIES, *REFERENCE_SQL, queries.packed_pieces]
)
def test_empty_input_returns_empty_result(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_cli_writes_report(spark, odd_corpus_dir, tmp_path):
    main(["url_verdicts", odd_corpus_dir, str(tmp_path / "out")])
    report = spark.read.parquet(str(tmp_path / "out"))
    assert to_multiset(report) == to_multiset(
        queries.url_verdicts(spark, odd_corpus_dir)
    )
