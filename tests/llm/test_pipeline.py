"""Per-stage and end-to-end tests for the corpus pipeline. The low-quality texts are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import documents, generate_words, with_clashing_columns
from tests.support import to_multiset, make_df
from tillstar.llm.tables import read_documents
from tillstar.sources.scratch import materialize

STAGES = dict(corpus_pipeline.STAGES)
SAMPLE_TEXT = " ".join(generate_words(1, 80))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, SAMPLE_TEXT),
    (3, SAMPLE_TEXT),
    (4, SAMPLE_TEXT),
    (None, " ".join(generate_words(2, 80))),
    (5, " ".join(generate_words(3, 100_000))),
]


def ids(df):
    return to_multiset(df.select("doc_id"))


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    """Create a corpus of 60 clean documents, plus documents (ids 100+) for each filter to drop."""
    clean_words = {doc_id: generate_words(doc_id, 150) for doc_id in range(60)}
    texts = {doc_id: " ".join(words) for doc_id, words in clean_words.items()}
    texts |= {100 + i: " | ".join(generate_words(100 + i, 150)) for i in range(8)}
    texts |= {110: "too short", 111: "again and again " * 40}
    texts |= {200: " ".join(map(str, range(50)))}
    texts |= {300: texts[1], 301: "\n".join(clean_words[2])}
    texts |= {
        400: " ".join(clean_words[3][:-5]),
        401: " ".join(["new", *clean_words[3]]),
    }
    data_dir = tmp_path_factory.mktemp("planted")
    langs = ["xx"] * len(texts)
    sources = [f"s{doc_id % 3}" for doc_id in texts]
    docs = documents(spark, texts, lang=langs, source=sources)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = make_df(
        spark,
        [(doc_id, 1) for doc_id in range(0, 60, 2)],
        doc_id="bigint",
        quality="bigint",
    )
    labels.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_drops_only_its_target_documents(spark, planted_dir):
    docs = all_docs = read_documents(spark, planted_dir)
    for next_stage_no, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], start=2):
        docs = materialize(stage(spark, docs, planted_dir))
        assert to_multiset(docs) == to_multiset(
            all_docs.filter(f"doc_id < 100 OR doc_id >= {100 * next_stage_no}")
        )


def test_pipeline_packs_exactly_the_clean_documents(spark, planted_dir):
    pieces = corpus_pipeline.run(spark, planted_dir)
    complete_docs = (
        pieces.groupBy("doc_id", "doc_tokens")
        .sum("length")
        .filter("doc_tokens = `sum(length)`")
    )
    assert ids(complete_docs) == to_multiset([(doc_id,) for doc_id in range(60)])


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality_rules", [3, 3, 4, None, 5]),
        ("language_id", [3, 3, 4, None, 5]),
        ("exact_dedup", [1, 3, None, 5]),
        ("near_dedup", [1, 2, 3, None, 5]),
        ("packing", [1, 2, 3, 3, 4, None, 5]),
    ],
)
def test_handles_edge_case_rows(spark, empty_corpus_dir, name, kept):
    values_with_nulls = [None, "xx"] * 4
    docs = with_clashing_columns(
        documents(
            spark, EDGE_CASE_ROWS, lang=values_with_nulls, source=values_with_nulls
        )
    )
    result = STAGES[name](spark, docs, empty_corpus_dir)
    if name == "packing":
        result = result.filter("start = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert ids(result) == to_multiset([(doc_id,) for doc_id in kept])


def test_empty_input_returns_empty_result(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
