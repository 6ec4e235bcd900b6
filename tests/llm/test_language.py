import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import documents, generate_words, with_clashing_columns
from tests.support import to_multiset, collect_as_dict, physical_plan
from tillstar.llm import queries
from tillstar.llm.language import (
    NgramFeatures,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tillstar.llm.tables import read_documents

SYLLABLES = {"aa": ("ta", "ri", "mon", "el"), "bb": ("ßu", "ök", "ta", "gy")}
EXAMPLES = [
    (lang, " ".join(generate_words(seed, 30, SYLLABLES[lang])))
    for seed, lang in enumerate(["aa", "aa", "bb"])
]


def ngrams(text):
    normalized = re.sub(r"[\W\d_]+", " ", f" {text} ".lower())
    return [
        normalized[i : i + n]
        for n in range(1, 5)
        for i in range(len(normalized) - n + 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    langs, texts = zip(*EXAMPLES, (None, "zzz"), ("cc", None))
    training_docs = with_clashing_columns(documents(spark, texts, lang=langs))
    return fit_language_model(training_docs, NgramFeatures(hash_bits=22))


def test_posteriors_match_naive_bayes_on_unhashed_ngrams(model):
    counts = {lang: Counter() for lang in SYLLABLES}
    for lang, text in EXAMPLES:
        counts[lang].update(ngrams(text))
    vocabulary = counts["aa"] | counts["bb"]

    def log_joint(lang, prior, text):
        total = counts[lang].total() + 0.1 * len(vocabulary)
        known_ngrams = [gram for gram in ngrams(text) if gram in vocabulary]
        return math.log(prior) + sum(
            math.log((counts[lang][g] + 0.1) / total) for g in known_ngrams
        )

    for text in ["ta", "TA, 7 tax", "q"]:
        log_odds = log_joint("aa", 2 / 3, text) - log_joint("bb", 1 / 3, text)
        (predicted_lang,), (score,) = model.predict(pa.array([text]))
        assert predicted_lang == ("aa" if log_odds > 0 else "bb")
        assert score == pytest.approx(1 / (1 + math.exp(-abs(log_odds))), abs=1e-4)


def test_long_text_ngrams_are_counted_exactly_once():
    texts = ["", " ".join(generate_words(1, 60_000)), "?", "a"]
    ngram_counts = Counter()
    for row_indices, _ in NgramFeatures().sparse_rows(pa.array(texts)):
        ngram_counts.update(row_indices.tolist())
    assert ngram_counts == {1: len(ngrams(texts[1])), 3: len(ngrams("a"))}


def test_handles_edge_case_rows(spark, model):
    mostly_bb_text = " ".join(
        generate_words(1, 30_000, SYLLABLES["aa"])
        + generate_words(2, 90_000, SYLLABLES["bb"])
    )
    rows = [(1, None), (2, ""), (3, "12 😀"), (None, "öküßu"), (4, "mon"), (4, "mon")]
    docs = with_clashing_columns(documents(spark, [*rows, (5, mostly_bb_text)]))
    result = identify_languages(docs, model)
    assert to_multiset(
        result.selectExpr("doc_id", "lang_pred", "round(score, 2)")
    ) == to_multiset(
        [(doc_id, "und", 0) for doc_id in (1, 2, 3)]
        + [(4, "aa", 1)] * 2
        + [(None, "bb", 1), (5, "bb", 1)]
    )
    assert "Exchange" not in physical_plan(result)


def test_ties_break_alphabetically_and_fail_confidence_threshold(spark):
    docs = documents(spark, ["same", "same"], lang=["zz", "aa"])
    model = fit_language_model(docs)
    assert to_multiset(identify_languages(docs, model)) == to_multiset(
        [(0, "aa", 0.5), (1, "aa", 0.5)]
    )
    assert filter_by_language(docs, model).isEmpty()


def test_filter_keeps_requested_languages_and_preserves_columns(spark, model):
    docs = with_clashing_columns(documents(spark, ["rimon el", "ßuök gy", "123", None]))
    assert sorted(
        collect_as_dict(filter_by_language(docs, model), "doc_id", "text")
    ) == [0, 1]
    assert to_multiset(filter_by_language(docs, model, ["bb"])) == to_multiset(
        docs.filter("doc_id = 1")
    )


def test_empty_model_predicts_undetermined_and_drops_only_texts_without_letters(spark):
    docs = documents(spark, ["word", "123"], lang=[None, None])
    model = fit_language_model(docs)
    assert to_multiset(identify_languages(docs, model)) == to_multiset(
        [(0, "und", 0), (1, "und", 0)]
    )
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [0]


def test_fit_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(
            documents(spark, list("abc"), lang=list("abc")), max_languages=2
        )


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    result = queries.document_languages(spark, medium_dir)
    rows = result.join(
        read_documents(spark, medium_dir).drop("text"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 100
