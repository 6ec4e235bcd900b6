"""Tests for quality scoring and filtering. The low-quality texts are synthetic."""

import math
import random
import time
from collections import Counter

import pytest

from tests.llm.corpus import documents, generate_words, with_clashing_columns
from tests.support import to_multiset, collect_as_dict, physical_plan
from tillstar.llm import queries
from tillstar.llm.quality import (
    QualityModel,
    QualityRules,
    fit_quality_model,
    evaluate_quality,
    filter_by_quality,
)
from tillstar.llm.tables import read_labels

NEUTRAL_MODEL = QualityModel((0.0,))


def count_repeated_words(words, width):
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return len(
        {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(width)
        }
    )


@pytest.mark.parametrize("width", [3, 8])
def test_repeated_word_counts_match_brute_force(spark, width):
    rng = random.Random(4)
    word_lists = [
        rng.choices(["a", "aa", "a\x01"][: 2 + i % 2], k=i // 4) for i in range(240)
    ]
    docs = documents(spark, list(map(" ".join, word_lists)))
    result = evaluate_quality(docs, NEUTRAL_MODEL, QualityRules(window_words=width))
    expected = [count_repeated_words(words, width) for words in word_lists]
    assert collect_as_dict(result, "doc_id", "n_repeat_words") == dict(
        enumerate(expected)
    )


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    trusted_docs = documents(spark, ["a b"])
    raw_docs = documents(spark, ["a b", "a!!"])
    model = fit_quality_model(trusted_docs, raw_docs, smoothing=1)
    # After scaling by 0.5, the raw counts are 1 for the n-grams of "a" and 0.5 for all others.
    expected = {0: math.log(2 / 1.5) / 2, 1: math.log(1 / 1.5) / 2}
    scores = collect_as_dict(evaluate_quality(raw_docs, model), "doc_id", "log_ratio")
    assert scores == pytest.approx(expected, abs=1e-4)


def test_filter_generalizes_to_unseen_documents(spark):
    def generate_texts(seeds, separator=" "):
        return [separator.join(generate_words(seed, 150)) for seed in seeds]

    raw_texts = (
        generate_texts(range(100))
        + generate_texts(range(100, 110), " | ")
        + generate_texts(range(110, 120), "$$$ ")
    )
    model = fit_quality_model(
        documents(spark, raw_texts[:50]), documents(spark, raw_texts)
    )
    docs = documents(
        spark,
        generate_texts([200, 201])
        + generate_texts([202], " | ")
        + generate_texts([203], "$$$ "),
    )
    docs = with_clashing_columns(docs)
    assert to_multiset(filter_by_quality(docs, model)) == to_multiset(
        docs.filter("doc_id < 2")
    )


def test_handles_edge_case_rows_and_threshold_boundaries(spark):
    def make_text(n_words, n_repeated=0):
        words = [f"w{i}" for i in range(n_words - n_repeated // 2)]
        return " ".join(words + words[: n_repeated // 2])

    rows = [
        (1, None),
        (2, make_text(19)),
        (None, make_text(20)),
        (3, make_text(100, 30)),
        (4, make_text(100, 32)),
    ]
    docs = with_clashing_columns(
        documents(spark, [*rows, rows[3], (5, make_text(200_000, 16))])
    )
    result = evaluate_quality(docs, NEUTRAL_MODEL, QualityRules(min_log_ratio=0))
    assert to_multiset(
        result.select("doc_id", "n_words", "n_repeat_words", "kept")
    ) == to_multiset(
        [(1, 0, 0, False), (2, 19, 0, False), (None, 20, 0, True), (4, 100, 32, False)]
        + [(3, 100, 30, True), (3, 100, 30, True), (5, 200_000, 16, True)]
    )


def test_log_ratio_lookup_table_is_not_rebuilt_per_word(spark):
    docs = documents(spark, [" ".join(generate_words(1, 50_000))])
    start_time = time.monotonic()
    assert filter_by_quality(docs, QualityModel((0.1234,) * 10_000)).count() == 1
    assert time.monotonic() - start_time < 20


def test_log_ratios_are_zero_without_trusted_text(spark):
    model = fit_quality_model(documents(spark, [None]), documents(spark, ["some text"]))
    assert set(model.log_ratios) == {0}


def test_predictions_match_labels_without_python_udfs_or_shuffle(spark, medium_dir):
    result = queries.document_quality(spark, medium_dir)
    assert not any(
        keyword in physical_plan(result) for keyword in ("Python", "Arrow", "Exchange")
    )
    rows = (
        result.filter("n_words >= 20")
        .join(read_labels(spark, medium_dir), "doc_id")
        .collect()
    )
    for label in (0, 1):
        is_correct = [row.kept == label for row in rows if row.quality == label]
        assert sum(is_correct) >= 0.97 * len(is_correct) > 20
