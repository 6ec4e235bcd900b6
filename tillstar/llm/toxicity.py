"""Score toxicity with a fuzzy-matched lexicon that distinguishes quotation from abuse.

Three things are learned from labels: which words are abusive terms, the weights of fuzzy matches
for each term, and the mapping from a text's weighted matches to a probability.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.sampling import hash_to_unit_interval
from tillstar.llm.batches import select_id_and_text, map_slices, parent_indices
from tillstar.llm.fuzzy import MAX_EDITS
from tillstar.llm.lexicon import COMMON_INSULTS, ContextWeights, Lexicon, Words
from tillstar.sources.scratch import materialize, temporary_workspace

# Logistic regression features, as SQL expressions over the output columns of `Lexicon.weigh`.
FEATURES = (
    "1D",
    "log1p(abuse)",
    "log1p(100 * abuse / greatest(n_words, 100))",
    "log1p(quotation)",
)
# Without labels, a single high-confidence match outside a quotation classifies a text as toxic.
DEFAULT_COEFFICIENTS = (-3.0, 7.0, 0.5, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    context: ContextWeights = ContextWeights()
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS


@dataclass(frozen=True)
class TrainingConfig:
    """Limits and priors for :func:`fit_toxicity_model`.

    Up to ``max_examples`` labelled documents are sampled by a hash of their id. A learned term must
    reach ``min_precision`` and rank in the top ``terms_per_text`` candidates of at least one toxic
    text. ``misspelling_rate`` is the prior probability that a term is misspelled. ``listed_terms``
    are always included, with a pseudocount of ``listed_uses`` toxic texts.
    """

    max_examples: int = 200_000
    max_terms: int = 5_000
    max_term_length: int = 40
    max_harmless_words: int = 100_000
    min_precision: float = 0.7
    terms_per_text: int = 5
    misspelling_rate: float = 0.05
    listed_terms: tuple[str, ...] = COMMON_INSULTS
    listed_uses: int = 10


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    context: ContextWeights = ContextWeights(),
) -> ToxicityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Null labels are ignored. Texts are deduplicated and count as toxic if any duplicate is labelled
    toxic. Unless both classes are present, the lexicon contains only the listed terms.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
        .orderBy(hash_to_unit_interval("doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    with temporary_workspace(docs.sparkSession) as scratch_dir:
        labelled_docs = select_id_and_text(docs).join(
            F.broadcast(sampled_labels), "doc_id"
        )
        deduplicated = labelled_docs.groupBy(F.sha2("text", 256)).agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
        )
        train_labels = materialize(deduplicated.select("doc_id", "toxic"), scratch_dir)
        examples = materialize(
            select_id_and_text(docs).join(F.broadcast(train_labels), "doc_id"),
            scratch_dir,
        )

        word_counts = materialize(_count_words(examples, config), scratch_dir)
        model = ToxicityModel(_learn_lexicon(examples, word_counts, config), context)
        scored = _score_lexicon_matches(examples, model).join(
            F.broadcast(train_labels), "doc_id"
        )
        table = scored.selectExpr("double(toxic)", *FEATURES).toArrow()
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    rows = rows[np.lexsort(rows.T)]
    return replace(
        model, coefficients=_fit_logistic_regression(rows[:, 1:], rows[:, 0])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each row's full text, returning ``doc_id``, a ``score`` in [0, 1] and match details.

    ``abuse`` and ``quotation`` are the match weights summed by context, and ``terms`` lists the
    matched terms. Null or empty text scores the same as text with no matches. Null and duplicate
    ids are passed through, other columns are ignored, and empty input returns no rows. A word that
    is equally close to two terms matches the one that sorts first.
    """
    log_odds = sum(
        F.expr(feature) * weight
        for feature, weight in zip(FEATURES, model.coefficients)
    )
    return _score_lexicon_matches(docs, model).select(
        "doc_id",
        (1 / (1 + F.exp(-log_odds))).alias("score"),
        "abuse",
        "quotation",
        "terms",
    )


def _score_lexicon_matches(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> list:
        match_columns = broadcast_model.value.lexicon.weigh(
            batch["text"], broadcast_model.value.context
        )
        return [batch["doc_id"], *match_columns.values()]

    schema = (
        "doc_id long, n_words long, abuse double, quotation double, terms array<string>"
    )
    return map_slices(select_id_and_text(docs), score_batch, schema)


def _count_words(examples: DataFrame, config: TrainingConfig) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""

    def count_batch(batch: pa.RecordBatch) -> list:
        words, text_indices, word_indices = _distinct_words(batch["text"])
        labels = batch["toxic"].to_numpy()[text_indices]
        return [
            words,
            *(
                np.bincount(word_indices[labels == label], minlength=len(words))
                for label in (1, 0)
            ),
        ]

    return (
        map_slices(examples, count_batch, "word string, toxic long, clean long")
        .filter(F.length("word") <= config.max_term_length)
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch vocabulary and its distinct (text index, word index) pairs as two arrays."""
    words = Words.of(texts)
    pairs = np.sort(parent_indices(words.offsets) << 32 | words.numbers)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pa.array(words.distinct, pa.string()), pairs >> 32, pairs & 0xFFFFFFFF


def _learn_lexicon(
    examples: DataFrame, word_counts: DataFrame, config: TrainingConfig
) -> Lexicon:
    totals = word_counts.selectExpr("sum(toxic)", "sum(clean)", "count_if(toxic > 0)")
    n_toxic, n_clean, n_tested = totals.first()
    if not n_toxic or not n_clean:
        return _fit_variant_weights([], word_counts, 0, config)
    # Correct for multiple testing: at most about one word should reach the threshold by chance.
    candidates = (
        word_counts.withColumn(
            "surprise", _log_likelihood_ratio(n_toxic / (n_toxic + n_clean))
        )
        .filter(f"toxic >= {config.min_precision} * (toxic + clean)")
        .filter(F.col("surprise") >= math.log(n_tested))
        .orderBy(F.desc("surprise"), "word")
        .limit(config.max_terms)
    )
    terms = _prune_redundant_terms(
        examples, candidates.select("word", "surprise"), config
    )
    return _fit_variant_weights(terms, word_counts, n_toxic / n_clean, config)


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a word's toxic rate against the rate across all words."""
    total = F.col("toxic") + F.col("clean")
    toxic_llr, clean_llr = (
        F.zeroifnull(F.col(name) * F.log(F.col(name) / (total * rate)))
        for name, rate in (("toxic", base_rate), ("clean", 1 - base_rate))
    )
    return F.when(F.col("toxic") > total * base_rate, toxic_llr + clean_llr)


def _prune_redundant_terms(
    examples: DataFrame, candidates: DataFrame, config: TrainingConfig
) -> list[str]:
    """Drop candidates that only co-occur with higher-scoring ones, as in near-duplicate texts."""

    def build_postings(batch: pa.RecordBatch) -> list:
        words, text_indices, word_indices = _distinct_words(batch["text"])
        return [batch["doc_id"].take(text_indices), words.take(word_indices)]

    rank_window = Window.partitionBy("doc_id").orderBy(F.desc("surprise"), "word")
    top_terms = (
        map_slices(
            examples.filter("toxic = 1"), build_postings, "doc_id long, word string"
        )
        .join(F.broadcast(candidates), "word")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= config.terms_per_text)
    )
    return [row.word for row in top_terms.select("word").distinct().collect()]


def _fit_variant_weights(
    learned_terms: list[str],
    word_counts: DataFrame,
    toxic_to_clean_ratio: float,
    config: TrainingConfig,
) -> Lexicon:
    """Estimate a weight for each term and edit distance from the training words it matches.

    Fuzzy matches that recur in clean texts are marked harmless. The remaining variants are rare,
    so they serve as an estimate for unseen variants.
    """
    listed_terms = {term.lower() for term in config.listed_terms}
    terms = sorted(listed_terms.union(learned_terms))
    broadcast_lexicon = word_counts.sparkSession.sparkContext.broadcast(
        Lexicon.of(terms)
    )

    def match_batch(batch: pa.RecordBatch) -> list:
        results = list(
            map(broadcast_lexicon.value.matcher.nearest, batch["word"].to_pylist())
        )
        matched = batch.filter([nearest is not None for nearest in results])
        results = list(filter(None, results))
        return [
            *matched.columns,
            [edits for edits, _ in results],
            [term for _, term in results],
        ]

    schema = "word string, toxic long, clean long, edits int, term string"
    matches = materialize(map_slices(word_counts, match_batch, schema, sized_by="word"))
    is_harmless = F.expr("edits > 0 AND clean >= 2 AND clean > toxic")
    harmless_words = matches.filter(is_harmless).orderBy(F.desc("clean"), "word")
    totals = matches.filter(~is_harmless).groupBy("term", "edits").sum("toxic", "clean")
    observed_counts = {
        (term, edits): (n_toxic, n_clean)
        for term, edits, n_toxic, n_clean in totals.collect()
    }

    def estimate_weight(term: str, edits: int) -> float:
        n_toxic, n_clean = observed_counts.get((term, edits), (0, 0))
        pseudocount = config.listed_uses * (term in listed_terms)
        if edits:
            exact_count = pseudocount + observed_counts.get((term, 0), (0, 0))[0]
            pseudocount = exact_count * config.misspelling_rate**edits
        excess_toxic = max(n_toxic - toxic_to_clean_ratio * n_clean, 0)
        return (excess_toxic + pseudocount) / (n_toxic + n_clean + pseudocount + 1)

    return Lexicon(
        {
            term: tuple(estimate_weight(term, edits) for edits in range(MAX_EDITS + 1))
            for term in terms
        },
        frozenset(
            row.word
            for row in harmless_words.limit(config.max_harmless_words).collect()
        ),
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit coefficients by Newton's method, with a Gaussian prior centred on the defaults."""
    prior = np.array(DEFAULT_COEFFICIENTS)
    l2_penalty = 0.5

    def loss(coefficients: np.ndarray) -> float:
        log_odds = features @ coefficients
        log_loss = np.logaddexp(0, log_odds) - labels * log_odds
        return log_loss.sum() + l2_penalty / 2 * ((coefficients - prior) ** 2).sum()

    coefficients = prior
    for _ in range(50):
        probs = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = features.T @ (probs - labels) + l2_penalty * (coefficients - prior)
        hessian = (features.T * probs * (1 - probs)) @ features + l2_penalty * np.eye(
            len(prior)
        )
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        coefficients = min((coefficients - step / 2**n for n in range(8)), key=loss)
    return tuple(coefficients.tolist())
