"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.batches import (
    character_table,
    code_points,
    lengths_to_offsets,
    parent_indices,
    split_into_slices,
    sanitize_text,
)
from tillstar.workers import distribute_package

UNDETERMINED = "und"

_SPACE = ord(" ")
# Knuth's multiplier for hashing 32-bit values.
_MULTIPLIER = np.uint32(2654435761)
# Long texts are hashed in windows of this many characters.
_WINDOW = 1 << 17


@dataclass(frozen=True)
class NgramFeatures:
    """Character n-grams of length 1 to ``max_order``, hashed into ``2 ** hash_bits`` features.

    Letters are lowercased, and each run of non-letters is collapsed to a single space.
    """

    max_order: int = 4
    hash_bits: int = 16

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sparse count matrix in chunks of (ascending row indices, column indices).

        Texts without letters produce no entries.
        """
        codes, offsets = code_points(texts)
        codes = _build_letter_table()[codes]
        keep_mask = (codes != _SPACE) | (np.roll(codes, 1) != _SPACE)
        keep_mask[offsets[:-1]] = np.logical_or.reduceat(codes != _SPACE, offsets[:-1])
        offsets = lengths_to_offsets(
            np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
        )
        codes = codes[keep_mask]

        for start in range(0, len(codes), _WINDOW):
            window = codes[start : start + _WINDOW + self.max_order - 1]
            rows = parent_indices(np.clip(offsets - start, 0, len(window)))
            hashes = np.zeros(_WINDOW, np.uint32)
            for shift in range(min(self.max_order, len(window))):
                count = min(_WINDOW, len(window) - shift)
                hashes = (hashes[:count] + window[shift : shift + count]) * _MULTIPLIER
                in_same_text = rows[:count] == rows[shift : shift + count]
                columns = hashes[in_same_text] >> np.uint32(32 - self.hash_bits)
                yield rows[:count][in_same_text], columns.astype(np.intp)


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes language classifier. ``log_likelihoods`` has shape (languages, features)."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    features: NgramFeatures

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        scores = np.tile(self.log_priors[:, None], len(texts))
        has_letter = np.zeros(len(texts), bool)
        for rows, columns in self.features.sparse_rows(texts):
            row_starts = np.flatnonzero(np.diff(rows, prepend=-1) > 0)
            row_ids = rows[row_starts]
            has_letter[row_ids] = True
            for total, weights in zip(scores, self.log_likelihoods):
                total[row_ids] += np.add.reduceat(
                    weights[columns], row_starts, dtype=np.float64
                )
        labels = np.array(self.languages, object)[scores.argmax(axis=0)]
        posterior = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return np.where(has_letter, labels, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def fit_language_model(
    examples: DataFrame,
    features: NgramFeatures = NgramFeatures(),
    smoothing: float = 0.1,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the full text of every row with non-null ``text`` and ``lang``.

    Counts are pre-aggregated, so each task shuffles only one small matrix. The model has at most
    ``max_languages * 2 ** hash_bits`` weights; exceeding ``max_languages`` raises ``ValueError``.
    Duplicate rows are each counted. With no examples, the model predicts ``und`` for every text.
    """
    distribute_package(examples.sparkSession)
    labelled = examples.dropna(subset=["text", "lang"]).select(
        sanitize_text(), F.col("lang").cast("string")
    )
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")
    languages = tuple(sorted(doc_counts))
    shape = (len(languages), 1 << features.hash_bits)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang_offsets = {lang: row * shape[1] for row, lang in enumerate(languages)}
        counts = np.zeros(shape[0] * shape[1], np.int64)
        for batch in batches:
            for chunk in split_into_slices(batch["text"]):
                offsets = np.array(
                    [lang_offsets[lang] for lang in batch["lang"][chunk].to_pylist()]
                )
                for rows, columns in features.sparse_rows(batch["text"][chunk]):
                    np.add.at(counts, offsets[rows] + columns, 1)
        nonzero_cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": nonzero_cells, "n": counts[nonzero_cells]})

    partial_counts = labelled.mapInArrow(count_ngrams, "cell long, n long")
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    # Skip unseen features: they carry no signal and would favour languages with less training data.
    observed = counts.any(axis=0)
    smoothed = counts[:, observed] + smoothing
    log_likelihoods = np.zeros(shape, np.float32)
    log_likelihoods[:, observed] = np.log(
        smoothed / smoothed.sum(axis=1, keepdims=True)
    )
    log_priors = np.log(
        [doc_counts[lang] / sum(doc_counts.values()) for lang in languages]
    )
    return LanguageModel(languages, log_priors, log_likelihoods, features)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and probability ``score``.

    Texts that are null or have no letters get ``und`` with score 0. Ties are broken by language
    name. Null and duplicate ids are passed through, other columns are ignored, and empty input
    returns no rows.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.65,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` with a score of at least ``min_score``.

    All columns are preserved, and ``languages`` defaults to every language in the model. Texts
    without letters are always dropped. If the model has no languages, all other texts are kept.
    """
    if not model.languages:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    prediction = _predict_language(docs.sparkSession, model)
    allowed = [lang for lang in languages or model.languages if lang != UNDETERMINED]
    return docs.filter(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    distribute_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        results = [
            broadcast_model.value.predict(texts[chunk])
            for chunk in split_into_slices(texts)
        ]
        labels, scores = map(np.concatenate, zip(*results))
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return predict(sanitize_text())


@cache
def _build_letter_table() -> np.ndarray:
    return character_table(lambda char: char.lower()[0] if char.isalpha() else " ")
