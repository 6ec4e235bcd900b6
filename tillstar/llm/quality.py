"""Quality rules: word statistics, and a likelihood ratio between trusted text and the raw corpus.

The ratio is that of Xie et al., "Data Selection for Language Models via Importance Resampling"
(2023), divided by the text's length and held against a threshold instead of being sampled from.
Everything here is a built-in expression, and judging documents needs no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.sampling import hash_to_unit_interval

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
# Runs of punctuation are tokens of their own, and case is kept: both tell junk from prose.
TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"


@dataclass(frozen=True)
class QualityRules:
    """``min_log_ratio`` is in nats per n-gram. At 0, trusted and raw text are equally likely."""

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    min_log_ratio: float = -0.25


@dataclass(frozen=True)
class QualityModel:
    """For each hash bucket of n-grams, log P(bucket | trusted) - log P(bucket | raw)."""

    log_ratios: tuple[float, ...]

    def mean_log_ratio(self, text: Column) -> Column:
        """The mean over all n-grams of a text, or 0 if it has none."""
        numbers = F.split(F.lit(" ".join(f"{x:.4f}" for x in self.log_ratios)), " ")

        def mean(tokens: Column, table: Column) -> Column:
            def log_ratio(token: Column, at: Column) -> Column:
                single, pair = _ngram_buckets(tokens, token, at, len(self.log_ratios))
                return table[single] + table[pair]

            total = F.aggregate(
                F.transform(tokens, log_ratio), F.lit(0.0), lambda a, b: a + b
            )
            return total / F.greatest(2 * F.size(tokens), F.lit(1))

        return _let_all([_tokenize(text), numbers.cast("array<double>")], mean)


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = 500_000
) -> DataFrame:
    """The documents whose ``doc_id`` has ``quality`` 1 in ``labels``. Null labels are ignored.

    At most ``max_examples`` ids are drawn, by their hash. They can thus be broadcast, and no text
    is shuffled.
    """
    good = (
        labels.filter("doc_id IS NOT NULL AND int(quality) = 1")
        .select("doc_id")
        .distinct()
    )
    sample = good.orderBy(hash_to_unit_interval("doc_id"), "doc_id").limit(max_examples)
    return docs.join(F.broadcast(sample), "doc_id", "left_semi")


def fit_quality_model(
    trusted: DataFrame, raw: DataFrame, buckets: int = 10_000, smoothing: float = 10.0
) -> QualityModel:
    """Count the hashed unigrams and bigrams of every ``text`` of both tables.

    Only one row per bucket leaves a task or is collected. The raw counts are scaled to the size of
    the trusted ones, and both get ``smoothing`` more per bucket, so rare n-grams stay neutral.
    Without trusted or raw text every ratio is 0, and only the word statistics decide.
    """

    def histogram(texts: DataFrame) -> dict[int, int]:
        tokens = texts.select(_tokenize(_text_or_empty()).alias("tokens")).select(
            "tokens", F.posexplode_outer("tokens").alias("at", "token")
        )
        ngrams = _ngram_buckets(F.col("tokens"), F.col("token"), F.col("at"), buckets)
        found = tokens.dropna(subset="token").select(F.explode_outer(F.array(*ngrams)))
        return dict(found.toDF("bucket").groupBy("bucket").count().collect())

    in_trusted = histogram(trusted)
    in_raw = histogram(raw)
    if not in_trusted or not in_raw:
        return QualityModel((0.0,) * buckets)
    scale = sum(in_trusted.values()) / sum(in_raw.values())
    return QualityModel(
        tuple(
            math.log(
                (in_trusted.get(n, 0) + smoothing)
                / (in_raw.get(n, 0) * scale + smoothing)
            )
            for n in range(buckets)
        )
    )


def evaluate_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One row of measures and verdicts for every row of ``docs``, from its whole text.

    ``n_words``, ``word_chars``, ``n_symbols``
        words between ASCII white space, their code points, and characters of ``SYMBOL``;
    ``n_dup_lines``
        lines that have a word and equal an earlier line;
    ``n_repeat_words``
        words inside any window of ``window_words`` that occurs at least twice;
    ``base_failed``
        too few words, or too many of them repeated;
    ``log_ratio``, ``kept``
        a text is kept unless it failed or its ratio is below the threshold. A tie is kept.

    A null text is empty, so it fails. Null and repeated ids are passed through, other columns are
    ignored, and an empty table gives no rows.
    """
    return docs.select(
        "doc_id", F.inline_outer(F.array(_quality_metrics(model, rules)))
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows, with all their columns, that :func:`judge_quality` keeps."""
    return docs.filter(_quality_metrics(model, rules)["kept"])


def _quality_metrics(model: QualityModel, rules: QualityRules) -> Column:
    text = _text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def judge(words: Column, repeated: Column, log_ratio: Column) -> Column:
        n_words = F.size(words).cast("long")
        failed = (n_words < rules.min_words) | (
            100 * repeated > rules.max_repeat_percent * n_words
        )
        return F.struct(
            n_words.alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            F.size(F.regexp_extract_all(text, F.lit(SYMBOL_PATTERN), 0))
            .cast("long")
            .alias("n_symbols"),
            _let(lines, _count_duplicates).cast("long").alias("n_dup_lines"),
            repeated.alias("n_repeat_words"),
            failed.alias("base_failed"),
            (~failed & (log_ratio >= rules.min_log_ratio)).alias("kept"),
            log_ratio.alias("log_ratio"),
        )

    def measure(words: Column) -> Column:
        measures = [
            _count_repeated_words(words, rules.window_words),
            model.mean_log_ratio(text),
        ]
        return _let_all([words, *measures], judge)

    return _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), measure)


def _count_repeated_words(words: Column, width: int) -> Column:
    """Sorting puts equal windows side by side. A text whose windows all hash apart skips that."""

    def entry(first: Column, at: Column) -> Column:
        """The window's words, a tab and its start. `slice` would copy all words every time."""
        others = (
            part for step in range(1, width) for part in (F.lit(" "), words[at + step])
        )
        return F.concat(first, *others, F.lit("\t"), at.cast("string"))

    def repeated_starts(entries: Column) -> Column:
        def with_twins(windows: Column) -> Column:
            return F.filter(
                entries,
                lambda _, at: windows[at].isin(
                    *(F.get(windows, at + n) for n in (-1, 1))
                ),
            )

        twins = _let(
            F.transform(entries, lambda one: F.substring_index(one, "\t", 1)),
            with_twins,
        )
        starts = F.transform(
            twins, lambda one: F.substring_index(one, "\t", -1).cast("int")
        )
        return F.sort_array(starts)

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, at: F.least(F.get(starts, at + 1) - start, F.lit(width)),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    firsts = F.slice(words, 1, F.greatest(F.size(words) - width + 1, F.lit(0)))
    starts = _let(F.sort_array(F.transform(firsts, entry)), repeated_starts)
    may_repeat = _let(_window_hashes(words, width), _count_duplicates) > 0
    return F.when(may_repeat, _let(starts, covered)).otherwise(0).cast("long")


def _window_hashes(words: Column, width: int) -> Column:
    """A hash of the ``width`` words from each position on, made from those of its two halves."""
    if width == 1:
        return words

    def join(halves: Column) -> Column:
        later = F.slice(halves, width // 2 + 1, F.size(halves))
        return F.zip_with(halves, later, lambda left, right: F.xxhash64(left, right))

    return _let(_window_hashes(words, (width + 1) // 2), join)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def _ngram_buckets(
    tokens: Column, token: Column, at: Column, buckets: int
) -> list[Column]:
    """The buckets of a token, and of its pair with the one before. All stutters share a bucket."""
    previous = F.get(tokens, at - 1)
    pair = F.when(token == previous, 0).otherwise(F.hash(previous, token))
    return [F.pmod(value, F.lit(buckets)) for value in (F.hash(token), pair)]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, even where the body uses it inside a loop."""
    return F.transform(F.array(value), body)[0]


def _let_all(values: list[Column], body: Callable[..., Column]) -> Column:
    named = {f"value_{n}": value for n, value in enumerate(values)}
    together = F.struct(*(value.alias(name) for name, value in named.items()))
    return _let(together, lambda bound: body(*(bound[name] for name in named)))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
