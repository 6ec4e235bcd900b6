"""Match lexicon terms in texts and weight each match by its context."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillstar.llm.batches import (
    binary_array,
    character_table,
    code_points,
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
)
from tillstar.llm.fuzzy import MAX_EDITS, FuzzyMatcher

# Seed lexicon of English, German, French and Spanish insults, for when labelled data is scarce.
COMMON_INSULTS = tuple(
    """idiot moron imbecile cretin stupid dumbass jackass asshole bastard loser scumbag
    dummkopf trottel arschloch schwachkopf abruti connard crétin imbécile salaud
    idiota imbécil estúpido gilipollas pendejo""".split()
)
# Quotation marks and context cue words in English, German, French and Spanish.
QUOTES = "\"'“”„‘’‚«»‹›"
REPORTING_WORDS = frozenset(
    """said says called calls calling wrote quoted quote word words term insult slur
    sagte nannte schrieb zitiert wort begriff beleidigung
    dit appelé traité écrit cité mot terme insulte
    dijo llamó escribió citó palabra término insulto""".split()
)
SECOND_PERSON_WORDS = frozenset(
    """you your yourself bist dich dir dein deine euch tu toi vous votre tú eres usted""".split()
)

_SPACE = ord(" ")
_QUOTE_CODES = np.array([ord(char) for char in QUOTES])


@dataclass(frozen=True)
class Words:
    """A batch of texts tokenized into lowercase alphanumeric words and dictionary-encoded.

    Word ``i`` is ``distinct[numbers[i]]``, and ``offsets`` delimits the words of each text. ``opens``
    holds the positions of words directly after an opening quotation mark, and ``closes`` the
    position of the last word before each closing one.
    """

    distinct: list[str]
    numbers: np.ndarray
    offsets: np.ndarray
    opens: np.ndarray
    closes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        codes, text_offsets = code_points(texts)
        normalized = _build_word_character_table()[codes]
        in_word = normalized != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, stops = boundaries[::2], boundaries[1::2]
        encoded = binary_array(
            normalized[in_word], lengths_to_offsets(stops - starts)
        ).dictionary_encode()
        data, byte_offsets = flat_bytes(encoded.dictionary)
        vocab_text = str(data, "utf-32-le")

        # A quote is an opening quote if a word follows it, or an apostrophe if between two words.
        quotes = np.flatnonzero(~in_word)
        quotes = quotes[np.isin(codes[quotes], _QUOTE_CODES)]
        is_opening = in_word[quotes + 1] & ~in_word[quotes - 1]
        is_closing = ~in_word[quotes + 1]
        return cls(
            [
                vocab_text[start:stop]
                for start, stop in pairwise((byte_offsets // 4).tolist())
            ],
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            np.searchsorted(starts, quotes[is_opening]),
            np.searchsorted(starts, quotes[is_closing]) - 1,
        )

    def places_of(self, targets: frozenset[str]) -> np.ndarray:
        is_target = np.fromiter(
            map(targets.__contains__, self.distinct), bool, len(self.distinct)
        )
        return np.flatnonzero(is_target[self.numbers])


@dataclass(frozen=True)
class ContextWeights:
    """Log-odds that a match is abuse rather than quotation: ``base`` plus nearby cues' weights."""

    window_words: int = 6
    base: float = 2.5
    in_quotes: float = -5.0
    reported: float = -3.0
    addressed: float = 1.0
    among_other_hits: float = 0.5

    def abuse_share(
        self, words: Words, matches: np.ndarray, text_ids: np.ndarray
    ) -> np.ndarray:
        """Return the abuse probability of the words at positions ``matches`` in texts ``text_ids``."""
        first = np.maximum(matches - self.window_words, words.offsets[text_ids])
        last = np.minimum(matches + self.window_words, words.offsets[text_ids + 1] - 1)

        def count_between(
            positions: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            return np.searchsorted(positions, high, side="right") - np.searchsorted(
                positions, low
            )

        def find_last(positions: np.ndarray, until: np.ndarray) -> np.ndarray:
            return np.concatenate([[-1], positions])[
                np.searchsorted(positions, until, side="right")
            ]

        quote_start = find_last(words.opens, matches)
        is_quote_open = (quote_start >= first) & (
            quote_start > find_last(words.closes, matches - 1)
        )
        log_odds = (
            self.base
            + self.in_quotes
            * (is_quote_open & (count_between(words.closes, matches, last) > 0))
            + self.reported
            * (count_between(words.places_of(REPORTING_WORDS), first, last) > 0)
            + self.addressed
            * (count_between(words.places_of(SECOND_PERSON_WORDS), first, last) > 0)
            + self.among_other_hits * (count_between(matches, first, last) > 1)
        )
        return 1 / (1 + np.exp(-log_odds))


@dataclass(frozen=True)
class Lexicon:
    """Abusive terms, where ``weights[term][edits]`` is the confidence at that edit distance.

    ``harmless`` is an allowlist of words that never match, however close they are to a term.
    """

    weights: Mapping[str, tuple[float, ...]]
    harmless: frozenset[str] = frozenset()

    @classmethod
    def of(cls, terms: Iterable[str], allowlist: Iterable[str] = ()) -> "Lexicon":
        """Build a lexicon from a term list. Each edit reduces a match's weight by 1/8."""
        edit_weights = tuple(1 - edits / 8 for edits in range(MAX_EDITS + 1))
        return cls({term.lower(): edit_weights for term in terms}, frozenset(allowlist))

    @cached_property
    def matcher(self) -> FuzzyMatcher:
        return FuzzyMatcher(self.weights)

    def __getstate__(self) -> dict:
        """Exclude the cached matcher from pickling; each worker builds its own."""
        return {"weights": self.weights, "harmless": self.harmless}

    def weigh(
        self, texts: pa.Array, context: ContextWeights
    ) -> dict[str, np.ndarray | list]:
        """Return ``n_words``, total ``abuse`` and ``quotation``, and matched ``terms`` per text."""
        words = Words.of(texts)
        word_weights = np.zeros(len(words.distinct))
        terms = {}
        for word_id, match in enumerate(map(self.matcher.nearest, words.distinct)):
            if match and words.distinct[word_id] not in self.harmless:
                edits, terms[word_id] = match
                word_weights[word_id] = self.weights[terms[word_id]][edits]

        matches = np.flatnonzero(word_weights[words.numbers])
        text_ids = parent_indices(words.offsets)[matches]
        word_ids = words.numbers[matches]
        abuse = word_weights[word_ids] * context.abuse_share(words, matches, text_ids)
        matched_terms = [set() for _ in range(len(texts))]
        for text_id, word_id in zip(text_ids.tolist(), word_ids.tolist()):
            matched_terms[text_id].add(terms[word_id])
        return {
            "n_words": np.diff(words.offsets),
            "abuse": np.bincount(text_ids, abuse, len(texts)).astype(float),
            "quotation": np.bincount(
                text_ids, word_weights[word_ids] - abuse, len(texts)
            ).astype(float),
            "terms": list(map(sorted, matched_terms)),
        }


@cache
def _build_word_character_table() -> np.ndarray:
    return character_table(lambda char: char.lower()[0] if char.isalnum() else " ")
