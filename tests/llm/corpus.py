"""Helpers for building small test corpora. All texts and URLs are synthetic."""

import random

import numpy as np
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    *(
        "kept",
        "score",
        "found",
        "words",
        "tokens",
        "token",
        "at",
        "bucket",
        "digest",
        "content",
    ),
    *(
        "component",
        "ids",
        "queue",
        "block",
        "start",
        "rule",
        "host",
        "address",
        "payload",
        "n",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 ... !!",
    "a\x00b\x1cc\x85d\xa0e\u2003f\u3000 g\u2028",
    "İstanbul STRASSE Straße ΟΔΟΣ e\u0301 \u0301x 😀👩‍👩‍👧 日本語のテキスト",
    "it's  they'LL \n\n end  <|endoftext|>  x<|startoftext|>y. ",
]


def documents(spark, texts, **extra_columns):
    """Build a documents DataFrame from texts, ``(doc_id, text)`` tuples or a dict keyed by id.

    Plain texts get their zero-based index as id. ``extra_columns`` adds string columns.
    """
    if isinstance(texts, dict):
        texts = list(texts.items())
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        (*row, *(values[i] for values in extra_columns.values()))
        for i, row in enumerate(rows)
    ]
    return make_df(
        spark,
        rows,
        doc_id="bigint",
        text="string",
        **dict.fromkeys(extra_columns, "string")
    )


def pages(spark, rows):
    return make_df(spark, rows, page_id="bigint", url="string", html="string")


def with_clashing_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def generate_words(
    seed, n_words, syllables=("ta", "ri", "mon", "el", "su", "ka", "no", "pe")
):
    """Generate random words from the given syllables."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()
