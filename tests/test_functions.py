import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import collect_as_dict, make_df
from tillstar.functions import cells, money
from tillstar.functions.dates import to_utc_date
from tillstar.functions.text import collation_key, quote_sql
from tillstar.session import overriding

# The malformed values are synthetic.
PARSER_CASES = {
    cells.line_id_sql: {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(
            ["9" * 19, "-1", "+1", "1.0", "1\n", "\t1", "١", "NA", "", None]
        ),
    },
    cells.day_first_date_sql: {
        "5/3/2025": date(2025, 3, 5),
        " 29/02/2024 ": date(2024, 2, 29),
        **{
            f"1/1/{y}": date(y, 1, 1) if 1678 <= y <= 2261 else None
            for y in range(1600, 2400)
        },
        **dict.fromkeys(["29/2/2023", "4/25/2025", "0/1/2025"]),
        **dict.fromkeys(["5/3/25", "2025-03-05", "005/3/2025"]),
    },
    cells.postal_code_sql: {
        " 5401.0 ": "05401",
        "0": "00000",
        "0000412": "00412",
        "100000": "100000",
        "7" * 40: "7" * 40,
        **dict.fromkeys(["5401.00", "5401.", "05401-1234", "-5401", " "]),
    },
    cells.amount_sql: {
        " 1.00005 ": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1.00004" + "9" * 3000: Decimal("1"),
        "0" * 3000 + "2.5": Decimal("2.5"),
        "-0.00001": Decimal("0"),
        "99999999.99994": Decimal("99999999.9999"),
        **dict.fromkeys(
            ["99999999.99995", "9" * 3000, "1e3", "1.", ".5", "+1", "$1", "1,204.50"]
        ),
    },
    cells.text_sql: {
        **{text: text for text in (" ", "na", " NA", "NONE", "😀")},
        **dict.fromkeys(
            ["", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None"]
        ),
    },
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES, ids=lambda parse: parse.__name__)
def test_fields_are_parsed_strictly(spark, parse, ansi):
    df = make_df(spark, [(text,) for text in PARSER_CASES[parse]], text="string")
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        assert collect_as_dict(df, "text", F.expr(parse("text"))) == PARSER_CASES[parse]


def round_half_up(value: Fraction, places: int) -> Decimal:
    digits = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(digits if value >= 0 else -digits).scaleb(-places)


def test_percentages_avoid_double_rounding(spark):
    rng = random.Random(1)
    pairs = [
        (rng.randint(-(10**9), 10**9), rng.choice([-8, 3, 16, 10**12]))
        for _ in range(300)
    ]
    # Just below 0.005%: rounding the quotient to 12 decimal places first would wrongly round it up.
    pairs += [
        (10**16 - 1, 2 * 10**20),
        (10**16, 2 * 10**20),
        (-(10**16), 2 * 10**20),
        (10**17, 1),
    ]
    amounts = [
        (Decimal(a).scaleb(-4), Decimal(b).scaleb(-4)) for a, b in [*pairs, (1, 0)]
    ]
    df = make_df(spark, amounts, a=money.MONEY_TYPE, b=money.MONEY_TYPE)
    for a, b, percentage in df.select("a", "b", money.percent("a", "b")).collect():
        assert percentage == (
            round_half_up(100 * Fraction(a) / Fraction(b), 2) if b else None
        )


def test_averages_round_half_away_from_zero(spark):
    cases = [("2.01", 2), ("-2.01", 2), ("4999999999.9999", 10**12), ("1", 3), ("1", 0)]
    df = make_df(
        spark, [(Decimal(a), n) for a, n in cases], a=money.MONEY_TYPE, n="bigint"
    )
    for a, n, mean in df.select("a", "n", money.average("a", "n")).collect():
        assert mean == (round_half_up(Fraction(a) / n, 2) if n else None)


def test_collation_key_ignores_only_case_accents_and_trailing_spaces(spark):
    groups = [
        ["Cafe", "CAFÉ  ", "café", "Çafè"],
        [" cafe"],
        ["cafe\t"],
        ["ΟΔΌΣ", "οδος"],
        ["Ёж", "еж"],
        ["İz", "iz"],
        ["Việt", "VIET"],
        ["Zone Ⅳ", "zone ⅳ"],
        ["Straße", "STRASSE", "STRAẞE"],
        ["Łódź", "Lodz"],
        ["Tromsø", "Tromso", "TROMSǾ"],
        ["Đà Nẵng", "da nang"],
        ["한"],
        ["하"],
        ["", " "],
    ]
    df = make_df(spark, [(text,) for group in groups for text in group], text="string")
    keys = collect_as_dict(df.repartition(1), "text", collation_key("text"))
    assert all(len({keys[text] for text in group}) == 1 for group in groups)
    assert len(set(keys.values())) == len(groups)
    collated = df.groupBy(F.collate("text", "UNICODE_CI_AI_RTRIM")).agg(
        F.collect_list("text")
    )
    assert {frozenset(group) for _, group in collated.collect()} == set(
        map(frozenset, groups)
    )


def test_collation_key_is_case_insensitive_across_unicode(spark):
    cased_chars = [
        char for char in map(chr, range(0x20000)) if char.upper() != char.lower()
    ]
    pairs = [
        (f"a{char}", f"A{variant}")
        for char in cased_chars
        for variant in (char.upper(), char.lower())
    ]
    df = make_df(spark, pairs, text="string", other="string").repartition(1)
    assert df.filter(collation_key("text") != collation_key("other")).collect() == []


def test_quote_sql_round_trips_special_characters(spark):
    text = 'it\'s a \\ and a \\n, "too"'
    assert spark.sql(f"SELECT {quote_sql(text)}").first()[0] == text


def test_to_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 6, 23, 59, 59, 999999, tzinfo=UTC),
        datetime(2025, 3, 7, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    ]
    df = make_df(spark, enumerate(timestamps), n="bigint", instant="timestamp")
    assert collect_as_dict(df, "n", to_utc_date("instant")) == dict(
        enumerate(map(datetime.date, timestamps))
    )
