"""SQL expressions that parse the raw string cells of an extract into typed values.

Each parser takes a column name and yields null for invalid input. Values are validated with
regexes first, because Spark's casts also accept signs, exponents and other whitespace.
"""

from collections.abc import Iterable

from tillstar.functions.text import array_sql
from tillstar.schema import MISSING_TOKENS

# 1678 to 2261: the full years in the nanosecond timestamp range, for compatibility with other
# dataframe libraries.
_YEAR_PATTERN = (
    "(167[89]|16[89][0-9]|1[7-9][0-9]{2}|2[01][0-9]{2}|22[0-5][0-9]|226[01])"
)


def is_missing_sql(cell: str) -> str:
    """Return SQL that checks whether the cell is null or a missing-value token."""
    could_be_token = f"octet_length({cell}) <= {max(map(len, MISSING_TOKENS))}"
    is_token = f"array_contains({array_sql(MISSING_TOKENS)}, {cell})"
    return f"coalesce({could_be_token} AND {is_token}, true)"


def any_missing_sql(cells: Iterable[str]) -> str:
    """Return SQL that checks whether any of the cells is missing.

    The lambda also excludes the projection from whole-stage codegen, which would inline all rules
    into one method too large for the JVM to JIT-compile, making it five times slower.
    """
    return f"exists(array({', '.join(cells)}), cell -> {is_missing_sql('cell')})"


def text_sql(cell: str) -> str:
    """Return SQL that replaces missing-value tokens with null and keeps other values unchanged."""
    return f"if({is_missing_sql(cell)}, NULL, {cell})"


def line_id_sql(cell: str) -> str:
    """Return SQL that parses an unsigned integer of up to 18 digits."""
    return _if_matches_sql(cell, "[0-9]{1,18}", f"try_cast({cell} AS bigint)")


def day_first_date_sql(cell: str) -> str:
    """Return SQL that parses a valid calendar date in day/month/year format."""
    year_first = f"array_join(reverse(split(trim({cell}), '/')), '-')"
    return _if_matches_sql(
        cell,
        "[0-9]{1,2}/[0-9]{1,2}/" + _YEAR_PATTERN,
        f"try_cast({year_first} AS date)",
    )


def postal_code_sql(cell: str) -> str:
    """Return SQL that parses a numeric postal code (``5401.0``) and zero-pads it to five digits."""
    padded = f"regexp_extract(concat('0000', ltrim({cell})), '^0*([0-9]{{5,}})', 1)"
    return _if_matches_sql(cell, "[0-9]+([.]0)?", padded)


def amount_sql(cell: str) -> str:
    """Return SQL that parses a plain decimal of magnitude below 100 million, to four places."""
    return _if_matches_sql(
        cell, "-?[0-9]+([.][0-9]+)?", f"try_cast({cell} AS decimal(12,4))"
    )


def _if_matches_sql(cell: str, pattern: str, value_sql: str) -> str:
    return rf"if({cell} RLIKE r'^ *{pattern} *\z', {value_sql}, NULL)"
