"""Text comparison and quoting."""

import re
import unicodedata
from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode's Combining Diacritical Marks block, and the planes that contain cased letters.
_COMBINING_MARKS = range(0x0300, 0x0370)
_CASED_PLANES = range(0x20000)
# Letters such as ø and ł have no Unicode decomposition, so match them by character name.
_STROKED_LETTER = re.compile("LATIN SMALL LETTER ([A-Z]) WITH STROKE")


def quote_sql(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array_sql(values: Iterable[str]) -> str:
    """Build a Spark SQL array of string literals."""
    return f"array({', '.join(map(quote_sql, values))})"


def collation_key(column: str) -> Column:
    """Return a normalized key that ignores case, accents and trailing spaces.

    This emulates a case- and accent-insensitive SQL collation. The key is a plain string, so joins
    and aggregations on it stay hash-based. Spark's ICU collations force sort-based aggregation,
    which is several times slower.
    """
    lowercased = F.rtrim(F.lower(column))
    # Round-tripping through uppercase also handles multi-character mappings, such as ß to SS. The
    # trims between the case conversions stop Spark from optimizing away all but the last.
    casefolded = F.lower(F.rtrim(F.upper(lowercased)))
    without_marks = F.regexp_replace(
        casefolded, f"[{chr(_COMBINING_MARKS[0])}-{chr(_COMBINING_MARKS[-1])}]", ""
    )
    is_ascii = F.octet_length(column) == F.length(column)
    return F.when(is_ascii, lowercased).otherwise(
        F.translate(without_marks, *_build_base_letter_mapping())
    )


@cache
def _build_base_letter_mapping() -> tuple[str, str]:
    """Return aligned strings that map accented or variant lowercase letters to base letters."""
    letters, bases = [], []
    for letter in filter(str.islower, map(chr, _CASED_PLANES)):
        base, *marks = unicodedata.normalize("NFD", letter)
        if stroke_match := _STROKED_LETTER.fullmatch(unicodedata.name(base, "")):
            base = stroke_match[1]
        base = base.casefold()
        if (
            base != letter
            and len(base) == 1
            and all(ord(mark) in _COMBINING_MARKS for mark in marks)
        ):
            letters.append(letter)
            bases.append(base)
    return "".join(letters), "".join(bases)
