"""Exact decimal arithmetic. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(22,4)"
CENTS_TYPE = "decimal(22,2)"


def total(amount: str) -> Column:
    """Sum an amount as ``MONEY_TYPE``, so re-aggregating totals does not widen the type."""
    return F.expr(f"CAST(sum({amount}) AS {MONEY_TYPE})")


def zero_if_null(amount: str) -> Column:
    """Replace a null amount with zero."""
    return F.expr(f"CAST(coalesce({amount}, 0) AS {MONEY_TYPE})")


def average(amount: str, count: str, places: int = 2, precision: int = 22) -> Column:
    """Return ``amount / count`` rounded half away from zero, or null if the count is zero."""
    return F.expr(average_sql(amount, count, places, precision))


def average_sql(amount: str, count: str, places: int = 2, precision: int = 22) -> str:
    """Return the SQL expression for :func:`average`.

    The intermediate quotient has scale 20, enough to round correctly for counts below a trillion.
    """
    quotient = f"try_divide(CAST({amount} AS {MONEY_TYPE}), {count})"
    return f"CAST({quotient} AS decimal({precision},{places}))"


def integer_divide_sql(dividend: str, divisor: str) -> str:
    """Return SQL for decimal division truncated toward zero, without the 64-bit limit of ``div``.

    The result is null if the divisor is zero.
    """
    exact_multiple = f"({dividend}) - try_mod({dividend}, {divisor})"
    return f"CAST(try_divide({exact_multiple}, {divisor}) AS decimal(28,0))"


def ratio(dividend: str, divisor: str, places: int = 2, precision: int = 22) -> Column:
    """Return the quotient rounded once, half away from zero, or null if the divisor is zero."""
    return F.expr(ratio_sql(dividend, divisor, places, precision))


def ratio_sql(dividend: str, divisor: str, places: int = 2, precision: int = 22) -> str:
    """Return the SQL expression for :func:`ratio`.

    Spark rounds the quotient of two amounts to a reduced scale before ``round`` is applied, so a
    value just below the midpoint can round up. Truncating to ``places + 1`` decimal places first
    avoids this double rounding.
    """
    scaled_dividend = f"CAST({dividend} AS decimal(27,4)) * {10 ** (places + 1)}BD"
    scaled_quotient = integer_divide_sql(
        scaled_dividend, f"CAST({divisor} AS decimal(24,4))"
    )
    return f"CAST({scaled_quotient} * 0.{'0' * places}1BD AS decimal({precision},{places}))"


def percent(part: str, whole: str, places: int = 2, precision: int = 22) -> Column:
    """Return ``part`` as a percentage of ``whole``, rounded as in :func:`ratio`."""
    return ratio(f"100 * ({part})", whole, places, precision)


def percent_change(current: str, previous: str) -> Column:
    """Return the percentage change from ``previous`` to ``current``, to two decimal places."""
    return percent(f"({current}) - ({previous})", previous)
