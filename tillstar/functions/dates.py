"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_month(date_col: str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.expr(f"substring_index(CAST({date_col} AS string), '-', 2)")


def to_utc_date(timestamp_col: str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_col}) / 86400) AS int))"
    )
