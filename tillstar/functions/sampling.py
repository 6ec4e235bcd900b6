"""Hash-based sampling that is deterministic across runs, partitionings and retries."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_to_unit_interval(*exprs: str) -> Column:
    """Hash the given SQL expressions to a deterministic value in [0, 1)."""
    return F.expr(f"shiftrightunsigned(xxhash64({', '.join(exprs)}), 11) / {1 << 53}")
