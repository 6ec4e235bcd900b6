"""Hot key salting for skewed joins and shuffles.

Adaptive query execution (AQE) splits skewed partitions based on compressed size. The rows of a hot
key are similar and compress so well that a partition with a third of all rows can go undetected.
The hottest keys are therefore detected by row count and salted. AQE handles milder skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.sampling import hash_to_unit_interval
from tillstar.session import fits_broadcast, shuffle_partitions

# Fraction of rows sampled to detect hot keys. Affects only partition balance, never results.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 8
SALTS_PER_PARTITION = 4


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_by: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware ``df.join(lookup_df, on, how)`` for an inner, left, semi or anti join.

    If either side is small enough to broadcast, a plain join is used. Otherwise hot keys are salted
    by the ``salt_by`` column to distribute them across all tasks, and their lookup rows are
    replicated for each salt. If given, ``source`` (the base table of ``df``) is used to detect hot
    keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df) or fits_broadcast(df):
        return df.join(lookup_df, join_keys, how)

    num_salts = _salt_count(df)
    is_hot = _is_hot_key(df if source is None else source, join_keys, salt_by)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    )
    return (
        df.withColumn("_salt", _salt(is_hot, salt_by, num_salts))
        .join(
            lookup_df.withColumn("_salt", exploded_salts).hint("merge"),
            [*join_keys, "_salt"],
            how,
        )
        .drop("_salt")
    )


def hot_key_salt(df: DataFrame, key_col: str, salt_by: str) -> Column:
    """Return a salt to partition by alongside ``key_col``. It is 0 except for hot keys."""
    return _salt(_is_hot_key(df, [key_col], salt_by), salt_by, _salt_count(df))


def _salt_count(df: DataFrame) -> int:
    return SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)


def _salt(is_hot: Column, salt_by: str, num_salts: int) -> Column:
    return F.when(is_hot, F.expr(f"pmod(hash({salt_by}), {num_salts})")).otherwise(0)


def _is_hot_key(df: DataFrame, key_cols: Sequence[str], salt_by: str) -> Column:
    """Return whether a key's rows would fill at least half of an average partition.

    The subquery is deterministic, so both sides of a join get the same result. The rollup's grand
    total row has a null hash, sorts first and provides the sample size. There can be at most two
    hot keys per partition, so the limit never drops one.
    """
    max_hot_keys = 2 * shuffle_partitions(df.sparkSession)
    hot_key_predicate = (
        f"key -> key.hash IS NOT NULL AND key.count * {max_hot_keys} >= sampled"
    )
    hot_hashes_df = (
        df.filter(hash_to_unit_interval(*key_cols, salt_by) < SAMPLE_FRACTION)
        .select(F.xxhash64(*key_cols).alias("hash"))
        .rollup("hash")
        .count()
        .filter(F.col("count") >= MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"), "hash")
        .limit(max_hot_keys + 1)
        .selectExpr(
            "collect_list(struct(hash, count)) AS keys", "max(count) AS sampled"
        )
        .selectExpr(f"filter(keys, {hot_key_predicate}).hash")
    )
    return F.array_contains(hot_hashes_df.scalar(), F.xxhash64(*key_cols))
