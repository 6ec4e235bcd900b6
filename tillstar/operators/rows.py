"""Small relational helpers that tolerate heavy key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def enable_shuffle_reuse(df: DataFrame) -> DataFrame:
    """Let all branches of a plan reuse the shuffles upstream of ``df``, without materializing it.

    Spark reuses a shuffle only for branches that need exactly the same columns and rows. Wrapping
    each row in a struct and inlining it blocks per-branch column pruning and predicate pushdown.
    """
    return df.selectExpr("inline(array(struct(*)))")


def latest_per_key(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return ``value_cols`` from the latest row for each key.

    Partial aggregation keeps one row per key in each task before the shuffle.
    """
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_row")
    return df.groupBy(*key_cols).agg(latest).select(*key_cols, "_row.*")


def join_regions(df: DataFrame, regions: DataFrame, on: str, how: str) -> DataFrame:
    """Join the region lookup table. It has a small, fixed size, so it is always broadcast."""
    return df.join(F.broadcast(regions), on, how)


def filter_matching_rows(
    existing_df: DataFrame, incoming_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the existing rows whose key occurs in ``incoming_df``.

    The semi join lets Spark broadcast the incoming keys when they are small enough, so the large
    existing table is scanned but not shuffled.
    """
    return existing_df.join(incoming_df.select(*key_cols), list(key_cols), "left_semi")


def filter_new_rows(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``existing_df``."""
    matched_keys_df = filter_matching_rows(
        existing_df.select(*key_cols), incoming_df, key_cols
    )
    return incoming_df.join(matched_keys_df, list(key_cols), "left_anti").select(
        *incoming_df.columns
    )


def with_previous(
    incoming_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the existing values for the same key, or null if unmatched."""
    value_cols = [column for column in existing_df.columns if column not in key_cols]
    previous_df = filter_matching_rows(existing_df, incoming_df, key_cols).select(
        *key_cols, F.struct(*value_cols).alias("previous")
    )
    return incoming_df.join(previous_df, list(key_cols), "left")
