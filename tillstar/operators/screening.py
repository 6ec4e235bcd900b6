"""Validate and deduplicate an extract, accepting the first valid row for each line ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.cleaning import (
    PARSED_COLUMNS,
    VALID,
    validate_rows,
    raw_rows,
    typed_rows,
)
from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize

ACCEPTED = "accepted"
DUPLICATE = "duplicate"

# Columns that define row order in the feed and in a directory of CSV exports, respectively.
FEED_ORDER = ("record_no",)
FILE_ORDER = ("file_id", "record_pos")


def validate_extract(
    raw_df: DataFrame,
    regions: DataFrame,
    order_cols: Sequence[str] = FEED_ORDER,
    within: Sequence[str] = (),
) -> DataFrame:
    """Validate the rows and mark each valid one as 'accepted' or 'duplicate'.

    Each ``within`` group is deduplicated as a separate load. The extract is parsed once. Only line
    IDs and positions are then aggregated, and only duplicate IDs are joined back, so the wide rows
    are usually not shuffled and the duplicates of one line are never concentrated in one task.
    """
    # Exact duplicates share a position. The materialized `_copy` ID is a stable tiebreaker.
    validated_df = materialize(
        validate_rows(raw_df, regions).withColumn(
            "_copy", F.monotonically_increasing_id()
        )
    )
    key_cols = [*within, PARSED_COLUMNS["row_id"]]
    position_sql = f"struct({', '.join(order_cols)}, _copy)"
    duplicate_keys_df = materialize(
        validated_df.filter(f"verdict = '{VALID}'")
        .groupBy(*key_cols)
        .agg(F.expr(f"min({position_sql}) AS _first"), F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    dedup_status_sql = f"if({position_sql} > _first, '{DUPLICATE}', '{ACCEPTED}')"
    output_cols = [
        column for column in validated_df.columns if column not in ("verdict", "_copy")
    ]
    return lookup_join(
        validated_df, duplicate_keys_df, key_cols, "_copy", "left"
    ).selectExpr(
        *output_cols, f"if(verdict = '{VALID}', {dedup_status_sql}, verdict) AS verdict"
    )


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    """Return the accepted rows, with typed columns and ``region_id``."""
    return typed_rows(validated_df.filter(f"verdict = '{ACCEPTED}'"))


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows, including duplicates, with their raw values and ``verdict``."""
    return raw_rows(validated_df.filter(f"verdict != '{ACCEPTED}'"))
