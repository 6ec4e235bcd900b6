"""Normalize cleaned, flat order lines into the star schema tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.rows import join_regions
from tillstar.operators.screening import FEED_ORDER
from tillstar.schema import TABLES
from tillstar.star import Star

# Columns expected to be functionally dependent on each key in the flat input.
ATTRIBUTES = {
    "customer_id": ("customer_name", "segment"),
    "product_id": ("category", "sub_category"),
    "order_id": (
        "customer_id",
        "order_date",
        "ship_date",
        "ship_mode",
        "country",
        "city",
        "state",
        "postal_code",
        "region_name",
    ),
}


class Precedence(NamedTuple):
    """Deduplication rule that selects one row per key, never mixing values from different rows.

    ``order`` lists the sort columns. A load keeps the first row and a merge keeps the ``latest``.
    ``within`` lists the columns that partition the input into independent loads. They are the
    leading columns of every result.
    """

    order: Sequence[str] = FEED_ORDER
    within: Sequence[str] = ()
    latest: bool = False

    def winner(self, row_struct: Column | str) -> Column:
        """Aggregate to the first or latest struct. Its leading fields must be ``order``."""
        return F.max(row_struct) if self.latest else F.min(row_struct)

    def describe(self, key: str) -> Column:
        """Aggregate to the selected row's attributes for ``key``, as the struct ``described``."""
        return self.winner(F.struct(*self.order, *ATTRIBUTES[key])).alias("described")


FIRST_IN_FEED = Precedence()


def normalize(
    flat_df: DataFrame, regions: DataFrame, precedence: Precedence = FIRST_IN_FEED
) -> Star:
    """Build all five tables of the star schema.

    Each table scans only its own columns, so ``flat_df`` should ideally be materialized.
    """
    return Star(
        regions=regions,
        customers=build_customer_dim(flat_df, precedence),
        products=build_product_dim(flat_df, precedence),
        orders=build_order_headers(flat_df, regions, precedence),
        order_items=build_order_lines(flat_df, precedence.within),
    )


def build_customer_dim(
    flat_df: DataFrame, precedence: Precedence = FIRST_IN_FEED
) -> DataFrame:
    """Return one row per customer id."""
    return _deduplicate_by_key(flat_df, "customer_id", precedence)


def build_product_dim(
    flat_df: DataFrame, precedence: Precedence = FIRST_IN_FEED
) -> DataFrame:
    """Return one row per product id, using its most frequent name."""
    key_cols = [*precedence.within, "product_id"]
    return (
        flat_df.filter("product_id IS NOT NULL")
        .groupBy(*key_cols, "product_name")
        .agg(*_name_frequency_aggs(precedence.order), precedence.describe("product_id"))
        .groupBy(*key_cols)
        .agg(_most_frequent_name(), precedence.winner("described").alias("described"))
        .select(
            *key_cols, "product_name", "described.category", "described.sub_category"
        )
    )


def _name_frequency_aggs(sort_cols: Sequence[str] = FEED_ORDER) -> list[Column]:
    """Return aggregates for a product name's row count and first occurrence."""
    return [
        F.count("product_name").alias("name_rows"),
        F.min(F.struct(*sort_cols)).alias("first_seen"),
    ]


def _most_frequent_name() -> Column:
    """Aggregate name counts to the most frequent name, breaking ties by first occurrence."""
    return F.expr("min_by(product_name, struct(-name_rows, first_seen))").alias(
        "product_name"
    )


def build_order_headers(
    flat_df: DataFrame, regions: DataFrame, precedence: Precedence = FIRST_IN_FEED
) -> DataFrame:
    """Return one row per order id with its geography. Unknown regions get a null ``region_id``."""
    headers = _deduplicate_by_key(flat_df, "order_id", precedence)
    headers_with_region = join_regions(headers, regions, "region_name", "left")
    return headers_with_region.select(*precedence.within, *TABLES["orders"])


def build_order_lines(flat_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one order line per input row, without deduplicating."""
    return flat_df.select(*within, *TABLES["order_items"])


def _deduplicate_by_key(
    flat_df: DataFrame, key: str, precedence: Precedence
) -> DataFrame:
    return (
        flat_df.filter(f"{key} IS NOT NULL")
        .groupBy(*precedence.within, key)
        .agg(precedence.describe(key))
        .select(
            *precedence.within, key, *(f"described.{name}" for name in ATTRIBUTES[key])
        )
    )
