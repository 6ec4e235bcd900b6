"""Integrity checks on the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import collation, integrity
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_star, read_star_table, sized_star


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned values in the four foreign keys."""
    return integrity.check_references(read_star(spark, data_dir))


def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned keys that differ from a parent key only by case, accents or trailing spaces."""
    return collation.orphan_repairs(read_star(spark, data_dir))


def orphan_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group line revenue by which parent rows exist, to explain why the views' totals differ."""
    return integrity.reconcile_revenue(read_star(spark, data_dir))


def entities_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, products and orders that have no order lines."""
    with sized_star(spark, data_dir) as star:
        return materialize(integrity.entities_without_sales(star))


def customer_geography_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by the number of distinct states and regions on their orders."""
    return integrity.customer_geography_spread(
        read_star_table(spark, data_dir, "orders")
    )
