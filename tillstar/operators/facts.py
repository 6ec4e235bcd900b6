"""Joins and pre-aggregations shared by the reports.

Apart from the static regions table, a table is broadcast only when Spark estimates it is small
enough. Where possible, rows are aggregated before joining to remove skew from large orders, best
sellers and walk-in accounts. Where individual lines or orders must be joined, hot keys are salted.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import total
from tillstar.operators.rows import join_regions
from tillstar.operators.skew import lookup_join
from tillstar.schema import FOREIGN_KEYS, PRIMARY_KEYS, TABLES
from tillstar.session import fits_broadcast
from tillstar.star import Star


def join_parent(
    df: DataFrame, star: Star, parent_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join lines, orders or their aggregates to ``parent_df`` on the foreign key ``join_key``.

    ``parent_df`` has no more rows than its table in ``star``, so that table's size decides whether
    to broadcast it. Spark greatly overestimates the size of a join result.
    """
    if join_key == PRIMARY_KEYS["regions"]:
        return join_regions(df, parent_df, join_key, how)
    child_table, _, parent_table = next(
        fk for fk in FOREIGN_KEYS if fk.column == join_key
    )
    if PRIMARY_KEYS[child_table] not in df.columns:
        return df.join(parent_df, join_key, how)
    if fits_broadcast(star[parent_table]):
        return df.join(F.broadcast(parent_df), join_key, how)
    return lookup_join(
        df,
        parent_df,
        join_key,
        PRIMARY_KEYS[child_table],
        how,
        source=star[child_table],
    )


def filter_by_parent(
    df: DataFrame, star: Star, parent_table: str, columns: Collection[str] = ()
) -> DataFrame:
    """Keep rows with a match in ``parent_table``, adding any requested ``columns`` it has."""
    join_key = PRIMARY_KEYS[parent_table]
    parent_cols = [
        name for name in TABLES[parent_table] if name in columns and name != join_key
    ]
    how = "inner" if parent_cols else "left_semi"
    return join_parent(
        df, star, star[parent_table].select(join_key, *parent_cols), join_key, how
    )


def complete_orders(star: Star, columns: Collection[str] = ()) -> DataFrame:
    """Return orders with a matching customer and region."""
    return filter_by_parent(
        filter_by_parent(star.orders, star, "customers", columns),
        star,
        "regions",
        columns,
    )


def join_orders_to_regions(star: Star) -> DataFrame:
    """Return orders with a matching region, adding ``region_name``."""
    return filter_by_parent(star.orders, star, "regions", ["region_name"])


def join_complete_lines(star: Star, *columns: str) -> DataFrame:
    """Inner join lines to all four parent tables and select ``columns`` from any of the five."""
    lines = filter_by_parent(star.order_items, star, "products", columns)
    return join_parent(lines, star, complete_orders(star, columns), "order_id").select(
        *columns
    )


def filter_orders_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return orders.join(lines.select("order_id").distinct(), "order_id", "left_semi")


def order_totals(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders that have lines, with their ``revenue`` and ``line_count``.

    The totals are already partitioned by order id, so a sort-merge join is faster than
    broadcasting even a small table.
    """
    return (
        lines.groupBy("order_id")
        .agg(total("sales").alias("revenue"), F.count("*").alias("line_count"))
        .join(orders.hint("merge"), "order_id")
    )


def complete_order_totals(star: Star, columns: Collection[str] = ()) -> DataFrame:
    """Compute :func:`order_totals` over lines that match all four parent tables."""
    return order_totals(
        filter_by_parent(star.order_items, star, "products"),
        complete_orders(star, columns),
    )


def aggregate_by_customer(totals: DataFrame) -> DataFrame:
    """Aggregate :func:`order_totals` into lifetime metrics per customer id."""
    return totals.groupBy("customer_id").agg(
        F.sum("line_count").alias("line_count"),
        F.count("*").alias("total_orders"),
        total("revenue").alias("lifetime_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def customer_totals(star: Star) -> DataFrame:
    """Compute lifetime metrics for each known customer with order lines.

    A matching product or region is not required.
    """
    totals = aggregate_by_customer(order_totals(star.order_items, star.orders))
    return totals.join(star.customers, "customer_id")


def product_totals(star: Star) -> DataFrame:
    """Compute the line count and revenue for each known product with order lines.

    A matching order is not required.
    """
    return (
        star.order_items.groupBy("product_id")
        .agg(F.count("*").alias("line_items_sold"), total("sales").alias("revenue"))
        .join(star.products, "product_id")
        .select(
            "category",
            "sub_category",
            "product_id",
            "product_name",
            "line_items_sold",
            "revenue",
        )
    )


def latest_order_date(star: Star) -> Column:
    """Return the reports' as-of date: the latest order date, including orders without lines."""
    return star.orders.agg(F.max("order_date")).scalar()
