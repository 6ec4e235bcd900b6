"""Reports on the product catalogue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.components import connected_components
from tillstar.operators.facts import product_totals
from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.star import Star


def top_n_products(star: Star, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue in each category, breaking ties by product id.

    Spark applies the limit in each task before the shuffle, so window partitions stay small.
    """
    category_window = Window.partitionBy("category").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        product_totals(star)
        .withColumn("rank_in_category", F.row_number().over(category_window))
        .filter(F.col("rank_in_category") <= n)
        .withColumn("rank_in_category", F.col("rank_in_category").cast("bigint"))
    )


def product_alias_groups(flat_df: DataFrame) -> DataFrame:
    """Group product ids that share a name, directly or transitively.

    Each id is linked only to the smallest id with the same name, so the edge count grows linearly
    with the number of ids sharing a name.
    """
    product_names = materialize(
        flat_df.filter("product_id IS NOT NULL")
        .select("product_id", "product_name")
        .distinct()
    )
    shared_names = materialize(
        product_names.groupBy("product_name")
        .agg(F.min("product_id").alias("hub"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges = lookup_join(
        product_names, shared_names, "product_name", "product_id"
    ).select("product_id", "hub")
    components = connected_components(edges).withColumnRenamed("node", "product_id")
    groups = materialize(
        components.groupBy("component").agg(
            F.min("product_id").alias("group_id"), F.count("*").alias("group_size")
        )
    )
    return (
        product_names.select("product_id")
        .distinct()
        .join(
            lookup_join(components, groups, "component", "product_id"),
            "product_id",
            "left",
        )
        .selectExpr(
            "product_id",
            "coalesce(group_id, product_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
