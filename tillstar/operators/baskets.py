"""Market basket analysis: frequent product pairs and itemsets.

A basket is the set of known products that share an order id. A matching order record is not
required. All counts are exact, and no basket is excluded because of its size.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.rows import union_all
from tillstar.operators.skew import hot_key_salt, lookup_join
from tillstar.sources.scratch import materialize, materialize_all
from tillstar.star import Star

# Baskets with more products than this are deferred or split into blocks during pair generation.
BLOCK_SIZE = 256


def product_pairs(
    star: Star, min_orders: int = 3, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` baskets, with confidence and lift."""
    items = _basket_items(star)
    basket_count = items.agg(F.count_distinct("order_id")).scalar()
    return (
        _frequent_pairs(items, min_orders, block_size)
        .withColumn("confidence", F.col("orders_both") / F.col("orders_a"))
        .withColumn(
            "lift",
            F.expr("double(orders_both)")
            * basket_count
            / F.expr("double(orders_a) * orders_b"),
        )
    )


def frequent_baskets(
    star: Star, min_orders: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Return all itemsets that meet both support thresholds, ``min_orders`` and ``min_share``.

    Itemsets grow by one product at a time, as in Apriori. Baskets are tested against the candidates
    and never expanded into their subsets. MLlib's FP-growth would hold an FP-tree in each task's
    memory, and overflows the stack on a basket with a thousand frequent products.
    """
    items = _basket_items(star)
    basket_count = items.agg(F.count_distinct("order_id")).first()[0]
    min_support = max(min_orders, math.ceil(Fraction(str(min_share)) * basket_count))
    singletons = materialize(_frequent_products(items, min_support))
    items = materialize(_filter_by_products(items, singletons))

    pair_sql = "array(product_a, product_b)"
    sorted_pair_sql = f"if(orders_a <= orders_b, {pair_sql}, reverse({pair_sql}))"
    pairs, baskets = materialize_all(
        _frequent_pairs(items, min_support, BLOCK_SIZE).selectExpr(
            f"{sorted_pair_sql} AS members", "orders_both AS order_count"
        ),
        # There are at most (mean basket size / min_share) frequent products, which bounds the list.
        items.groupBy("order_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .filter("size(products) > 2")
        .groupBy("products")
        .count(),
    )
    itemsets_by_size = [
        singletons.selectExpr("array(product_id) AS members", "count AS order_count"),
        pairs,
    ]
    while not itemsets_by_size[-1].isEmpty():
        candidates = _extend_itemsets(
            itemsets_by_size[-1], len(itemsets_by_size), baskets
        )
        itemsets_by_size.append(
            materialize(candidates.filter(F.col("order_count") >= min_support))
        )
    return union_all(itemsets_by_size).select(
        F.array_join(F.sort_array("members"), "|").alias("product_ids"),
        F.size("members").alias("set_size"),
        "order_count",
    )


def _basket_items(star: Star) -> DataFrame:
    """Return the distinct ``(order_id, product_id)`` rows for known products.

    Rows are clustered by order so that later steps can aggregate them within each partition.
    """
    lines = star.order_items.select("order_id", "product_id")
    return materialize(
        lookup_join(
            lines, star.products.select("product_id"), "product_id", "order_id", "semi"
        )
        .withColumn("salt", hot_key_salt(lines, "order_id", "product_id"))
        .repartition("order_id", "salt")
        .distinct()
        .drop("salt")
        .sortWithinPartitions("order_id")
    )


def _filter_by_products(items: DataFrame, products: DataFrame) -> DataFrame:
    return lookup_join(items, products, "product_id", "order_id", "semi")


def _frequent_products(items: DataFrame, min_support: int) -> DataFrame:
    return items.groupBy("product_id").count().filter(F.col("count") >= min_support)


def _frequent_pairs(items: DataFrame, min_support: int, block_size: int) -> DataFrame:
    """Find pairs in at least ``min_support`` baskets without exploding the largest baskets.

    Uses prefix filtering, as in set-similarity joins. For each product, up to ``min_support - 1``
    of its largest baskets are deferred. A frequent pair must then co-occur in a basket deferred for
    neither product. Candidates are generated from those baskets, and the deferred ones are only
    looked up to complete the candidates' counts.
    """
    frequent, large_baskets = materialize_all(
        _frequent_products(items, min_support),
        items.groupBy("order_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > block_size),
    )
    items_with_size = lookup_join(
        _filter_by_products(items, frequent),
        large_baskets,
        "order_id",
        "product_id",
        "left",
        items,
    )
    if large_baskets.isEmpty():
        pairs = _count_cooccurrences(items_with_size, block_size)
    else:
        large_basket_items = materialize(
            lookup_join(items, large_baskets, "order_id", "product_id")
        )
        large_basket_items = _filter_by_products(large_basket_items, frequent)
        size_window = Window.partitionBy("product_id").orderBy(
            F.desc("size"), "order_id"
        )
        deferred_items = materialize(
            large_basket_items.withColumn("place", F.row_number().over(size_window))
            .filter(F.col("place") < min_support)
            .select("product_id", "order_id")
        )
        prefix_items = items_with_size.join(
            deferred_items, ["product_id", "order_id"], "left_anti"
        )
        candidates = materialize(_count_cooccurrences(prefix_items, block_size))
        pairs = _add_deferred_counts(
            candidates, deferred_items, large_basket_items, min_support
        )
    pairs = materialize(pairs.filter(F.col("orders_both") >= min_support))
    return _join_pair_values(pairs, frequent, "orders").select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b"
    )


def _join_pair_values(
    pairs: DataFrame, product_values: DataFrame, prefix: str
) -> DataFrame:
    """Join each product's value as ``<prefix>_a`` and ``<prefix>_b``, salting hot keys."""
    joined = pairs
    for side, other in ("ab", "ba"):
        values = product_values.toDF(f"product_{side}", f"{prefix}_{side}")
        joined = lookup_join(
            joined, values, f"product_{side}", f"product_{other}", "left", pairs
        )
    return joined


def _count_cooccurrences(items: DataFrame, block_size: int) -> DataFrame:
    """Count the baskets in which each pair of products co-occurs.

    Large baskets are hash-partitioned into blocks, and each pair of blocks forms a tile. Products
    are collected per tile, so no group holds more than two blocks of products.
    """
    tile_keys = ["order_id", "low", "high"]
    tiled = (
        items.withColumn("blocks", F.expr(f"coalesce(size div {block_size:d} + 1, 1)"))
        .withColumn("block", F.expr("pmod(xxhash64(product_id), blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )
    product_lists = (
        F.expr(f"collect_list(if(block = {key}, product_id, NULL))")
        for key in tile_keys[1:]
    )
    return (
        tiled.select(*tile_keys, "block", "product_id")
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(*(products.alias(name) for products, name in zip(product_lists, "ab")))
        .withColumn("a", F.explode("a"))
        .withColumn("b", F.explode("b"))
        .filter("low < high OR a < b")
        .groupBy(
            F.least("a", "b").alias("product_a"),
            F.greatest("a", "b").alias("product_b"),
        )
        .agg(F.count("*").alias("orders_both"))
    )


def _add_deferred_counts(
    pairs: DataFrame, deferred_items: DataFrame, items: DataFrame, min_support: int
) -> DataFrame:
    """Add co-occurrences from baskets deferred for either product to each pair's count."""
    deferred_orders = materialize(
        deferred_items.groupBy("product_id").agg(F.collect_list("order_id").alias("of"))
    )
    lookup_keys_sql = """inline_outer(concat(
        transform(of_a, order_id -> struct(order_id, product_b AS product_id)),
        transform(array_except(of_b, of_a), order_id -> struct(order_id, product_a AS product_id))
    )) AS (order_id, product_id)"""
    return (
        _join_pair_values(pairs, deferred_orders, "of")
        .withColumns({name: F.coalesce(name, F.array()) for name in ("of_a", "of_b")})
        .filter(f"orders_both + size(array_union(of_a, of_b)) >= {min_support:d}")
        .selectExpr("product_a", "product_b", "orders_both", lookup_keys_sql)
        # Give pairs with no deferred baskets a synthetic join key to avoid skew on null keys.
        .withColumn("product_id", F.expr("nvl(product_id, product_a || product_b)"))
        .join(items, ["order_id", "product_id"], "left")
        .groupBy("product_a", "product_b")
        .agg((F.max("orders_both") + F.count("size")).alias("orders_both"))
    )


def _extend_itemsets(itemsets: DataFrame, size: int, baskets: DataFrame) -> DataFrame:
    """Join overlapping frequent itemsets into ``size + 1`` candidates and count their support.

    Members are ordered by ascending frequency, and each candidate is tested only against baskets
    that contain its least frequent product.
    """
    last_item_sql = "element_at(members, -1)"
    heads = itemsets.selectExpr(
        "members AS head", f"slice(members, 2, {size - 1}) AS shared"
    )
    tails = itemsets.selectExpr(
        f"slice(members, 1, {size - 1}) AS shared", f"{last_item_sql} AS new"
    )
    candidates = materialize(
        lookup_join(heads, tails, "shared", "head")
        .withColumn("members", F.expr(f"array_append(slice(head, 1, {size - 1}), new)"))
        .join(itemsets, "members", "left_semi")
        .selectExpr("array_append(head, new) AS members", "head[0] AS rarest")
    )
    membership_checks = (
        f"array_contains(products, members[{n}])" for n in range(1, size + 1)
    )
    exploded_baskets = baskets.filter(F.size("products") > size).withColumn(
        "rarest", F.explode("products")
    )
    return (
        lookup_join(exploded_baskets, candidates, "rarest", "products")
        .filter(" AND ".join(membership_checks))
        .groupBy("members")
        .agg(F.sum("count").alias("order_count"))
    )
