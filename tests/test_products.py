import random
from collections import Counter
from itertools import combinations

import pytest

from tests.support import collect_as_dict, make_df, make_star
from tillstar.operators.baskets import frequent_baskets, product_pairs
from tillstar.operators.products import product_alias_groups


def star_with_baskets(spark, baskets):
    order_items = [
        (f"O-{n}", product, 1) for n, basket in enumerate(baskets) for product in basket
    ]
    return make_star(
        spark, [], order_items, products={product for _, product, _ in order_items}
    )


def pair_counts(pairs_df):
    return {
        (row.product_a, row.product_b): row.orders_both for row in pairs_df.collect()
    }


@pytest.mark.parametrize("min_orders", [1, 3])
def test_pair_counts_are_exact_when_baskets_exceed_block_size(spark, min_orders):
    rng = random.Random(2)
    products = [f"P-{n}" for n in range(40)]
    baskets = [
        rng.sample(products, size)
        for size in [40, 25, 25, 12, 9, 9, 6] + [1, 2, 4] * 20
    ]
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = product_pairs(
        star_with_baskets(spark, baskets), min_orders, block_size=5
    )
    assert pair_counts(pairs_df) == {
        pair: n for pair, n in counts.items() if n >= min_orders
    }


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Exploding the two large baskets would produce 900 million pairs.
    all_products = [f"P-{n}" for n in range(30_000)]
    baskets = [
        all_products,
        all_products,
        ["P-1", "P-2"],
        *([product] for product in all_products),
    ]
    assert pair_counts(product_pairs(star_with_baskets(spark, baskets))) == {
        ("P-1", "P-2"): 3
    }


def test_frequent_itemsets_min_support_is_inclusive(spark):
    baskets = [["a", "b", "c"]] * 6 + [["a", "b", "a"]] + [["d"]] * 6 + [["e"]] * 87
    itemsets_df = frequent_baskets(
        star_with_baskets(spark, baskets), min_orders=2, min_share=0.07
    )
    assert collect_as_dict(itemsets_df, "product_ids", "order_count") == {
        "a": 7,
        "b": 7,
        "a|b": 7,
        "e": 87,
    }


def test_frequent_itemsets_handle_basket_with_all_frequent_products(spark):
    all_products = [f"P-{n}" for n in range(1500)]
    baskets = [all_products, ["P-1", "P-2"], *([product] for product in all_products)]
    itemsets_df = frequent_baskets(star_with_baskets(spark, baskets), min_orders=2)
    assert collect_as_dict(
        itemsets_df.filter("set_size > 1"), "product_ids", "order_count"
    ) == {"P-1|P-2": 2}


def test_alias_groups_handle_long_chains_and_common_names(spark):
    chain = [(f"A-{n + step:03}", f"link {n}") for n in range(150) for step in (0, 1)]
    same_name = [(f"B-{n:03}", "same") for n in range(200)]
    isolated = [
        ("C-1", None),
        ("C-2", None),
        ("C-3", "own"),
        (None, "own"),
        (None, "same"),
    ]
    df = make_df(
        spark,
        chain + same_name + same_name + isolated,
        product_id="string",
        product_name="string",
    )
    groups = product_alias_groups(df).groupBy("group_id", "group_size").count()
    assert sorted(map(tuple, groups.collect())) == [
        ("A-000", 151, 151),
        ("B-000", 200, 200),
        ("C-1", 1, 1),
        ("C-2", 1, 1),
        ("C-3", 1, 1),
    ]
