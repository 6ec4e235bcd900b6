"""Test query plans and skew handling when no table is small enough to broadcast."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, physical_plan, force_execution, make_star
from tillstar.models.recommend import product_recommendations
from tillstar.operators import kpis, prefilter
from tillstar.operators.baskets import frequent_baskets, product_pairs
from tillstar.operators.facts import filter_by_parent
from tillstar.operators.products import top_n_products
from tillstar.operators.rfm import customer_rfm
from tillstar.operators.scan import with_prefix_aggregates
from tillstar.operators.skew import lookup_join
from tillstar.schema import FOREIGN_KEYS, PRIMARY_KEYS
from tillstar.session import overriding
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_star

FIXED_PARTITIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def star(spark, medium_dir):
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with overriding(spark, no_broadcast_conf):
        yield read_star(spark, medium_dir)


@pytest.mark.parametrize(
    "view", [kpis.top_customers, kpis.top_products_per_category, customer_rfm]
)
def test_ranking_windows_are_partitioned_by_range(star, view):
    plan = physical_plan(view(star, lazy=True))
    windows = re.findall(r"Window \[.*", plan)
    assert windows and all(
        "_range" in window or "_rows" in window for window in windows
    )
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


def test_top_n_products_applies_limit_before_shuffle(star):
    assert re.search("WindowGroupLimit .* Partial", physical_plan(top_n_products(star)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_distributes_hot_key_and_matches_plain_join(spark, how):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 5000, 1)) AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS value")
    with overriding(spark, FIXED_PARTITIONS_CONF):
        joined_df = lookup_join(skewed_df, lookup_df, "key", "id", how)
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, "key", how)
        )
        assert largest_task_share(joined_df) < 0.15


@pytest.mark.parametrize(
    "link", FOREIGN_KEYS, ids=lambda foreign_key: foreign_key.column
)
def test_filter_by_parent_handles_skewed_foreign_key(spark, star, link):
    child_df, key = star[link.child], link.column
    hot_key = F.when(
        F.hash(child_df.columns[0]) % 3 == 0, star[link.parent].first()[key]
    )
    skewed_star = star.replace(
        **{link.child: child_df.withColumn(key, hot_key.otherwise(F.col(key)))}
    )
    repartitioned_df = skewed_star[link.child].repartition(16)
    with overriding(spark, FIXED_PARTITIONS_CONF):
        assert largest_task_share(repartitioned_df.join(star[link.parent], key)) > 0.3
        assert (
            largest_task_share(
                filter_by_parent(repartitioned_df, skewed_star, link.parent)
            )
            < 0.15
        )


@pytest.mark.parametrize(
    "job", [product_pairs, frequent_baskets, product_recommendations]
)
def test_tasks_stay_balanced_with_hot_product_and_customer_keys(
    spark, star, measure, job
):
    def with_hot_key(child, parent):
        key = PRIMARY_KEYS[parent]
        hot_key = F.when(
            F.hash(PRIMARY_KEYS[child]) % 3 == 0, star[parent].first()[key]
        )
        return materialize(star[child].withColumn(key, hot_key.otherwise(F.col(key))))

    items_df = with_hot_key("order_items", "products")
    orders_df = with_hot_key("orders", "customers")
    with overriding(spark, FIXED_PARTITIONS_CONF):
        task_metrics = measure(
            lambda: force_execution(
                job(star.replace(order_items=items_df, orders=orders_df))
            )
        )
    stages = (
        task_metrics.groupby("stage").received.agg(["max", "sum"]).query("sum > 20_000")
    )
    assert len(stages) and (stages["max"] / stages["sum"]).max() < 0.15


def test_shuffle_is_linear_for_large_baskets_below_min_orders(spark, measure):
    products = [f"P-{n}" for n in range(1500)]
    for num_baskets in (8, 9, 19):
        lines = [
            (f"O-{n}", product, 1) for n in range(num_baskets) for product in products
        ]
        lines += [(f"{p}/{n}", p, 1) for n in range(20 - num_baskets) for p in products]
        star = make_star(spark, [], lines, products=products)
        task_metrics = measure(
            lambda: force_execution(product_pairs(star, min_orders=20))
        )
        assert task_metrics.shuffled.sum() < 15 * len(lines)


@pytest.mark.parametrize("filter_bytes", [4096, prefilter.MAX_FILTER_BYTES])
def test_prefilter_has_no_false_negatives(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(prefilter, "MAX_FILTER_BYTES", filter_bytes)
    df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 10)
    assert keys_df.filter(prefilter.might_contain(keys_df, "id")).count() == 20_000
    assert prefilter.bloom_anti_join(df, keys_df, "id").count() == 180_000
    candidate_count = df.filter(prefilter.might_contain(keys_df, "id")).count()
    assert candidate_count < (120_000 if filter_bytes == 4096 else 25_000)
    filtered_df = prefilter.prefilter_by_keys(df, keys_df, "id")
    assert keys_df.subtract(filtered_df).isEmpty() and filtered_df.count() < 25_000


def test_prefix_aggregates_match_single_window(spark):
    blocks_df = spark.range(100).selectExpr(
        "id % 3 AS file", "id AS block", "nullif(id % 7, 0) AS n"
    )
    blocks_df = blocks_df.withColumn("m", F.expr("n * block"))
    window_sql = "OVER (PARTITION BY file ORDER BY block ROWS BETWEEN 99 PRECEDING AND 1 PRECEDING)"
    expected_df = blocks_df.selectExpr(
        "*", f"nvl(sum(n) {window_sql}, 0)", f"max(m) {window_sql}"
    )
    assert to_multiset(
        with_prefix_aggregates(blocks_df, "file", ["n"], ["m"], fan_out=8)
    ) == to_multiset(expected_df)


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)
