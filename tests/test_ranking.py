import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df
from tillstar.operators import ranking
from tillstar.operators.ranking import (
    with_row_number,
    with_running_totals,
    with_ranks,
    with_ntiles,
)
from tillstar.session import overriding


def make_tied_rows(spark, count):
    """Build a DataFrame with many ties, where about a third of the rows share a single value."""
    rng = random.Random(count)
    values = [
        rng.choice([7, rng.randint(-9, 9), rng.randint(-999, 999)])
        for _ in range(count)
    ]
    rows = [
        (f"{rng.choice('aZé😀Ｃ')}{n}", rng.choice("xxxyz"), Decimal(value) / 4)
        for n, value in enumerate(values)
    ]
    return make_df(
        spark, rows, id="string", team="string", value="decimal(22,4)"
    ).repartition(4)


@pytest.mark.parametrize("count", [0, 1, 2000])
def test_running_totals_match_builtin_window_functions(spark, count):
    df = make_tied_rows(spark, count)
    over_clause = "OVER (PARTITION BY team ORDER BY value DESC, id)"
    result = with_running_totals(
        df, ["-value", "id"], {"n": "1", "sum": "value"}, ["team"]
    )
    assert to_multiset(result) == to_multiset(
        df.selectExpr("*", f"row_number() {over_clause}", f"sum(value) {over_clause}")
    )


@pytest.mark.parametrize("count", [0, 1, 2000])
def test_tied_ranks_match_builtin_window_functions(spark, count):
    df = make_tied_rows(spark, count)
    expected = df.selectExpr(
        "*",
        "rank() OVER (ORDER BY value DESC)",
        "dense_rank() OVER (PARTITION BY team ORDER BY value DESC)",
    )
    assert to_multiset(
        with_ranks(df, "-value", "id", "team", "overall", "dense")
    ) == to_multiset(expected)


@pytest.mark.parametrize("count", [0, 3, 7, 2004])
def test_ntiles_match_builtin_ntile_and_skip_nulls(spark, count):
    df = make_tied_rows(spark, count)
    expected = df.selectExpr(
        "*",
        "ntile(5) OVER (ORDER BY value DESC, id)",
        "if(team = 'x', ntile(5) OVER (PARTITION BY team ORDER BY value, id), NULL)",
    )
    measures = {"down": "-value", "up": "if(team = 'x', value, NULL)"}
    assert to_multiset(with_ntiles(df, measures, "id", 5)) == to_multiset(expected)


def test_ranks_are_correct_with_max_range_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ranking, "RANGES_PER_PARTITION", ranking.MAX_SPLITTERS)
    df = spark.range(50_000).selectExpr("id", "'x' AS team", "id div 2 AS value")
    ranked_df = with_ranks(df, "value", "id", "team", "overall", "dense")
    assert (
        ranked_df.filter("overall = 2 * value + 1 AND dense = value + 1").count()
        == 50_000
    )


@pytest.mark.parametrize(
    "rank",
    [
        lambda df: with_row_number(df, ["value", "id"], "place", ["team"]),
        lambda df: with_ranks(df, "value", "id", "team", "place", "dense"),
    ],
    ids=["position", "tied"],
)
def test_skewed_value_is_distributed_across_partitions(spark, rank):
    df = spark.range(20_000).selectExpr(
        "id", "'x' AS team", "if(id % 2 = 0, 0, id) AS value"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, shuffle_conf):
        partition_counts = (
            rank(df).groupBy(F.spark_partition_id()).agg(F.count_if(F.col("place") > 0))
        )
        assert max(count for _, count in partition_counts.collect()) < 4000
