"""Check that each estimate is within its stated error bound of the exact result."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tests.support import to_multiset, connect_duckdb
from tillstar.operators.estimates import approx_best_sellers, sample_orders
from tillstar.plans import estimates
from tillstar.plans.common_sql import CUSTOMER_LINES, LINES, REGION_LINES
from tillstar.plans.kpis_sql import CUSTOMER_RFM
from tillstar.sources.store import TableStore
from tillstar.sources.tables import read_star


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_duckdb_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_active_customers_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT coalesce(month, year, 'All'), coalesce(region_name, 'All'), sum(sales),
            count(DISTINCT customer_id), count(DISTINCT order_id)
        FROM (SELECT *, strftime(order_date, '%Y-%m') AS month, month[:4] AS year FROM {LINES})
        GROUP BY ROLLUP (year, month), ROLLUP (region_name)"""
    actual = sorted(estimates.approx_active_customers(spark, data_dir).collect())
    for row, expected in zip(
        actual, sorted(run_duckdb_query(data_dir, sql)), strict=True
    ):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_rfm_scores_within_one_percent_of_exact_quintiles(spark, data_dir):
    rows = estimates.approx_rfm_scores(spark, data_dir).collect()
    measures_sql = (
        f"SELECT customer_id, recency_days, frequency, monetary FROM ({CUSTOMER_RFM})"
    )
    assert to_multiset([row[:4] for row in rows]) == to_multiset(
        run_duckdb_query(data_dir, measures_sql)
    )
    for scored in (
        sorted((-row.recency_days, row.r_score) for row in rows),
        sorted((row.frequency, row.f_score) for row in rows),
        sorted((row.monetary, row.m_score) for row in rows),
    ):
        values, scores = zip(*scored)
        assert list(scores) == sorted(scores) and len(set(scored)) == len(set(values))
        for value, score in set(scored):
            assert bisect_left(values, value) / len(rows) <= score / 5 + 0.01
            assert bisect_right(values, value) / len(rows) >= (score - 1) / 5 - 0.01


def test_quantiles_are_order_values_within_rank_error(spark, data_dir):
    sql = f"""
        SELECT year(order_date), segment, list(value ORDER BY value)
        FROM (SELECT order_id, order_date, segment, sum(sales) AS value FROM {CUSTOMER_LINES}
            GROUP BY ALL)
        GROUP BY ALL"""
    actual = sorted(estimates.approx_order_value_quantiles(spark, data_dir).collect())
    for row, (*group, values) in zip(
        actual, sorted(run_duckdb_query(data_dir, sql)), strict=True
    ):
        n = len(values)
        assert row[:3] == (*group, n)
        for probability, quantile in zip((0.5, 0.9, 0.99), row[3:]):
            acceptable = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - probability * n) <= 0.001 * n + 1
            ]
            assert quantile in acceptable


def test_best_sellers_on_stored_order_items(spark, data_dir):
    counts = dict(
        run_duckdb_query(
            data_dir, "SELECT product_id, count(*) FROM star_order_items GROUP BY ALL"
        )
    )
    assert_best_sellers(estimates.approx_best_sellers(spark, data_dir), counts)


def test_best_sellers_when_cardinality_exceeds_sketch_size(spark):
    product_expr = "if(id % 3 = 0, -int(sqrt(pmod(hash(id), 60000))), id % 100000)"
    items_df = spark.range(0, 300_000, 1, 5).selectExpr(
        f"string({product_expr}) AS product_id"
    )
    counts = dict(items_df.groupBy("product_id").count().collect())
    assert_best_sellers(approx_best_sellers(items_df), counts)
    assert approx_best_sellers(items_df.filter("product_id = 'none'")).isEmpty()


def assert_best_sellers(report_df, exact_counts):
    total_lines = sum(exact_counts.values())
    rows = report_df.collect()
    reported = {row.product_id for row in rows}
    assert (
        reported
        >= {product for product, n in exact_counts.items() if n >= 0.002 * total_lines}
        != set()
    )
    for row in rows:
        assert (
            row.total_lines == total_lines
            and exact_counts[row.product_id] >= 0.001 * total_lines
        )
        assert (
            0
            <= row.approx_lines - exact_counts[row.product_id]
            <= math.ceil(0.0005 * total_lines)
        )


def test_sample_contains_complete_orders_and_estimates_regional_revenue(
    spark, data_dir, tmp_path
):
    sql = f"""
        SELECT region_name, count(*), sum(value), sqrt(sum(value::DOUBLE ** 2))
        FROM (SELECT region_name, order_id, sum(sales) AS value FROM {REGION_LINES} GROUP BY ALL)
        GROUP BY ALL"""
    actual = sorted(
        estimates.sampled_revenue_preview(spark, data_dir, str(tmp_path)).collect()
    )
    for row, (region, n, revenue, norm) in zip(
        actual, sorted(run_duckdb_query(data_dir, sql)), strict=True
    ):
        assert (row.region_name, row.total_orders) == (region, n)
        assert abs(row.sampled_orders - n / 10) <= 1 + 1.8 * math.sqrt(n)
        assert abs(row.estimated_revenue - revenue) <= 18 * norm

    star = read_star(spark, data_dir)
    store = TableStore(spark, str(tmp_path))
    sampled_orders = store.read("orders")
    expected_items = star.order_items.join(sampled_orders, "order_id", "left_semi")
    assert to_multiset(store.read("order_items")) == to_multiset(
        expected_items.select(*star.order_items.columns)
    )
    assert to_multiset(
        sample_orders(star.replace(orders=star.orders.repartition(5))).orders
    ) == to_multiset(sampled_orders)
