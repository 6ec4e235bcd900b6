"""Compare each model with a naive baseline on held-out data and check for future data leakage."""

from calendar import monthrange
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset, collect_as_dict, connect_duckdb, order, make_star
from tillstar.models import churn, clusters, forecast, recommend, value
from tillstar.plans import models
from tillstar.plans.common_sql import KPI_CARD_LINES, CUSTOMER_LINES, LINES
from tillstar.plans.kpis_sql import CUSTOMER_RFM
from tillstar.sources.tables import read_star

ORDER_AGE_SQL = "((SELECT max(order_date) FROM star_orders) - order_date)"


def run_duckdb_query(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def area_under_curve(scores, is_positive):
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_churn_risk_meets_recency_baseline_auc_and_is_calibrated(spark, medium_dir):
    scored_df = models.churn_risk(spark, medium_dir)
    expected_sql = f"""SELECT customer_id, min({ORDER_AGE_SQL}) FILTER ({ORDER_AGE_SQL} >= 180) - 180, min({ORDER_AGE_SQL}) >= 180
        FROM {CUSTOMER_LINES} GROUP BY customer_id HAVING max({ORDER_AGE_SQL}) >= 180"""
    assert to_multiset(scored_df.drop("risk")) == to_multiset(
        run_duckdb_query(medium_dir, expected_sql)
    )
    pdf = scored_df.toPandas()
    assert pdf.risk.between(0, 1).all()
    baseline_auc = area_under_curve(pdf.recency_days, pdf.churned)
    assert area_under_curve(pdf.risk, pdf.churned) >= baseline_auc
    assert pdf.risk.mean() == pytest.approx(pdf.churned.mean(), abs=0.1)


def test_customer_value_beats_prior_year_baseline(spark, medium_dir):
    forecast_df = models.customer_value_forecast(spark, medium_dir)
    expected_sql = f"""SELECT customer_id, sum(if({ORDER_AGE_SQL} BETWEEN 365 AND 729, sales, 0)),
            sum(if({ORDER_AGE_SQL} < 365, sales, 0))
        FROM {CUSTOMER_LINES} GROUP BY customer_id HAVING max({ORDER_AGE_SQL}) >= 365"""
    rows = forecast_df.collect()
    assert to_multiset([row[:3] for row in rows]) == to_multiset(
        run_duckdb_query(medium_dir, expected_sql)
    )
    prior, actual, predicted = np.array([row[1:] for row in rows], dtype=float).T
    assert (predicted >= 0).all()
    assert abs(predicted - actual).mean() < abs(prior - actual).mean()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.25)


def test_revenue_forecast_beats_prior_year_mean_baseline(spark, medium_dir):
    monthly_sql = f"""SELECT region_name, category, date_trunc('month', order_date)::DATE, sum(sales)
        FROM {LINES} GROUP BY ALL"""
    observed = {
        tuple(key): revenue
        for *key, revenue in run_duckdb_query(medium_dir, monthly_sql)
    }
    months = sorted({month for *_, month in observed})
    rows = models.revenue_forecast(spark, medium_dir).collect()
    assert len(rows) == 24 * len({key[:2] for key in observed})

    error = baseline_error = 0
    for *series, month, actual, predicted in rows:
        assert predicted >= 0
        assert actual == (
            observed.get((*series, month), 0) if month <= months[-1] else None
        )
        if actual is not None:
            prior_year_total = sum(
                observed.get((*series, prior_month), 0)
                for prior_month in months[-24:-12]
            )
            error += abs(predicted - float(actual))
            baseline_error += abs(float(prior_year_total / 12 - actual))
    assert error <= 0.9 * baseline_error


def test_recommendation_hit_rate_beats_popularity_baseline(spark, medium_dir):
    sql = f"""SELECT customer_id, list(DISTINCT product_id) FILTER ({ORDER_AGE_SQL} >= 180) AS earlier,
            list(product_id) FILTER ({ORDER_AGE_SQL} < 180)
        FROM {KPI_CARD_LINES} GROUP BY customer_id HAVING len(earlier) > 0"""
    purchases = {
        customer_id: (set(train), set(test or ()))
        for customer_id, train, test in run_duckdb_query(medium_dir, sql)
    }
    popularity_sql = f"""SELECT product_id FROM {KPI_CARD_LINES} WHERE {ORDER_AGE_SQL} >= 180 GROUP BY product_id
        ORDER BY count(DISTINCT customer_id) DESC, product_id"""
    best_sellers = [
        product for (product,) in run_duckdb_query(medium_dir, popularity_sql)
    ]

    recommendations = {customer_id: {} for customer_id in purchases}
    for customer_id, rank, product in models.product_recommendations(
        spark, medium_dir
    ).collect():
        recommendations[customer_id][rank] = product
    hits = baseline_hits = 0
    for customer_id, (purchased, held_out) in purchases.items():
        baseline = [product for product in best_sellers if product not in purchased][
            :10
        ]
        products = set(recommendations[customer_id].values())
        assert sorted(recommendations[customer_id]) == list(range(1, len(baseline) + 1))
        assert len(products - purchased) == len(baseline)
        hits += bool(products & held_out)
        baseline_hits += bool(held_out.intersection(baseline))
    assert hits > baseline_hits


def test_clusters_have_lower_inertia_than_rfm_segments(spark, medium_dir):
    pdf = models.customer_clusters(spark, medium_dir).toPandas()
    features = np.log1p(pdf[list(clusters.MEASURES)].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(pdf.cluster).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.cluster).mean() >= 0.95
    assert compute_inertia(pdf.cluster) <= 0.9 * compute_inertia(pdf.rfm_segment)


def test_campaign_targets_at_risk_customers_with_positive_expected_profit(
    spark, awkward_dir
):
    rows = models.win_back_campaign_return(spark, awkward_dir).collect()
    at_risk_sql = (
        f"SELECT customer_id FROM ({CUSTOMER_RFM}) WHERE rfm_segment = 'At Risk'"
    )
    assert rows and to_multiset([row[:1] for row in rows]) == to_multiset(
        run_duckdb_query(awkward_dir, at_risk_sql)
    )
    for row in rows:
        p_baseline = row.return_probability
        p_contacted = row.return_probability_if_contacted
        assert p_contacted * (1 - p_baseline) == pytest.approx(
            1.5 * p_baseline * (1 - p_contacted)
        )
        revenue_uplift = (p_contacted - p_baseline) * row.expected_order_value
        assert row.expected_profit == pytest.approx(0.3 * revenue_uplift - 2)
        assert row.contact == (row.expected_profit > 0)


@pytest.mark.parametrize(
    "predict",
    [
        lambda star: churn.churn_risk(star).drop("churned"),
        lambda star: value.customer_value_forecast(star).drop("actual_revenue"),
        lambda star: forecast.revenue_forecast(star).dropna().drop("actual_revenue"),
        lambda star: recommend.product_recommendations(star, days_ago=180, passes=1),
    ],
    ids=["churn", "value", "revenue", "recommendations"],
)
def test_future_data_does_not_leak_into_predictions(spark, awkward_dir, predict):
    star = read_star(spark, awkward_dir)
    recent_orders = star.orders.where(F.col("order_date") >= date(2024, 6, 30))
    extra_items = recent_orders.selectExpr(
        "-1L", "order_id", "'P-unsold'", "CAST(9999 AS decimal(12,4))"
    )
    modified_star = star.replace(order_items=star.order_items.union(extra_items))
    before = sorted(predict(star).collect())
    after = sorted(predict(modified_star).collect())
    assert before
    for before_row, after_row in zip(before, after, strict=True):
        assert before_row[:-1] == after_row[:-1] and before_row[-1] == pytest.approx(
            after_row[-1]
        )


def test_models_handle_minimal_history(spark):
    orders = [
        order("O-1", day="2022-12-01"),
        order("O-2", "C-2", day="2022-12-01"),
        order("O-now"),
    ]
    order_items = [("O-1", "P-1", -5), ("O-2", "P-1", -3), ("O-2", "P-2", -2)]
    star = make_star(spark, orders, order_items, ["C-1", "C-2"], ["P-1", "P-2"])
    assert all(
        0 < row.risk < 1 and row.churned for row in churn.churn_risk(star).collect()
    )
    assert {
        row.predicted_revenue for row in value.customer_value_forecast(star).collect()
    } == {0}
    assert {row.cluster for row in clusters.customer_clusters(star).collect()} == {0}
    assert forecast.revenue_forecast(star).isEmpty()
    assert to_multiset(
        recommend.product_recommendations(star, passes=0)
    ) == to_multiset([("C-1", 1, "P-2")])


def make_monthly_sales(spark, amount_fn):
    """Build a star schema with four years of month-end orders worth ``amount_fn(year, month)``."""
    months = [(year, month) for year in range(2021, 2025) for month in range(1, 13)]
    sales_by_date = {
        f"{y}-{m:02}-{monthrange(y, m)[1]}": amount_fn(y, m) for y, m in months
    }
    return make_star(
        spark,
        [order(d, day=d) for d in sales_by_date],
        [(d, "P-1", x) for d, x in sales_by_date.items()],
    )


def collect_forecasts(star, **options):
    forecast_df = forecast.revenue_forecast(star, **options).where(
        "region_name = 'East'"
    )
    return collect_as_dict(forecast_df, "month_start", "forecast_revenue")


def test_forecast_preserves_seasonal_peak_absent_from_other_series(spark):
    seasonal = make_monthly_sales(spark, lambda _, month: 2000 if month == 12 else 100)
    flat = make_monthly_sales(spark, lambda *_: 500)
    west_order_id = F.expr("'W' || order_id")
    west_orders = flat.orders.withColumns(
        {"order_id": west_order_id, "region_id": F.lit(4)}
    )
    combined = seasonal.replace(
        orders=seasonal.orders.union(west_orders),
        order_items=seasonal.order_items.union(
            flat.order_items.withColumn("order_id", west_order_id)
        ),
    )
    for star in (seasonal, combined):
        forecasts = collect_forecasts(star)
        assert len(forecasts) == 24
        assert forecasts == pytest.approx(
            {m: 2000 if m.month == 12 else 100 for m in forecasts}, rel=0.01
        )


def test_outlier_month_does_not_affect_trend_or_seasonality(spark):
    star = make_monthly_sales(
        spark, lambda *year_month: 50_000 if year_month == (2023, 5) else 100
    )
    assert list(collect_forecasts(star).values()) == pytest.approx([100] * 24)
    assert max(collect_forecasts(star, one_off_factor=float("inf")).values()) > 10_000


def test_consistently_high_value_customer_is_not_treated_as_outlier(spark):
    amounts = {f"C-{n}": 50 + n for n in range(100)} | {"C-large": 100_000}
    days = [
        f"{year}-{month:02}-15" for year in range(2021, 2025) for month in (2, 5, 8, 11)
    ]
    orders = [
        order(f"{customer_id}{day}", customer_id, day)
        for customer_id in amounts
        for day in days
    ]
    order_items = [
        (order_id, "P-1", amounts[customer_id]) for order_id, customer_id, *_ in orders
    ]
    star = make_star(
        spark, orders, [*order_items, (f"C-0{days[9]}", "P-1", 9_000_000)], amounts
    )
    predicted = collect_as_dict(
        value.customer_value_forecast(star), "customer_id", "predicted_revenue"
    )
    assert predicted["C-large"] == pytest.approx(400_000, rel=0.1)
    assert predicted["C-0"] < 4_000
