"""Predict customer churn and estimate the return on win-back campaigns."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.models.history import (
    OUTLIER_FACTOR,
    DAYS_PER_YEAR,
    linear_score,
    order_history,
    build_customer_snapshots,
    estimate_order_values,
    with_features,
)
from tillstar.operators.rfm import AT_RISK, customer_rfm
from tillstar.sources.scratch import materialize
from tillstar.star import Star

FEATURES = (
    f"recency_days / {DAYS_PER_YEAR}",
    "log1p(recency_days)",
    "log1p(prior_orders)",
    "log1p(momentum)",
    "int(orders = 1)",
    # Expected number of orders since the last one, at the customer's historical order rate.
    "log1p(recency_days * orders / (tenure_days - recency_days + 30))",
)


def churn_risk(star: Star, horizon_days: int = 180, days_ago: int = 180) -> DataFrame:
    """Predict each customer's probability of not ordering within ``horizon_days``, as of ``days_ago``.

    Predictions use no data after that cutoff. ``churned`` is the observed outcome, and is null if
    the horizon has not elapsed and no order has been placed. ``days_ago=0`` scores current customers.
    """
    scored = _score(order_history(star), horizon_days, days_ago)
    outcome = F.when(F.col("next_orders") > 0, False).when(
        F.lit(days_ago >= horizon_days), True
    )
    return scored.select(
        "customer_id", "recency_days", outcome.alias("churned"), "risk"
    )


def win_back_campaign_return(
    star: Star,
    horizon_days: int = 180,
    odds_lift: float = 1.5,
    margin: float = 0.3,
    contact_cost: float = 2.0,
    outlier_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Estimate the profit from contacting each At Risk customer, and flag the profitable ones.

    The baseline return probability and the order value are learned from history. A contact is
    assumed to multiply the odds of another order by ``odds_lift``, which can be calibrated on past
    campaigns (:mod:`tillstar.operators.campaigns`). Only the uplift is attributed to the campaign.
    """
    history = materialize(order_history(star))
    targets = customer_rfm(star).filter(F.col("rfm_segment") == AT_RISK)
    baseline_prob = 1 - F.col("risk")
    contacted_prob = (
        odds_lift * baseline_prob / (odds_lift * baseline_prob + F.col("risk"))
    )
    incremental_revenue = (contacted_prob - baseline_prob) * F.col("order_value")
    profit = margin * incremental_revenue - contact_cost
    return (
        targets.join(
            _score(history, horizon_days, 0).select("customer_id", "risk"),
            "customer_id",
        )
        .join(estimate_order_values(history, 0, outlier_factor), "customer_id")
        .select(
            "customer_id",
            "recency_days",
            "frequency",
            "monetary",
            baseline_prob.alias("return_probability"),
            contacted_prob.alias("return_probability_if_contacted"),
            F.col("order_value").alias("expected_order_value"),
            incremental_revenue.alias("expected_extra_revenue"),
            profit.alias("expected_profit"),
            (profit > 0).alias("contact"),
        )
    )


def _score(history: DataFrame, horizon_days: int, days_ago: int) -> DataFrame:
    """Score churn risk, training on the last complete horizon and the same season a year earlier."""
    train_cutoffs = [
        days_ago + horizon_days,
        days_ago + max(horizon_days, DAYS_PER_YEAR),
    ]
    snapshots = build_customer_snapshots(
        history, [days_ago, *train_cutoffs], horizon_days
    )
    risk = _fit_return_probability(snapshots.filter(F.col("days_ago") > days_ago))
    return snapshots.filter(F.col("days_ago") == days_ago).withColumn("risk", risk)


def _fit_return_probability(train_snapshots: DataFrame) -> Column:
    examples = train_snapshots.withColumn("label", F.expr("double(next_orders = 0)"))
    n_examples, n_churned = examples.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    if n_churned in (0, n_examples):
        return F.lit((n_churned + 1) / (n_examples + 2))
    model = LogisticRegression(regParam=0.001, tol=1e-5).fit(
        with_features(examples, FEATURES)
    )
    return 1 / (1 + F.exp(-linear_score(model, FEATURES)))
