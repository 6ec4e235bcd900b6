"""Forecast revenue per customer over a one-year horizon."""

from pyspark.ml.regression import LinearRegression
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
from tillstar.sources.scratch import materialize
from tillstar.star import Star

# Above roughly this many orders a year, a customer's order rate is more predictive than momentum.
STEADY_ORDERS = 20
FEATURES = (
    f"momentum * {STEADY_ORDERS} / (prior_orders + {STEADY_ORDERS})",
    f"prior_orders / (prior_orders + {STEADY_ORDERS}) * prior_orders",
)


def customer_value_forecast(
    star: Star, days_ago: int = DAYS_PER_YEAR, outlier_factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Predict each customer's revenue for the year after the ``days_ago`` cutoff.

    The prediction uses only orders up to the cutoff. It multiplies an order count, from a model
    trained on the preceding year, by the customer's expected order value from
    :func:`~tillstar.models.history.estimate_order_values`. ``days_ago=0`` predicts the coming year.
    """
    history = materialize(order_history(star))
    snapshots = build_customer_snapshots(
        history, [days_ago, days_ago + DAYS_PER_YEAR], DAYS_PER_YEAR
    )
    predicted_orders = _fit_order_counts(snapshots.filter(F.col("days_ago") > days_ago))
    return (
        snapshots.filter(F.col("days_ago") == days_ago)
        .join(estimate_order_values(history, days_ago, outlier_factor), "customer_id")
        .select(
            "customer_id",
            "prior_revenue",
            F.col("next_revenue").alias("actual_revenue"),
            F.greatest(predicted_orders * F.col("order_value"), F.lit(0.0)).alias(
                "predicted_revenue"
            ),
        )
    )


def _fit_order_counts(snapshots: DataFrame) -> Column:
    """Fit order counts by weighted least squares and return the prediction expression.

    The weights prevent the largest accounts from dominating the fit.
    """
    active = snapshots.filter("prior_orders > 0")
    if active.filter("next_orders > 0").isEmpty():
        return F.col("prior_orders")
    training_data = with_features(active, FEATURES).selectExpr(
        "features", "double(next_orders) AS label", "1 / (1 + prior_orders) AS weight"
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    model = regression.fit(training_data)
    if not any(model.coefficients):
        # MLlib drops zero-variance features, e.g. when all customers order at the same rate.
        return (
            F.col("prior_orders")
            * active.selectExpr("avg(next_orders / prior_orders)").scalar()
        )
    return linear_score(model, FEATURES)
