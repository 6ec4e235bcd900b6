"""Point-in-time customer features and labels built from order history."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.functions.money import zero_if_null
from tillstar.operators.facts import latest_order_date, order_totals, filter_by_parent
from tillstar.sources.scratch import materialize
from tillstar.star import Star

DAYS_PER_YEAR = 365
# An order's weight in a customer's momentum decays to 1/e over this many days.
MOMENTUM_DAYS = 120
# Prior strength, in orders, for shrinking a customer's mean order value toward the global mean.
PRIOR_ORDERS = 5
# Shrinkage is reduced once a customer's mean differs from the global mean by this many standard
# errors, on a log scale.
SHRINKAGE_Z_THRESHOLD = 3
OUTLIER_FACTOR = 20.0


def order_history(star: Star) -> DataFrame:
    """Return known customers' orders with revenue and ``age`` in days before the latest order."""
    return order_totals(
        star.order_items, filter_by_parent(star.orders, star, "customers")
    ).select(
        "customer_id",
        F.datediff(latest_order_date(star), "order_date").alias("age"),
        "revenue",
    )


def build_customer_snapshots(
    history: DataFrame, days_ago: Sequence[int], horizon: int
) -> DataFrame:
    """Return one row per cutoff in ``days_ago`` and customer who had ordered by that cutoff.

    ``next_orders`` and ``next_revenue`` cover the following ``horizon`` days. All other columns
    depend only on orders up to the cutoff.
    """
    up_to_cutoff = "age >= 0"
    in_prior_year = f"age BETWEEN 0 AND {DAYS_PER_YEAR - 1}"
    in_horizon = f"age BETWEEN {-horizon:d} AND -1"
    return materialize(
        history.withColumn("days_ago", F.explode(F.lit(sorted(set(days_ago)))))
        .withColumn("age", F.expr("age - days_ago"))
        .groupBy("customer_id", "days_ago")
        .agg(
            F.expr(f"min(if({up_to_cutoff}, age, NULL))").alias("recency_days"),
            F.max("age").alias("tenure_days"),
            F.expr(f"count_if({up_to_cutoff})").alias("orders"),
            F.expr(f"count_if({in_prior_year})").alias("prior_orders"),
            zero_if_null(f"sum(if({in_prior_year}, revenue, NULL))").alias(
                "prior_revenue"
            ),
            F.expr(f"sum(if({in_prior_year}, exp(-age / {MOMENTUM_DAYS}), 0))").alias(
                "momentum"
            ),
            F.expr(f"count_if({in_horizon})").alias("next_orders"),
            zero_if_null(f"sum(if({in_horizon}, revenue, NULL))").alias("next_revenue"),
        )
        .filter("orders > 0")
    )


def estimate_order_values(
    history: DataFrame, days_ago: int, outlier_factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Estimate each customer's ``order_value`` from orders up to the ``days_ago`` cutoff.

    Estimates from few orders are shrunk toward the global mean unless they differ significantly
    from it, so an account with consistently large orders stays near its own mean. A single outlier
    is a poor predictor, so each customer's largest order is capped at ``outlier_factor`` times the
    greater of the mean of their other orders and the typical order value across all customers.
    Pass infinity to disable the cap.
    """
    customer_stats = materialize(
        history.filter(F.col("age") >= days_ago)
        .selectExpr("customer_id", "greatest(double(revenue), 0) AS value")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("orders"),
            F.max("value").alias("largest"),
            F.expr("sum(value) - max(value)").alias("others"),
            F.expr("sum(log1p(value))").alias("logs"),
            F.expr("sum(pow(log1p(value), 2))").alias("squared_logs"),
        )
    )

    def mean_per_order(df: DataFrame, column: str) -> Column:
        return df.selectExpr(f"sum({column}) / sum(orders)").scalar()

    log_mean = mean_per_order(customer_stats, "logs")
    log_variance = F.greatest(
        mean_per_order(customer_stats, "squared_logs") - log_mean**2, F.lit(0)
    )
    baseline = F.greatest(
        F.expr("try_divide(others, orders - 1)"), F.exp(log_mean + log_variance / 2)
    )
    capped = customer_stats.withColumn(
        "spent", F.col("others") + F.least("largest", outlier_factor * baseline)
    )
    scaled_squared_deviation = (F.col("orders") - 1) * (
        F.expr("logs / orders") - log_mean
    ) ** 2
    shrinkage = F.least(
        PRIOR_ORDERS / (F.col("orders") + PRIOR_ORDERS),
        F.try_divide(SHRINKAGE_Z_THRESHOLD**2 * log_variance, scaled_squared_deviation),
    )
    estimate = shrinkage * mean_per_order(capped, "spent") + (1 - shrinkage) * F.expr(
        "spent / orders"
    )
    return capped.select("customer_id", estimate.alias("order_value"))


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the SQL expressions in ``features`` into an MLlib feature vector column."""
    feature_cols = {
        f"_feature_{index}": F.expr(feature) for index, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols)).drop(*feature_cols)


def linear_score(model, features: Sequence[str]) -> Column:
    """Convert a fitted linear model to a native column expression that supports Spark codegen."""
    weights = map(float, model.coefficients)
    terms = (weight * F.expr(feature) for weight, feature in zip(weights, features))
    return sum(terms, F.lit(model.intercept))
