"""Clustering and prediction plans.

By default, predictions are made as of a past date so that they can be backtested against actual
outcomes. Pass ``days_ago=0`` to predict from today.
"""

from pyspark.sql import DataFrame, SparkSession

from tillstar.models import churn, clusters, forecast, recommend, value
from tillstar.sources.tables import read_star, sized_star


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five clusters by recency, frequency and monetary value (RFM)."""
    return clusters.customer_clusters(read_star(spark, data_dir))


def churn_risk(spark: SparkSession, data_dir: str, days_ago: int = 180) -> DataFrame:
    """Predict each customer's probability of placing no orders for six months."""
    with sized_star(spark, data_dir) as star:
        return churn.churn_risk(star, days_ago=days_ago)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, days_ago: int = 365
) -> DataFrame:
    """Predict each customer's revenue over a one-year horizon."""
    return value.customer_value_forecast(read_star(spark, data_dir), days_ago)


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly revenue per region and category for the last and next twelve months."""
    return forecast.revenue_forecast(read_star(spark, data_dir))


def product_recommendations(
    spark: SparkSession, data_dir: str, days_ago: int = 180
) -> DataFrame:
    """Recommend ten new products to each customer, based on similar customers' orders."""
    with sized_star(spark, data_dir) as star:
        return recommend.product_recommendations(star, days_ago=days_ago)


def win_back_campaign_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected profit from contacting each At Risk customer."""
    return churn.win_back_campaign_return(read_star(spark, data_dir))
