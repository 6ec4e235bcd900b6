"""Revenue analysis by time period and geography."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import markets, trends
from tillstar.sources.tables import read_star


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and its share of the total, by region and by category."""
    dimensions = {"region": "region_name", "category": "category"}
    return markets.revenue_share(read_star(spark, data_dir), dimensions)


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue, ranked within each year."""
    return trends.seasonality(read_star(spark, data_dir))


def seasonal_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly seasonal index for each sub-category."""
    return trends.seasonal_index(read_star(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue per region, with year-to-date and trailing 28-day metrics."""
    return trends.daily_revenue_trend(read_star(spark, data_dir))


def geography_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue from city to national level, with each row's share of its parent."""
    return markets.geography_drilldown(read_star(spark, data_dir))


def growth_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth and the gap to the national mix per state and category."""
    return markets.growth_opportunities(read_star(spark, data_dir))


def shipping_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment per region and ship mode."""
    return markets.shipping_delay(read_star(spark, data_dir))
