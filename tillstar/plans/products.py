"""Product performance and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.operators import baskets, products
from tillstar.operators.cleaning import clean_sales
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import read_feed, read_star, sized_star


def top_n_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue in each category."""
    return products.top_n_products(read_star(spark, data_dir), n)


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Return pairs of products bought together, with confidence and lift."""
    with sized_star(spark, data_dir) as star:
        return materialize(baskets.product_pairs(star, min_orders))


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Find frequent itemsets of any size among products ordered together."""
    with sized_star(spark, data_dir) as star:
        return baskets.frequent_baskets(star, min_orders, min_share)


def product_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the feed's product IDs into connected components linked by shared product names."""
    return products.product_alias_groups(clean_sales(read_feed(spark, data_dir)))
