"""Test catalog views and collation-aware views."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset
from tillstar.operators.kpis import regional_sales_collated
from tillstar.sources.tables import read_star

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


def test_collated_regional_sales_metrics_are_case_insensitive(spark, awkward_dir):
    def compute_metrics(transform):
        star = read_star(spark, awkward_dir)
        text_columns = {
            c: transform(F.expr(f"'ßⅳ' || {c}"))
            for c in ("order_id", "customer_id", "state")
        }
        items_df = star.order_items.withColumn("order_id", F.expr("'ßⅳ' || order_id"))
        transformed_star = star.replace(
            orders=star.orders.withColumns(text_columns), order_items=items_df
        )
        return to_multiset(regional_sales_collated(transformed_star).drop("state"))

    assert (
        compute_metrics(F.upper)
        == compute_metrics(lambda text: text)
        != to_multiset([])
    )
