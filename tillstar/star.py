"""The five star schema tables that every report reads."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession

from tillstar.schema import TABLES


@dataclasses.dataclass(frozen=True)
class Star:
    """The sales star schema: order lines with their orders, customers, products and regions.

    Primary keys are unique and required columns are non-null. Referential integrity is not
    guaranteed, so each report specifies which parent rows a line needs in order to be included.
    """

    regions: DataFrame
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    @property
    def spark(self) -> SparkSession:
        return self.order_items.sparkSession

    def tables(self) -> dict[str, DataFrame]:
        """Return the tables by name, parents before children."""
        return {name: self[name] for name in TABLES}

    def replace(self, **tables: DataFrame) -> Star:
        """Return a copy with the given tables replaced."""
        return dataclasses.replace(self, **tables)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
