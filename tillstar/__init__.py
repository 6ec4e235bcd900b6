"""Sales analytics on Spark: load order lines into a star schema and report on them."""

from tillstar.star import Star

__all__ = ["Star"]
