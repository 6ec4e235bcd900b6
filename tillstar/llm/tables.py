"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def documents_path(data_dir: str) -> str:
    return f"{data_dir}/documents.parquet"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents: ``doc_id``, ``text``, ``lang``, ``source`` and any additional columns."""
    return spark.read.parquet(documents_path(data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``quality`` and ``toxic`` labels (0, 1 or null) for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
