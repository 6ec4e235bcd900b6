"""Scratch folders on storage shared by all executors."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillstar.session import run_in_parallel
from tillstar.sources.files import (
    escape_glob,
    make_temporary_folder,
    short_lived_folder,
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillstar-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, label: str) -> str:
    """Return a unique path for results that outlive the application."""
    return f"{get_shared_root(spark)}/tillstar-{label}-{uuid.uuid4().hex}"


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application ends."""
    return make_temporary_folder(spark, get_shared_root(spark))


def temporary_workspace(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide an empty folder for large intermediate tables, deleted when the context exits."""
    return short_lived_folder(spark, get_shared_root(spark))


def materialize(rows: DataFrame, within: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back to avoid recomputation.

    The table survives executor loss. Unlike an RDD checkpoint, it supports column pruning and
    gives Spark accurate size statistics for choosing a join strategy. It is kept until the
    application ends, or until the :func:`temporary_workspace` passed as ``within`` exits.
    """
    spark = rows.sparkSession
    path = f"{within or make_scratch_folder(spark)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """:func:`materialize` independent tables in parallel."""
    return run_in_parallel(
        tables[0].sparkSession, [partial(materialize, df) for df in tables]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
