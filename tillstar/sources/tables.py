"""Readers for a data folder of Parquet tables.

``star_<table>.parquet``
    the five tables of the star schema;
``order_extract.parquet``
    the feed: new and corrected order lines as raw strings, delivered at least once;
``extract_files.parquet``
    an archive of CSV exports, one row per file;
``campaign_contacts.parquet``
    the customers in the treatment and control groups of past win-back campaigns.

Schemas are explicit rather than inferred, which saves a Spark job per table.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillstar.functions.text import quote_sql
from tillstar.schema import CELLS, DEFAULT_REGIONS, TABLES, to_ddl
from tillstar.session import sized_for
from tillstar.sources.store import TableStore
from tillstar.star import Star

FEED_SCHEMA = to_ddl(
    {
        "record_no": "bigint",
        "received_at": "timestamp_ltz",
        **dict.fromkeys(CELLS, "string"),
    }
)
ARCHIVE_SCHEMA = "file_id bigint, file_name string, content string"
CONTACTS_SCHEMA = (
    "contact_id bigint, campaign string, customer_id string, contact_date date, "
    "control_group boolean, cost decimal(12,4)"
)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star tables from a data folder or from a table store written by a load."""
    store = TableStore(spark, data_dir)
    if store.version:
        return store.star()
    return Star(**{table: _scan_star_table(spark, data_dir, table) for table in TABLES})


@contextmanager
def sized_star(spark: SparkSession, data_dir: str) -> Iterator[Star]:
    """Yield the result of :func:`read_star`, with partitioning tuned by :func:`sized_for`."""
    star = read_star(spark, data_dir)
    with sized_for(*star.tables().values()):
        yield star


def read_star_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a single star table. A plain data folder does not need to contain the others."""
    store = TableStore(spark, data_dir)
    return (
        store.star()[table]
        if store.version
        else _scan_star_table(spark, data_dir, table)
    )


def _scan_star_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(to_ddl(TABLES[table])).parquet(
        f"{data_dir}/star_{table}.parquet"
    )


def read_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_star_table(spark, data_dir, "regions")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/order_extract.parquet")


def read_export_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        f"{data_dir}/extract_files.parquet"
    )


def read_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CONTACTS_SCHEMA).parquet(
        f"{data_dir}/campaign_contacts.parquet"
    )


def build_region_lookup(
    spark: SparkSession, names: Mapping[int, str] = DEFAULT_REGIONS
) -> DataFrame:
    """Build the regions lookup table from a mapping of ids to names."""
    rows = ", ".join(
        f"({region_id:d}L, {quote_sql(name)})" for region_id, name in names.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS regions(region_id, region_name)")
