"""A Parquet table store with atomic multi-table commits.

Spark commits one write at a time, but a load must update several tables atomically. Every write
goes to a new subfolder, and a versioned JSON manifest lists the subfolders that make up each
table. Publishing the manifest commits the transaction. Files are never overwritten or deleted, so
a failed job leaves the last commit intact and concurrent readers are unaffected.

A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.errors import IncompleteLoadError
from tillstar.operators.prefilter import bloom_anti_join
from tillstar.operators.rows import latest_per_key, union_all
from tillstar.schema import TABLES
from tillstar.session import fits_broadcast, run_in_parallel
from tillstar.sources import files
from tillstar.sources.scratch import new_output_path
from tillstar.star import Star

# Above this limit, a table's upsert patches are compacted into one to keep reads cheap.
MAX_PATCHES = 8
# Tiered compaction of appends: this many parts in one tier are merged into one part in the next.
PARTS_PER_FOLD = 8


class TableStore:
    """The latest committed tables in ``folder``, plus the changes of any open transaction.

    ``notes`` holds metadata that is committed with the tables, such as a job's progress.
    ``replace``, ``append`` and ``upsert`` return the rows they wrote, read back from storage, so
    that downstream steps do not recompute them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._open_latest()

    @contextmanager
    def transaction(self, **notes) -> Iterator[TableStore]:
        """Commit the block's changes and ``notes`` atomically, or roll back on error."""
        try:
            yield self
            manifest = {
                "version": self.version + 1,
                "tables": self._tables,
                "notes": {**self.notes, **notes},
            }
            files.publish_text(
                self.spark, self._commit(manifest["version"]), json.dumps(manifest)
            )
        finally:
            self._open_latest()

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of a table. Later writes do not affect the returned DataFrame."""
        table = self._tables[name]
        base_df = self._scan(name, table["parts"])
        if not table["patches"]:
            return base_df
        patched_keys_df = self._scan(name, table["patches"]).select(*table["key"])
        if fits_broadcast(patched_keys_df):
            unpatched_df = base_df.join(patched_keys_df, table["key"], "left_anti")
        else:
            unpatched_df = bloom_anti_join(base_df, patched_keys_df, *table["key"])
        return unpatched_df.unionByName(self._latest_patches(name)).selectExpr(
            *base_df.columns
        )

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``template_df``'s schema if missing."""
        return self.read(name) if name in self else template_df.limit(0)

    def star(self) -> Star:
        """Read the five star tables. Raise ``IncompleteLoadError`` if any is missing."""
        missing_tables = [table for table in TABLES if table not in self]
        if missing_tables:
            raise IncompleteLoadError(
                f"{self.folder} has no {', '.join(missing_tables)} yet"
            )
        return Star(**{table: self.read(table) for table in TABLES})

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace the entire contents of a table with ``df``."""
        part = self._write(name, df)
        self._tables[name] = {
            "schema": df.schema.jsonValue(),
            "parts": [part],
            "patches": [],
        }
        return self._scan(name, [part])

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Replace several tables, writing them in parallel."""
        run_in_parallel(
            self.spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. In a keyed table, the keys must be new."""
        if name not in self:
            return self.replace(name, df)
        table = self._tables[name]
        part = self._write(name, df)
        table["parts"].append(part)
        table["appends"] = tier_part_count = table.get("appends", 1) + 1
        while tier_part_count % PARTS_PER_FOLD == 0:
            latest_parts = table["parts"][-PARTS_PER_FOLD:]
            table["parts"][-PARTS_PER_FOLD:] = [
                self._write(name, self._scan(name, latest_parts))
            ]
            tier_part_count //= PARTS_PER_FOLD
        return self._scan(name, [part])

    def upsert(self, name: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Insert or update one row per key, without rewriting the whole table."""
        if name not in self:
            return self.replace(name, df)
        table = self._tables[name]
        patch = self._write(name, df)
        table.update(key=list(key), patches=[*table["patches"], patch])
        if len(table["patches"]) > MAX_PATCHES:
            table["patches"] = [self._write(name, self._latest_patches(name))]
        return self._scan(name, [patch])

    def compact(self, name: str) -> None:
        """Rewrite a table that many appends or upserts have fragmented."""
        self.replace(name, self.read(name).hint("rebalance"))

    def folders_in_use(self) -> set[str]:
        """Return the current tables' data folders. Only readers of older commits need the rest."""
        return {
            f"{self.folder}/{part}"
            for table in self._tables.values()
            for part in table["parts"] + table["patches"]
        }

    def _commit(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:012d}.json"

    def _open_latest(self) -> None:
        """Load the latest manifest.

        Versions are contiguous, so an exponential search finds it without listing every commit.
        """
        version, step = 0, 1
        while step:
            found = files.exists(self.spark, self._commit(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        manifest = (
            json.loads(files.read_text(self.spark, self._commit(version)))
            if version
            else {}
        )
        self.version = manifest.get("version", 0)
        self.notes = manifest.get("notes", {})
        self._tables = manifest.get("tables", {})

    def _write(self, name: str, df: DataFrame) -> str:
        part = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.folder}/{part}")
        return part

    def _scan(self, name: str, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return reader.parquet(
            *(files.escape_glob(f"{self.folder}/{part}") for part in parts)
        )

    def _latest_patches(self, name: str) -> DataFrame:
        table = self._tables[name]
        patch_dfs = [self._scan(name, [part]) for part in table["patches"]]
        if len(patch_dfs) == 1:
            return patch_dfs[0]
        value_columns = [
            column for column in patch_dfs[0].columns if column not in table["key"]
        ]
        versioned_dfs = [
            df.withColumn("_patch", F.lit(i)) for i, df in enumerate(patch_dfs)
        ]
        return latest_per_key(
            union_all(versioned_dfs), table["key"], value_columns, ["_patch"]
        )


def open_store(spark: SparkSession, folder: str | None, label: str) -> TableStore:
    """Open the store in ``folder``, or a new store in shared storage if no folder is given."""
    return TableStore(spark, folder or new_output_path(spark, label))
