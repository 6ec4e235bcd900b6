"""Write files of any format from tasks without exposing output of failed or duplicate attempts."""

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tillstar.sources.files import make_folder, qualify_path
from tillstar.sources.scratch import materialize
from tillstar.workers import resolve_arrow_path, distribute_package

# Takes a file suffix and returns the new file's name and output stream.
FileFactory = Callable[[str], tuple[str, pa.NativeFile]]
Writer = Callable[[Iterator[pa.RecordBatch], FileFactory], Iterator[pa.RecordBatch]]

BUFFER_BYTES = 1 << 20
# Spark readers ignore files with this prefix.
_TEMP_FILE_PREFIX = "_"


def write_files(df: DataFrame, folder: str, writer: Writer, schema: str) -> DataFrame:
    """Add files to ``folder``. ``writer`` yields one row of ``schema`` per completed ``file``.

    Files are written under hidden temporary names, and only those reported by committed task
    attempts are renamed to their final names. Returns the manifest of reported rows.
    """
    spark = df.sparkSession
    distribute_package(spark)
    folder = qualify_path(spark, make_folder(spark, folder))
    create_file = partial(_create_temp_file, folder)
    manifest = materialize(
        df.mapInArrow(lambda batches: writer(batches, create_file), schema)
    )
    committed = manifest.select("file").mapInArrow(
        partial(_commit_files, folder), "file string"
    )
    committed.write.format("noop").mode("append").save()
    return manifest


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path`` and ``length`` of files at a path or glob, in similarly sized partitions."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def _create_temp_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    filesystem, path = resolve_arrow_path(folder)
    name = f"part-{uuid.uuid4().hex}{suffix}"
    return name, filesystem.open_output_stream(
        f"{path}/{_TEMP_FILE_PREFIX}{name}", None, BUFFER_BYTES
    )


def _commit_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(folder)
    for batch in batches:
        for name in batch["file"].to_pylist():
            if filesystem.get_file_info(f"{path}/{name}").type == fs.FileType.NotFound:
                filesystem.move(f"{path}/{_TEMP_FILE_PREFIX}{name}", f"{path}/{name}")
        yield batch
