"""Package distribution and file system access for Python code running on executors."""

import io
import uuid
import zipfile
from collections.abc import Iterable
from pathlib import Path
from threading import Lock
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

from tillstar.sources.files import write_bytes_atomically, qualify_path
from tillstar.sources.scratch import make_scratch_folder

_ARCHIVE = "tillstar-workers.zip"
_DISTRIBUTION_LOCK = Lock()

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on executors, whether or not it is installed there."""
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if not any(name.endswith(_ARCHIVE) for name in sc.listFiles):
            path = qualify_path(spark, f"{make_scratch_folder(spark)}/{_ARCHIVE}")
            write_bytes_atomically(spark, path, _zip_package())
            sc.addPyFile(path)


def resolve_arrow_path(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Spark path or URI to an Arrow file system and path."""
    scheme, _, rest = location.partition(":")
    if location.startswith("/"):
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )


def write_file_atomically(folder: str, filename: str, chunks: Iterable[bytes]) -> None:
    """Write to a hidden staging file, then rename it to ``filename``.

    Readers never see a partial file, and task retries are idempotent.
    """
    filesystem, path = resolve_arrow_path(folder)
    staging_path = f"{path}/.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    filesystem.move(staging_path, f"{path}/{filename}")


def _zip_package() -> bytes:
    package_root = Path(__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_root.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_root.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
