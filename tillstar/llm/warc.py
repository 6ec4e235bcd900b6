"""WARC archives (ISO 28500): write pages with revisit records, and read archives as chunk rows."""

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.files import BUFFER_BYTES, FileFactory, list_files, write_files
from tillstar.operators.prefilter import bloom_anti_join
from tillstar.operators.skew import lookup_join
from tillstar.sources.scratch import materialize
from tillstar.workers import resolve_arrow_path, distribute_package

CHUNK_BYTES = 64 << 10
CHUNKS_SCHEMA = (
    "archive string, record_id string, chunk_no long, is_last boolean, data binary, "
    "bytes_so_far long, digest_so_far string, headers map<string, string>"
)
MAX_HEADER_BYTES = 16 << 20

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES, _BATCH_ROWS = 4 << 20, 2000


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id``, ``url`` and ``html`` row to new archives in ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisit records with no payload. Each record is a
    separate gzip member, and files roll over after ``archive_bytes``. Returns each ``file`` and its
    ``n_records``.

    Null html is treated as empty. A null URL becomes ``about:blank``, and whitespace and control
    characters in a URL become ``%20``. A page with a null id is always a response. Duplicate rows
    are all written, with the same record id. Payloads can be any length and are compressed in
    chunks. Other columns are ignored, and empty input writes no files.
    """
    pages = _with_record_metadata(pages)
    metadata = materialize(pages.drop("payload"))
    dedup_candidates = metadata.where(
        f"size >= {min_revisit_bytes:d} AND page_id IS NOT NULL"
    )
    originals = materialize(
        dedup_candidates.groupBy("digest")
        .agg(
            F.expr("min(struct(page_id, record_id, uri)) AS original"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    revisits = materialize(
        lookup_join(dedup_candidates, originals, "digest", "page_id").where(
            "record_id != original.record_id"
        )
    )

    date = F.lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    response_header = _build_record_header("response", date, F.col("size"), {})
    revisit_fields = {
        "WARC-Profile": F.lit(_REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": date,
    }
    records = (
        bloom_anti_join(pages, revisits, "page_id", "record_id")
        .select(response_header.alias("head"), "payload")
        .union(
            revisits.select(
                _build_record_header("revisit", date, F.lit(0), revisit_fields),
                F.lit(b""),
            )
        )
    )
    return write_files(
        records,
        folder,
        lambda batches, create_file: _write(batches, create_file, archive_bytes),
        "file string, n_records long",
    )


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read ``.warc`` and ``.warc.gz`` payloads as one row per ``record_id`` and ``chunk_no``.

    Each row holds up to ``chunk_bytes`` of ``data``, plus the payload's cumulative length and
    SHA-256. Archives are streamed, so a record never has to fit in memory. Every record has a final
    chunk flagged ``is_last``, even if its payload is empty. Only that chunk contains the record's
    ``headers``, with lowercase keys. For HTTP messages, the payload is the body as stored. A
    truncated or malformed archive raises an error that includes its path.
    """
    distribute_package(spark)
    schema = to_arrow_schema(StructType.fromDDL(CHUNKS_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            for row in stream_archive(archive, chunk_bytes):
                rows.append(row)
                buffered_bytes += len(row["data"])
                if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return list_files(spark, path).mapInArrow(read_partition, CHUNKS_SCHEMA)


def describe_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in ``chunks``, resolving revisits to their original records.

    ``payload_bytes`` and ``payload_digest`` are computed from the stored payload, and are null for
    a revisit whose original is missing. ``intact`` indicates whether the digest matches the header,
    and is null if the header has no hexadecimal SHA-256. ``refers_to`` is a ``page_id``.
    """

    def get_header(name: str) -> Column:
        return F.try_element_at("headers", F.lit(f"warc-{name}"))

    expected_digest = F.regexp_substr(
        F.lower(get_header("payload-digest")), F.lit("(?<=^sha256:)[0-9a-f]{64}$")
    )
    page_id = get_header("page-id").try_cast("long")
    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            get_header("type").alias("record_type"),
            get_header("target-uri").alias("url"),
            F.when(get_header("type") == "revisit", get_header("refers-to")).alias(
                "original_id"
            ),
            expected_digest.alias("stated_digest"),
            F.struct(page_id.alias("page_id"), "bytes_so_far", "digest_so_far").alias(
                "own"
            ),
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min("own").alias("payload")
    )
    resolved_revisits = lookup_join(
        records.where(is_revisit), originals, "original_id", "record_id", "left"
    )
    return resolved_revisits.unionByName(
        non_revisits.withColumn("payload", F.col("own"))
    ).select(
        "own.page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.digest_so_far").alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("payload.page_id")).alias("refers_to"),
        (F.col("stated_digest") == F.col("payload.digest_so_far")).alias("intact"),
        "record_id",
        "url",
    )


def stream_archive(archive: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Yield the :func:`read_chunks` rows for a single archive."""
    filesystem, path = resolve_arrow_path(archive)
    with filesystem.open_input_stream(path, None, BUFFER_BYTES) as file:
        stream = (
            gzip.GzipFile(fileobj=file)
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while line := stream.readline(MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record_chunks(stream, archive, chunk_bytes)
                elif line.strip():
                    raise ValueError("a record does not start with a WARC version")
        except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{archive} is damaged: {error}") from error


def _with_record_metadata(pages: DataFrame) -> DataFrame:
    """Derive each page's URI, payload, size, digest and record id.

    Record ids are name-based UUIDs, so they are stable across task retries.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    uri = F.regexp_replace(
        F.nullif(F.col("url").cast("string"), F.lit("")), r"[\x00-\x20]", "%20"
    )
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(uri, F.lit("about:blank")).alias("uri"),
        payload.alias("payload"),
        F.length(payload).cast("long").alias("size"),
        F.sha2(payload, 256).alias("digest"),
    )
    record_hash = F.sha2(F.concat_ws(" ", "page_id", "uri", "digest"), 256)
    uuid_format = ("^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>")
    return pages.withColumn("record_id", F.regexp_replace(record_hash, *uuid_format))


def _build_record_header(
    record_type: str,
    date: Column,
    stored_bytes: Column,
    extra_fields: dict[str, Column],
) -> Column:
    """Build the WARC and HTTP headers that precede a record's payload, omitting null fields."""
    http_header = F.format_string(_HTTP_HEADER_TEMPLATE, "size")
    fields = {
        "WARC-Type": F.lit(record_type),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        **extra_fields,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header) + stored_bytes,
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_header).cast(
        "binary"
    )


def _write(
    batches: Iterator[pa.RecordBatch], create_file: FileFactory, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = chain.from_iterable(
        zip(batch["head"], batch["payload"]) for batch in batches
    )
    for first_record in records:
        file_name, stream = create_file(".warc.gz")
        with stream:
            for n_records, (header, payload) in enumerate(
                chain([first_record], records), 1
            ):
                compressor = zlib.compressobj(level=3, wbits=16 + zlib.MAX_WBITS)
                data = memoryview(payload.as_buffer())
                chunks = (
                    data[offset : offset + CHUNK_BYTES]
                    for offset in range(0, len(data), CHUNK_BYTES)
                )
                for chunk in chain([header.as_py()], chunks, [b"\r\n\r\n"]):
                    stream.write(compressor.compress(chunk))
                stream.write(compressor.flush())
                if stream.tell() >= archive_bytes:
                    break
        yield pa.record_batch({"file": [file_name], "n_records": [n_records]})


def _read_record_chunks(
    stream: BinaryIO, archive: str, chunk_bytes: int
) -> Iterator[dict]:
    """Yield one record's chunk rows. ``stream`` must be positioned just after the version line."""
    headers, _ = _read_fields(stream, MAX_HEADER_BYTES)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no length")
    payload_bytes = int(headers["content-length"])
    if headers.get("content-type", "").startswith("application/http"):
        payload_bytes -= _read_fields(stream, min(payload_bytes, MAX_HEADER_BYTES))[1]

    digest = hashlib.sha256()
    for chunk_no, start in enumerate(range(0, max(payload_bytes, 1), chunk_bytes)):
        stop = min(start + chunk_bytes, payload_bytes)
        data = stream.read(stop - start)
        if len(data) < stop - start:
            raise EOFError("a record is cut off")
        digest.update(data)
        yield {
            "archive": archive,
            "record_id": headers.get("warc-record-id"),
            "chunk_no": chunk_no,
            "is_last": stop == payload_bytes,
            "data": data,
            "bytes_so_far": stop,
            "digest_so_far": digest.hexdigest(),
            "headers": list(headers.items()) if stop == payload_bytes else None,
        }


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Parse headers up to an empty line or ``max_bytes``, returning the fields and the byte count."""
    fields, name, bytes_read = {}, "", 0
    while True:
        raw_line = stream.readline(max_bytes - bytes_read)
        bytes_read += len(raw_line)
        line = raw_line.decode(errors="replace").rstrip("\r\n")
        if not line:
            return fields, bytes_read
        if line[0] in " \t" and fields:
            fields[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip(" \t")
