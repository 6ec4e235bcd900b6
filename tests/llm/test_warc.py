"""Tests for reading and writing WARC archives. All pages and corrupt archives are synthetic."""

import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from tests.llm.corpus import pages, generate_words, with_clashing_columns
from tests.support import to_multiset
from tillstar.llm.files import list_files, write_files
from tillstar.llm.warc import (
    describe_records,
    read_chunks,
    stream_archive,
    write_archives,
)

PAGE = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 10


def make_warc_record(record_id, block, *headers):
    lines = [
        "WARC/1.0",
        f"warc-record-id: <{record_id}>",
        *headers,
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def test_records_follow_warc_format_and_revisits_omit_payload(spark, tmp_path):
    pages_df = pages(
        spark, [(2, "http://b.test/", PAGE), (1, "http://a.test/x y\r\n", PAGE)]
    )
    captured_at = datetime(2025, 1, 2, tzinfo=UTC)
    write_archives(pages_df, str(tmp_path), archive_bytes=1, captured_at=captured_at)
    records_by_type = {}
    for path in tmp_path.iterdir():
        header, _, body = gzip.decompress(path.read_bytes()).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-02T00:00:00Z")
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        records_by_type[fields["WARC-Type"]] = (
            fields,
            body[:-4].partition(b"\r\n\r\n")[2],
        )
    (response, payload), (revisit, revisit_payload) = (
        records_by_type["response"],
        records_by_type["revisit"],
    )
    assert (payload, revisit_payload) == (PAGE.encode(), b"")
    assert response["WARC-Target-URI"] == "http://a.test/x%20y%20%20"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == f"sha256:{hashlib.sha256(payload).hexdigest()}"
    )


def test_chunks_reassemble_payload_and_include_running_digest(spark, tmp_path):
    html = " é ".join(generate_words(1, 100_000))
    write_archives(pages(spark, [(1, "http://a.test/", html)]), str(tmp_path))
    chunks = (
        read_chunks(spark, str(tmp_path), chunk_bytes=100_001)
        .orderBy("chunk_no")
        .collect()
    )
    reassembled = b""
    for index, chunk in enumerate(chunks):
        reassembled += chunk.data
        assert len(chunk.data) <= 100_001
        assert (chunk.chunk_no, chunk.is_last) == (index, index == len(chunks) - 1)
        assert chunk.bytes_so_far == len(reassembled)
        assert chunk.digest_so_far == hashlib.sha256(reassembled).hexdigest()
    assert reassembled == html.encode()


def test_large_record_streams_with_bounded_memory(tmp_path):
    path = tmp_path / "huge.warc.gz"
    path.write_bytes(gzip.compress(make_warc_record("huge", bytes(50_000_000)), 1))
    tracemalloc.start()
    total_bytes = sum(len(chunk["data"]) for chunk in stream_archive(str(path)))
    peak_memory = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert total_bytes == 50_000_000 and peak_memory < 2_000_000


def test_handles_edge_case_rows(spark, tmp_path):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "u", PAGE),
        *[(3, "u", PAGE), (4, None, PAGE)] * 2,
    ]
    output_dir = str(tmp_path / "new folder")
    write_archives(with_clashing_columns(pages(spark, rows)), output_dir)
    records = describe_records(read_chunks(spark, output_dir)).filter("intact")
    size = len(PAGE.encode())
    assert to_multiset(
        records.select("page_id", "payload_bytes", "record_type", "refers_to")
    ) == to_multiset(
        [
            (1, 0, "response", None),
            (2, 0, "response", None),
            (None, size, "response", None),
        ]
        + [(3, size, "response", None), (4, size, "revisit", 3)] * 2
    )


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(
        make_warc_record(
            "info", b"a: b\r\n\r\nc", "WARC-Type: warcinfo", "Note: folded", "\tline"
        )
        + make_warc_record(
            "lost", b"", "WARC-Type: revisit", "WARC-Refers-To: <elsewhere>"
        )
        + make_warc_record(
            "bad",
            b"x",
            "WARC-Type: resource",
            f"WARC-Payload-Digest: sha256:{'0' * 64}",
        )
    )
    records = describe_records(read_chunks(spark, str(tmp_path), chunk_bytes=3))
    assert to_multiset(
        records.select("record_id", "payload_bytes", "intact")
    ) == to_multiset([("<info>", 9, None), ("<lost>", None, None), ("<bad>", 1, False)])


@pytest.mark.parametrize(
    "content", [make_warc_record("cut", b"payload")[:-8], b"hello", b"WARC/1.1\r\n\r\n"]
)
def test_corrupt_archive_error_includes_file_name(tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(ValueError, match="damaged.warc"):
        list(stream_archive(str(tmp_path / "damaged.warc")))


def test_uncommitted_files_are_not_listed(spark, tmp_path):
    def write_partition(batches, create_file):
        for content in (b"abandoned attempt", b"final"):
            name, stream = create_file(".bin")
            with stream:
                stream.write(content)
        for _ in batches:
            yield pa.record_batch({"file": [name]})

    write_files(spark.range(0, 1, 1, 1), str(tmp_path), write_partition, "file string")
    assert [row.length for row in list_files(spark, str(tmp_path)).collect()] == [5]
