import gzip
import io
import random
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from salescast.errors import MissingInputError, SalescastError
from salescast.llm import jobs, jobs_sql, warc
from tests.llm import corpus, plain
from tests.support.compare import assert_matches_sql, assert_same_rows

PAGES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "digest": pa.string(),
    }
)


def build_gzip_member(record_id, payload, level=6):
    header = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id}>\r\nContent-Length: {len(payload)}"
    return gzip.compress(header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n", level)


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 50, "x" * 99
    forged_record = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    long_page = corpus.generate_text(1, 200_000)
    pages = [
        (7, "http://a.example/", large_html, "response", None),
        (9, None, large_html, "revisit", 7),
        (8, "http://b.example/\r\nWARC-Type: forged", large_html, "revisit", 7),
        (8, "http://b.example/", large_html, "revisit", 7),
        (None, "", large_html, "response", None),
        (1, "u", small_html, "response", None),
        (2, "u", small_html, "response", None),
        (-3, "u", None, "response", None),
        (4, "u", "", "response", None),
        (5, "u", forged_record, "response", None),
        (6, "u", long_page, "response", None),
    ]
    data_dir = corpus.write_table(
        tmp_path, "pages", [(*page[:3], "clash") for page in pages], PAGES_SCHEMA
    )
    expected = [
        (page_id, len((html or "").encode()), plain.sha256(html or ""), *rest)
        for page_id, _, html, *rest in pages
    ]
    assert_same_rows(
        jobs.archive_pages(spark, data_dir, str(tmp_path / "my archives")), expected
    )

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes())
        for file in (tmp_path / "my archives").iterdir()
    )
    assert archive_bytes.count(large_html.encode()) == 2


def test_sample_pages_round_trip(spark, small_dir):
    assert_matches_sql(
        jobs.archive_pages(spark, small_dir), jobs_sql.ARCHIVED_RECORDS, small_dir
    )


@pytest.mark.parametrize("split_bytes", [9_001, 70_000, 1 << 24])
def test_reads_each_record_once_for_any_split_size(spark, tmp_path, split_bytes):
    random_bytes = random.Random(0).randbytes
    # An archive nested in an uncompressed record contains gzip members that look like valid top-level records.
    nested_archive = b"".join(
        build_gzip_member(100 + i, random_bytes(700)) for i in range(120)
    )
    payloads = [
        random_bytes(30_000),
        b"\x1f\x8b\x08" * 5_000,
        nested_archive,
        b"",
        *(random_bytes(400) for _ in range(90)),
    ]
    members = [
        build_gzip_member(i, payload, level=0) for i, payload in enumerate(payloads)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(members))

    records_df = warc.read_archives(spark, str(tmp_path), split_bytes)
    assert records_df.rdd.getNumPartitions() == -(
        -sum(map(len, members)) // split_bytes
    )
    assert [
        row.payload for row in sorted(records_df.collect(), key=lambda row: row.offset)
    ] == payloads


def test_record_is_read_by_split_containing_its_first_byte(tmp_path):
    members = [build_gzip_member(i, b"payload") for i in range(3)]
    path = tmp_path / "three.warc.gz"
    size = sum(map(len, members))
    path.write_bytes(b"".join(members))
    split_starts = [
        start
        for start in range(size)
        for _ in warc._read_members_in_range(path.as_uri(), size, start, 1)
    ]
    assert split_starts == [0, len(members[0]), size - len(members[2])]


@pytest.mark.parametrize("damage", ["flipped", "truncated"])
def test_rejects_corrupt_archive(spark, tmp_path, damage):
    data = bytearray(
        b"".join(
            build_gzip_member(i, random.Random(i).randbytes(2_000)) for i in range(100)
        )
    )
    # Deliberately corrupt the archive.
    if damage == "flipped":
        data[110_000] ^= 0xFF
    else:
        del data[-5:]
    (tmp_path / "broken.warc.gz").write_bytes(data)
    with pytest.raises(PythonException, match="broken.warc.gz is damaged"):
        warc.read_archives(spark, str(tmp_path), 50_000).collect()


def test_reads_archives_recursively(spark, tmp_path):
    subdirs = ["", "segments/1/warc", "segments/2", "day=1"]
    for i, subdir in enumerate(subdirs):
        (tmp_path / subdir).mkdir(parents=True, exist_ok=True)
        (tmp_path / subdir / "crawl.warc.gz").write_bytes(
            build_gzip_member(i, subdir.encode())
        )
    assert sorted(
        row.payload.decode()
        for row in warc.read_archives(spark, str(tmp_path)).collect()
    ) == sorted(subdirs)


def test_rejects_whole_file_gzip_after_first_record(tmp_path):
    records = (
        gzip.decompress(build_gzip_member(i, random.Random(i).randbytes(2_000)))
        for i in range(500)
    )
    data = gzip.compress(b"".join(records))
    path = tmp_path / "whole.warc.gz"
    archive = io.BytesIO(data)
    assert warc._decode_member(archive, 0) is None
    assert archive.tell() < len(data) / 50

    path.write_bytes(data)
    with pytest.raises(SalescastError, match="not gzipped record by record"):
        list(warc._read_members_in_range(path.as_uri(), len(data), 0, len(data)))


def test_parses_folded_headers_spanning_multiple_reads():
    target_uri = random.Random(0).randbytes(40_000).hex()
    raw_header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI: {target_uri}\r\nNote: two\r\n\tlines\r\nContent-Length: 4"
    data = gzip.compress(raw_header.encode() + b"\r\n\r\n" * 3)
    expected_headers = {
        "warc-type": "resource",
        "warc-target-uri": target_uri,
        "note": "two lines",
        "content-length": "4",
    }
    assert warc._decode_member(io.BytesIO(data + b"next"), 0) == (
        expected_headers,
        b"\r\n\r\n",
        len(data),
    )


def test_write_is_idempotent_across_failed_and_retried_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        warc.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    pages = pa.RecordBatch.from_pylist(
        [{"page_id": 1, "digest": "0", "url": "u", "payload": b"x", "refers_to": None}]
    )

    def simulate_executor_loss():
        yield pages
        raise ConnectionError("made-up loss of an executor")

    def run_write_task(batches):
        return list(
            warc._write_file(tmp_path.as_uri(), "2024-01-01T00:00:00Z", iter(batches))
        )

    with pytest.raises(ConnectionError):
        run_write_task(simulate_executor_loss())
    assert run_write_task([pages]) == run_write_task([pages])
    assert [
        row.payload for row in warc.read_archives(spark, str(tmp_path)).collect()
    ] == [b"x"]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        jobs.archive_pages(
            spark, corpus.write_table(tmp_path, "pages", [], PAGES_SCHEMA)
        ).collect()
        == []
    )


def test_rejects_non_empty_output_dir_and_missing_input_dir(spark, tmp_path):
    Path(tmp_path, "notes.txt").write_text("mine")
    with pytest.raises(SalescastError, match="already holds files"):
        warc.write_archives(
            spark.createDataFrame(PAGES_SCHEMA.empty_table()), str(tmp_path)
        )
    with pytest.raises(MissingInputError):
        warc.read_archives(spark, str(tmp_path / "absent"))
