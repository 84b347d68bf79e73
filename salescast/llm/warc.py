"""Web archives (WARC 1.1, one gzip member per record): a deduplicating writer and a splittable reader.

Tasks open the files through pyarrow, so the folder must be on a file system that it supports: a shared
mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from salescast.errors import SalescastError
from salescast.llm.batches import SLICE_BYTES
from salescast.llm.text import sanitize_text
from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.sources import files
from salescast.sources.tables import must_exist
from salescast.sources.workspace import materialize_as_table

_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
# Maximum size of a stored (uncompressed) deflate block.
_MAX_STORED_BLOCK_BYTES = 65_535
_READ_BYTES = 1 << 13
_PAGE_URN = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
    }
)


class _GzipMember(NamedTuple):
    headers: dict[str, str]
    block: bytes
    end: int


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of (``page_id``, ``url``, ``html``), and return (``path``, ``records``) per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a response
    record, and the others become revisit records that refer to it and omit the payload. Rows that repeat the smallest
    id or have a null id are responses. Null html is written as empty, a missing URL defaults to the record id,
    other columns are ignored, and empty input produces an empty folder. ``folder`` must not contain files.

    Each task writes a temporary file and renames it on completion, so retries do not create duplicates.
    """
    spark = pages.sparkSession
    if files.list_names(spark, folder):
        raise SalescastError(
            f"{folder} already holds files; archives need a folder of their own."
        )
    folder = files.to_absolute_uri(spark, folder)
    file_system, location = files.resolve_arrow_path(folder)
    file_system.create_dir(location)

    payload = sanitize_text("html").cast("binary")
    records = pages.select(
        "page_id",
        sanitize_text("url").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    revisits = _find_revisits(records.where(F.length("payload") >= min_revisit_bytes))
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    joined = records.join(broadcast_if_small(revisits), ["page_id", "digest"], "left")
    return materialize_as_table(
        joined.mapInArrow(
            partial(_write_file, folder, date), "path string, records long"
        )
    )


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 128 << 20
) -> DataFrame:
    """Read the ``*.warc.gz`` files at or below ``path``, with one task per split of ``split_bytes``.

    Returns one row per record: ``path``, ``offset``, ``headers`` (a map with lower-case keys), ``http_headers``
    (null unless the record contains an HTTP message) and ``payload``. A record belongs to the split in
    which it starts, so the result does not depend on the split size. A corrupt file fails the job with
    an error naming the file; no record is skipped silently.
    """
    with must_exist(path):
        archive_files = spark.read.load(
            path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
        )
    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = archive_files.where(F.col("length") > 0).select(
        "path", "length", starts.alias("start")
    )
    partitioned = splits.repartitionByRange(max(splits.count(), 1), "path", "start")
    return partitioned.mapInArrow(
        partial(_read_ranges, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_archives``. Return null for any other id."""
    return F.regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+):", 1).try_cast("long")


def _find_revisits(records: DataFrame) -> DataFrame:
    """Find pages that duplicate the payload of a page with a smaller id. Only ids and digests are shuffled."""
    digests = materialize_as_table(records.select("page_id", "digest"))
    id_ranges = digests.groupBy("digest").agg(
        F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")
    )
    duplicates = id_ranges.where(F.col("last") > F.col("refers_to")).drop("last")
    return (
        lookup_join(digests, duplicates, ["digest"])
        .where(F.col("page_id") > F.col("refers_to"))
        .distinct()
    )


def _write_file(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, location = files.resolve_arrow_path(folder)
    file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
    temp_path = files.join(location, f"_draft-{uuid.uuid4().hex}")
    n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for page in chain([first_page], pages):
            archive.write(
                gzip.compress(_format_record(date, **page), compresslevel=6, mtime=0)
            )
            n_records += 1
    file_system.move(temp_path, files.join(location, file_name))
    yield pa.record_batch(
        {"path": [files.join(folder, file_name)], "records": [n_records]}
    )


def _format_record(
    date: str,
    page_id: int | None,
    digest: str,
    url: str,
    payload: bytes,
    refers_to: int | None,
) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http_headers.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_record_id(page_id, digest)}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=_URI_SAFE_CHARS)
        or _record_id(page_id, digest),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(refers_to, digest)}>",
        }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    return f"{_PAGE_URN}{'' if page_id is None else page_id}:{digest[:16]}"


def _read_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        for offset, member in _read_members_in_range(
            split["path"], split["length"], split["start"], split_bytes
        ):
            http_headers, payload = None, member.block
            if member.headers.get("content-type", "").startswith("application/http"):
                header_bytes, _, payload = member.block.partition(_BLANK_LINE)
                http_headers = header_bytes.decode("latin-1")
            rows.append(
                dict(
                    zip(
                        _RECORD_SCHEMA.names,
                        (split["path"], offset, member.headers, http_headers, payload),
                    )
                )
            )
            buffered_bytes += len(member.block) + member.end - offset
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_members_in_range(
    path: str, file_size: int, start: int, split_bytes: int
) -> Iterator[tuple[int, _GzipMember]]:
    """Yield (offset, member) for each record that starts in the given byte range."""
    file_system, location = files.resolve_arrow_path(path)
    stop = min(start + split_bytes, file_size)
    with io.BufferedReader(
        file_system.open_input_file(location), SLICE_BYTES
    ) as archive:
        candidates = (
            pos
            for pos in _find_magic_offsets(archive, start, stop)
            if _is_record_start(archive, pos, file_size)
        )
        position = next(candidates, None) if start else 0
        if position is None:
            return
        while position < stop and (member := _decode_member(archive, position)):
            yield position, member
            position = member.end
        # The next split must be able to resume at this offset, or it would silently skip records.
        if not _is_record_start(archive, position, file_size):
            raise SalescastError(
                f"{path} is damaged near byte {position}, or is not gzipped record by record."
            )


def _find_magic_offsets(archive: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _READ_BYTES):
        archive.seek(chunk_start)
        chunk = archive.read(
            min(_READ_BYTES, stop - chunk_start) + len(_GZIP_MAGIC) - 1
        )
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
        )


def _is_record_start(archive: BinaryIO, start: int, file_size: int) -> bool:
    """Check that consecutive valid records run from ``start`` to the end of the file or beyond one stored block.

    An archive nested in a record's payload is stored verbatim, since it cannot be compressed further. Its
    members look valid, but the next deflate block header interrupts the sequence.
    """
    position = start
    while position < file_size and position - start <= _MAX_STORED_BLOCK_BYTES:
        member = _decode_member(archive, position)
        if member is None:
            return False
        position = member.end
    return True


def _decode_member(archive: BinaryIO, start: int) -> _GzipMember | None:
    """Decode the record in the gzip member at ``start``. Return None if its checksum, headers or length are invalid.

    Decompression stops once the member exceeds its declared length, so a file gzipped as a whole cannot exhaust memory.
    """
    archive.seek(start)
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    record = bytearray()
    headers, block = {}, None
    while not decompressor.eof:
        compressed = archive.read(_READ_BYTES)
        try:
            record += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not b"WARC/".startswith(record[:5]):
            return None
        if block is None and (header_end := record.find(_BLANK_LINE)) >= 0:
            headers = _parse_headers(record[:header_end])
            block_start = header_end + len(_BLANK_LINE)
            length = headers.get("content-length", "")
            if "warc-type" not in headers or not length.isdecimal():
                return None
            block = slice(block_start, block_start + int(length))
        if block is not None and len(record) > block.stop + len(_BLANK_LINE):
            return None
    if block is None or record[block.stop :] != _BLANK_LINE:
        return None
    return _GzipMember(
        headers, bytes(record[block]), archive.tell() - len(decompressor.unused_data)
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    """Parse the header fields after the version line, lower-casing names and joining folded lines."""
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
