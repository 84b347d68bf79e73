"""CSV readers and writers, with automatic detection of encoding, separator and quoting."""

from __future__ import annotations

import codecs
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescast.errors import MalformedInputError, MissingInputError
from salescast.functions import csv_text
from salescast.functions.parsing import null_if_token
from salescast.operators.joins import union_all
from salescast.sources import files
from salescast.sources.csv_splits import CsvSplits
from salescast.sources.layout import sort_with_salt

EMPTY_FILE = "empty_file"
MISSING_COLUMNS = "missing_columns"
UNCLOSED_QUOTE = "unclosed_quote"
SURPLUS_FIELDS = "surplus_fields"
MISSING_FIELDS = "missing_fields"

# Spark reads nullValue as null even when it is quoted. Setting it to a Unicode noncharacter keeps
# quoted empty fields as empty strings, while unquoted empty fields are still read as null.
_NO_NULL_MARKER = "\uffff"


def read_csv(
    spark: SparkSession, path: str, encoding: str | None = None, sep: str | None = None
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as untrimmed string columns.

    Encoding and separator are detected per file unless specified. Large files are split across tasks regardless
    of quoting. Null tokens such as ``NA`` and missing trailing fields are read as null.

    Malformed data is never dropped silently. Unclosed quotes and mismatched headers raise immediately, and a record
    with more fields than the header fails the job that reads it. Each error includes the file path. To load valid
    records and report invalid ones instead, use ``validate_csv_folder``.
    """
    splits = CsvSplits(spark, path, encoding, sep)
    columns = _deduplicate_headers(_require_common_header(splits.files(), path))
    error_message = F.format_string(
        "%s has a record with more fields than its header: %.200s", _path(), "record"
    )
    is_valid = F.when(F.size("fields") <= len(columns), True).otherwise(
        F.raise_error(error_message)
    )
    return (
        splits.records()
        .filter(is_valid)
        .select([_get_field(i).alias(name) for i, name in enumerate(columns)])
    )


def validate_csv_folder(
    spark: SparkSession, folder: str, required_columns: Sequence[str]
) -> DataFrame:
    """Validate a folder of CSV files, returning one row per data record and one per rejected file.

    Each file may use a different dialect and list ``required_columns`` in any case and order. The result contains
    ``file``, ``position`` (a sort key within the file), the required columns, and a ``reason`` if validation failed.
    Rejected files have a null position and the reason ``empty_file``, ``missing_columns`` or ``unclosed_quote``.
    Records with ``surplus_fields`` or ``missing_fields`` also include ``field_count`` and ``record_text``.

    Empty files are listed with pyarrow, so the folder must be on a file system that pyarrow supports.
    """
    splits = CsvSplits(spark, folder)
    header_names = csv_text.lowercase_header("header")
    rejection_reason = (
        F.when(F.col("header").isNull(), EMPTY_FILE)
        .when(F.array_contains("places", -1), MISSING_COLUMNS)
        .when(F.col("ends_inside"), UNCLOSED_QUOTE)
    )
    column_indices = F.array(
        [
            F.array_position(header_names, name).cast("int") - 1
            for name in required_columns
        ]
    )
    files_df = (
        splits.files()
        .withColumn("places", column_indices)
        .withColumn("reason", rejection_reason)
    )

    valid_files_df = files_df.filter(F.col("reason").isNull()).select(
        "file", "places", F.size("header").alias("width")
    )
    field_count = F.size("fields")
    expected = F.col("width")
    records_df = splits.records(valid_files_df).select(
        _path().alias("file"),
        F.struct("start", "line_id").alias("position"),
        *(
            _get_field(F.col("places")[i]).alias(name)
            for i, name in enumerate(required_columns)
        ),
        F.when(field_count > expected, SURPLUS_FIELDS)
        .when(field_count < expected, MISSING_FIELDS)
        .alias("reason"),
        F.when(field_count != expected, field_count).alias("field_count"),
        F.when(field_count != expected, F.col("record")).alias("record_text"),
    )
    rejected_files_df = files_df.filter(F.col("reason").isNotNull()).select(
        _path().alias("file"), "reason"
    )
    empty_files_df = _find_empty_files(spark, folder, files_df).withColumn(
        "reason", F.lit(EMPTY_FILE)
    )
    return union_all(records_df, rejected_files_df, empty_files_df)


def write_csv(df: DataFrame, path: str, order_by: Sequence[Column | str] = ()) -> None:
    """Overwrite a folder of CSV part files with headers. Read in file name order, rows are sorted by ``order_by``.

    Whitespace, quotes and line breaks are preserved, and empty strings remain distinct from null.
    """
    (sort_with_salt(df, order_by) if order_by else df).write.csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_stage(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv`` using the given schema."""
    return spark.read.csv(
        path,
        schema,
        header=True,
        escape='"',
        lineSep="\n",
        multiLine=True,
        nullValue=_NO_NULL_MARKER,
    )


def _require_common_header(files_df: DataFrame, path: str) -> list[str]:
    """Return the header shared by all files. Raise if there is none, headers differ or a file is malformed."""
    header_info = F.struct(
        csv_text.lowercase_header("header").alias("names"), "header", "file"
    )
    min_row, max_row, unclosed_quote_file = (
        files_df.filter(F.col("header").isNotNull())
        .agg(
            F.min(header_info),
            F.max(header_info),
            F.min(F.when(F.col("ends_inside"), F.col("file"))),
        )
        .first()
    )
    if min_row is None:
        raise MissingInputError(f"Input has no header: {path}")
    if unclosed_quote_file:
        raise MalformedInputError(
            f"{unquote(unclosed_quote_file)} has a quote that is never closed."
        )
    if min_row.names != max_row.names:
        raise MalformedInputError(
            f"{unquote(min_row.file)} and {unquote(max_row.file)} have different headers."
        )
    if any("\r" in name.replace("\r\n", "") for name in min_row.header):
        raise MalformedInputError(
            f"The lines of {unquote(min_row.file)} end in CR alone, not in LF or CRLF."
        )
    return min_row.header


def _path() -> Column:
    return F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))


def _get_field(index: Column | int) -> Column:
    return null_if_token(F.get("fields", index))


def _deduplicate_headers(headers: Sequence[str]) -> list[str]:
    """Replace blank and duplicate column names with ``column_<index>``."""
    lower_names = [name.lower() for name in headers]
    return [
        name if name and lower_names.index(name.lower()) == i else f"column_{i}"
        for i, name in enumerate(headers)
    ]


def _find_empty_files(
    spark: SparkSession, folder: str, files_df: DataFrame
) -> DataFrame:
    """Find files that are empty or contain only a byte-order mark (BOM), which Spark's readers silently skip."""
    uri = files.to_absolute_uri(spark, folder)

    def list_candidate_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, arrow_path = files.resolve_arrow_path(uri)
        entries = file_system.get_file_info(FileSelector(arrow_path))
        file_names = [
            entry.base_name
            for entry in entries
            if entry.is_file and entry.size <= len(codecs.BOM_UTF8)
        ]
        paths = [
            files.join(uri, name)
            for name in file_names
            if not name.startswith(("_", "."))
        ]
        yield pa.record_batch({"file": pa.array(paths, pa.string())})

    candidates_df = spark.range(1, numPartitions=1).mapInArrow(
        list_candidate_files, "file string"
    )
    scanned_df = files_df.select(F.substring_index(_path(), "/", -1).alias("name"))
    return candidates_df.join(
        scanned_df, F.substring_index("file", "/", -1) == F.col("name"), "left_anti"
    )
