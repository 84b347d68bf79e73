"""Parse CSV exports stored as whole files in a binary column, detecting each file's dialect.

The input has ``file_bytes`` and any identifier columns. Decoding and splitting use built-in Spark
string functions, so the work stays in the JVM and needs no shuffle.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.columns import RAW_COLUMNS
from salescast.functions.csv_text import (
    dispatch_by_separator,
    detect_separator,
    lowercase_header,
    split_fields,
    split_records,
)
from salescast.functions.parsing import null_if_token
from salescast.operators.joins import lookup_join
from salescast.sources.workspace import materialize

LOADED = "loaded"
SURPLUS_FIELDS = "surplus_fields"
REJECTED_FILE = "rejected_file"

_FIRST_LINE = r"\A(?:\r?\n)*+([^\n]*+)"


def content_digest() -> Column:
    """Return the SHA-256 hash of a file's content, independent of its name."""
    return F.sha2("file_bytes", 256)


def parse_exports(
    exports: DataFrame, id_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one row per data record and one per rejected file, each with its load ``outcome``.

    A file is rejected if its header lacks any of the four raw columns; ``missing_columns`` lists
    them. A record with more fields than the header is numbered but not loaded; its text is kept
    in ``record``. Loaded records have the raw columns as untrimmed strings.
    """
    records = _split_files(exports, id_columns).select(
        *id_columns,
        "separator",
        "width",
        "positions",
        "missing_columns",
        F.posexplode(F.coalesce("records", F.array(F.lit(None)))).alias(
            "index", "record"
        ),
    )
    outcome = (
        F.when(F.col("record").isNull(), REJECTED_FILE)
        .when(F.size("fields") > F.col("width"), SURPLUS_FIELDS)
        .otherwise(LOADED)
    )
    raw_values = {
        name: F.get("fields", F.col("positions")[index])
        for index, name in enumerate(RAW_COLUMNS)
    }
    is_loaded = F.col("outcome") == LOADED
    return (
        records.withColumn("fields", _fields(F.col("record")))
        .withColumns({"outcome": outcome, **raw_values})
        .select(
            *id_columns,
            F.when(F.col("record").isNotNull(), F.col("index") + 1)
            .cast("bigint")
            .alias("record_no"),
            *(
                F.when(is_loaded, null_if_token(F.col(name))).alias(name)
                for name in RAW_COLUMNS
            ),
            "missing_columns",
            F.when(~is_loaded, F.col("record")).alias("record"),
            "outcome",
        )
    )


def audit_exports(exports: DataFrame) -> DataFrame:
    """Return one row per file with its dialect, whether it can be loaded, and any earlier file it duplicates."""
    surplus_records = F.filter(
        "records", lambda record: F.size(_fields(record)) > F.col("width")
    )
    hashed_exports = exports.withColumn("digest", content_digest())
    audited = materialize(
        _split_files(hashed_exports, ("file_id", "digest")).select(
            "file_id",
            "digest",
            "encoding",
            "separator",
            "missing_columns",
            (F.col("missing_columns") == "").alias("accepted"),
            F.array_size("records").cast("bigint").alias("record_count"),
            F.array_size(surplus_records).cast("bigint").alias("surplus_records"),
        )
    )
    originals = audited.groupBy("digest").agg(F.min("file_id").alias("copy_of"))
    return (
        lookup_join(audited, originals, ["digest"], "left")
        .withColumn("copy_of", F.nullif("copy_of", "file_id"))
        .drop("digest")
    )


def _split_files(exports: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Decode each file, parse its header and split its data into ``records`` (null for a rejected file)."""
    content = F.col("file_bytes")
    is_utf8 = F.col("encoding") == "utf-8"
    has_bom = F.startswith(content, F.lit(codecs.BOM_UTF8))
    text = (
        F.when(
            is_utf8 & has_bom,
            F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1)).cast("string"),
        )
        .when(is_utf8, content.cast("string"))
        .otherwise(F.decode(content, "ISO-8859-1"))
    )
    lines = dispatch_by_separator(lambda sep: split_records("text", sep))
    header = lowercase_header(_fields(F.coalesce(F.get("lines", 0), F.lit(""))))
    missing = [F.when(~F.array_contains("header", name), name) for name in RAW_COLUMNS]
    positions = [
        F.array_position("header", name).cast("int") - 1 for name in RAW_COLUMNS
    ]
    encoding = F.when(F.is_valid_utf8(content.cast("string")), "utf-8").otherwise(
        "latin-1"
    )
    return (
        exports.withColumn("encoding", encoding)
        .withColumn("text", text)
        .withColumn("first_line", F.regexp_extract("text", _FIRST_LINE, 1))
        .withColumn("separator", detect_separator("first_line"))
        .withColumn("lines", F.array_remove(lines, ""))
        .withColumn("header", header)
        .withColumn("missing_columns", F.concat_ws(",", *missing))
        .select(
            *id_columns,
            "encoding",
            "separator",
            "missing_columns",
            F.size("header").alias("width"),
            F.array(positions).alias("positions"),
            F.when(
                F.col("missing_columns") == "", F.slice("lines", 2, F.size("lines"))
            ).alias("records"),
        )
    )


def _fields(record: Column) -> Column:
    return dispatch_by_separator(lambda sep: split_fields(record, sep))
