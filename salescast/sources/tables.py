"""Helpers for reading input tables and validating their columns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescast.errors import MissingColumnError, MissingInputError
from salescast.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder of files."""
    path = files.join(data_dir, f"{name}.parquet")
    with must_exist(path):
        return spark.read.parquet(path)


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the ``file_path``, ``file_size`` and ``modified_ms`` of a table's files without opening them."""
    files_df = spark.read.format("binaryFile").load(
        files.join(data_dir, f"{name}.parquet")
    )
    modified_ms = F.unix_millis("_metadata.file_modification_time")
    return files_df.select(
        "_metadata.file_path", "_metadata.file_size", modified_ms.alias("modified_ms")
    )


def find_referenced_tables(sql: str, table_names: Sequence[str]) -> list[str]:
    """Return the ``table_names`` that appear as whole words in ``sql``, so only those tables need to be loaded."""
    tokens = set(re.findall(r"\w+", sql.lower()))
    return [name for name in table_names if name.lower() in tokens]


def run_query(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``sql``. The views remain available to later queries."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


@contextmanager
def must_exist(path: str) -> Iterator[None]:
    """Re-raise Spark's ``PATH_NOT_FOUND`` error as ``MissingInputError``."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingInputError(f"Input not found: {path}") from error


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from any query plan."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(null_cols).limit(0)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Title-case the column names, so ``year_month`` and ``YEAR_MONTH`` become ``Year_Month``."""
    return df.toDF(*(name.title() for name in df.columns))


def require_columns(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Match the required columns case-insensitively and lowercase their names. Raise if any are missing."""
    names = [
        name.lower() if name.lower() in required_columns else name
        for name in df.columns
    ]
    missing_columns = [name for name in required_columns if name not in names]
    if missing_columns:
        raise MissingColumnError(
            f"Missing columns {missing_columns}; the input has {df.columns}"
        )
    return df if names == df.columns else df.toDF(*names)
