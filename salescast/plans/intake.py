"""Ingestion jobs that load export files and verify, stage and profile the raw inputs."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import nullcontext
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY, LOOKUP_COLUMNS, RAW_COLUMNS, SERIES_KEY
from salescast.errors import MalformedInputError, MissingInputError
from salescast.functions.parsing import parse_month
from salescast.operators import exports, profiling, sketches
from salescast.operators.joins import lookup_join, union_all
from salescast.operators.ranking import with_row_number
from salescast.session import run_concurrently
from salescast.sources.csv_files import MISSING_FIELDS, validate_csv_folder
from salescast.sources.layout import cluster_by_month, ensure_min_partitions
from salescast.sources.tables import normalize_headers, read_table, require_columns
from salescast.sources.warehouse import Warehouse
from salescast.sources.workspace import cached_on_disk, materialize_as_table

# Required columns for each input table of the cleaning step.
INPUT_COLUMNS = {"raw_sales": RAW_COLUMNS, "make_translations": LOOKUP_COLUMNS}
# Raw month values are too dirty for directory names, so the staged table is partitioned by this parsed column.
SALES_MONTH = "sales_month"
# Snapshots are unsorted and always fully scanned, so Parquet statistics would add cost with no data skipping.
_DISABLE_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}


def ingest_export_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse CSV export files in mixed dialects into raw rows of strings.

    Returns each loaded record with its file id and record number. The files are parsed once into
    ``export_records``, whose ``loaded`` partition is the raw table. Files with invalid headers
    and records with too many fields are exported as ``ingest_problems``.
    """
    warehouse = Warehouse(spark, out_dir)
    parsed = exports.parse_exports(
        ensure_min_partitions(read_table(spark, data_dir, "export_files"))
    )
    records = warehouse.save_table(parsed, "export_records", partition_by=["outcome"])
    is_loaded = F.col("outcome") == exports.LOADED
    problems = records.filter(~is_loaded).select(
        "file_id", "outcome", "missing_columns", "record_no", "record"
    )
    warehouse.export(problems, "ingest_problems")
    return records.filter(is_loaded).select("file_id", "record_no", *RAW_COLUMNS)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit export files without loading them, so that problems can be reported to the sender.

    Returns each file's encoding, delimiter, missing columns and record counts. For duplicates,
    ``copy_of`` identifies the first byte-identical file.
    """
    return exports.audit_exports(
        ensure_min_partitions(read_table(spark, data_dir, "export_files"))
    )


def verify_raw_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Snapshot the raw sales and lookup tables for reproducibility, and profile their nulls.

    Returns one row per column with its table's shape, its null count and its rank by null count. The
    snapshots are unchanged except for title-cased headers.
    """
    return verify_inputs(Warehouse(spark, out_dir), read_inputs(spark, data_dir))


def stage_raw_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "salescast",
    confirm_replace: bool = False,
) -> DataFrame:
    """Stage both inputs as catalog tables and return the staged row counts per table and make.

    The raw table is partitioned by ``sales_month``, so filter on that column for partition pruning.
    With ``confirm_replace``, both tables are staged twice.
    """
    warehouse = Warehouse(spark, out_dir, database)
    inputs = read_inputs(spark, data_dir)
    stage_inputs(warehouse, inputs, times=2 if confirm_replace else 1)
    makes = [
        spark.table(f"{database}.{name}").select(
            F.lit(name).alias("table_name"), "make"
        )
        for name in inputs
    ]
    return (
        union_all(*makes)
        .groupBy("table_name", "make")
        .agg(F.count("*").alias("row_count"))
    )


def restage_raw_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage both inputs twice to confirm that this catalog and file system overwrite tables rather than append."""
    return stage_raw_tables(spark, data_dir, out_dir, confirm_replace=True)


def raw_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw months and unit counts as patterns such as ``9,999`` to detect new formats early.

    Returns the row count, row share, distinct value count and an example per column and pattern.
    """
    return profiling.profile_value_patterns(
        read_table(spark, data_dir, "raw_sales"), ["year_month", "units_sold"]
    )


def reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival lag of raw rows, since an incomplete month would bias a model.

    Returns the row count and cumulative share of rows per sales month and lag in months.
    """
    return profiling.compute_arrival_curves(read_table(spark, data_dir, "raw_sales"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cardinalities in one cheap pass over the raw rows, to predict how many groups a run will process.

    Returns the populated row count and approximate distinct count for each column, the series key and
    the series-month key.
    """
    raw = read_table(spark, data_dir, "raw_sales")
    column_sets = {
        **{name: [name] for name in raw.columns},
        "series": SERIES_KEY,
        "series_month": SERIES_MONTH_KEY,
    }
    return sketches.estimate_distinct_counts(raw, column_sets)


def approx_units_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of units sold per body type, as a basis for sanity checks.

    Returns the approximate quartiles and 95th and 99th percentiles of the valid unit counts.
    """
    return sketches.estimate_units_quantiles(read_table(spark, data_dir, "raw_sales"))


def approx_heavy_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hot keys in the raw feed before data skew slows down a run.

    Returns source makes with their estimated row counts. Includes every make with at least 0.2 percent
    of the rows and none with less than 0.1 percent.
    """
    return sketches.find_frequent_makes(read_table(spark, data_dir, "raw_sales"))


def load_csv_folder(
    spark: SparkSession, folder: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Load a folder of CSV exports in mixed dialects, ensuring that every record is loaded or reported.

    Saves loaded records to ``csv_rows``. Saves and returns ``csv_quarantine``, which lists rejected files and
    malformed records with their record numbers. Records missing only trailing fields are reported but still loaded.
    If ``strict``, any rejected file or record raises an error naming the file, and no table is changed.
    """
    validated = materialize_as_table(validate_csv_folder(spark, folder, RAW_COLUMNS))
    reason = F.col("reason")
    is_record = F.col("position").isNotNull()
    is_loaded = reason.isNull() | (reason == MISSING_FIELDS)
    if strict and (
        first_rejected := validated.filter(~is_loaded)
        .orderBy("file", "position")
        .first()
    ):
        raise MalformedInputError(
            f"{first_rejected.file} cannot be loaded whole: {first_rejected.reason}"
        )

    report = validated.drop(*RAW_COLUMNS)
    files_with_errors = validated.filter(reason.isNotNull()).select("file").distinct()
    records_to_number = lookup_join(
        report.filter(is_record), files_with_errors, ["file"], "left_semi"
    )
    numbered_records = with_row_number(
        records_to_number, ["position"], "record_no", ["file"]
    )
    errors = union_all(numbered_records, report.filter(~is_record)).filter(
        reason.isNotNull()
    )

    warehouse = Warehouse(spark, out_dir)
    warehouse.save_table(
        validated.filter(is_loaded).select("file", *RAW_COLUMNS), "csv_rows"
    )
    quarantine = errors.select(
        "file", "record_no", "reason", "field_count", "record_text"
    )
    return warehouse.save_table(quarantine, "csv_quarantine")


def read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the raw sales and lookup DataFrames, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in INPUT_COLUMNS}


def verify_inputs(warehouse: Warehouse, inputs: Mapping[str, DataFrame]) -> DataFrame:
    """Snapshot each input with title-cased headers, export a preview, and profile the nulls in the written rows."""
    for name, required_columns in INPUT_COLUMNS.items():
        require_columns(inputs[name], required_columns)

    def verify_table(name: str) -> DataFrame:
        df = normalize_headers(inputs[name])
        observation = Observation()
        counters = F.struct(*profiling.build_null_count_exprs(df))
        observed_df = df.observe(observation, F.to_json(counters).alias("counts"))
        snapshot = warehouse.save_table(
            observed_df, f"verified_{name}", **_DISABLE_STATISTICS_OPTIONS
        )
        warehouse.export(profiling.preview(snapshot), f"preview_{name}")
        counts = F.from_json(
            F.lit(observation.get["counts"]), df.agg(counters).schema[0].dataType
        )
        counts_df = warehouse.spark.range(1, numPartitions=1).select(
            F.inline(F.array(counts))
        )
        return profiling.build_null_profile_from_counts(counts_df).select(
            F.lit(name).alias("table_name"), "*"
        )

    return union_all(
        *run_concurrently(
            warehouse.spark, *(partial(verify_table, name) for name in INPUT_COLUMNS)
        )
    )


def stage_inputs(
    warehouse: Warehouse, inputs: Mapping[str, DataFrame], times: int = 1
) -> None:
    """Create or replace both input tables for cleaning and check that they exist, repeating ``times`` times."""
    raw, lookup = (
        require_columns(inputs[name], required_columns)
        for name, required_columns in INPUT_COLUMNS.items()
    )
    raw = raw.withColumn(SALES_MONTH, parse_month("year_month"))
    # Cache the clustered rows so that repeated writes share one scan, shuffle and sort.
    with (
        cached_on_disk(cluster_by_month(raw, SALES_MONTH))
        if times > 1
        else nullcontext()
    ):
        for _ in range(times):
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.write_clustered(raw, "raw_sales", SALES_MONTH),
                lambda: warehouse.save_table(lookup, "make_translations"),
            )
            missing_tables = sorted(set(INPUT_COLUMNS) - set(warehouse.table_names()))
            if missing_tables:
                raise MissingInputError(
                    f"Staging left no table {missing_tables} in {warehouse.root}"
                )
