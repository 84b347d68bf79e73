"""Jobs that clean the raw feed and report on rejected, retained and duplicate rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.columns import RAW_COLUMNS
from salescast.operators import cleaning
from salescast.operators.dimensions import build_dimension
from salescast.operators.translation import get_distinct_make_names
from salescast.plans.intake import read_inputs
from salescast.session import run_concurrently
from salescast.sources.tables import read_table, require_columns
from salescast.sources.warehouse import Warehouse


def clean_sales_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw feed into the base table for all modelling and reporting.

    Returns the largest valid unit count per source make, body type and period, with the translated name and
    its id. Saves the result as ``clean_sales`` and the make dimension as ``makes``.
    """
    return save_clean_tables(
        Warehouse(spark, out_dir), *read_inputs(spark, data_dir).values()
    )


def make_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign each translated make a surrogate key in name order, and save the dimension as ``makes``.

    Includes names that occur only in rejected rows. For ids that stay the same when names are added, see
    ``stable_make_ids``.
    """
    return save_make_dimension(
        Warehouse(spark, out_dir), *read_inputs(spark, data_dir).values()
    )


def cleaning_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw feed and the clean table.

    Returns the five cleaning stages in order, each with its remaining and removed row counts.
    """
    return cleaning.count_rows_by_stage(read_table(spark, data_dir, "raw_sales"))


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid raw rows so that they can be fixed at the source.

    Saves the tables ``accepted_sales`` and ``quarantine``, and returns the quarantined rows with the
    first check that each failed.
    """
    warehouse = Warehouse(spark, out_dir)
    accepted_df, rejected_df = cleaning.validate(
        read_table(spark, data_dir, "raw_sales")
    )
    quarantine_df, _ = run_concurrently(
        spark,
        lambda: warehouse.save_table(rejected_df, "quarantine"),
        lambda: warehouse.save_table(accepted_df, "accepted_sales"),
    )
    return quarantine_df.select(*RAW_COLUMNS, "loaded_at", "reason")


def dedupe_keep_largest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit deduplication, which keeps the row with the most units per key instead of summing duplicates.

    Returns the retained raw row for each key, the key's row count and the total units discarded.
    """
    raw_df = read_table(spark, data_dir, "raw_sales")
    return cleaning.deduplicate_with_stats(
        raw_df, carry=["model_name", "province", "loaded_at"]
    )


def repeated_series_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean records that are double-counted in totals because spelling variants bypass deduplication.

    Returns each affected series month with its number of source names and period strings, and its units.
    """
    return cleaning.find_duplicate_months(*read_inputs(spark, data_dir).values())


def restated_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published totals that are stale because of late-arriving rows.

    A month is considered published at the end of the following month. Returns each make and month with its
    published total, its current total and the difference.
    """
    return cleaning.find_restatements(*read_inputs(spark, data_dir).values())


def save_make_dimension(
    warehouse: Warehouse, raw: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Create or replace the table ``makes``."""
    return warehouse.save_table(
        build_dimension(get_distinct_make_names(raw, lookup_df)), "makes"
    )


def save_clean_tables(
    warehouse: Warehouse, raw: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Create or replace the tables ``makes`` and ``clean_sales``."""
    raw = require_columns(raw, RAW_COLUMNS)
    clean_df = cleaning.clean_sales(
        raw, lookup_df, save_make_dimension(warehouse, raw, lookup_df)
    )
    return cleaning.select_clean_columns(
        warehouse.write_clustered(clean_df, "clean_sales")
    )
