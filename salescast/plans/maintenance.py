"""Jobs that update stored tables incrementally instead of rebuilding them.

The first run on an ``out_dir`` performs the initial load, and every run merges the current input into
the stored table. Merges are idempotent, so a failed job can safely be rerun.
"""

from __future__ import annotations

import hashlib
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY, SERIES_MONTH_KEY_DDL, SERIES_KEY
from salescast.operators import corrections, forecasting
from salescast.operators.cleaning import SOURCE_KEY, clean_figures
from salescast.operators.dimensions import build_new_members
from salescast.operators.series import filter_dated_rows, filter_eligible_series
from salescast.operators.translation import count_source_names, translate
from salescast.plans.intake import read_inputs
from salescast.session import run_concurrently
from salescast.sources.incremental import MergeRule, MergeTable
from salescast.sources.tables import read_table, list_table_files
from salescast.sources.warehouse import Warehouse
from salescast.sources.workspace import materialize

# Batch id of a stored table's initial load.
_INITIAL = "initial"
# Maximum number of new files merged at once, which limits the size of the path list in the query plan.
_FILES_PER_BATCH = 10_000


def merge_loads_incrementally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge raw files added or modified since the last run into the clean table.

    Files are scanned once and merged in one batch per ``loaded_at`` year, regardless of age. Each batch is
    identified by its year and files. Files are recorded in ``merged_files`` once all their batches are merged.
    The last batch is replayed, as it would be after a restart; the replay is a no-op.
    """
    warehouse = Warehouse(spark, out_dir)
    table = clean_figures_table(warehouse, "loaded_figures")
    merged_files = warehouse.merge_table(
        "merged_files", "file_path string, file_size bigint, modified_ms bigint"
    )
    raw, lookup = read_inputs(spark, data_dir).values()
    all_files = list_table_files(spark, data_dir, "raw_sales")
    new_files = materialize(
        all_files.join(merged_files.read(), all_files.columns, "left_anti").orderBy(
            "file_path"
        )
    )

    pending_files = new_files.toLocalIterator()
    partition_cols = ["load_year"]
    while files := list(islice(pending_files, _FILES_PER_BATCH)):
        paths = [file.file_path for file in files]
        digest = hashlib.sha256(repr(files).encode()).hexdigest()[:32]
        new_rows = raw.filter(F.col("_metadata.file_path").isin(paths)).withColumn(
            "load_year", F.year("loaded_at")
        )
        staged = warehouse.save_table(
            corrections.clean_load(new_rows, lookup, partition_cols),
            "loads",
            partition_cols,
        )
        years = sorted(staged.agg(F.collect_set("load_year")).first()[0])
        for year in years + years[-1:]:
            table.merge(
                staged.filter(F.col("load_year") == year), batch=f"{year}.{digest}"
            )
        merged_files.merge(new_files.filter(F.col("file_path").isin(paths)))
    return table.read()


def upsert_clean_into_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the cleaned feed into a stored copy of the sales history, overwriting matching rows.

    Returns the full table, with an ``origin`` of kept, replaced or inserted for each row.
    """
    warehouse = Warehouse(spark, out_dir)
    schema = f"{SERIES_MONTH_KEY_DDL}, units_sold bigint, origin string"
    table = warehouse.merge_table("merged_history", schema, MergeRule(SERIES_MONTH_KEY))
    table.merge(
        _read_sales_history(spark, data_dir).withColumn("origin", F.lit("kept")),
        _INITIAL,
    )
    cleaned = filter_dated_rows(
        clean_figures(*read_inputs(spark, data_dir).values())
    ).select(*SERIES_MONTH_KEY, "units_sold")
    table.merge(corrections.with_upsert_origin(cleaned, table.read()))
    return table.read()


def apply_sales_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the latest auditor correction for each sales figure to a stored copy of the history.

    Unlike a new load, a correction can lower or delete a figure. The latest change per key, including deletes, is
    stored in ``applied_corrections``, so the feed can be processed in parts and out of order. Returns all rows with
    the id of the applied correction, if any. Invalid corrections are written to ``rejected_corrections``.
    """
    warehouse = Warehouse(spark, out_dir)
    feed = read_table(spark, data_dir, "sales_corrections")
    applied = latest_changes_table(warehouse, "applied_corrections")
    rejected = warehouse.merge_table(
        "rejected_corrections", feed.schema.toDDL(), MergeRule(["correction_id"])
    )
    table = warehouse.merge_table(
        "corrected_history",
        f"{SERIES_MONTH_KEY_DDL}, units_sold bigint, correction_id bigint",
        MergeRule(SERIES_MONTH_KEY),
    )
    changes, *_ = run_concurrently(
        spark,
        lambda: materialize(
            corrections.get_newer_changes(
                corrections.get_valid_changes(feed), applied.read()
            )
        ),
        lambda: table.merge(
            _read_sales_history(spark, data_dir).withColumn(
                "correction_id", F.lit(None)
            ),
            _INITIAL,
        ),
        lambda: rejected.merge(feed.filter(~corrections.is_valid())),
    )
    # Mark changes as applied last, so that they are reapplied if the job fails between the two merges.
    table.merge(changes.filter(~F.col("deleted")), cleared=changes.filter("deleted"))
    applied.merge(changes)
    return table.read()


def correction_versions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of the corrected figures for auditing and point-in-time queries.

    Saves and returns one row per version, valid from its correction's issue time until the next correction.
    """
    versions = corrections.build_version_history(
        _read_sales_history(spark, data_dir),
        read_table(spark, data_dir, "sales_corrections"),
    )
    return Warehouse(spark, out_dir).save_table(versions, "figure_versions")


def correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly impact of corrections on each make's total, to explain changes in reports.

    Returns the correction count, net unit change and cumulative unit change per make and issue month.
    """
    versions = corrections.build_version_history(
        _read_sales_history(spark, data_dir),
        read_table(spark, data_dir, "sales_corrections"),
    )
    return corrections.monthly_impact(versions)


def stable_make_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys to new makes in the feed, preserving the keys of existing makes.

    Returns the stored dimension table, where ``is_new`` flags makes missing from the history.
    """
    history = read_table(spark, data_dir, "sales_history")
    raw, lookup = read_inputs(spark, data_dir).values()
    table = Warehouse(spark, out_dir).merge_table(
        "stable_makes", "make string, make_id bigint, is_new boolean"
    )
    existing_makes = history.groupBy("make").agg(F.min("make_id").alias("make_id"))
    table.merge(existing_makes.withColumn("is_new", F.lit(False)), _INITIAL)
    new_makes = build_new_members(
        table.read(), translate(count_source_names(raw), lookup), used_ids=history
    )
    table.merge(new_makes.withColumn("is_new", F.lit(True)))
    return table.read()


def retrain_changed_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh stored scores by retraining only the series affected by corrections.

    Processed corrections are tracked in ``scored_corrections``, so a run retrains only series with newer ones.
    Returns each series' scores and whether it was ever ``retrained``. Series that are too short after
    corrections are removed.
    """
    warehouse = Warehouse(spark, out_dir)
    history = _read_sales_history(spark, data_dir)
    applied = latest_changes_table(warehouse, "scored_corrections")
    table = warehouse.merge_table(
        "series_scores",
        "make string, body_type string, retrained boolean, mae double, rmse double, n bigint",
        MergeRule(SERIES_KEY),
    )

    def train_and_score(df: DataFrame, retrained: bool) -> DataFrame:
        return forecasting.best_candidate_scores(
            forecasting.evaluate_grid(df)
        ).withColumn("retrained", F.lit(retrained))

    if _INITIAL not in table.finished_batches():
        table.merge(train_and_score(history, retrained=False), _INITIAL)
    feed = corrections.get_valid_changes(
        read_table(spark, data_dir, "sales_corrections")
    )
    changes = materialize(corrections.get_newer_changes(feed, applied.read()))
    if not changes.isEmpty():
        changed_keys = changes.select(*SERIES_KEY).distinct()
        latest_changes = corrections.get_latest_changes(
            filter_eligible_series(applied.read(), changed_keys), changes
        )
        corrected = materialize(
            corrections.apply_changes(
                filter_eligible_series(history, changed_keys), latest_changes
            )
        )
        table.merge(train_and_score(corrected, retrained=True), cleared=changed_keys)
        applied.merge(changes)
    return table.read()


def clean_figures_table(warehouse: Warehouse, name: str) -> MergeTable:
    """Return a merge table of clean figures that keeps the maximum units per source make, body type and period."""
    return warehouse.merge_table(
        name,
        "source_make string, body_type string, period string, make string, year_month date, "
        "units_sold bigint, loaded_at timestamp_ntz",
        MergeRule(SOURCE_KEY, greatest=["units_sold", corrections.LOADED_AT_DESC_KEY]),
    )


def latest_changes_table(warehouse: Warehouse, name: str) -> MergeTable:
    """Return a merge table that keeps the most recently issued change per series and month, including deletes."""
    return warehouse.merge_table(
        name,
        f"{SERIES_MONTH_KEY_DDL}, correction_id bigint, issued_at timestamp_ntz, deleted boolean, units_sold bigint",
        MergeRule(SERIES_MONTH_KEY, greatest=corrections.ISSUE_ORDER),
    )


def _read_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_history").select(
        *SERIES_MONTH_KEY, "units_sold"
    )
