"""Streaming jobs for exports, raw sales, corrections and monthly sales figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.columns import (
    SERIES_MONTH_KEY,
    SERIES_MONTH_KEY_DDL,
    RAW_COLUMNS,
    SERIES_KEY,
)
from salescast.operators import corrections, exports, model_store
from salescast.operators.forecasting import SMALL_MODEL
from salescast.operators.joins import broadcast_if_small, prefilter_by_batch_keys
from salescast.plans.maintenance import clean_figures_table, latest_changes_table
from salescast.sources.layout import ensure_min_partitions
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse
from salescast.sources.workspace import materialize
from salescast.streaming.runner import FILES_PER_BATCH, catch_up, read_stream


def stream_export_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest export files incrementally, deduplicating them by content digest.

    Records are written to ``export_rows``; rejected files and skipped records go to ``export_problems``.
    Returns one row per distinct file content, with its copy count and loaded row count.
    """
    warehouse = Warehouse(spark, out_dir)
    source_ddl = "digest string, file_id bigint"
    digest_prefix = F.substring("digest", 1, 1)
    arrival_log = warehouse.batch_log(
        "export_arrivals",
        f"{source_ddl}, received_at timestamp_ntz",
        partition=digest_prefix,
    )
    row_log = warehouse.batch_log(
        "export_rows",
        f"{source_ddl}, record_no bigint, "
        + ", ".join(f"{name} string" for name in RAW_COLUMNS),
    )
    error_log = warehouse.batch_log(
        "export_problems",
        f"{source_ddl}, outcome string, missing_columns string, record_no bigint, record string",
    )

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_df = materialize(
            batch_df.select(
                "file_id", "received_at", exports.content_digest().alias("digest")
            )
        )
        arrival_log.append(batch_id, arrivals_df)
        seen_df = prefilter_by_batch_keys(
            arrival_log.read(before=batch_id, beside=arrivals_df),
            arrivals_df,
            ["digest"],
        )
        new_digests_df = (
            arrivals_df.groupBy("digest")
            .agg(F.min("file_id").alias("file_id"))
            .join(seen_df.select("digest").distinct(), "digest", "left_anti")
        )
        new_files_df = ensure_min_partitions(batch_df).join(
            broadcast_if_small(new_digests_df), "file_id"
        )
        parsed_df = materialize(
            exports.parse_exports(new_files_df, ("digest", "file_id"))
        )
        is_loaded = F.col("outcome") == exports.LOADED
        row_log.append(batch_id, parsed_df.filter(is_loaded))
        error_log.append(batch_id, parsed_df.filter(~is_loaded))

    catch_up(
        read_stream(spark, data_dir, "export_files", files_per_batch),
        warehouse,
        "export_files",
        load_batch,
    )
    distinct_files_df = (
        arrival_log.read()
        .groupBy("digest")
        .agg(
            F.min("file_id").alias("file_id"),
            F.min("received_at").alias("first_received_at"),
            F.count("*").alias("copies"),
        )
    )
    rejected_df = error_log.read().filter(F.col("outcome") == exports.REJECTED_FILE)
    status_df = rejected_df.select("digest", F.lit(False).alias("accepted"))
    row_counts_df = (
        row_log.read().groupBy("digest").agg(F.count("*").alias("loaded_rows"))
    )
    summary_df = distinct_files_df.join(status_df, "digest", "left").join(
        row_counts_df, "digest", "left"
    )
    return summary_df.fillna({"accepted": True, "loaded_rows": 0}).drop("digest")


def stream_clean_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Clean and upsert incoming raw sales, keeping the maximum unit count per series and month.

    Returns the stored sales figures, which match the result of cleaning all rows in one batch.
    """
    warehouse = Warehouse(spark, out_dir)
    translations_df = read_table(spark, data_dir, "make_translations")
    table = clean_figures_table(warehouse, "streamed_figures")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(corrections.clean_load(batch_df, translations_df), batch_id)

    raw_df = read_stream(spark, data_dir, "raw_sales", files_per_batch).select(
        *RAW_COLUMNS, "loaded_at"
    )
    catch_up(raw_df, warehouse, "clean_sales", merge_batch)
    return table.read().select(*SERIES_MONTH_KEY, "units_sold")


def stream_latest_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert records from the correction feed, which may arrive out of order.

    Returns the latest valid correction for each sales figure, including deletes. Invalid corrections go to
    ``invalid_corrections``.
    """
    warehouse = Warehouse(spark, out_dir)
    corrections_df = read_stream(spark, data_dir, "sales_corrections", files_per_batch)
    invalid_log = warehouse.batch_log("invalid_corrections", corrections_df.schema)
    table = latest_changes_table(warehouse, "latest_corrections")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        invalid_log.append(batch_id, batch_df.filter(~corrections.is_valid()))
        table.merge(
            corrections.get_latest_changes(corrections.get_valid_changes(batch_df)),
            batch_id,
        )

    catch_up(corrections_df, warehouse, "latest_corrections", merge_batch)
    return table.read()


def stream_model_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming monthly sales record with the stored model for its series.

    The first run fits and stores a small model per series. A row's ``status`` indicates whether its month
    was ``seen`` in training or is ``new``, or why it has no prediction.
    """
    warehouse = Warehouse(spark, out_dir)
    if "models" not in warehouse.table_names():
        history_df = read_table(spark, data_dir, "sales_history")
        warehouse.save_table(
            model_store.build_model_table(history_df, grid=[SMALL_MODEL]), "models"
        )
    models_df = warehouse.table("models")
    prediction_log = warehouse.batch_log(
        "scored_figures",
        f"{SERIES_MONTH_KEY_DDL}, units_sold bigint, status string, predicted_units_sold double",
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        status = (
            F.when(F.col("year_month").isNull(), "no_month")
            .when(F.col("last_train_month").isNull(), "no_model")
            .when(F.col("year_month") <= F.col("last_train_month"), "seen")
            .otherwise("new")
        )
        predictions_df = model_store.predict(
            batch_df,
            prefilter_by_batch_keys(models_df, batch_df, SERIES_KEY),
            carry=["last_train_month"],
        )
        prediction_log.append(batch_id, predictions_df.withColumn("status", status))

    sales_df = read_stream(spark, data_dir, "sales_history", files_per_batch).select(
        *SERIES_MONTH_KEY, "units_sold"
    )
    catch_up(sales_df, warehouse, "model_scoring", score_batch)
    return prediction_log.read()
