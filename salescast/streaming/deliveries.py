"""Streaming jobs over dealer deliveries.

Deliveries are deduplicated against a log of all previous ones, so duplicates are dropped however late
they arrive. The new deliveries in each micro-batch are aggregated and merged into stored monthly totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY, SERIES_MONTH_KEY_DDL, SERIES_KEY
from salescast.functions.metrics import pct_change
from salescast.functions.months import month_label
from salescast.operators import deliveries
from salescast.operators.insights import BY_MAKE, with_previous_units
from salescast.operators.joins import prefilter_by_batch_keys
from salescast.sources.incremental import MergeRule
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse
from salescast.sources.workspace import materialize
from salescast.streaming.runner import (
    FILES_PER_BATCH,
    BatchHandler,
    catch_up,
    read_stream,
)


def stream_monthly_growth(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Add incoming deliveries to running totals per make and month, and return the totals with their growth.

    Growth is derived from the stored totals, so a late delivery also revises the following month.
    """
    warehouse = Warehouse(spark, out_dir)
    keys = [*BY_MAKE, "year_month"]
    table = warehouse.merge_table(
        "make_totals",
        "make string, year_month date, units_sold bigint",
        MergeRule(keys, summed=["units_sold"]),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.groupBy(*keys).agg(F.sum("units_sold").alias("units_sold")),
            batch_id,
        )

    _process_deduplicated_deliveries(
        warehouse, data_dir, files_per_batch, "monthly_growth", BY_MAKE, merge_batch
    )
    prev_units = F.col("prev_units")
    growth_pct = F.when(prev_units > 0, pct_change(F.col("monthly_units"), prev_units))
    return with_previous_units(table.read()).withColumn("growth_pct", growth_pct)


def stream_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Alert when units delivered so far are more than twice or less than half the latest archived forecast.

    The ``delivery_alerts`` table derives the alert from each month's total, so a single merge raises, updates or
    clears it. Returns the active alerts.
    """
    warehouse = Warehouse(spark, out_dir)
    archive_df = read_table(spark, data_dir, "forecast_archive")
    expected_df = warehouse.write_clustered(
        deliveries.expected_units(archive_df), "expected_units"
    )
    table = warehouse.merge_table(
        "delivery_alerts",
        f"{SERIES_MONTH_KEY_DDL}, delivered_units bigint, expected_units double",
        MergeRule(
            SERIES_MONTH_KEY,
            summed=["delivered_units"],
            derived={"alert": deliveries.ALERT_EXPR},
        ),
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_months = batch_df.agg(
            F.collect_set(F.col("year_month").cast("string"))
        ).first()[0]
        forecast_df = expected_df.filter(
            F.col("year_month").cast("string").isin(batch_months)
        )
        totals_df = batch_df.groupBy(*SERIES_MONTH_KEY).agg(
            F.sum("units_sold").alias("delivered_units")
        )
        table.merge(
            totals_df.join(
                prefilter_by_batch_keys(forecast_df, batch_df, SERIES_MONTH_KEY),
                list(SERIES_MONTH_KEY),
                "left",
            ),
            batch_id,
        )

    _process_deduplicated_deliveries(
        warehouse, data_dir, files_per_batch, "forecast_alerts", SERIES_KEY, merge_batch
    )
    return table.read().filter(F.col("alert").isNotNull())


def stream_month_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain closing totals per series and month. A month closes after the tenth of the next month.

    Returns the units and delivery counts reported before and after that cutoff. Lateness is based on
    ``reported_at``, not arrival time. Late deliveries are also appended to ``late_deliveries``.
    """
    warehouse = Warehouse(spark, out_dir)
    late_log = warehouse.batch_log(
        "late_deliveries",
        f"delivery_id bigint, {SERIES_MONTH_KEY_DDL}, units_sold bigint, reported_at timestamp_ntz",
    )
    sum_columns = ["closed_units", "closed_deliveries", "late_units", "late_deliveries"]
    schema = ", ".join(
        [SERIES_MONTH_KEY_DDL, *(f"{name} bigint" for name in sum_columns)]
    )
    table = warehouse.merge_table(
        "closing_totals", schema, MergeRule(SERIES_MONTH_KEY, summed=sum_columns)
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_log.append(batch_id, batch_df.filter(deliveries.is_late()))
        table.merge(deliveries.closing_totals(batch_df), batch_id)

    _process_deduplicated_deliveries(
        warehouse, data_dir, files_per_batch, "month_close", SERIES_KEY, merge_batch
    )
    return table.read()


def _process_deduplicated_deliveries(
    warehouse: Warehouse,
    data_dir: str,
    files_per_batch: int,
    name: str,
    keys: Sequence[str],
    handler: BatchHandler,
) -> None:
    """Stream and deduplicate valid deliveries, log the new ones and pass them to ``handler``."""
    stream_df = read_stream(
        warehouse.spark, data_dir, "dealer_deliveries", files_per_batch
    )
    valid_df = deliveries.filter_valid_deliveries(stream_df, keys).select(
        "delivery_id", *keys, "year_month", "units_sold", "reported_at"
    )
    # Duplicates are identical rows, so only the month partitions present in the batch need to be checked.
    delivery_log = warehouse.batch_log(
        f"{name}_deliveries", valid_df.schema, month_label("year_month")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = batch_df.distinct()
        if batch_id:
            seen_df = prefilter_by_batch_keys(
                delivery_log.read(before=batch_id, beside=batch_df),
                batch_df,
                ["delivery_id"],
            )
            new_df = new_df.join(seen_df, "delivery_id", "left_anti")
        new_df = materialize(new_df)
        delivery_log.append(batch_id, new_df)
        handler(new_df, batch_id)

    catch_up(valid_df, warehouse, name, process_batch)
