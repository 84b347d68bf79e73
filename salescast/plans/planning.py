"""Planning jobs: monthly forecast runs, hierarchical reconciliation and dealer allocation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY, SERIES_KEY
from salescast.functions.months import month_number, month_start
from salescast.operators import allocation, reconciliation
from salescast.operators.cleaning import clean_figures
from salescast.operators.deliveries import reconcile_with_sales
from salescast.operators.evaluation import error_by_horizon
from salescast.operators.forecasting import forecast_ahead
from salescast.operators.series import (
    filter_dated_rows,
    first_month,
    compute_monthly_totals,
)
from salescast.plans.intake import read_inputs
from salescast.session import run_concurrently
from salescast.sources.incremental import BatchLog
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse
from salescast.sources.workspace import materialize

RUN_DATES = (date(2024, 9, 15), date(2024, 10, 15), date(2024, 11, 15))


def reconciled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next year and reconcile the results across the series, make and market levels.

    Returns the monthly base and reconciled forecasts for each hierarchy node with sales in the last year.
    """
    return reconciliation.reconcile(
        reconciliation.build_base_forecasts(
            read_table(spark, data_dir, "sales_history")
        )
    )


def monthly_forecast_cycle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Generate point-in-time forecasts for each run date and join them to actual sales.

    Runs are stored in ``issued_forecasts``, where a rerun overwrites only its own rows. Returns all stored forecasts
    with ``actual_units``. If ``run_dates`` is empty, training is skipped and only the actuals are refreshed.
    """
    raw, lookup = read_inputs(spark, data_dir).values()
    archive = Warehouse(spark, out_dir).batch_log(
        "issued_forecasts",
        "run_date date, make string, body_type string, horizon int, year_month date, predicted_units_sold double",
    )
    totals = issue_forecasts(archive, raw, lookup, *run_dates)
    forecasts = archive.read()
    actuals = totals.filter(F.col("year_month") >= first_month(forecasts))
    return forecasts.join(actuals, list(SERIES_MONTH_KEY), "left").select(
        *forecasts.columns, F.col("units_sold").alias("actual_units")
    )


def forecast_error_by_horizon(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_dates: Sequence[date] = RUN_DATES,
) -> DataFrame:
    """Compute the error of the ``monthly_forecast_cycle`` forecasts at each horizon.

    Returns one row per ``horizon`` in months. Months with no actuals count as issued but are not scored.
    If ``run_dates`` is empty, training is skipped and the forecasts already in ``out_dir`` are scored.
    """
    return error_by_horizon(monthly_forecast_cycle(spark, data_dir, out_dir, run_dates))


def sales_against_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported sales with dealer deliveries for the months both sources cover.

    Returns each series-month found in either source with both totals, their difference and a ``status``.
    """
    clean_sales = clean_figures(*read_inputs(spark, data_dir).values())
    return reconcile_with_sales(
        read_table(spark, data_dir, "dealer_deliveries"), clean_sales
    )


def allocate_forecasts_to_dealers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each archived Test forecast to dealers in whole units, weighted by the prior 12 months' deliveries.

    Returns one row per run, series, month and dealer. A forecast's ``allocated_units`` sum to its ``target_units``.
    """
    targets = allocation.forecast_targets(
        read_table(spark, data_dir, "forecast_archive")
    )
    return allocation.allocate(
        targets, read_table(spark, data_dir, "dealer_deliveries")
    )


def issue_forecasts(
    archive: BatchLog, raw: DataFrame, lookup: DataFrame, *run_dates: date
) -> DataFrame:
    """Generate and archive a 12-month forecast for each run date, starting with the run month.

    Each run trains on earlier months, using only rows loaded before its run date. The raw rows are cleaned
    once for all runs. Returns the monthly totals across all loads, computed in the same pass.
    """
    run_date_cols = {
        int(f"{run_date:%Y%m%d}"): F.lit(run_date.isoformat()).cast("date")
        for run_date in run_dates
    }
    totals = _compute_point_in_time_totals(raw, lookup, run_date_cols)
    if not run_date_cols:
        return totals
    totals = materialize(totals)
    run_structs = [
        F.struct(
            run_date.alias("run_date"), F.col(f"known_{run_id}").alias("units_sold")
        )
        for run_id, run_date in run_date_cols.items()
    ]
    # Repartition by series first, so the shuffle happens before the rows are exploded per run.
    training_totals = (
        totals.repartition(*SERIES_KEY)
        .select(*SERIES_MONTH_KEY, F.inline(F.array(run_structs)))
        .filter(F.col("year_month") < month_start("run_date"))
    )
    cutoff_month = month_number("run_date") - 1
    forecasts = materialize(
        forecast_ahead(
            training_totals,
            (*SERIES_KEY, "run_date"),
            after=cutoff_month,
            together=SERIES_KEY,
        )
    )
    append_actions = (
        partial(archive.append, run_id, forecasts.filter(F.col("run_date") == run_date))
        for run_id, run_date in run_date_cols.items()
    )
    run_concurrently(raw.sparkSession, *append_actions)
    return totals


def _compute_point_in_time_totals(
    raw: DataFrame, lookup: DataFrame, days: Mapping[int, Column]
) -> DataFrame:
    """Return clean monthly totals, with ``known_<run_id>`` totals of the rows loaded before each run date, if any."""
    max_exprs, sum_exprs = [], []
    for run_id, run_date in days.items():
        col_name = f"known_{run_id}"
        is_loaded = F.col("loaded_at") < run_date.cast("timestamp_ntz")
        max_exprs.append(
            F.max(F.when(is_loaded & (F.col("units") > 0), F.col("units"))).alias(
                col_name
            )
        )
        sum_exprs.append(F.sum(col_name).alias(col_name))
    return compute_monthly_totals(
        filter_dated_rows(clean_figures(raw, lookup, *max_exprs)),
        SERIES_KEY,
        *sum_exprs,
    )
