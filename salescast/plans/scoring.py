"""Jobs that evaluate the predictions in the forecast archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import evaluation
from salescast.operators.evaluation import RUN_KEY, RUN_SERIES_KEY
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse


def score_archived_forecasts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the series in each archived run by MAE, lowest first.

    Exports and returns the MAE and RMSE over each series' Validation and Test rows, with its rank.
    """
    scores = evaluation.score_predictions(
        read_table(spark, data_dir, "forecast_archive"), RUN_SERIES_KEY
    )
    ranked_scores = evaluation.rank_series(scores, by=RUN_KEY)
    Warehouse(spark, out_dir).export(
        ranked_scores, "archive_scores", [*RUN_KEY, "mae_rank"]
    )
    return ranked_scores


def best_series_chart_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build chart data for the five most accurate series in each run.

    Exports and returns all their rows, with a filename-safe ``slug`` and the shading band for each split.
    """
    archive = read_table(spark, data_dir, "forecast_archive")
    return save_chart_data(
        Warehouse(spark, out_dir),
        archive,
        evaluation.score_predictions(archive, RUN_SERIES_KEY),
        RUN_KEY,
    )


def split_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart shading bounds for the Train, Validation and Test splits of every archived series.

    Returns each split's first and last month, the range of its actuals padded by 1, and its row count.
    """
    return evaluation.split_bands(
        read_table(spark, data_dir, "forecast_archive"), RUN_SERIES_KEY
    )


def scale_free_test_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scale-free error metrics for archived series, since plain MAE favours low-volume series.

    Returns the bias, MAE, WAPE and MASE over the Test rows of each run and series.
    """
    return evaluation.scale_free_errors(
        read_table(spark, data_dir, "forecast_archive"), RUN_SERIES_KEY
    )


def run_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the error metrics of each archived run.

    Returns summary statistics of the per-series MAEs and the pooled errors over all held-out rows, by
    body type. The row with a null body type covers the whole run.
    """
    return evaluation.error_summary(read_table(spark, data_dir, "forecast_archive"))


def forecast_run_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor accuracy drift between consecutive runs to detect series whose model has degraded.

    Returns each series' current and previous MAE, with a status of new, dropped, worse, better or steady.
    """
    return evaluation.run_drift(read_table(spark, data_dir, "forecast_archive"))


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a 90% conformal prediction interval to each archived Test prediction.

    Intervals are calibrated on the Validation errors of the same run and body type. Returns the rows
    with their bounds and a ``covered`` flag indicating whether the actual falls within them.
    """
    archive = read_table(spark, data_dir, "forecast_archive")
    return evaluation.conformal_intervals(archive, by=[*RUN_KEY, "body_type"])


def bottom_up_forecast_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate forecasts aggregated to the planning levels, where per-series errors partly cancel out.

    Returns the actual and predicted totals for each make, each body type and the whole market, per run
    and held-out month.
    """
    return evaluation.bottom_up_totals(
        read_table(spark, data_dir, "forecast_archive"), RUN_KEY
    )


def save_chart_data(
    warehouse: Warehouse,
    predictions: DataFrame,
    scores: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Save chart data for the most accurate series, and export it sorted by ``by``, series rank and month."""
    chart_data = warehouse.save_table(
        evaluation.best_series_curves(predictions, scores, by=by), "chart_data"
    )
    warehouse.export(chart_data, "chart_data", [*by, "series_rank", "year_month"])
    return chart_data
