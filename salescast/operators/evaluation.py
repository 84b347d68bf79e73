"""Evaluate saved predictions: scores, rankings, chart data, drift, intervals and totals.

``by`` lists the columns that identify a run, such as ``run_date``; leave it empty for a single run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import HOLDOUT_SPLITS, SERIES_KEY, TEST, TRAIN, VALIDATION
from salescast.functions.metrics import error_scores, forecast_error, mae, pct_change
from salescast.functions.text import series_slug
from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.operators.ranking import (
    get_nth_smallest,
    with_row_number,
    get_top_k_rows,
)
from salescast.operators.series import filter_by_splits
from salescast.sources.workspace import materialize

RUN_KEY = ("run_date",)
RUN_SERIES_KEY = (*RUN_KEY, *SERIES_KEY)


def filter_predicted_rows(
    predictions: DataFrame, splits: Sequence[str] = HOLDOUT_SPLITS
) -> DataFrame:
    """Keep rows in the given splits that have a non-null prediction."""
    return filter_by_splits(predictions, splits).filter(
        F.col("predicted_units_sold").isNotNull()
    )


def score_predictions(
    predictions: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    splits: Sequence[str] = HOLDOUT_SPLITS,
) -> DataFrame:
    """Compute ``mae``, ``rmse`` and row count ``n`` per series, omitting series without predictions.

    The default splits include the rows used for model selection. Score only Test for an unbiased estimate.
    """
    return (
        filter_predicted_rows(predictions, splits)
        .groupBy(*keys)
        .agg(*error_scores(forecast_error()))
    )


def rank_series(
    scores: DataFrame, keys: Sequence[str] = SERIES_KEY, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``mae_rank``, ranking all series by ascending MAE."""
    return with_row_number(scores, _accuracy_sort_keys(keys), "mae_rank", by)


def split_bands(predictions: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute each split's shaded chart band: its month range, and its range of actuals padded by 1."""
    return predictions.groupBy(*keys, "split").agg(
        F.min("year_month").alias("first_month"),
        F.max("year_month").alias("last_month"),
        (F.min("units_sold") - 1).alias("band_low"),
        (F.max("units_sold") + 1).alias("band_high"),
        F.count("*").alias("row_count"),
    )


def best_series_curves(
    predictions: DataFrame,
    scores: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    by: Sequence[str] = (),
    k: int = 5,
) -> DataFrame:
    """Return all rows of the ``k`` most accurate series, with labels and split bands for charting."""
    join_keys = [*by, *keys]
    top_series = get_top_k_rows(
        scores, _accuracy_sort_keys(keys), k, "series_rank", by
    ).select(*join_keys, "series_rank")
    # Both broadcasts are small: k series per run, with at most one run per day.
    curves = materialize(lookup_join(predictions, F.broadcast(top_series), join_keys))
    bands = F.broadcast(split_bands(curves, join_keys))
    return lookup_join(curves, bands, [*join_keys, "split"]).select(
        *by,
        "series_rank",
        series_slug(*keys).alias("slug"),
        *keys,
        "year_month",
        "split",
        "units_sold",
        "predicted_units_sold",
        "band_low",
        "band_high",
    )


def scale_free_errors(
    predictions: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Compute Test error metrics that are comparable across series with different sales volumes.

    ``wape`` is the absolute error relative to the units sold. ``mase`` is the MAE relative to the mean absolute
    change between successive Train months, so a value below 1 beats the naive last-month forecast.
    """
    error = forecast_error()
    test_metrics = (
        filter_predicted_rows(predictions, [TEST])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            F.avg(error).alias("bias"),
            mae(error).alias("mae"),
            F.try_divide(F.sum(F.abs(error)), F.sum("units_sold")).alias("wape"),
        )
    )
    previous_level = F.lag("level").over(
        Window.partitionBy(*keys).orderBy("year_month")
    )
    mase_scales = (
        filter_by_splits(predictions, [TRAIN])
        .groupBy(*keys, "year_month")
        .agg(F.avg("units_sold").alias("level"))
        .withColumn("change", F.col("level") - previous_level)
        .groupBy(*keys)
        .agg(mae(F.col("change")).alias("scale"))
    )
    return (
        test_metrics.join(mase_scales, list(keys), "left")
        .withColumn("mase", F.try_divide("mae", "scale"))
        .drop("scale")
    )


def error_summary(archive: DataFrame) -> DataFrame:
    """Summarize each run's error metrics per body type, plus an overall row with a null body type."""
    group_keys = [*RUN_KEY, "body_type"]
    # Materialize the scores before sorting by them, because a retried task may sum floats in a different order.
    scores = materialize(score_predictions(archive, RUN_SERIES_KEY).drop("make"))
    with_overall = scores.withColumn(
        "body_type", F.explode(F.array("body_type", F.lit(None)))
    )
    ranked = with_row_number(with_overall, ["mae"], "place", group_keys, size="series")
    is_median_row = (2 * F.col("place") - F.col("series")).between(0, 2)
    n = F.col("n")
    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("series_count"),
        F.sum(n).alias("n"),
        F.min("mae").alias("best_mae"),
        F.avg(F.when(is_median_row, F.col("mae"))).alias("median_mae"),
        F.avg("mae").alias("mean_mae"),
        F.max("mae").alias("worst_mae"),
        (F.sum(n * F.col("mae")) / F.sum(n)).alias("pooled_mae"),
        F.sqrt(F.sum(n * F.col("rmse") ** 2) / F.sum(n)).alias("pooled_rmse"),
    )


def error_by_horizon(forecasts: DataFrame) -> DataFrame:
    """Count the ``forecasts`` per ``horizon`` and score the ``n`` that have ``actual_units``.

    The metrics are ``mae``, ``rmse``, ``bias`` (positive when over-forecasting) and ``wape_pct`` (total
    absolute error as a percentage of the units sold). All four are null for horizons with no rows to score yet.
    """
    error = forecast_error("actual_units")
    scored_actuals = F.when(error.isNotNull(), F.col("actual_units").cast("double"))
    return forecasts.groupBy("horizon").agg(
        F.count("*").alias("forecasts"),
        *error_scores(error),
        F.avg(error).alias("bias"),
        F.try_divide(100 * F.sum(F.abs(error)), F.sum(scored_actuals)).alias(
            "wape_pct"
        ),
    )


def run_drift(archive: DataFrame, tolerance: float = 1.25) -> DataFrame:
    """Compare each series' MAE with the previous run, flagging changes by more than a factor of ``tolerance``."""
    # Safe to collect and broadcast: there is at most one run per day, regardless of the archive size.
    run_pairs = F.broadcast(
        archive.select("run_date")
        .distinct()
        .agg(F.sort_array(F.collect_list("run_date")).alias("runs"))
        .select("runs", F.posexplode("runs").alias("place", "run_date"))
        .filter(F.col("place") > 0)
        .select("run_date", F.get("runs", F.col("place") - 1).alias("prev_run_date"))
    )
    scores = score_predictions(archive, RUN_SERIES_KEY).select(*RUN_SERIES_KEY, "mae")
    previous_scores = scores.withColumnsRenamed(
        {"run_date": "prev_run_date", "mae": "prev_mae"}
    )
    current_mae = F.col("mae")
    previous_mae = F.col("prev_mae")
    status = (
        F.when(previous_mae.isNull(), "new")
        .when(current_mae.isNull(), "dropped")
        .when(current_mae > tolerance * previous_mae, "worse")
        .when(previous_mae > tolerance * current_mae, "better")
        .otherwise("steady")
    )
    return (
        scores.join(run_pairs, "run_date")
        .join(
            previous_scores.join(run_pairs, "prev_run_date"),
            [*RUN_SERIES_KEY, "prev_run_date"],
            "full",
        )
        .withColumn("status", status)
    )


def conformal_intervals(
    predictions: DataFrame, by: Sequence[str], coverage_pct: int = 90
) -> DataFrame:
    """Add prediction intervals to Test rows, calibrated on the Validation rows of each ``by`` group.

    Uses split conformal prediction on errors relative to the prediction, so that large and small
    series can share a calibration set. A group with too few Validation rows gets null bounds.
    """
    predicted = F.col("predicted_units_sold")
    scale = F.greatest(predicted, F.lit(1.0))
    relative_error = F.abs(forecast_error()) / scale
    calibration_scores = filter_predicted_rows(predictions, [VALIDATION]).select(
        *by, relative_error.alias("q")
    )
    quantiles = get_nth_smallest(
        calibration_scores,
        "q",
        by,
        lambda row_count: F.ceil((row_count + 1) * coverage_pct / 100),
    )
    q = F.col("q")
    return lookup_join(
        filter_predicted_rows(predictions, [TEST]),
        broadcast_if_small(quantiles),
        by,
        "left",
    ).select(
        *(name for name in predictions.columns if name != "split"),
        (predicted - q * scale).alias("lower_bound"),
        (predicted + q * scale).alias("upper_bound"),
        (relative_error <= q).alias("covered"),
    )


def bottom_up_totals(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate holdout predictions per month at the make, body type and market levels."""
    month_keys = [*by, "year_month"]
    series_months = (
        filter_predicted_rows(predictions)
        .groupBy(*month_keys, *SERIES_KEY)
        .agg(
            F.sum("units_sold").alias("actual"),
            F.sum("predicted_units_sold").alias("predicted"),
        )
    )
    scope = (
        F.when(F.grouping("make") == 0, "make")
        .when(F.grouping("body_type") == 0, "body_type")
        .otherwise("market")
    )
    return (
        series_months.groupingSets(
            [[*month_keys, "make"], [*month_keys, "body_type"], month_keys],
            *month_keys,
            *SERIES_KEY,
        )
        .agg(
            scope.alias("scope"),
            F.count("*").alias("series_count"),
            F.sum("actual").alias("actual_units"),
            F.sum("predicted").alias("predicted_units"),
        )
        .select(
            *month_keys,
            "scope",
            *SERIES_KEY,
            "series_count",
            "actual_units",
            "predicted_units",
        )
        .withColumn(
            "error_pct",
            pct_change(F.col("predicted_units"), F.col("actual_units"), decimals=None),
        )
    )


def _accuracy_sort_keys(keys: Sequence[str]) -> list[Column | str]:
    """Return the ranking sort keys, with MAE rounded so that floating-point summation order does not break ties."""
    return [F.round("mae", 6), *keys]
