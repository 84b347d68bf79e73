"""A pooled regression model that learns patterns shared across all series.

Sales are log-transformed and modelled relative to each series' recent ``level``, which puts large and
small series on the same scale. MLlib fits the ridge regression from statistics aggregated in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY, SERIES_KEY, TRAIN
from salescast.functions.metrics import sorted_median
from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.operators.series import (
    DEFAULT_SPLIT,
    SplitRule,
    filter_dated_rows,
    compute_monthly_totals,
    split_months,
    build_series_window,
)
from salescast.sources.workspace import materialize

# Clip log differences to limit the influence of outliers on the model.
_MAX_LOG_DIFF = 1.0
# Number of months after a launch that each get a separate growth rate.
_LAUNCH_MONTHS = 6


def pooled_backtest(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Predict the Validation and Test months of every eligible series with one pooled model.

    The model is fitted on a nested split of Train: the last fifth of the Train months is held out and
    predicted from the rest, just as Validation and Test are later predicted from all of Train.
    """
    train_end = rule.train_end(F.col("months"))
    inner_train_end = F.greatest(rule.train_end(train_end), F.lit(1))
    folds = (
        split_months(compute_monthly_totals(df), rule=rule)
        .withColumn("learn", F.explode(F.lit([True, False])))
        .filter(~F.col("learn") | (F.col("split") == TRAIN))
        .withColumn(
            "known", F.when(F.col("learn"), inner_train_end).otherwise(train_end)
        )
    )
    examples = materialize(_build_horizon_features(folds))
    make_trends = examples.groupBy("make", "learn").agg(
        F.avg("trend").alias("make_trend")
    )
    level_diffs = [
        _clip_log_diff(F.col(name) - F.col("level")) for name in ("recent", "long_run")
    ]
    drifts = [
        _clip_log_diff(F.col(name) * F.col("months_ahead"))
        for name in ("trend", "make_trend")
    ]
    features = [
        F.array("season", *level_diffs, *drifts, F.log1p("months_ahead")),
        _one_hot_month("year_month"),
    ]
    predictions = _fit_and_predict(
        lookup_join(examples, make_trends, ["make", "learn"], "left"), features
    )
    return predictions.select(
        *SERIES_MONTH_KEY, "split", "units_sold", "predicted_units_sold"
    )


def short_series_backtest(df: DataFrame, rule: SplitRule = DEFAULT_SPLIT) -> DataFrame:
    """Predict the last month of each series that is too short for a per-series model.

    A one-step-ahead model is trained on the long series, using lag features and indicators for
    post-launch growth.
    """
    series_window = build_series_window()
    log_units = _log_units()
    position = F.col("place")
    history_columns = {
        "place": F.row_number().over(series_window),
        "months": F.count("*").over(Window.partitionBy(*SERIES_KEY)).cast("int"),
        "previous_month": F.lag("year_month").over(series_window),
        "previous": F.lag(log_units).over(series_window),
        "last_three": F.sort_array(
            F.collect_list(log_units).over(series_window.rowsBetween(-3, -1))
        ),
        "last_year": F.avg(log_units).over(series_window.rowsBetween(-12, -1)),
    }
    examples = materialize(
        compute_monthly_totals(filter_dated_rows(df))
        .withColumns(history_columns)
        .withColumn("learn", F.col("months") >= rule.min_months)
        .filter((position > 1) & (F.col("learn") | (position == F.col("months"))))
        .withColumn("level", sorted_median(F.col("last_three")))
        .drop("last_three")
    )
    lag_diff = _clip_log_diff(F.col("previous") - F.col("level"))
    features = [
        # The signed quadratic term lets the model discount large changes relative to small ones.
        F.array(
            lag_diff,
            lag_diff * F.abs(lag_diff),
            _clip_log_diff(F.col("last_year") - F.col("level")),
            1 / position,
        ),
        _one_hot(F.least(position - 2, F.lit(_LAUNCH_MONTHS)), _LAUNCH_MONTHS + 1),
        _one_hot_month("year_month"),
        _one_hot_month("previous_month"),
    ]
    predictions = _fit_and_predict(examples, features)
    return predictions.select(
        *SERIES_KEY, "months", "year_month", "units_sold", "predicted_units_sold"
    )


def _build_horizon_features(folds: DataFrame) -> DataFrame:
    """Return the held-out months with level, trend and seasonal features from the first ``known`` months."""
    fold_keys = [*SERIES_KEY, "learn"]
    fold_window = Window.partitionBy(*fold_keys)
    month_window = Window.partitionBy(*fold_keys, F.month("year_month"))
    age = F.col("known") - F.col("place")
    observed = F.col("seen")
    detrended = F.col("swing")
    deseasonalized = observed - F.col("season")
    aggregates = {
        "level": F.median(F.when(age < 12, deseasonalized)),
        "recent": F.median(F.when(age < 3, deseasonalized)),
        "long_run": F.avg(deseasonalized),
        "trend": F.regr_slope(
            F.when((age < 48) & (F.col("place") > 4), deseasonalized), "month_no"
        ),
        "last_known": F.max(F.when(age == 0, F.col("month_no"))),
    }
    return (
        folds.withColumn("seen", F.when(age >= 0, _log_units()))
        .withColumn(
            "swing",
            observed
            - F.avg(observed).over(build_series_window(fold_keys).rangeBetween(-6, 6)),
        )
        .withColumn(
            "season",
            F.sum(_clip_log_diff(detrended)).over(month_window)
            / (F.count(detrended).over(month_window) + 1),
        )
        .withColumns(
            {name: expr.over(fold_window) for name, expr in aggregates.items()}
        )
        .filter(age < 0)
        .withColumn("months_ahead", F.col("month_no") - F.col("last_known"))
        .select(
            *SERIES_MONTH_KEY,
            "split",
            "units_sold",
            "learn",
            "season",
            "months_ahead",
            *aggregates,
        )
    )


def _fit_and_predict(examples: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Fit on the feature arrays of rows where ``learn`` is true, and predict units for the remaining rows."""
    label = _clip_log_diff(_log_units() - F.col("level"))
    # Target-encode body type so that the model size does not depend on its cardinality.
    target_encodings = (
        examples.filter("learn")
        .groupBy("body_type")
        .agg(F.avg(label).alias("body_type_effect"))
    )
    encoded = lookup_join(
        examples, broadcast_if_small(target_encodings), ["body_type"], "left"
    )
    body_type_feature = F.array(F.coalesce("body_type_effect", F.lit(0.0)))
    vectors = encoded.withColumn(
        "features", array_to_vector(F.concat(*features, body_type_feature))
    )
    training_df = vectors.filter("learn").withColumn("label", label)
    scoring_df = vectors.filter(~F.col("learn"))
    if training_df.isEmpty():
        predictions = scoring_df.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(training_df)
            .transform(scoring_df)
        )
    units = F.expm1(F.col("level") + F.col("prediction"))
    return predictions.withColumn("predicted_units_sold", F.greatest(units, F.lit(0.0)))


def _log_units() -> Column:
    return F.log1p(F.greatest("units_sold", F.lit(0)))


def _clip_log_diff(log_diff: Column) -> Column:
    """Clip a log difference to +/- ``_MAX_LOG_DIFF``, treating null as zero."""
    return F.greatest(
        F.least(F.coalesce(log_diff, F.lit(0.0)), F.lit(_MAX_LOG_DIFF)),
        F.lit(-_MAX_LOG_DIFF),
    )


def _one_hot_month(date_col: str) -> Column:
    return _one_hot(F.month(date_col) - 1, 12)


def _one_hot(position: Column, size: int) -> Column:
    """One-hot encode the zero-based ``position`` as an array of length ``size``."""
    return F.array_insert(F.array_repeat(F.lit(0.0), size - 1), position + 1, 1.0)
