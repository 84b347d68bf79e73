"""Tune, backtest and forecast with one gradient-boosted model per series.

The input has key columns, ``year_month`` and ``units_sold``, so any keyed monthly measure works if
it uses those column names. Rows with a null in any of them are excluded from training.

Rows in the same month have the same features, so training on their count and mean is equivalent to
training on the rows themselves. Each series is therefore aggregated to one point per month before it is
sent to a task. Error metrics do need the individual rows, and are aggregated after a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import HOLDOUT_SPLITS, SERIES_KEY, TRAIN
from salescast.functions.metrics import error_scores, forecast_error, mae, rmse
from salescast.functions.months import (
    calendar_features,
    month_from_number,
    month_number,
)
from salescast.operators.joins import get_broadcast_threshold, lookup_join
from salescast.operators.series import DEFAULT_SPLIT, SplitRule, without_nulls
from salescast.operators.training import (
    FITTED,
    GAINS,
    HYPERPARAMETERS,
    PREDICTED,
    ModelCandidate,
    ModelOutput,
    fit_per_series,
    repartition_series,
    staged_output,
)
from salescast.operators.trees import FEATURES, TIE_TOLERANCE
from salescast.sources.workspace import materialize

# Hyperparameter grid searched for every series: number of trees, learning rate and depth.
PARAM_GRID = (
    ModelCandidate(100, 0.1, 2),
    ModelCandidate(200, 0.05, 3),
    ModelCandidate(300, 0.05, 4),
    ModelCandidate(400, 0.03, 3),
)
# The cheapest candidate, for diagnostic jobs that skip tuning.
SMALL_MODEL = PARAM_GRID[0]

# Broadcast size in bytes of one series' key hash and holdout cutoff month.
_CUTOFF_BYTES = 48


class Backtest(NamedTuple):
    """The results of ``forecast``. The DataFrames can be used repeatedly without retraining."""

    predictions: DataFrame
    scores: DataFrame
    candidates: DataFrame


def forecast(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    grid: Sequence[ModelCandidate] = PARAM_GRID,
    rule: SplitRule = DEFAULT_SPLIT,
) -> Backtest:
    """Fit the grid on each series' Train rows, and predict all its rows with the best candidate.

    The best candidate is not refitted, and predictions are neither rounded nor clipped.
    """
    series, num_series = _materialize_series(df, keys, rule)
    fits = _fit_grid(repartition_series(series, num_series), grid, rule, FITTED)
    candidates = materialize(
        _score_candidates(
            _get_held_out_rows(df, series, num_series, keys, rule),
            fits,
            keys,
            grid,
            rule,
        )
    )
    best_fits = fits.join(
        select_best_candidates(candidates).select(*keys, "candidate"),
        [*keys, "candidate"],
        "left_semi",
    )
    return Backtest(
        _predict_rows(df, best_fits, keys, rule),
        best_candidate_scores(candidates, keys),
        candidates,
    )


def evaluate_grid(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    grid: Sequence[ModelCandidate] = PARAM_GRID,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Return one row of scores per eligible series and candidate, without predicting the Train rows.

    Each row has the series' ``months``, the candidate's hyperparameters, its ``validation_mae`` and ``test_mae``,
    its combined scores over both splits, whether it is ``chosen``, and the ``error`` if its fit failed.
    """
    series, num_series = _materialize_series(df, keys, rule)
    fits = _fit_grid(repartition_series(series, num_series), grid, rule)
    return _score_candidates(
        _get_held_out_rows(df, series, num_series, keys, rule), fits, keys, grid, rule
    )


def select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Return the best candidate per series, omitting series where every fit failed."""
    return candidates.filter("chosen")


def best_candidate_scores(
    candidates: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return ``mae``, ``rmse`` and ``n`` over Validation and Test for each series' best candidate."""
    return select_best_candidates(candidates).select(*keys, "mae", "rmse", "n")


def failed_fits(candidates: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return the candidates that failed to fit, flagging whether their series still has a chosen model."""
    flagged = candidates.withColumn(
        "series_modelled", F.bool_or("chosen").over(Window.partitionBy(*keys))
    )
    return flagged.filter(F.col("error").isNotNull()).select(
        *keys, "candidate", "error", "series_modelled"
    )


def with_tuned_parameters(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    grid: Sequence[ModelCandidate] = PARAM_GRID,
    rule: SplitRule = DEFAULT_SPLIT,
    together: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series with its ``points``, best ``candidate`` and that candidate's hyperparameters.

    A series where every fit failed falls back to the first candidate, so that a later fit reports the failure.
    """
    series, num_series = _materialize_series(df, keys, rule)
    partitioned = repartition_series(series, num_series, together)
    if len(grid) == 1:
        return _with_candidates(partitioned, grid)
    priority = F.struct("chosen", -F.col("candidate"))
    best_params = (
        _score_candidates(
            _get_held_out_rows(df, series, num_series, keys, rule),
            _fit_grid(partitioned, grid, rule),
            keys,
            grid,
            rule,
        )
        .groupBy(*keys)
        .agg(F.max_by(F.struct("candidate", *HYPERPARAMETERS), priority).alias("best"))
        .select(*keys, "best.*")
    )
    return repartition_series(
        series.join(best_params, list(keys), "left"), num_series, together
    )


def forecast_ahead(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    horizon: int = 12,
    grid: Sequence[ModelCandidate] = PARAM_GRID,
    rule: SplitRule = DEFAULT_SPLIT,
    after: Column | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Refit each series' best candidate on its full history, and predict the next ``horizon`` months.

    If given, ``after`` is the month number to forecast from (exclusive); it may depend on the keys.
    ``together`` names series-level columns (keys or ``points``) whose values only a few series share. Series
    with equal values are co-located for training, and reuse a fit when their training data is identical.
    """
    forecast_origin = F.element_at("points", -1)["month_no"] if after is None else after
    requests = (
        with_tuned_parameters(df, keys, grid, rule, together)
        .withColumn("ask", F.sequence(forecast_origin + 1, forecast_origin + horizon))
        .withColumnRenamed("points", "train")
    )
    return explode_months(fit_per_series(requests, PREDICTED)).select(
        *keys,
        (F.col("step") + 1).alias("horizon"),
        month_from_number(F.col("month_no")).alias("year_month"),
        "candidate",
        "predicted_units_sold",
    )


def rolling_backtest(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    folds: int = 3,
    fold_months: int = 3,
    model: ModelCandidate = SMALL_MODEL,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Backtest each series at successive cutoffs, scoring each fold on the next ``fold_months`` observed months."""
    if folds * fold_months >= rule.min_months:
        raise ValueError(
            "The folds would leave the shortest series nothing to train on"
        )
    train_end = F.col("months") - (folds + 1 - F.col("fold")) * fold_months
    requests = (
        collect_series_points(df, keys, rule)
        .withColumn("fold", F.explode(F.sequence(F.lit(1), F.lit(folds))))
        .select(
            *keys,
            "fold",
            month_from_number(F.element_at("points", train_end)["month_no"]).alias(
                "cutoff_month"
            ),
            *model.columns(),
            *build_train_predict_columns(
                train_end, train_end + 1, train_end + fold_months
            ),
        )
    )
    return (
        join_months(
            _select_actuals(df, keys),
            explode_months(fit_per_series(requests, PREDICTED)),
            keys,
        )
        .groupBy(*keys, "fold", "cutoff_month")
        .agg(*error_scores(forecast_error()))
        .select(
            *keys, "fold", "cutoff_month", F.col("n").alias("test_rows"), "mae", "rmse"
        )
    )


def learning_curves(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    every: int = 10,
    model: ModelCandidate = SMALL_MODEL,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Compute each series' Train and Validation error in steps of ``every`` trees, and flag the best tree count."""
    months = F.col("months")
    requests = collect_series_points(df, keys, rule).select(
        *keys,
        months,
        *model.columns(),
        *build_train_predict_columns(
            rule.train_end(months), F.lit(1), rule.validation_end(months)
        ),
    )
    staged = explode_months(
        fit_per_series(requests, staged_output(every)), "staged", "stages"
    )
    is_train = rule.label(F.col("step") + 1, months) == TRAIN

    def score_stage(stage: int) -> Column:
        error = F.col("stages")[stage] - F.col("units_sold")
        return F.struct(
            F.lit(stage * every).alias("trees"),
            rmse(F.when(F.col("is_train"), error)).alias("train_rmse"),
            mae(F.when(~F.col("is_train"), error)).alias("validation_mae"),
        )

    return (
        join_months(
            _select_actuals(df, keys), staged.withColumn("is_train", is_train), keys
        )
        .groupBy(*keys)
        .agg(
            F.array(
                [score_stage(stage) for stage in range(model.n_estimators // every + 1)]
            ).alias("curve")
        )
        .select(*keys, F.inline("curve"))
        .transform(_mark_best, keys, "trees", "is_best")
    )


def feature_importance(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    model: ModelCandidate = SMALL_MODEL,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Compute each feature's share of the total gain (squared error reduction) on each series' Train rows."""
    train = F.slice("points", 1, rule.train_end(F.col("months")))
    requests = collect_series_points(df, keys, rule).select(
        *keys, *model.columns(), train.alias("train")
    )
    total_gain = sum(F.col("gains")[index] for index in range(len(FEATURES)))
    gains = F.map_from_arrays(F.lit(list(FEATURES)), "gains")
    share = F.coalesce(F.try_divide("gain", "total"), F.lit(0.0))
    return (
        fit_per_series(requests, GAINS)
        .select(
            *keys, total_gain.alias("total"), F.explode(gains).alias("feature", "gain")
        )
        .select(*keys, "feature", F.round(share, 6).alias("importance"))
    )


def collect_series_points(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Return one row per eligible series, with its monthly ``points`` in time order and their count ``months``."""
    return repartition_series(*_materialize_series(df, keys, rule))


def build_train_predict_columns(
    train_end: Column, predict_start: Column, predict_end: Column
) -> list[Column]:
    """Slice ``points`` into ``train`` and the months to predict (``ask``), using 1-based inclusive positions."""
    return [
        F.slice("points", 1, train_end).alias("train"),
        F.slice(
            "points.month_no", predict_start, predict_end - predict_start + 1
        ).alias("ask"),
    ]


def explode_months(
    fits: DataFrame, output: str = "predicted", name: str = "predicted_units_sold"
) -> DataFrame:
    """Explode to one row per requested month, with its 0-based ``step``, ``month_no`` and ``output`` value."""
    months = fits.select("*", F.posexplode(output).alias("step", name))
    return months.withColumn("month_no", F.col("ask")[F.col("step")]).drop(
        "ask", output
    )


def join_months(
    rows: DataFrame, months: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``months`` on the series keys and month.

    Spark cannot estimate the size of ``months`` after an explode, so a merge hint prevents a broadcast.
    """
    with_month_no = rows.withColumn("month_no", month_number("year_month"))
    return lookup_join(
        with_month_no, months.hint("merge"), [*keys, "month_no"], how
    ).drop("month_no")


def _materialize_series(
    df: DataFrame, keys: Sequence[str], rule: SplitRule
) -> tuple[DataFrame, int]:
    # Spark sorts the monthly rows to collect them; a hash as the first grouping key speeds up that sort.
    series = materialize(
        _select_actuals(df, keys)
        .groupBy(*keys, month_number("year_month").alias("month_no"))
        .agg(F.count("*").alias("rows"), F.avg("units_sold").alias("mean"))
        .groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
        .agg(
            F.sort_array(F.collect_list(F.struct("month_no", "rows", "mean"))).alias(
                "points"
            ),
            F.count("*").cast("int").alias("months"),
        )
        .filter(rule.admits(F.col("months")))
        .drop("_key_hash")
    )
    return series, series.count()


def _select_actuals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return without_nulls(df, [*keys, "year_month", "units_sold"]).select(
        *keys, "year_month", F.col("units_sold").cast("double")
    )


def _with_candidates(series: DataFrame, grid: Sequence[ModelCandidate]) -> DataFrame:
    candidates = [
        F.struct(F.lit(number).alias("candidate"), *model.columns())
        for number, model in enumerate(grid, 1)
    ]
    return series.select("*", F.inline(F.array(candidates)))


def _fit_grid(
    series: DataFrame,
    grid: Sequence[ModelCandidate],
    rule: SplitRule,
    *outputs: ModelOutput,
) -> DataFrame:
    """Fit every candidate on Train, predict the held-out months and materialize the result."""
    months = F.col("months")
    train_end = rule.train_end(months)
    requests = series.select(
        "*",
        F.col("points.month_no").alias("calendar"),
        *build_train_predict_columns(train_end, train_end + 1, months),
    )
    return materialize(
        fit_per_series(
            _with_candidates(requests.drop("points"), grid), PREDICTED, *outputs
        )
    )


def _predict_rows(
    df: DataFrame, best_fits: DataFrame, keys: Sequence[str], rule: SplitRule
) -> DataFrame:
    """Add calendar features, the split label and the prediction to the rows of each fitted series.

    Rows are joined on the series keys alone and look up their month in an array. This keeps a series' rows
    co-located, which makes them cheaper to shuffle, store and sort.
    """
    predictions = best_fits.select(
        *keys,
        F.col("calendar").alias("_months"),
        F.concat("fitted", "predicted").alias("_curve"),
    )
    position = F.col("_place")
    new_columns = {
        **calendar_features("year_month", month_from_number(F.col("_months")[0])),
        "split": rule.label(position, F.size("_months")),
        "predicted_units_sold": F.get("_curve", position - 1),
    }
    rows = df.drop(*new_columns)
    return (
        lookup_join(
            rows.withColumn("_month_no", month_number("year_month")),
            predictions.hint("merge"),
            keys,
        )
        .withColumn(
            "_place", F.array_position("_months", F.col("_month_no")).cast("int")
        )
        .filter(position > 0)
        .withColumns(new_columns)
        .select(*rows.columns, *new_columns)
    )


def _get_held_out_rows(
    df: DataFrame,
    series: DataFrame,
    num_series: int,
    keys: Sequence[str],
    rule: SplitRule,
) -> DataFrame:
    """Return the rows to score, dropping Train rows before the shuffle if the series' cutoffs can be broadcast.

    If no series has multiple rows in a month, the points equal the rows, so the input is not scanned again.
    """
    train_end = rule.train_end(F.col("months"))
    if series.filter(F.array_max("points.rows") > 1).isEmpty():
        points = series.select(
            *keys,
            F.explode(
                F.slice("points", train_end + 1, F.col("months") - train_end)
            ).alias("_point"),
        )
        month = month_from_number(F.col("_point.month_no"))
        return points.select(
            *keys, month.alias("year_month"), F.col("_point.mean").alias("units_sold")
        )
    actuals = _select_actuals(df, keys)
    if num_series * _CUTOFF_BYTES > get_broadcast_threshold(df.sparkSession):
        return actuals
    last_train_month = F.element_at("points", train_end)["month_no"]
    cutoffs = series.select(
        F.xxhash64(*keys).alias("_series"), last_train_month.alias("_last_known")
    )
    is_held_out = (F.xxhash64(*keys) == F.col("_series")) & (
        month_number("year_month") > F.col("_last_known")
    )
    return actuals.join(F.broadcast(cutoffs), is_held_out, "left_semi")


def _score_candidates(
    rows: DataFrame,
    fits: DataFrame,
    keys: Sequence[str],
    grid: Sequence[ModelCandidate],
    rule: SplitRule,
) -> DataFrame:
    """Score all candidates in one pass by joining each row to an array of their predictions for its month."""
    fit_results = F.sort_array(
        F.collect_list(F.struct("candidate", "error", "predicted"))
    )
    held_out = (
        fits.groupBy(*keys, "months", "ask")
        .agg(fit_results.alias("fits"))
        .select(*keys, "months", "fits", F.posexplode("ask").alias("step", "month_no"))
        .select(
            *keys,
            "month_no",
            "months",
            rule.label(
                rule.train_end(F.col("months")) + F.col("step") + 1, F.col("months")
            ).alias("split"),
            F.transform("fits", lambda fit: fit["predicted"][F.col("step")]).alias(
                "predicted"
            ),
            F.col("fits.error").alias("errors"),
        )
    )

    def score_candidate(index: int) -> Column:
        error = F.col("predicted")[index] - F.col("units_sold")
        split_maes = (
            mae(F.when(F.col("split") == split, error)).alias(f"{split.lower()}_mae")
            for split in HOLDOUT_SPLITS
        )
        candidate_columns = [
            F.lit(index + 1).alias("candidate"),
            *grid[index].columns(),
        ]
        return F.struct(
            *candidate_columns,
            *split_maes,
            *error_scores(error),
            F.col("errors")[index].alias("error"),
        )

    return (
        join_months(rows, held_out, keys)
        .groupBy(*keys, "months", "errors")
        .agg(
            F.array([score_candidate(index) for index in range(len(grid))]).alias(
                "scores"
            )
        )
        .select(*keys, "months", F.inline("scores"))
        .transform(_mark_best, keys, "candidate", "chosen")
    )


def _mark_best(
    options: DataFrame, keys: Sequence[str], order: str, name: str
) -> DataFrame:
    """Flag each series' row with the lowest ``validation_mae``; ties within tolerance go to the lowest ``order``."""
    series_window = Window.partitionBy(*keys)
    error = F.col("validation_mae")
    first_tied = F.min(F.when(F.col(name), F.col(order))).over(series_window)
    flagged = options.withColumn(
        name, error <= F.min(error).over(series_window) * (1 + TIE_TOLERANCE)
    )
    return flagged.withColumn(name, F.col(order).eqNullSafe(first_tied))
