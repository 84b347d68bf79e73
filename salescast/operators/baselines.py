"""Baseline forecasts for benchmarking the tree models: naive methods and Holt-Winters smoothing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import HOLDOUT_SPLITS, SERIES_KEY, TRAIN
from salescast.functions.metrics import error_scores, forecast_error, mae
from salescast.operators.diagnostics import fill_gaps
from salescast.operators.forecasting import evaluate_grid, select_best_candidates
from salescast.operators.joins import lookup_join
from salescast.operators.series import (
    DEFAULT_SPLIT,
    SplitRule,
    filter_by_splits,
    compute_monthly_totals,
    split_months,
    build_series_window,
)

NAIVE_METHODS = ("train_mean", "last_month", "same_month")


def naive_predictions(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Return the holdout rows with their ``split`` and one prediction column per naive method.

    The methods predict the mean units per row over all Train rows, the last Train month, and the
    latest Train month of the same calendar month, respectively.
    """
    series_window = build_series_window(keys)
    calendar_month_window = Window.partitionBy(*keys, F.month("year_month")).orderBy(
        "month_no"
    )
    train_units, train_row_count = (
        F.when(F.col("split") == TRAIN, F.col(name)) for name in ("units_sold", "rows")
    )
    last_train_mean = F.last(train_units / train_row_count, ignorenulls=True)
    monthly_predictions = split_months(
        compute_monthly_totals(df, keys, F.count("*").alias("rows")), keys, rule
    ).select(
        *keys,
        "year_month",
        "split",
        (
            F.sum(train_units).over(series_window)
            / F.sum(train_row_count).over(series_window)
        ).alias("train_mean"),
        last_train_mean.over(series_window).alias("last_month"),
        F.coalesce(
            last_train_mean.over(calendar_month_window),
            last_train_mean.over(series_window),
        ).alias("same_month"),
    )
    return lookup_join(
        df,
        filter_by_splits(monthly_predictions, HOLDOUT_SPLITS).hint("merge"),
        [*keys, "year_month"],
    )


def naive_scores(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Score each naive method per series, using the same metrics and splits as the models."""
    scores = [
        F.struct(
            F.lit(method).alias("method"),
            *error_scores(forecast_error(predicted=method)),
        )
        for method in NAIVE_METHODS
    ]
    return (
        naive_predictions(df, keys, rule)
        .groupBy(*keys)
        .agg(F.array(scores).alias("scores"))
        .select(*keys, F.inline("scores"))
        .select(*keys, "method", "n", "mae", "rmse")
    )


def value_added(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Compare each series' tuned model with its best naive method.

    Both are selected on Validation and compared on Test only. ``skill`` is the relative reduction in MAE
    over the naive method: negative if the model is worse, and null if the naive MAE is zero or null.
    """

    def build_score_struct(priority: int, method: str) -> Column:
        error = forecast_error(predicted=method)
        validation_mae, test_mae = (
            mae(F.when(F.col("split") == split, error)) for split in HOLDOUT_SPLITS
        )
        result_fields = [
            F.lit(method).alias("naive_method"),
            test_mae.alias("naive_mae"),
        ]
        return F.struct(F.round(validation_mae, 6), F.lit(priority), *result_fields)

    best_score = F.least(
        *(
            build_score_struct(priority, method)
            for priority, method in enumerate(NAIVE_METHODS)
        )
    )
    best_baselines = (
        naive_predictions(df, keys, rule).groupBy(*keys).agg(best_score.alias("best"))
    )
    return (
        select_best_candidates(evaluate_grid(df, keys, rule=rule))
        .join(best_baselines, list(keys))
        .select(
            *keys,
            F.col("test_mae").alias("model_mae"),
            "best.naive_method",
            "best.naive_mae",
        )
        .withColumn("skill", 1 - F.try_divide("model_mae", "naive_mae"))
    )


def smoothing_forecast(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    horizon: int = 12,
    level_rate: float = 0.3,
    trend_rate: float = 0.05,
    season_rate: float = 0.2,
) -> DataFrame:
    """Forecast series spanning at least two years using additive Holt-Winters smoothing.

    Missing months are zero-filled. The first two years initialize the level, trend and seasonal components.
    """

    def annual_mean(start_index: int) -> Column:
        return (
            F.aggregate(
                F.slice("values", start_index, 12), F.lit(0.0), lambda acc, x: acc + x
            )
            / 12
        )

    def build_state(level: Column, trend: Column, seasonals: Column) -> Column:
        return F.struct(
            level.alias("level"), trend.alias("trend"), seasonals.alias("seasons")
        )

    def update_state(state: Column, value: Column) -> Column:
        """Apply one smoothing step. ``state.seasons`` is a queue with the current month's component first."""
        seasonal = state.seasons[0]
        level = level_rate * (value - seasonal) + (1 - level_rate) * (
            state.level + state.trend
        )
        trend = trend_rate * (level - state.level) + (1 - trend_rate) * state.trend
        updated_seasonal = season_rate * (value - level) + (1 - season_rate) * seasonal
        return build_state(
            level,
            trend,
            F.concat(F.slice(state.seasons, 2, 11), F.array(updated_seasonal)),
        )

    initial_level = F.col("first_level")
    initial_seasonals = F.transform(
        F.slice("values", 1, 12), lambda value: value - initial_level
    )
    initial_state = build_state(
        initial_level, (annual_mean(13) - initial_level) / 12, initial_seasonals
    )
    sorted_history = F.sort_array(F.collect_list(F.struct("year_month", "units_sold")))
    state = F.col("state")
    steps_ahead = F.col("horizon")
    return (
        fill_gaps(df, keys)
        .groupBy(*keys)
        .agg(
            sorted_history["units_sold"].alias("values"),
            F.max("year_month").alias("last"),
            F.count("*").alias("span"),
        )
        .filter(F.col("span") >= 24)
        .withColumn("first_level", annual_mean(1))
        .withColumn(
            "state",
            F.aggregate(
                F.slice("values", 13, F.size("values")), initial_state, update_state
            ),
        )
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            *keys,
            steps_ahead,
            F.add_months("last", steps_ahead).alias("year_month"),
            (
                state.level
                + steps_ahead * state.trend
                + state.seasons[(steps_ahead - 1) % 12]
            ).alias("predicted_units_sold"),
        )
    )
