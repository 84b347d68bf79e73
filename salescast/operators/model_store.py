"""Store per-series models in a table that can be saved and used for prediction without retraining."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.functions.months import month_from_number, month_number
from salescast.operators.forecasting import (
    PARAM_GRID,
    explode_months,
    join_months,
    with_tuned_parameters,
)
from salescast.operators.series import (
    DEFAULT_SPLIT,
    SplitRule,
    filter_dated_rows,
    describe_series,
)
from salescast.operators.training import (
    BASE_VALUE,
    HYPERPARAMETERS,
    TREES,
    ModelCandidate,
    apply_models,
    fit_per_series,
)


def build_model_table(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    grid: Sequence[ModelCandidate] = PARAM_GRID,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Return one row per eligible series with its best model fitted on Train, or the fit's ``error``.

    Refitting the best candidate is cheaper than keeping every candidate's trees during tuning.
    """
    train_end = rule.train_end(F.col("months"))
    validation_end = rule.validation_end(F.col("months"))
    requests = with_tuned_parameters(df, keys, grid, rule).select(
        *keys,
        *HYPERPARAMETERS,
        month_from_number(F.element_at("points", train_end)["month_no"]).alias(
            "last_train_month"
        ),
        month_from_number(F.element_at("points", validation_end)["month_no"]).alias(
            "last_validation_month"
        ),
        F.slice("points", 1, train_end).alias("train"),
    )
    return fit_per_series(requests, BASE_VALUE, TREES)


def fitted(models: DataFrame) -> DataFrame:
    """Filter a model table to the successfully fitted models."""
    return models.filter(F.col("error").isNull())


def predict(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``predicted_units_sold`` and the model's ``carry`` columns; they are null for rows with no model or month.

    Each model is joined once to an array of its series' distinct months, instead of being copied to every row.
    """
    requested_months = (
        filter_dated_rows(df)
        .groupBy(*keys)
        .agg(F.collect_set(month_number("year_month")).alias("ask"))
    )
    fitted_models = fitted(models).select(
        *dict.fromkeys(
            [*keys, *HYPERPARAMETERS, "origin", "base_value", "trees", *carry]
        )
    )
    predictions = explode_months(
        apply_models(fitted_models.hint("merge").join(requested_months, list(keys)))
    )
    return join_months(
        df,
        predictions.select(*keys, "month_no", "predicted_units_sold", *carry),
        keys,
        "left",
    )


def get_fit_status(
    df: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Return every series with its ``months`` and ``status``: either fitted or the reason it has no model."""
    status = (
        F.when(F.col("months") == 0, "no_months")
        .when(~rule.admits(F.col("months")), "too_short")
        .when(F.col("error").isNotNull(), "failed")
        .otherwise("fitted")
    )
    series = describe_series(df, keys).join(
        models.select(*keys, "error"), list(keys), "left"
    )
    return series.select(*keys, "months", status.alias("status"), "error")
