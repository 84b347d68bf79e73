"""Jobs that train, inspect, store and apply forecasting models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.errors import NoSeriesModelledError
from salescast.functions.metrics import forecast_error, mae
from salescast.operators import baselines, forecasting, model_store, pooled
from salescast.operators.deliveries import monthly_shipments
from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.operators.series import DEFAULT_SPLIT, sort_series
from salescast.operators.training import HYPERPARAMETERS
from salescast.session import run_concurrently
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse
from salescast.sources.workspace import materialize


def train_series_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and backtest a model for every series with enough history.

    Fits four boosted models on each series' Train split and uses the best on Validation to predict
    all its rows. Returns those rows with their features, ``split`` and prediction, and saves the
    predictions and scores.
    """
    return save_backtest(
        Warehouse(spark, out_dir), read_table(spark, data_dir, "sales_history")
    )


def grid_validation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report grid search results to show whether the larger candidates justify their cost.

    Returns the four candidates per series with their hyperparameters, Validation MAE and a
    ``chosen`` flag.
    """
    candidates = forecasting.evaluate_grid(read_table(spark, data_dir, "sales_history"))
    return candidates.select(
        *SERIES_KEY, "candidate", *HYPERPARAMETERS, "validation_mae", "chosen"
    )


def series_model_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the best model per series to the ``models`` table for inference without retraining.

    Returns every series with its ``status``. Fitted series also include their hyperparameters and the
    Test MAE of the reloaded model. Errors from failed fits are saved in ``model_status``.
    """
    warehouse = Warehouse(spark, out_dir)
    history = read_table(spark, data_dir, "sales_history")
    models = warehouse.save_table(model_store.build_model_table(history), "models")
    status = warehouse.save_table(
        model_store.get_fit_status(history, models), "model_status"
    )

    cutoffs = broadcast_if_small(models.select(*SERIES_KEY, "last_validation_month"))
    test_rows = lookup_join(history, cutoffs, SERIES_KEY).filter(
        F.col("year_month") > F.col("last_validation_month")
    )
    param_cols = [*HYPERPARAMETERS, "base_value"]
    test_scores = (
        model_store.predict(test_rows, models, carry=param_cols)
        .groupBy(*SERIES_KEY, *param_cols)
        .agg(mae(forecast_error()).alias("test_mae"))
    )
    return status.drop("error").join(test_scores, list(SERIES_KEY), "left")


def forecast_next_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the 12 months after the end of each eligible series.

    Refits the best backtest candidate on the full series. Returns its prediction for each
    ``horizon`` from 1 to 12 months.
    """
    return forecasting.forecast_ahead(read_table(spark, data_dir, "sales_history"))


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rolling-origin backtest on each series' last three quarters, to avoid relying on a single split.

    Each fold trains a small model on all months up to a cutoff and predicts the next three observed months.
    Returns the error metrics per ``fold``.
    """
    return forecasting.rolling_backtest(read_table(spark, data_dir, "sales_history"))


def boosting_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a small model every ten boosting rounds to detect overfitting.

    Returns the Train and Validation error per series and tree count, and flags the best tree count.
    """
    return forecasting.learning_curves(read_table(spark, data_dir, "sales_history"))


def series_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gain-based feature importance from a small model for each series.

    Returns the share of gain per series and feature. ``month`` captures seasonality, and the other two
    features capture trend.
    """
    return forecasting.feature_importance(read_table(spark, data_dir, "sales_history"))


def order_lines_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the vehicle sales forecasting method on quantities shipped per brand and part type.

    Returns the holdout error metrics for each series with at least 16 months.
    """
    keys = ("p_brand", "p_type")
    shipments = monthly_shipments(
        read_table(spark, data_dir, "lineitem"), read_table(spark, data_dir, "part")
    )
    best_candidates = forecasting.select_best_candidates(
        forecasting.evaluate_grid(materialize(shipments), keys)
    )
    return best_candidates.select(
        *keys, F.col("months").cast("bigint"), "n", "mae", "rmse"
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive baseline forecasts derived from the Train split.

    Returns the holdout error metrics per eligible series and baseline method.
    """
    return baselines.naive_scores(read_table(spark, data_dir, "sales_history"))


def forecast_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' tuned model with its best naive baseline on unseen months.

    Returns the Test error of both, and ``skill``, the model's error reduction relative to the
    baseline.
    """
    return baselines.value_added(read_table(spark, data_dir, "sales_history"))


def seasonal_smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next year with Holt-Winters smoothing, as an alternative to trees, which cannot extrapolate.

    Returns 12 monthly predictions for each series that spans at least two years.
    """
    return baselines.smoothing_forecast(read_table(spark, data_dir, "sales_history"))


def pooled_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a single pooled regression across all eligible series instead of one model per series.

    Returns every Validation and Test month with its total and a prediction based only on Train months.
    """
    return pooled.pooled_backtest(read_table(spark, data_dir, "sales_history"))


def short_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast cold-start series, which are too short for their own model, with a model trained on longer series.

    Returns the held-out last month and its prediction for each series with 2 to 15 months.
    """
    return pooled.short_series_backtest(read_table(spark, data_dir, "sales_history"))


def save_backtest(warehouse: Warehouse, monthly_sales: DataFrame) -> DataFrame:
    """Backtest every series, then save and export the ``predictions`` and ``scores``.

    Failed fits are exported as ``failed_fits``. Raises ``NoSeriesModelledError`` if no series was modelled.
    """
    backtest = forecasting.forecast(monthly_sales)
    if backtest.scores.isEmpty():
        warehouse.export(forecasting.failed_fits(backtest.candidates), "failed_fits")
        raise NoSeriesModelledError(
            f"No series was modelled: none has {DEFAULT_SPLIT.min_months} distinct months, or all fits failed"
        )

    def save_predictions() -> DataFrame:
        predictions = warehouse.save_table(backtest.predictions, "predictions")
        warehouse.export(sort_series(predictions), "predictions")
        return predictions

    predictions, *_ = run_concurrently(
        warehouse.spark,
        save_predictions,
        lambda: warehouse.export(
            warehouse.save_table(backtest.scores, "scores"),
            "scores",
            ["mae", *SERIES_KEY],
        ),
        lambda: warehouse.export(
            forecasting.failed_fits(backtest.candidates), "failed_fits"
        ),
    )
    return predictions
