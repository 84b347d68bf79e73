"""Tests for the models pooled across all series, based on their accuracy on held-out months."""

import math
from statistics import fmean, median

import pytest

from salescast.operators import pooled
from salescast.plans import modelling
from tests.support import plain
from tests.support.compare import assert_same_rows
from tests.support.tables import create_dataframe, read_rows, build_series_rows


def held_out_months(history):
    """Yield ((make, body type, month, split, units), the series' Train mean) for each held-out month."""
    for key, monthly_sums in plain.compute_monthly_sums(history).items():
        train_end = int(len(monthly_sums) * 0.8)
        validation_end = int(len(monthly_sums) * 0.9)
        for index, (year_month, units) in enumerate(monthly_sums.items()):
            if len(monthly_sums) >= 16 and index >= train_end:
                split = "Validation" if index < validation_end else "Test"
                yield (*key, year_month, split, units), fmean(
                    list(monthly_sums.values())[:train_end]
                )


def hidden_last_months(history):
    """Yield ((make, body type, month count, last month, units), mean of earlier months) for each short series."""
    for key, monthly_sums in plain.compute_monthly_sums(history).items():
        *earlier, last = monthly_sums.items()
        if 2 <= len(monthly_sums) <= 15:
            yield (*key, len(monthly_sums), *last), fmean(units for _, units in earlier)


def compute_median_relative_errors(predictions_df, baseline):
    """Validate the predictions and return the median relative errors of the model and the naive baseline."""
    rows = predictions_df.collect()
    assert_same_rows([row[:-1] for row in rows], baseline)
    assert all(0 <= row.predicted_units_sold < math.inf for row in rows)
    return (
        median(abs(row.predicted_units_sold / row.units_sold - 1) for row in rows),
        median(abs(baseline[row[:-1]] / row.units_sold - 1) for row in rows),
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_pooled_model_outperforms_train_mean_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    baseline = dict(held_out_months(read_rows(data_dir, "sales_history")))
    error, baseline_error = compute_median_relative_errors(
        modelling.pooled_model_backtest(spark, data_dir), baseline
    )
    assert error < 0.85 * baseline_error


def test_short_series_forecast_outperforms_mean_baseline(spark, medium_dir):
    baseline = dict(hidden_last_months(read_rows(medium_dir, "sales_history")))
    error, baseline_error = compute_median_relative_errors(
        modelling.short_series_forecast(spark, medium_dir), baseline
    )
    assert error < 0.85 * baseline_error


@pytest.mark.parametrize(
    ("backtest", "targets", "month_at"),
    [
        (pooled.pooled_backtest, held_out_months, 2),
        (pooled.short_series_backtest, hidden_last_months, 3),
    ],
)
def test_held_out_units_do_not_leak_into_predictions(
    spark, odd_dir, backtest, targets, month_at
):
    history = read_rows(odd_dir, "sales_history")
    baseline = dict(targets(history))
    held_out_keys = {(*row[:2], row[month_at]) for row in baseline}
    perturbed = [
        (*row[:4], row[4] * 100 if row[1:4] in held_out_keys else row[4])
        for row in history
    ]
    before_df, after_df = (
        backtest(create_dataframe(spark, "sales_history", rows))
        for rows in (history, perturbed)
    )
    compute_median_relative_errors(before_df, baseline)
    assert_same_rows(after_df.drop("units_sold"), before_df.drop("units_sold"))


def test_predicts_series_level_without_training_signal(spark):
    short_rows = build_series_rows("Short", [8, 8, 3])
    constant_rows = build_series_rows("Constant", [8] * 20)
    for backtest, rows in (
        (pooled.short_series_backtest, short_rows),
        (pooled.short_series_backtest, short_rows + constant_rows),
        (pooled.pooled_backtest, constant_rows),
    ):
        predictions = backtest(create_dataframe(spark, "sales_history", rows)).collect()
        assert {round(row.predicted_units_sold, 6) for row in predictions} == {8}


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert modelling.pooled_model_backtest(spark, empty_dir).collect() == []
    assert modelling.short_series_forecast(spark, empty_dir).collect() == []
