"""Tests comparing the per-series gradient-boosted models with a pure Python reference implementation."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from salescast.errors import NoSeriesModelledError
from salescast.operators import forecasting, model_store
from salescast.operators.series import SplitRule
from salescast.operators.training import ModelCandidate
from salescast.plans import modelling
from tests.support import plain
from tests.support.compare import assert_same_rows, read_export, collect_rows, run_sql
from tests.support.tables import (
    create_dataframe,
    month,
    read_rows,
    build_series_rows,
    write_tables,
)

SMALL_PARAM_GRID = (ModelCandidate(5, 0.3, 1), ModelCandidate(8, 0.3, 3))


@pytest.fixture(scope="module")
def history(odd_dir):
    return read_rows(odd_dir, "sales_history")


@pytest.fixture(scope="module")
def long_series(history):
    eligible_series = plain.get_eligible_series(history)
    assert len(eligible_series) >= 5
    return eligible_series


@pytest.mark.parametrize("folder", ["odd_dir", "tiny_dir"])
def test_predictions_and_exports_match_reference(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_rows(data_dir, "sales_history")
    eligible_series = plain.get_eligible_series(rows)
    models = {key: series.best_model() for key, series in eligible_series.items()}
    expected = []
    for make_id, make, body_type, period, units in rows:
        if period and (make, body_type) in eligible_series:
            series, model = eligible_series[make, body_type], models[make, body_type]
            split = (
                "Train"
                if (period, units) in series.train
                else "Test" if (period, units) in series.test else "Validation"
            )
            expected.append(
                (
                    make_id,
                    make,
                    body_type,
                    period,
                    units,
                    *model.features(period),
                    split,
                    model.predict(period),
                )
            )

    assert_same_rows(
        modelling.train_series_models(spark, data_dir, tmp_path), expected, 1e-7
    )

    sort_keys = [
        (row["make"], row["body_type"], row["year_month"])
        for row in read_export(tmp_path, "predictions")
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(expected)
    scores = [
        (
            row["make"],
            row["body_type"],
            float(row["mae"]),
            float(row["rmse"]),
            int(row["n"]),
        )
        for row in read_export(tmp_path, "scores")
    ]
    assert scores == sorted(scores, key=lambda row: row[2])
    assert_same_rows(
        scores,
        [(*key, *series.held_out_scores()) for key, series in eligible_series.items()],
        1e-7,
    )
    assert read_export(tmp_path, "failed_fits") == []


def test_validation_errors_of_all_candidates(spark, odd_dir, long_series):
    expected = [
        (*key, index + 1, *plain.GRID[index], error, index == series.winner())
        for key, series in long_series.items()
        for index, error in enumerate(series.validation_errors())
    ]
    result = collect_rows(modelling.grid_validation_errors(spark, odd_dir))
    assert_same_rows(result, expected, 1e-7)
    constant_series_rows = sorted(
        (row[2], *row[-2:]) for row in result if row[0] == "Constant"
    )
    assert constant_series_rows == [
        (1, 0.0, True),
        (2, 0.0, False),
        (3, 0.0, False),
        (4, 0.0, False),
    ]


def test_model_store(spark, odd_dir, history, long_series):
    expected = []
    for key in {row[1:3] for row in history}:
        month_count = len({row[3] for row in history if row[1:3] == key and row[3]})
        if series := long_series.get(key):
            model = series.best_model()
            parameters = plain.GRID[series.winner()]
            expected.append(
                (
                    *key,
                    month_count,
                    "fitted",
                    *parameters,
                    model.base,
                    model.scores(series.test)[0],
                )
            )
        else:
            expected.append(
                (
                    *key,
                    month_count,
                    "too_short" if month_count else "no_months",
                    *[None] * 5,
                )
            )
    assert_same_rows(modelling.series_model_store(spark, odd_dir), expected, 1e-7)


def test_forecasts_next_twelve_months(spark, odd_dir, long_series):
    expected = []
    for key, series in long_series.items():
        best_index = series.winner()
        last_month = series.months[-1]
        model = plain.fit(series.rows, plain.GRID[best_index])
        for horizon in range(1, 13):
            period = month(last_month.month - 1 + horizon, last_month.year)
            expected.append(
                (*key, horizon, period, best_index + 1, model.predict(period))
            )
    assert_same_rows(modelling.forecast_next_months(spark, odd_dir), expected, 1e-7)


def test_rolling_origin_backtest(spark, odd_dir, long_series):
    expected = []
    for key, series in long_series.items():
        for fold, holdout_months in enumerate((9, 6, 3), 1):
            cutoff = len(series.months) - holdout_months
            mae, rmse, n = plain.fit(series.between(0, cutoff), plain.GRID[0]).scores(
                series.between(cutoff, cutoff + 3)
            )
            expected.append((*key, fold, series.months[cutoff - 1], n, mae, rmse))
    assert_same_rows(modelling.rolling_origin_backtest(spark, odd_dir), expected)


def test_learning_curves(spark, odd_dir, long_series):
    expected = []
    for key, series in long_series.items():
        model = plain.fit(series.train, plain.GRID[0])
        errors = {
            n_trees: model.scores(series.validation, n_trees)[0]
            for n_trees in range(0, 101, 10)
        }
        best_n_trees = next(
            n_trees
            for n_trees, error in errors.items()
            if error <= min(errors.values()) * (1 + plain.TIE_TOLERANCE)
        )
        expected += [
            (
                *key,
                n_trees,
                model.scores(series.train, n_trees)[1],
                error,
                n_trees == best_n_trees,
            )
            for n_trees, error in errors.items()
        ]
    assert_same_rows(modelling.boosting_learning_curves(spark, odd_dir), expected)


def test_feature_importance(spark, odd_dir, long_series):
    expected = []
    for key, series in long_series.items():
        gains = plain.fit(series.train, plain.GRID[0]).gains
        importances = [round(gain / (sum(gains) or 1), 6) for gain in gains]
        expected += [
            (*key, *pair)
            for pair in zip(("year", "month", "month_since_start"), importances)
        ]
    assert_same_rows(modelling.series_feature_importance(spark, odd_dir), expected)


def test_forecast_value_added_over_best_naive_baseline(spark, odd_dir, long_series):
    expected = []
    for key, series in long_series.items():
        errors = series.naive_errors(series.validation)
        method = min(errors, key=lambda name: round(errors[name], 6))
        model_mae = series.best_model().scores(series.test)[0]
        naive_mae = series.naive_errors(series.test)[method]
        expected.append(
            (
                *key,
                model_mae,
                method,
                naive_mae,
                1 - model_mae / naive_mae if naive_mae else None,
            )
        )
    assert_same_rows(modelling.forecast_value_added(spark, odd_dir), expected, 1e-7)


def test_order_lines_backtest(spark, odd_dir):
    _, shipments = run_sql(
        """SELECT p_brand, p_type, date_trunc('month', l_shipdate)::DATE, sum(l_quantity) AS quantity
           FROM lineitem JOIN part ON l_partkey = p_partkey
           WHERE p_brand IS NOT NULL AND p_type IS NOT NULL AND isfinite(l_quantity)
           GROUP BY ALL HAVING quantity > 0""",
        odd_dir,
    )
    expected = []
    for key, series in plain.get_eligible_series(shipments).items():
        mae, rmse, n = series.held_out_scores()
        expected.append((*key, len(series.months), n, mae, rmse))
    assert expected
    assert_same_rows(modelling.order_lines_backtest(spark, odd_dir), expected, 1e-7)


def test_predictions_are_independent_of_test_labels_row_order_and_partitioning(
    spark, history, long_series, as_if_large
):
    test_keys = {
        (*key, period)
        for key, series in long_series.items()
        for period, _ in series.test
    }
    perturbed_rows = [
        (*row[:4], row[4] * 50 if row[1:4] in test_keys else row[4])
        for row in reversed(history)
    ]
    expected_df, actual_df = (
        forecasting.forecast(df, grid=SMALL_PARAM_GRID).predictions.drop("units_sold")
        for df in (
            create_dataframe(spark, "sales_history", history),
            create_dataframe(spark, "sales_history", perturbed_rows).repartition(5),
        )
    )
    assert_same_rows(actual_df, expected_df)


def test_failed_series_is_reported_without_affecting_others(spark):
    rows = [
        row
        for index in range(40)
        for row in build_series_rows(f"Make {index}", range(1, 21))
    ]
    should_corrupt = (F.col("make") == "Make 7") & (F.col("units_sold") == 3)
    history_df = create_dataframe(spark, "sales_history", rows).withColumn(
        "units_sold",
        F.when(should_corrupt, float("inf")).otherwise(F.col("units_sold")),
    )
    backtest = forecasting.forecast(history_df, grid=SMALL_PARAM_GRID)
    failures = forecasting.failed_fits(backtest.candidates).collect()
    assert sorted(
        (row.make, row.candidate, row.series_modelled) for row in failures
    ) == [
        ("Make 7", 1, False),
        ("Make 7", 2, False),
    ]
    assert "not all finite" in failures[0].error
    assert (
        backtest.scores.count() == 39
        and backtest.scores.select(F.round("mae", 9)).distinct().count() == 1
    )
    assert backtest.predictions.count() == 39 * 20

    status_df = model_store.get_fit_status(
        history_df, model_store.build_model_table(history_df, grid=SMALL_PARAM_GRID)
    )
    assert collect_rows(
        status_df.filter("status <> 'fitted'").select("make", "status")
    ) == [("Make 7", "failed")]


def test_failed_candidate_is_skipped(spark):
    history_df = create_dataframe(
        spark, "sales_history", build_series_rows("Alpha", range(1, 21))
    )
    diverging_candidate = ModelCandidate(50, 1e30, 2)
    candidates_df = forecasting.evaluate_grid(
        history_df, grid=(diverging_candidate, SMALL_PARAM_GRID[0])
    )
    assert collect_rows(
        forecasting.select_best_candidates(candidates_df).select("candidate")
    ) == [(2,)]
    assert collect_rows(
        forecasting.failed_fits(candidates_df).select("candidate", "series_modelled")
    ) == [(1, True)]


def test_stored_models_predict_gaps_and_months_outside_their_history(spark):
    rows = build_series_rows(
        "Alpha",
        [5, 9, None, None, None, 30, 2, 8, 40, 7, None, *range(20, 35)],
        start=7,
    )
    series = plain.get_eligible_series(rows)["Alpha", "SUV"]
    models_df = model_store.build_model_table(
        create_dataframe(spark, "sales_history", rows),
        grid=[ModelCandidate(30, 0.2, 3)],
    )
    inference_df = create_dataframe(
        spark, "sales_history", build_series_rows("Alpha", [1] * 60, start=-12)
    )
    reference_model = plain.fit(series.train, (30, 0.2, 3))
    assert_same_rows(
        model_store.predict(inference_df, models_df).select(
            "year_month", "predicted_units_sold"
        ),
        [
            (month(offset), reference_model.predict(month(offset)))
            for offset in range(-12, 48)
        ],
    )


def test_forecast_supports_custom_keys_and_split_rule(spark):
    rows = [
        (store, date(2020, month_number, 1), 2.5 * store)
        for store in (1, 2)
        for month_number in range(1, 7)
    ]
    sales_df = spark.createDataFrame(
        rows, "store int, year_month date, units_sold double"
    )
    backtest = forecasting.forecast(
        sales_df, ["store"], SMALL_PARAM_GRID, SplitRule(6, 50, 25)
    )
    assert_same_rows(backtest.scores, [(1, 0.0, 0.0, 3), (2, 0.0, 0.0, 3)])


def test_training_raises_when_no_series_is_eligible(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, sales_history=build_series_rows("Alpha", [1] * 15) * 2
    )
    with pytest.raises(NoSeriesModelledError):
        modelling.train_series_models(spark, data_dir)


@pytest.mark.parametrize(
    "job",
    [
        modelling.grid_validation_errors,
        modelling.series_model_store,
        modelling.forecast_next_months,
        modelling.rolling_origin_backtest,
        modelling.boosting_learning_curves,
        modelling.series_feature_importance,
        modelling.order_lines_backtest,
        modelling.forecast_value_added,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
