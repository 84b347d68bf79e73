"""Tests for reconciled and monthly forecasts, checked against Python reference implementations."""

from datetime import date, datetime
from itertools import groupby
from statistics import fmean
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast import cli
from salescast.operators import allocation, forecasting
from salescast.operators.evaluation import error_by_horizon
from salescast.operators.reconciliation import build_base_forecasts, reconcile
from salescast.plans import planning, planning_sql
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
)
from tests.support.tables import (
    create_dataframe,
    month,
    build_series_rows,
    write_tables,
)


def fit_tuned_model(monthly_sums):
    series = plain.ReferenceSeries(list(monthly_sums.items()))
    return plain.fit(series.rows, plain.GRID[series.winner()])


def test_base_forecasts_use_monthly_sums_per_node(spark):
    history = [
        *build_series_rows("A", [20 + step % 12 * 3 for step in range(18)]),
        *build_series_rows("A", [5, 9], "Van", start=18),
        *build_series_rows("", [4], start=8) * 2,
        *build_series_rows("Gone", [7] * 8),
    ]
    rows_by_node = {
        ("series", "A", "SUV"): history[:18],
        ("series", "A", "Van"): history[18:20],
        ("series", "", "SUV"): history[20:22],
        ("make", "A", None): history[:20],
        ("make", "", None): history[20:22],
        ("market", None, None): history,
    }
    expected = []
    for node, rows in rows_by_node.items():
        (sums,) = plain.compute_monthly_sums(
            ("all", "all", *row[3:]) for row in rows
        ).values()
        for target in map(month, range(20, 32)):
            expected.append(
                (
                    *node,
                    target,
                    (
                        fit_tuned_model(sums).predict(target)
                        if len(sums) >= 16
                        else fmean(sums.values())
                    ),
                )
            )
    assert_same_rows(
        build_base_forecasts(create_dataframe(spark, "sales_history", history)),
        expected,
    )


def test_make_is_colocated_with_its_only_series_for_training(spark, monkeypatch):
    history = [
        row
        for i in range(30)
        for row in build_series_rows(f"Make {i}", range(i + 1, i + 17))
    ]
    fit_spy = Mock(wraps=forecasting.fit_per_series)
    monkeypatch.setattr(forecasting, "fit_per_series", fit_spy)
    build_base_forecasts(create_dataframe(spark, "sales_history", history))
    assert fit_spy.call_count == 2
    for call in fit_spy.call_args_list:
        partition_assignments = (
            call.args[0].select(F.spark_partition_id(), "make").collect()
        )
        assert len(list(groupby(partition_assignments))) == 30 + 1


def test_reconciliation_matches_weighted_least_squares(spark, as_if_large):
    series = [
        (make, f"Type {i}")
        for make, type_count in zip("ABCD", (1, 2, 5, 3))
        for i in range(type_count)
    ]
    nodes = [
        *(("series", *key) for key in series),
        *(("make", make, None) for make in "ABCD"),
        ("market", None, None),
    ]
    summing_matrix = np.array(
        [
            [make in (None, m) and body in (None, b) for m, b in series]
            for _, make, body in nodes
        ]
    )
    rng = np.random.default_rng(0)
    base_rows = []
    expected = []
    for step, base in enumerate(
        [
            rng.normal(40, 60, len(nodes)),
            summing_matrix @ rng.uniform(0, 9, len(series)),
        ]
    ):
        weights = np.maximum(base, 1) ** -0.5
        reconciled = (
            summing_matrix
            @ np.linalg.lstsq(summing_matrix * weights[:, None], base * weights)[0]
        )
        base_rows += [
            (*node, month(step), value) for node, value in zip(nodes, base.tolist())
        ]
        expected += [
            (*node, month(step), *rest)
            for node, *rest in zip(
                nodes, summing_matrix.sum(1).tolist(), base, reconciled
            )
        ]
    forecasts_df = spark.createDataFrame(
        base_rows, ["scope", "make", "body_type", "year_month", "base_units"]
    )
    assert_same_rows(reconcile(forecasts_df), expected)


def test_forecast_run_is_point_in_time_and_overwrites_only_its_own_output(
    spark, tmp_path
):
    def build_row(step, units, loaded_at):
        return (
            "A",
            "SUV",
            f"{month(step):%Y-%m}",
            str(units),
            None,
            None,
            None,
            loaded_at,
        )

    june, july = date(2019, 6, 15), date(2019, 7, 15)
    initial_sales = {month(step): 10 + step for step in range(18)}
    rows = [
        build_row(step, 10 + step, datetime(2019, 6, 14, 23, 59, 59))
        for step in range(18)
    ]
    data_dir = write_tables(
        tmp_path / "in",
        raw_sales=[*rows, build_row(3, 500, datetime(2019, 6, 15)), rows[0]],
    )
    final_sales = initial_sales | {month(3): 500}
    # June sales were loaded before the June run, but are excluded because the month was incomplete.
    sales_as_of = {june: dict(list(initial_sales.items())[:17]), july: final_sales}
    expected = [
        (
            run_date,
            "A",
            "SUV",
            offset + 1,
            target,
            fit_tuned_model(sales_as_of[run_date]).predict(target),
            final_sales.get(target),
        )
        for run_date, start in ((june, 17), (july, 18))
        for offset, target in enumerate(map(month, range(start, start + 12)))
    ]
    assert (
        cli.main(["issue", data_dir, str(tmp_path / "out"), str(june), str(july)]) == 0
    )
    assert_same_rows(
        planning.monthly_forecast_cycle(spark, data_dir, tmp_path / "out", [june]),
        expected,
    )
    assert_same_rows(
        planning.monthly_forecast_cycle(spark, data_dir, tmp_path / "out", []), expected
    )
    errors_df = planning.forecast_error_by_horizon(
        spark, data_dir, tmp_path / "out", []
    )
    expected_counts = [(1, 2, 1), *((horizon, 2, 0) for horizon in range(2, 13))]
    assert_same_rows(errors_df.select("horizon", "forecasts", "n"), expected_counts)


def test_forecast_cycle_cleans_once_for_all_runs_and_actuals(
    spark, tmp_path, monkeypatch
):
    def build_row(step, units, loaded_at):
        return (
            "A",
            "SUV",
            f"{month(step):%Y-%m}",
            str(units),
            None,
            None,
            None,
            loaded_at,
        )

    run_dates = [date(2020, m, 15) for m in (1, 2, 3)]
    early = datetime(2020, 1, 1)
    late = datetime(2020, 3, 1)
    initial_sales = {month(step): 10 + step % 7 for step in range(17)}
    rows = [
        build_row(step, units, early)
        for step, units in enumerate(initial_sales.values())
    ]
    data_dir = write_tables(
        tmp_path,
        raw_sales=[
            *rows,
            build_row(17, 0, early),
            build_row(17, 40, late),
            build_row(24, 9, late),
        ],
    )
    final_sales = initial_sales | {month(17): 40, month(24): 9}
    expected = [
        (
            run_date,
            "A",
            "SUV",
            offset + 1,
            target,
            fit_tuned_model(snapshot).predict(target),
            final_sales.get(target),
        )
        for start, run_date, snapshot in zip(
            (24, 25, 26), run_dates, (initial_sales, initial_sales, final_sales)
        )
        for offset, target in enumerate(map(month, range(start, start + 12)))
    ]
    clean_spy = Mock(wraps=planning.clean_figures)
    monkeypatch.setattr(planning, "clean_figures", clean_spy)
    assert_same_rows(
        planning.monthly_forecast_cycle(spark, data_dir, run_dates=run_dates), expected
    )
    assert clean_spy.call_count == 1


def test_error_by_horizon_does_not_score_null_predictions_or_actuals(spark):
    rows = [
        (1, 17.0, 10),
        (1, 29.0, 30),
        (1, 50.0, None),
        (1, None, 60),
        (2, 8.0, None),
        (3, 5.0, 5),
    ]
    forecasts_df = spark.createDataFrame(
        rows, "horizon int, predicted_units_sold double, actual_units long"
    )
    expected = [
        (1, 4, 4.0, 5.0, 2, 3.0, 20.0),
        (2, 1, None, None, 0, None, None),
        (3, 1, 0.0, 0.0, 1, 0.0, 0.0),
    ]
    assert_same_rows(error_by_horizon(forecasts_df), expected)


@pytest.fixture
def dealers_dir(tmp_path):
    """Write synthetic data for makes with seven, two and zero dealers, including duplicates and nulls."""
    timestamp = datetime(2018, 3, 5)
    sales = [(timestamp, dealer, "Wide", "SUV", dealer % 3 + 1) for dealer in range(7)]
    sales += [
        (timestamp, dealer, "", "SUV", units)
        for dealer, units in ((1, 4), (2, 4), (3, 2), (3, -2))
    ]
    sales += [(*sales[0][:i], None, *sales[0][i + 1 :]) for i in range(5)]
    deliveries = [
        (delivery_id, event_time, timestamp, *rest)
        for delivery_id, (event_time, *rest) in enumerate(sales)
    ]
    archive = [
        (month(2), make, "SUV", target, 1, "Test", units)
        for make in ("Wide", "", "Unsold", None)
        for target, units in (
            (month(3), 9.0),
            (month(4), 0.0),
            (month(5), None),
            (month(14), 3.0),
            (None, 2.0),
        )
    ]
    return write_tables(
        tmp_path,
        dealer_deliveries=deliveries + deliveries[::2],
        forecast_archive=archive * 2,
    )


@pytest.mark.parametrize(
    ("limit", "windowed_makes"), [(0, set()), (2, {""}), (7, {"", "Wide"})]
)
def test_skewed_targets_bypass_window_ranking_without_changing_allocations(
    spark, dealers_dir, monkeypatch, limit, windowed_makes
):
    rank_spy = Mock(wraps=allocation._rank_in_windows)
    monkeypatch.setattr(allocation, "_rank_in_windows", rank_spy)
    monkeypatch.setattr(allocation, "_CLAIMS_PER_WINDOW", limit)
    monkeypatch.setattr(allocation, "_CLAIMS_PER_TASK", 5)
    allocations_df = planning.allocate_forecasts_to_dealers(spark, dealers_dir)
    assert_matches_sql(allocations_df, planning_sql.DEALER_ALLOCATIONS, dealers_dir)
    claims_df = rank_spy.call_args.args[0]
    makes = [row.make for row in claims_df.collect()]
    assert set(makes) == windowed_makes
    assert claims_df.rdd.getNumPartitions() >= len(makes) / 5


def test_allocation_shuffles_claims_once(spark, dealers_dir, as_if_large):
    allocations_df = planning.allocate_forecasts_to_dealers(spark, dealers_dir)
    plan = get_executed_plan(allocations_df)
    # The join and two of the shuffles come from finding targets that have no dealers.
    assert (plan.count("Join"), plan.count("+- Exchange")) == (1, 3)
    assert_matches_sql(allocations_df, planning_sql.DEALER_ALLOCATIONS, dealers_dir)
