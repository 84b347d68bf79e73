"""Unit tests for the NumPy gradient boosting implementation."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salescast.operators import training, trees
from tests.support import plain
from tests.support.tables import month


def build_points(series, origins):
    features = [
        (2018 + offset // 12, offset % 12 + 1, offset - origin)
        for offsets, origin in zip(series, origins)
        for offset in offsets
    ]
    return trees.Points(
        np.array([len(offsets) for offsets in series]), np.array(features).T.copy()
    )


def fit(series, *hyperparameters):
    """Fit boosted trees to a list of series, each given as {month_offset: [units, ...]}."""
    offsets = [sorted(months) for months in series]
    samples = [months[offset] for months in series for offset in sorted(months)]
    weight = np.array([float(len(values)) for values in samples])
    target = np.array([np.mean(values) for values in samples])
    return trees.fit(
        build_points(offsets, map(min, offsets)), weight, target, *hyperparameters
    )


def test_step_function_is_fitted_at_learning_rate():
    forest = fit([{0: [10], 1: [10], 2: [20], 3: [20]}], 2, 0.1, 1)
    stages = list(trees.staged_predictions(forest, build_points([[1, 2, 9]], [0])))
    assert np.array(stages) == pytest.approx(
        np.array([[15, 15, 15], [14.5, 15.5, 15.5], [14.05, 15.95, 15.95]])
    )


@pytest.mark.parametrize(
    ("months", "feature", "threshold"),
    [
        ({11: [1], 12: [9]}, trees.YEAR, 2018.5),
        ({2: [1], 7: [9]}, trees.MONTH, 5.5),
        ({0: [1], 1: [5], 2: [1]}, trees.MONTH, 1.5),
        ({5: [1], 14: [1], 15: [9], 24: [9]}, trees.MONTH_SINCE_START, 9.5),
    ],
)
def test_tied_splits_prefer_earlier_feature_then_lower_threshold(
    months, feature, threshold
):
    forest = fit([months], 1, 0.1, 1)
    assert (forest.feature.item(), forest.threshold.item()) == (feature, threshold)


def test_equal_monthly_means_produce_no_split_despite_rounding_error():
    forest = fit(
        [{offset: [1, 1, 2] * (offset + 1) for offset in range(20)}], 50, 0.1, 2
    )
    assert not forest.gain.any()


def test_fit_is_unaffected_by_large_magnitude_series_in_same_batch():
    rng = np.random.default_rng(3)
    small_series = {offset: [int(rng.integers(1, 9))] for offset in range(30)}
    large_series = {offset: [int(rng.integers(1, 10**15))] for offset in range(50)}
    single_fit = fit([small_series], 300, 0.05, 4)
    batch_fit = fit([large_series, small_series, large_series], 300, 0.05, 4)
    assert batch_fit.leaf[:, :, 1] == pytest.approx(single_fit.leaf[:, :, 0], abs=1e-9)


def test_tree_aggregates_points_about_once_per_level(monkeypatch):
    rng = np.random.default_rng(5)
    input_sizes = []
    bincount = np.bincount
    series = [
        {offset: [int(rng.integers(1, 99))] for offset in range(60)} for _ in range(20)
    ]
    monkeypatch.setattr(
        np,
        "bincount",
        lambda bins, *args: input_sizes.append(len(bins)) or bincount(bins, *args),
    )
    fit(series, 30, 0.05, 4)
    assert sum(input_sizes) < 1.5 * (20 * 60) * (30 * 4)


@pytest.mark.parametrize(
    ("months", "rows"), [(30, 1), (30, 16), (37, 13), (480, 1), (481, 1)]
)
def test_predictions_match_reference_model_across_series_sizes(months, rows):
    rng = np.random.default_rng(months)
    units_by_month = {
        offset: rng.integers(1, 99, rows).tolist() for offset in range(months)
    }
    model = plain.ReferenceModel(
        [
            (month(offset), units)
            for offset, values in units_by_month.items()
            for units in values
        ],
        8,
        0.2,
        4,
    )
    *_, predicted = trees.staged_predictions(
        fit([units_by_month], 8, 0.2, 4), build_points([range(months + 12)], [0])
    )
    assert predicted == pytest.approx(
        [model.predict(month(offset)) for offset in range(months + 12)], rel=1e-9
    )


@pytest.mark.parametrize(("repeats", "weighted"), [(3, False), (200, True)])
def test_sample_weights_are_used_only_for_heavily_duplicated_months(
    monkeypatch, repeats, weighted
):
    rng = np.random.default_rng(8)
    series = [
        {
            offset: rng.integers(
                1, 999, repeats if offset == repeated_offset else 1
            ).tolist()
            for offset in range(30)
        }
        for repeated_offset in (0, 11, 17, 29)
    ]
    monkeypatch.setattr(trees, "_Level", Mock(wraps=trees._Level))
    forest = fit(series, 40, 0.2, 4)
    assert {call.args[2] is not None for call in trees._Level.call_args_list} == {
        weighted
    }

    *_, predicted = trees.staged_predictions(
        forest, build_points([range(42)] * 4, [0] * 4)
    )
    rows_by_series = [
        [
            (month(offset), units)
            for offset, values in months.items()
            for units in values
        ]
        for months in series
    ]
    models = [
        plain.ReferenceModel(series_rows, 40, 0.2, 4) for series_rows in rows_by_series
    ]
    expected = np.array(
        [[model.predict(month(offset)) for offset in range(42)] for model in models]
    )
    assert predicted == pytest.approx(expected.ravel(), rel=1e-9)
    assert forest.fitted == pytest.approx(expected[:, :30].ravel(), rel=1e-9)


def test_duplicate_requests_are_fitted_once(monkeypatch):
    def build_request(start_offset=0, row_count=1, last_mean=9.0):
        monthly_stats = enumerate(
            [(1, 4.0), (row_count, 2.0), (1, last_mean)], 2018 * 12 + start_offset
        )
        train = [
            {"month_no": month_no, "rows": count, "mean": mean}
            for month_no, (count, mean) in monthly_stats
        ]
        return {
            "train": train,
            "origin": train[0]["month_no"],
            "n_estimators": 3,
            "learning_rate": 0.5,
            "max_depth": 2,
        }

    batch = pa.RecordBatch.from_pylist(
        [
            build_request(),
            build_request(start_offset=1),
            build_request(),
            build_request(row_count=2),
            build_request(last_mean=8.0),
        ]
    )
    single_fits = [
        training._fit_distinct_requests(batch[i : i + 1]) for i in range(len(batch))
    ]
    monkeypatch.setattr(trees, "fit", Mock(wraps=trees.fit))
    for batch_array, *single_arrays in zip(
        training._fit_distinct_requests(batch), *single_fits
    ):
        assert batch_array == pytest.approx(np.concatenate(single_arrays, axis=-1))
    assert [len(call.args[0].sizes) for call in trees.fit.call_args_list] == [4]


series_strategy = st.dictionaries(
    st.integers(0, 50), st.lists(st.integers(1, 12), min_size=1, max_size=3), min_size=1
)


@settings(max_examples=150, deadline=None, derandomize=True, database=None)
@given(st.lists(series_strategy, min_size=1, max_size=4), st.integers(1, 4))
def test_batched_fit_matches_per_series_reference_models(series, depth):
    prediction_offsets = range(-3, 60)
    forest = fit(series, 12, 0.2, depth)
    *_, predicted = trees.staged_predictions(
        forest, build_points([prediction_offsets] * len(series), map(min, series))
    )
    expected = []
    for months in series:
        model = plain.ReferenceModel(
            [
                (month(offset), units)
                for offset, values in months.items()
                for units in values
            ],
            12,
            0.2,
            depth,
        )
        expected += [model.predict(month(offset)) for offset in prediction_offsets]
    assert predicted == pytest.approx(expected, rel=1e-9)
