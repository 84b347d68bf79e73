"""Test similarity search and clustering of seasonal profiles against brute-force NumPy references."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescast.operators.clustering import seasonal_clusters
from salescast.operators.neighbours import find_similar_series
from salescast.plans import patterns
from tests.support import plain
from tests.support.tables import create_dataframe, read_rows, build_series_rows


def generate_random_series(num_series, seed=0):
    units = np.random.default_rng(seed).integers(1, 100, (num_series, 12)).tolist()
    return [
        row
        for i, monthly_units in enumerate(units)
        for row in build_series_rows(f"Make {i}", monthly_units)
    ]


def validate_and_compute_precision(result_df, history):
    """Validate a search result and return its precision against the exact five nearest neighbours."""
    profiles = {
        key: profile
        for key, profile in plain.compute_seasonal_profiles(history).items()
        if len(set(profile)) > 1
    }
    index_by_key = {key: i for i, key in enumerate(profiles)}
    corr_matrix = np.corrcoef(list(profiles.values()))
    np.fill_diagonal(corr_matrix, -np.inf)
    k = min(5, len(index_by_key) - 1)
    peers_by_series = defaultdict(list)
    for row in result_df.orderBy("place").collect():
        series_idx, peer_idx = (
            index_by_key[row.make, row.body_type],
            index_by_key[row.peer_make, row.peer_body_type],
        )
        assert row.correlation == pytest.approx(
            corr_matrix[series_idx, peer_idx], abs=1e-11
        )
        peers_by_series[series_idx].append((row.place, peer_idx, row.correlation))
    assert len(peers_by_series) == len(index_by_key)
    hits = []
    for series_idx, peers in peers_by_series.items():
        ranks, peer_indices, correlations = zip(*peers)
        assert ranks == tuple(range(1, k + 1)) and len(set(peer_indices)) == k
        assert list(correlations) == sorted(correlations, reverse=True)
        hits += [
            value >= np.sort(corr_matrix[series_idx])[-k] - 1e-9
            for value in correlations
        ]
    return np.mean(hits)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_search_returns_exact_nearest_neighbours(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = patterns.similar_series_search(spark, data_dir)
    assert (
        validate_and_compute_precision(result_df, read_rows(data_dir, "sales_history"))
        == 1
    )


def test_search_is_exact_across_many_cells_with_duplicate_profiles(spark, monkeypatch):
    monkeypatch.setattr("salescast.operators.neighbours._PROBES_PER_GROUP", 50)
    copies = [
        row
        for scale in range(1, 101)
        for row in build_series_rows(f"Copy {scale}", [scale * n for n in range(1, 13)])
    ]
    history = (
        generate_random_series(200)
        + copies
        + build_series_rows("Flat", [3] * 12)
        + build_series_rows("Partial", range(1, 12))
    )
    result_df = find_similar_series(
        create_dataframe(spark, "sales_history", history), cell_size=16
    )
    assert validate_and_compute_precision(result_df, history) == 1


def test_search_returns_all_other_series_when_fewer_than_k(spark):
    history = generate_random_series(3)
    non_nullable_df = create_dataframe(spark, "sales_history", history).withColumn(
        "body_type", F.lit("SUV")
    )
    assert (
        validate_and_compute_precision(find_similar_series(non_nullable_df), history)
        == 1
    )
    assert (
        find_similar_series(
            create_dataframe(spark, "sales_history", generate_random_series(1))
        ).collect()
        == []
    )


def compute_normalized_profiles(history):
    return {
        key: np.array(profile) / np.mean(profile)
        for key, profile in plain.compute_seasonal_profiles(history).items()
    }


def validate_and_extract_clusters(result_df, history):
    """Validate cluster sizes and distances, then return the profiles, cluster labels and centroids."""
    profiles = compute_normalized_profiles(history)
    rows = result_df.collect()
    assert sorted((row.make, row.body_type) for row in rows) == sorted(profiles)
    points = np.array([profiles[row.make, row.body_type] for row in rows])
    labels = np.array([row.cluster_no - 1 for row in rows])
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )
    assert [row.cluster_size for row in rows] == np.bincount(labels)[labels].tolist()
    assert [row.distance for row in rows] == pytest.approx(
        np.linalg.norm(points - centroids[labels], axis=1), abs=1e-9
    )
    return points, labels, centroids


def compute_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def compute_kmeans_cost(points, rng):
    centroids = points[rng.choice(len(points), 1)]
    while len(centroids) < 6:
        sq_distances = compute_squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=sq_distances / sq_distances.sum())],
            ]
        )
    for _ in range(100):
        labels = compute_squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return compute_squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_clustering_cost_is_close_to_best_of_ten_reference_runs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = patterns.seasonal_profile_clusters(spark, data_dir)
    points, labels, centroids = validate_and_extract_clusters(
        result_df, read_rows(data_dir, "sales_history")
    )
    assert len(centroids) == 6
    assert (
        np.mean(compute_squared_distances(points, centroids).argmin(axis=1) == labels)
        >= 0.98
    )
    rng = np.random.default_rng(0)
    assert ((points - centroids[labels]) ** 2).sum() <= 1.15 * min(
        compute_kmeans_cost(points, rng) for _ in range(10)
    )


@pytest.mark.parametrize("distinct", [1, 4, 6, 7])
def test_no_cluster_is_empty(spark, distinct):
    profiles = [[100 + 4**i] + [100] * 11 for i in range(distinct)]
    history = [
        row
        for i, profile in enumerate(profiles * 3)
        for row in build_series_rows(f"Make {i}", profile)
    ]
    _, labels, _ = validate_and_extract_clusters(
        seasonal_clusters(
            create_dataframe(spark, "sales_history", history), restarts=1
        ),
        history,
    )
    assert set(labels) == set(range(min(distinct, 6)))


def test_reaching_max_iterations_is_logged(spark, caplog):
    seasonal_clusters(
        create_dataframe(spark, "sales_history", generate_random_series(60)),
        restarts=1,
        max_iterations=1,
    )
    assert "k-means used all 1 iterations" in caplog.text


def test_empty_tables_return_no_rows(spark, empty_dir):
    assert patterns.similar_series_search(spark, empty_dir).collect() == []
    assert patterns.seasonal_profile_clusters(spark, empty_dir).collect() == []
