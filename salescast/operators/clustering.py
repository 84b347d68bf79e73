"""Cluster series by seasonal profile with k-means."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.operators.diagnostics import seasonal_profiles
from salescast.session import run_concurrently
from salescast.sources.workspace import materialize

log = logging.getLogger(__name__)

_MONTHS = range(12)
# k-means converges once no centre moves by more than this fraction of the profiles' total standard deviation.
_CONVERGENCE_TOLERANCE = 0.005

Centres = list[list[float]]


def seasonal_clusters(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    k: int = 6,
    restarts: int = 4,
    seed: int = 0,
    max_iterations: int = 200,
) -> DataFrame:
    """Assign each series with a complete seasonal profile to one of ``k`` clusters, regardless of sales volume.

    ``distance`` is the Euclidean distance to the cluster mean. Fewer than ``k`` clusters are returned only if
    there are fewer distinct profiles. The best of ``restarts`` runs is kept, as one can hit a poor local optimum.
    Each run stops after at most ``max_iterations``, and a warning is logged if the best run reached that limit.
    """
    normalized_profile = F.array(
        [F.col("profile")[month] / F.col("level") for month in _MONTHS]
    )
    positive_profiles = seasonal_profiles(df, keys).filter(F.col("level") > 0)
    profiles = materialize(
        positive_profiles.select(*keys, normalized_profile.alias("profile"))
    )
    centres = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ] or [[1.0] * 12]
    if len(centres) > k:
        centres = _fit_best_centres(
            profiles, k, range(seed, seed + restarts), max_iterations
        )

    clusters = _describe_clusters(profiles, centres)
    # k-means can leave a cluster empty; reseed it with the series farthest from its assigned centre.
    while len(clusters) < k and any(cluster.farthest.gap > 0 for cluster in clusters):
        outlier = max(cluster.farthest for cluster in clusters)
        centres = [
            *(centres[cluster.centre_no] for cluster in clusters),
            outlier.profile,
        ]
        clusters = _describe_clusters(profiles, centres)

    cluster_index = F.col("centre_no")
    return _assign_clusters(
        profiles, [centres[cluster.centre_no] for cluster in clusters] or centres
    ).select(
        *keys,
        (cluster_index + 1).alias("cluster_no"),
        F.lit([cluster.size for cluster in clusters])
        .cast("array<bigint>")[cluster_index]
        .alias("cluster_size"),
        F.sqrt(
            _squared_distance(
                _centres_literal([cluster.mean for cluster in clusters])[cluster_index]
            )
        ).alias("distance"),
    )


def _fit_best_centres(
    profiles: DataFrame, k: int, seeds: Sequence[int], max_iterations: int
) -> Centres:
    vectors = profiles.select(array_to_vector(F.col("profile")).alias("features"))
    total_stddev = profiles.agg(
        F.sqrt(sum(F.var_pop(F.col("profile")[month]) for month in _MONTHS))
    ).first()[0]
    k_means = partial(
        KMeans, k=k, maxIter=max_iterations, tol=_CONVERGENCE_TOLERANCE * total_stddev
    )
    fit_tasks = [partial(k_means(seed=seed).fit, vectors) for seed in seeds]
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= max_iterations:
        log.warning(
            "k-means used all %d iterations and may not have settled; raise max_iterations.",
            max_iterations,
        )
    return [centre.tolist() for centre in best_model.clusterCenters()]


def _assign_clusters(profiles: DataFrame, centres: Centres) -> DataFrame:
    """Add the index of the nearest centre (``centre_no``) and the squared distance to it (``gap``)."""
    with_distances = profiles.withColumn(
        "gaps", F.transform(_centres_literal(centres), _squared_distance)
    )
    min_distance = F.array_min("gaps")
    return with_distances.withColumns(
        {
            "gap": min_distance,
            "centre_no": F.array_position("gaps", min_distance).cast("int") - 1,
        }
    )


def _describe_clusters(profiles: DataFrame, centres: Centres) -> list[Row]:
    """Collect the size, mean profile and farthest member of each non-empty cluster."""
    clusters = (
        _assign_clusters(profiles, centres)
        .groupBy("centre_no")
        .agg(
            F.count("*").alias("size"),
            F.array([F.avg(F.col("profile")[month]) for month in _MONTHS]).alias(
                "mean"
            ),
            F.max(F.struct("gap", "profile")).alias("farthest"),
        )
    )
    return sorted(clusters.collect())


def _centres_literal(centres: Centres) -> Column:
    return F.lit(centres).cast("array<array<double>>")


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("profile", centre, lambda x, y: (x - y) * (x - y))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
