"""Find the series with the most similar seasonal profiles, without an all-pairs comparison.

Each profile is centred and L2-normalized into a ``shape`` vector. The correlation of two profiles is
the dot product of these vectors, so the most correlated series are the nearest neighbours. A k-d tree
partitions the vectors along their principal axes into cells of bounded size. Each query searches its
own cell first to get an upper bound on the neighbour distance, and then only the other cells whose
bounding box is within that distance. The result is exact.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from salescast.columns import SERIES_KEY
from salescast.operators.diagnostics import seasonal_profiles
from salescast.operators.joins import lookup_join
from salescast.operators.ranking import get_top_k_rows
from salescast.sources.workspace import materialize, materialize_as_table

_MONTHS = 12
# Quantize normalized profiles so that series differing only in scale get identical vectors.
_QUANTIZATION_SCALE = 2.0**42
# Tolerance on squared distances, so that rounding error cannot prune a true neighbour.
_ROUNDING_TOLERANCE = 1e-12
_PROBE_BATCH_SIZE = 128
# Cells with more probes than this are replicated, and their probes are distributed across the replicas.
_PROBES_PER_GROUP = 16_384
_CORRELATION_FIELD = StructField("correlation", DoubleType())


def find_similar_series(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, k: int = 5, cell_size: int = 2048
) -> DataFrame:
    """Return the top ``k`` neighbours by correlation for each series with a complete, non-constant profile.

    ``cell_size`` only affects performance: larger cells shuffle fewer rows but need more computation per row.
    """
    if cell_size <= k:
        raise ValueError("A cell must have room for a series and its peers")
    profiles = materialize(_build_normalized_profiles(df, keys))
    # Add one for the self-match. Any further duplicates of a vector could only tie, so they are not indexed.
    num_neighbours = k + 1
    points, levels = _build_kd_tree(
        _project_onto_principal_axes(
            get_top_k_rows(profiles, ["series"], num_neighbours, "copy", ["shape"])
        ),
        cell_size,
    )

    no_threshold = F.lit(float("-inf"))
    distinct_points = points.filter(F.col("copy") == 1)
    neighbours = _find_nearest_in_cells(
        points, distinct_points.withColumn("to_beat", no_threshold), num_neighbours
    )
    if len(levels) > 1:
        neighbours = materialize(neighbours)
        threshold = F.when(
            F.count("*") == num_neighbours, F.min("correlation")
        ).otherwise(no_threshold)
        home_cells = distinct_points.select(
            "shape", "point", F.col("cell").alias("home")
        )
        queries = (
            neighbours.groupBy("shape")
            .agg(threshold.alias("to_beat"))
            .join(home_cells, "shape")
        )
        neighbours = neighbours.union(
            _find_nearest_in_cells(
                *_salt_skewed_cells(points, _find_candidate_cells(queries, levels)),
                num_neighbours,
            )
        )
        neighbours = get_top_k_rows(
            neighbours,
            [F.desc("correlation"), "peer"],
            num_neighbours,
            "place",
            ["shape"],
        )

    pairs = lookup_join(profiles, neighbours.hint("merge"), ["shape"]).filter(
        F.col("series") != F.col("peer")
    )
    return get_top_k_rows(
        pairs, [F.desc("correlation"), "peer"], k, "place", ["series"]
    ).select(
        "series.*",
        "place",
        *(F.col("peer")[key].alias(f"peer_{key}") for key in keys),
        "correlation",
    )


def _build_normalized_profiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    centred = [F.col("profile")[month] - F.col("level") for month in range(_MONTHS)]
    quantized = [
        F.floor(value / F.col("length") * _QUANTIZATION_SCALE + 0.5)
        / _QUANTIZATION_SCALE
        for value in centred
    ]
    return (
        seasonal_profiles(df, keys)
        .filter(F.array_min("profile") < F.array_max("profile"))
        .withColumn("length", F.sqrt(sum(value * value for value in centred)))
        .select(F.struct(*keys).alias("series"), F.array(quantized).alias("shape"))
    )


def _project_onto_principal_axes(profiles: DataFrame) -> DataFrame:
    """Add ``point``, the PCA projection of ``shape``. A few axes hold most of the variance, so they split well."""
    vectors = materialize(
        profiles.withColumn("vector", array_to_vector(F.col("shape")))
    )
    if len(vectors.take(2)) < 2:
        return profiles.withColumn("point", F.col("shape"))
    projected = (
        PCA(k=_MONTHS, inputCol="vector", outputCol="point")
        .fit(vectors)
        .transform(vectors)
    )
    return projected.withColumn("point", vector_to_array(F.col("point"))).drop("vector")


def _build_kd_tree(
    points: DataFrame, cell_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Assign points to cells by splitting oversized cells at the median of their highest-variance axis.

    Also returns each level's cells, with their bounding ``box`` and, for non-leaf cells, their split ``axis``.
    A cell's ID encodes its path from the root.
    """
    low = F.min("value")
    median = F.percentile_approx("value", 0.5, 100)
    high = F.max("value")
    # Splitting at the maximum would leave the upper child empty.
    split_value = F.when(median < high, median).otherwise((low + high) / 2)
    candidate_split = F.when(
        F.count("*") > cell_size,
        F.struct(F.var_pop("value"), "axis", split_value.alias("at")),
    )
    is_upper = F.col("point")[F.col("axis")] > F.col("at")
    points = materialize(points.withColumn("cell", F.lit("")))
    levels = []
    while True:
        cells = materialize_as_table(
            points.filter(F.length("cell") == len(levels))
            .select("cell", F.posexplode("point").alias("axis", "value"))
            .groupBy("cell", "axis")
            .agg(
                candidate_split.alias("cut"),
                F.struct("axis", low.alias("low"), high.alias("high")).alias("side"),
            )
            .groupBy("cell")
            .agg(
                F.max("cut").alias("cut"),
                F.sort_array(F.collect_list("side")).alias("box"),
            )
            .select("cell", "box", "cut.axis", "cut.at")
        )
        levels.append(cells)
        splits = cells.filter(F.col("axis").isNotNull()).drop("box")
        if splits.isEmpty():
            return points, levels
        points_with_splits = lookup_join(points, splits, ["cell"], "left")
        child_id = F.concat_ws("", "cell", is_upper.cast("int").cast("string"))
        points = materialize_as_table(
            points_with_splits.withColumn("cell", child_id).drop("axis", "at")
        )


def _find_candidate_cells(queries: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """Traverse the tree for each query to find the other leaves that could hold a correlation above ``to_beat``."""

    def squared_axis_distance(value: Column, bounds: Column) -> Column:
        return (
            F.greatest(bounds["low"] - value, value - bounds["high"], F.lit(0.0)) ** 2
        )

    squared_distance = F.aggregate(
        F.zip_with("point", "box", squared_axis_distance),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    # A probe that reached a leaf on an earlier level has a null box here and passes through unchanged.
    is_within_radius = F.col("box").isNull() | (
        squared_distance <= 2 - 2 * F.col("to_beat") + _ROUNDING_TOLERANCE
    )
    children = F.array([F.concat("cell", F.lit(branch)) for branch in "01"])
    next_cell = F.explode(
        F.when(F.col("axis").isNull(), F.array("cell")).otherwise(children)
    )
    probes = queries.withColumn("cell", F.lit(""))
    for cells in levels:
        candidates = lookup_join(probes, cells, ["cell"], "left").filter(
            is_within_radius
        )
        probes = candidates.select(*queries.columns, next_cell.alias("cell"))
    return probes.filter(F.col("cell") != F.col("home")).select(
        "cell", "shape", "to_beat"
    )


def _salt_skewed_cells(
    points: DataFrame, probes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt cell IDs to limit each group to roughly ``_PROBES_PER_GROUP`` probes, replicating points for each salt."""
    probes = materialize_as_table(probes)
    salt_counts = probes.groupBy("cell").agg(
        F.ceil(F.count("*") / _PROBES_PER_GROUP).alias("copies")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        salted = lookup_join(df, salt_counts, ["cell"]).withColumn("number", salt)
        return salted.withColumn("cell", F.concat_ws("/", "cell", "number"))

    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return add_salt(points, all_salts), add_salt(
        probes, F.pmod(F.xxhash64("shape"), "copies")
    )


def _find_nearest_in_cells(
    points: DataFrame, probes: DataFrame, num_neighbours: int
) -> DataFrame:
    """Return the ``num_neighbours`` nearest points in each probe's cell with a correlation above ``to_beat``."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return table["shape"].combine_chunks().flatten().to_numpy().reshape(-1, _MONTHS)

    def search_cell(cell_points: pa.Table, cell_probes: pa.Table) -> pa.Table:
        probe_vectors = to_matrix(cell_probes)
        candidates = to_matrix(cell_points).T
        indices = np.empty((len(cell_probes), num_neighbours), np.intp)
        correlations = np.empty((len(cell_probes), num_neighbours))
        for start in range(0, len(cell_probes), _PROBE_BATCH_SIZE):
            dot_products = probe_vectors[start : start + _PROBE_BATCH_SIZE] @ candidates
            rows = np.arange(len(dot_products))
            for rank in range(num_neighbours):
                best_indices = indices[start + rows, rank] = dot_products.argmax(axis=1)
                correlations[start + rows, rank] = dot_products[rows, best_indices]
                dot_products[rows, best_indices] = -np.inf
        above_threshold = correlations > cell_probes["to_beat"].to_numpy()[:, None]
        result = cell_probes.select(["cell", "shape"]).take(
            above_threshold.nonzero()[0]
        )
        result = result.append_column(
            "peer", cell_points["series"].take(indices[above_threshold])
        )
        return result.append_column(
            "correlation", pa.array(correlations[above_threshold].clip(-1, 1))
        )

    def group_by_cell(df: DataFrame, *columns: str):
        return df.select("cell", *columns).toDF("cell", *columns).groupBy("cell")

    schema = StructType(
        [
            *points.select("cell", "shape", F.col("series").alias("peer")).schema,
            _CORRELATION_FIELD,
        ]
    )
    cogrouped = group_by_cell(points, "shape", "series").cogroup(
        group_by_cell(probes, "shape", "to_beat")
    )
    return cogrouped.applyInArrow(search_cell, schema)
