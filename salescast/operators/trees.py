"""Numerical core of per-series training: least-squares gradient boosting on calendar features.

Spark aggregates every series to one weighted point per month and passes each task a few hundred series
at a time. Fitting is vectorized across series, so each array operation processes a whole tree level for
all of them. The method is from Friedman, "Greedy Function Approximation" (2001).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np

FEATURES = ("year", "month", "month_since_start")
YEAR, MONTH, MONTH_SINCE_START = range(3)

# Gains or errors within this relative tolerance of the best are treated as ties.
TIE_TOLERANCE = 1e-9

# Each point has a bit-packed key. From high to low bits: row index, node index and zero-based month.
_ROW_SHIFT, _NODE_SHIFT = 32, 4
_NODE_AND_MONTH = (1 << _ROW_SHIFT) - 1
_MONTH_ONLY = (1 << _NODE_SHIFT) - 1

_DECEMBER = 11
_CUMULATIVE_MONTH_MASK = np.tri(12)
_MONTHS_AFTER = np.arange(_DECEMBER, 0, -1, dtype=np.int8)[:, None]
_MIN_GAIN = np.finfo(float).tiny
# Residuals within this relative tolerance of their node's mean differ only by rounding and are not split.
_ROUNDING_TOLERANCE = 1e-12
# For nodes of up to this many rows, a split's gain scale is read from a precomputed table.
_SCALE_TABLE_ROWS = 480
# Up to this many rows per point on average, expanding to unweighted rows is cheaper than using weights.
_UNWEIGHTED_ROWS = 1.15


class Points(NamedTuple):
    """Concatenated monthly points of many series: ``sizes`` per series, ``features`` per month."""

    sizes: np.ndarray
    features: np.ndarray


class Forest(NamedTuple):
    """One boosted model per series; the tree arrays are indexed by tree, node and series.

    Nodes are stored level by level: at level ``k``, node ``i`` has left child ``i + 2**k`` and right
    child ``i + 2**(k + 1)``. An unsplit node has an infinite threshold. Leaf values include the learning rate.
    """

    base: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    gain: np.ndarray | None = None
    fitted: np.ndarray | None = None


def fit(
    points: Points,
    weight: np.ndarray,
    target: np.ndarray,
    trees: int,
    rate: float,
    depth: int,
) -> Forest:
    """Fit a model per series. Points must be in time order; each represents ``weight`` rows with mean ``target``."""
    row_counts = weight.astype(np.intp)
    starts = points.sizes.cumsum() - points.sizes
    sizes = np.add.reduceat(row_counts, starts)
    if sizes.max() > _SCALE_TABLE_ROWS or row_counts.mean() > _UNWEIGHTED_ROWS:
        return _boost(points, weight, target, trees, rate, depth)
    # The gain is convex across the copies of a point, so the best split never falls between them.
    expanded_points = Points(sizes, points.features.repeat(row_counts, axis=1))
    forest = _boost(
        expanded_points,
        np.ones(row_counts.sum()),
        target.repeat(row_counts),
        trees,
        rate,
        depth,
    )
    return forest._replace(fitted=forest.fitted[row_counts.cumsum() - 1])


def _boost(
    points: Points,
    weight: np.ndarray,
    target: np.ndarray,
    trees: int,
    rate: float,
    depth: int,
) -> Forest:
    num_series = len(points.sizes)
    features = points.features.astype(np.float32)
    series_idx = np.arange(num_series).repeat(points.sizes)
    bins = (series_idx << _NODE_SHIFT) + points.features[MONTH] - 1
    keys = (np.arange(len(weight)) << _ROW_SHIFT) + bins
    root = _Level(
        keys,
        points.sizes,
        None if (weight == 1).all() else weight,
        _cumsum_by_month(bins, weight, num_series),
    )
    # Compute the mean from offsets to the last value, so a constant series leaves no rounding error to fit.
    last_target = target[root.ends - 1]
    base = (
        last_target
        + np.bincount(series_idx, weight * (target - last_target[series_idx]))
        / root.total
    )
    shape = (trees, 2**depth - 1, num_series)
    feature, threshold, gain = (
        np.zeros(shape, np.int8),
        np.full(shape, np.inf, np.float32),
        np.empty(shape),
    )
    leaf = np.empty((trees, 2**depth, num_series))

    residual = weight * (target - base[series_idx])
    # Series share cumulative sums, so normalize each by its own magnitude. Scaling by a power of two is exact.
    scale = np.ldexp(1.0, np.frexp(np.maximum.reduceat(abs(residual), root.starts))[1])
    residual /= scale[series_idx]
    for tree in range(trees):
        level = root
        level_residual = residual
        month_residual = _cumsum_by_month(bins, residual, num_series)
        for k in range(depth):
            output_views = (
                array[tree, 2**k - 1 : 2 ** (k + 1) - 1].ravel()
                for array in (feature, threshold, gain)
            )
            splits = level.best_cuts(
                features, level_residual, month_residual, *output_views
            )
            if k + 1 < depth:
                level, level_residual, month_residual = level.children(
                    splits, level_residual, month_residual
                )
        leaf_values, level_residual = level.leaves(splits, level_residual, rate)
        residual[level.keys >> _ROW_SHIFT] = level_residual
        leaf[tree] = leaf_values.reshape(-1, num_series)
    leaf *= scale
    gain *= scale**2
    return Forest(
        base,
        feature,
        threshold,
        leaf,
        gain,
        fitted=target - residual * scale[series_idx] / weight,
    )


def staged_predictions(forest: Forest, points: Points) -> Iterator[np.ndarray]:
    """Yield the base predictions for ``points``, then the predictions after each boosting stage."""
    num_trees, num_leaves, num_series = forest.leaf.shape
    series_idx = np.arange(num_series).repeat(points.sizes)
    feature_values = points.features.T.astype(np.float32).ravel()
    row_offsets = np.arange(len(series_idx)) * len(FEATURES)
    predicted = forest.base[series_idx]
    yield predicted
    for tree in range(num_trees):
        feature = forest.feature[tree].ravel()
        threshold = forest.threshold[tree].ravel()
        node = series_idx
        for k in range(num_leaves.bit_length() - 1):
            goes_right = feature_values.take(
                row_offsets + feature.take(node)
            ) > threshold.take(node)
            node = node + ((num_series << k) << goes_right)
        predicted = predicted + forest.leaf[tree].take(node - len(feature))
        yield predicted


class _NodeSplits(NamedTuple):
    """A mask of the points assigned to a right child, and the weight of each node's left child."""

    right: np.ndarray
    left_weight: np.ndarray


class _Level:
    """The nodes of one tree level across all series. ``keys`` holds their points, sorted by node and then time.

    ``weight`` is None if every point is one row. ``month_weight`` and ``month_residual`` come from ``_cumsum_by_month``.
    """

    def __init__(
        self,
        keys: np.ndarray,
        sizes: np.ndarray,
        weight: np.ndarray | None,
        month_weight: np.ndarray,
    ):
        self.keys = keys
        self.sizes = sizes
        self.weight = weight
        self.month_weight = month_weight
        self.ends = sizes.cumsum()
        self.starts = self.ends - sizes
        self.total = month_weight[-1]
        self.month = keys.astype(np.int8) & _MONTH_ONLY

        # ``place`` is a cumulative weight, so differences within a node give the weight between two points.
        self.place = (
            np.arange(1, len(keys) + 1)
            if weight is None
            else weight.astype(np.intp).cumsum()
        )
        row_counts = self.total.astype(np.intp)
        row_offsets = row_counts.cumsum() - row_counts
        if row_counts.max() > _SCALE_TABLE_ROWS:
            self.month_scale = _compute_gain_scale(month_weight[:-1], self.total)
            self.time_scale = _compute_gain_scale(
                self.place - row_offsets.repeat(sizes), self.total.repeat(sizes)
            )
        else:
            table_offsets = row_counts * (_SCALE_TABLE_ROWS + 1)
            month_idx = month_weight[:-1].astype(np.intp)
            month_idx += table_offsets
            self.place += (table_offsets - row_offsets).repeat(sizes)
            self.month_scale, self.time_scale = (
                _build_gain_scale_table().take(idx, mode="clip")
                for idx in (month_idx, self.place)
            )

    def best_cuts(
        self,
        features: np.ndarray,
        residual: np.ndarray,
        month_residual: np.ndarray,
        feature: np.ndarray,
        threshold: np.ndarray,
        gain: np.ndarray,
    ) -> _NodeSplits:
        """Find each node's best split and write it to ``feature``, ``threshold`` and ``gain`` in place."""
        keys = self.keys
        sizes = self.sizes
        num_nodes = len(self.sizes)
        mean = month_residual[-1] / np.maximum(self.total, 1)
        month_score, time_score = self._scores(residual, month_residual, mean)
        # Scores are non-negative, so their int64 views have the same ordering and are faster to compare.
        best_score = np.zeros(num_nodes)
        splittable = (sizes > 1).nonzero()[0]
        best_score[splittable] = np.maximum.reduceat(
            time_score.view(np.int64), self.starts[splittable]
        ).view(float)
        best_score = np.maximum(best_score, month_score.max(axis=0))
        min_score = np.maximum(
            best_score * (1 - TIE_TOLERANCE),
            (mean * _ROUNDING_TOLERANCE) ** 2 + _MIN_GAIN,
        )
        np.multiply(best_score, self.total, out=gain)

        # Tied splits are written in ascending priority, so ties resolve to the first feature at its
        # lowest threshold. A time split on a year boundary is also a split on the year feature.
        tied_idx = (time_score >= min_score.repeat(sizes)).nonzero()[0][::-1]
        next_idx = tied_idx + 1
        tied_keys = keys[tied_idx]
        split_idx = self.ends.copy()
        before = tied_keys >> _ROW_SHIFT
        after = keys[next_idx] >> _ROW_SHIFT
        time_nodes = (tied_keys & _NODE_AND_MONTH) >> _NODE_SHIFT
        elapsed = features[MONTH_SINCE_START]
        feature[time_nodes], threshold[time_nodes] = (
            MONTH_SINCE_START,
            (elapsed[before] + elapsed[after]) * 0.5,
        )
        split_idx[time_nodes] = next_idx

        last_left = _DECEMBER - (
            (month_score >= min_score).view(np.int8) * _MONTHS_AFTER
        ).max(axis=0)
        before = features[YEAR][before]
        after = features[YEAR][after]
        year_boundaries = (before < after).nonzero()[0]
        year_nodes = time_nodes[year_boundaries]
        last_left[year_nodes] = _DECEMBER

        month_nodes = (last_left < _DECEMBER).nonzero()[0]
        left_weight = self.month_weight.take(
            last_left * np.intp(num_nodes) + np.arange(num_nodes), mode="clip"
        )
        first_right = (
            (self.month_weight <= left_weight).view(np.int8).sum(axis=0, dtype=np.int8)
        )
        feature[month_nodes], threshold[month_nodes] = MONTH, (
            last_left + first_right + 2
        )[month_nodes] * np.float32(0.5)
        split_idx[month_nodes] = self.ends[month_nodes]

        feature[year_nodes], threshold[year_nodes] = (
            YEAR,
            (before + after)[year_boundaries] * 0.5,
        )
        split_idx[year_nodes] = next_idx[year_boundaries]

        # Points before ``split_idx`` go right if their month is after ``last_left``; all remaining points go right.
        limits = np.full(2 * num_nodes, -1, np.int8)
        lengths = np.empty(2 * num_nodes, np.intp)
        limits[::2], lengths[::2], lengths[1::2] = (
            last_left,
            split_idx - self.starts,
            self.ends - split_idx,
        )
        left_weight -= (
            lengths[1::2]
            if self.weight is None
            else self.place[self.ends - 1] - self.place[split_idx - 1]
        )
        return _NodeSplits(self.month > limits.repeat(lengths), left_weight)

    def children(
        self, splits: _NodeSplits, residual: np.ndarray, month_residual: np.ndarray
    ) -> tuple[_Level, np.ndarray, np.ndarray]:
        """Return the next level and its residuals, with all left children before all right children."""
        num_nodes = len(self.sizes)
        left_idx = (~splits.right).nonzero()[0]
        order = np.concatenate((left_idx, splits.right.nonzero()[0]))
        keys = self.keys.take(order, mode="clip")
        residual = residual.take(order, mode="clip")
        keys[len(left_idx) :] += num_nodes << _NODE_SHIFT
        left_bins = keys[: len(left_idx)] & _NODE_AND_MONTH
        if self.weight is None:
            weight = None
            left_sizes = splits.left_weight.astype(np.intp)
        else:
            weight = self.weight.take(order, mode="clip")
            left_sizes = left_idx.searchsorted(self.ends)
            left_sizes[1:] = left_sizes[1:] - left_sizes[:-1]

        def split_sums(
            parent_sums: np.ndarray, values: np.ndarray | None
        ) -> np.ndarray:
            """Sum the left children, then derive the right children by subtracting from the parent."""
            sums = np.empty((12, 2 * num_nodes))
            _cumsum_by_month(
                left_bins,
                None if values is None else values[: len(left_idx)],
                num_nodes,
                out=sums[:, :num_nodes],
            )
            np.subtract(parent_sums, sums[:, :num_nodes], out=sums[:, num_nodes:])
            return sums

        sizes = np.concatenate((left_sizes, self.sizes - left_sizes))
        return (
            _Level(keys, sizes, weight, split_sums(self.month_weight, weight)),
            residual,
            split_sums(month_residual, residual),
        )

    def leaves(
        self, splits: _NodeSplits, residual: np.ndarray, rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf values of the left and right children, and the updated residuals."""
        leaf_idx = np.arange(0, 2 * len(self.sizes), 2).repeat(self.sizes)
        leaf_idx += splits.right
        leaf_weights = np.column_stack(
            (splits.left_weight, self.total - splits.left_weight)
        ).ravel()
        leaf_values = (
            rate
            * np.bincount(leaf_idx, residual, len(leaf_weights))
            / np.maximum(leaf_weights, 1)
        )
        update = self._weighted(leaf_values.take(leaf_idx, mode="clip"))
        return leaf_values.reshape(-1, 2).T, np.subtract(residual, update, out=update)

    def _scores(
        self, residual: np.ndarray, month_residual: np.ndarray, mean: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gain of a split after each calendar month and each point, divided by the node's row count."""
        month_score = self.month_weight[:-1] * mean
        month_score -= month_residual[:-1]

        # Centre before the cumulative sum so one node's residuals do not cause precision loss in the next.
        centred = self._weighted(mean.repeat(self.sizes))
        centred -= residual
        time_score = np.add.accumulate(centred, out=centred)
        time_score -= (time_score[self.starts - 1] * (self.starts > 0)).repeat(
            self.sizes
        )

        for left_residual, scale in (
            (month_score, self.month_scale),
            (time_score, self.time_scale),
        ):
            left_residual *= left_residual
            left_residual *= scale
        return month_score, time_score

    def _weighted(self, values: np.ndarray) -> np.ndarray:
        """Multiply values by their points' weights, in place."""
        return (
            values
            if self.weight is None
            else np.multiply(values, self.weight, out=values)
        )


def _cumsum_by_month(
    bins: np.ndarray,
    values: np.ndarray | None,
    num_nodes: int,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Return each node's cumulative sum of ``values`` by calendar month, counting points if ``values`` is None."""
    sums = np.bincount(bins, values, num_nodes << _NODE_SHIFT).astype(float, copy=False)
    return np.matmul(
        _CUMULATIVE_MONTH_MASK, sums.reshape(num_nodes, -1)[:, :12].T, out=out
    )


def _compute_gain_scale(
    left_weight: np.ndarray, total_weight: np.ndarray
) -> np.ndarray:
    """Return 1 / (left weight * right weight) for each split, or 0 to exclude a split with an empty side."""
    weight_product = left_weight * (total_weight - left_weight)
    np.putmask(weight_product, weight_product <= 0, np.inf)
    return np.divide(1, weight_product, out=weight_product)


@cache
def _build_gain_scale_table() -> np.ndarray:
    """Precompute ``_compute_gain_scale``, indexed by the row counts of the node and its left child."""
    row_counts = np.arange(_SCALE_TABLE_ROWS + 1.0)
    return _compute_gain_scale(row_counts, row_counts[:, None])
