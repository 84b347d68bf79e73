"""Run many small model fits as one Spark job.

A fit request is one row. It has a ``train`` array of monthly points, the model's hyperparameters, and an
``ask`` array of the month numbers to predict; all other columns pass through. Month selection,
model comparison and scoring are handled by upstream and downstream Spark transformations.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescast.operators import trees

HYPERPARAMETERS = ("n_estimators", "learning_rate", "max_depth")

# Series are fitted in blocks of about this many months: large enough to amortize NumPy's per-call
# overhead, and small enough to keep the arrays in the CPU cache.
_BLOCK_MONTHS = 50_000
# Gives tasks of about a minute each, which limits recomputation when an executor is lost.
_SERIES_PER_TASK = 2_500


@dataclass(frozen=True)
class ModelCandidate:
    """Hyperparameters of one gradient-boosted model."""

    n_estimators: int
    learning_rate: float
    max_depth: int

    def __post_init__(self) -> None:
        if min(self.n_estimators, self.learning_rate, self.max_depth) <= 0:
            raise ValueError(f"All parameters must be positive: {self}")

    def columns(self) -> list[Column]:
        return [F.lit(value).alias(name) for name, value in asdict(self).items()]


class ModelOutput(NamedTuple):
    """An output column of a fitted model: its DDL and the function that extracts it for a block of requests."""

    ddl: str
    read: Callable[[trees.Forest, pa.RecordBatch], pa.Array]


def repartition_series(
    series_df: DataFrame, num_series: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``num_series`` series, one row each, evenly across all cores.

    By default Spark sizes partitions by bytes and would put thousands of these small, expensive rows in one.
    Series with equal ``partition_cols`` are co-located and adjacent, so identical ones can share a fit.
    """
    num_cores = series_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * max(
        math.ceil(num_series / (num_cores * _SERIES_PER_TASK)), 1
    )
    if not partition_cols:
        return series_df.repartition(num_partitions)
    hashed_df = series_df.withColumn("_group", F.xxhash64(*partition_cols))
    return (
        hashed_df.repartition(num_partitions, "_group")
        .sortWithinPartitions("_group")
        .drop("_group")
    )


def fit_per_series(requests: DataFrame, *outputs: ModelOutput) -> DataFrame:
    """Fit a model per request and replace its ``train`` array with the output columns and ``error``.

    A failed fit has null outputs and its message in ``error``; other fits are unaffected.
    """
    requests = requests.withColumn("origin", F.col("train")[0]["month_no"])
    added_schema = StructType.fromDDL(
        ", ".join([*(output.ddl for output in outputs), "error string"])
    )
    schema = StructType([*requests.drop("train").schema, *added_schema])
    return requests.mapInArrow(
        partial(_fit_batches, outputs=outputs, added=to_arrow_schema(added_schema)),
        schema,
    )


def apply_models(models_df: DataFrame) -> DataFrame:
    """Replace each row's stored ``trees`` with its ``predicted`` values for the ``ask`` months."""
    schema = StructType(
        [*models_df.drop("trees").schema, *StructType.fromDDL(PREDICTED.ddl)]
    )
    return models_df.mapInArrow(_apply_batches, schema)


def staged_output(every: int) -> ModelOutput:
    """Return the ``staged`` output: each requested month's predictions after 0, ``every``, ``2 * every``... trees."""
    return ModelOutput(
        "staged array<array<double>>", partial(_read_staged, every=every)
    )


def _fit_batches(
    batches: Iterator[pa.RecordBatch], outputs: Sequence[ModelOutput], added: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pending = list(_iter_blocks(batch, "train"))
        while pending:
            block = pending.pop()
            try:
                with np.errstate(over="raise", invalid="raise"):
                    forest = _fit_distinct_requests(block)
                    columns = [
                        *(output.read(forest, block) for output in outputs),
                        pa.nulls(len(block)),
                    ]
            except (ArithmeticError, ValueError) as error:
                if len(block) > 1:
                    # Bisect the block and retry to isolate the failing series.
                    pending += [block[: len(block) // 2], block[len(block) // 2 :]]
                    continue
                columns = [
                    *(pa.nulls(1) for _ in outputs),
                    pa.array([f"{type(error).__name__}: {error}"]),
                ]
            result = block.drop_columns(["train"])
            for field, column in zip(added, columns):
                result = result.append_column(field, column.cast(field.type))
            yield result


def _apply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in _iter_blocks(batch, "ask"):
            shape = (len(block), block["n_estimators"][0].as_py(), -1)
            tree_arrays = (
                np.ascontiguousarray(
                    field.flatten().to_numpy().reshape(shape).transpose(1, 2, 0)
                )
                for field in block["trees"].flatten().flatten()
            )
            forest = trees.Forest(block["base_value"].to_numpy(), *tree_arrays)
            yield block.drop_columns(["trees"]).append_column(
                "predicted", _read_predicted(forest, block)
            )


def _iter_blocks(batch: pa.RecordBatch, months_col: str) -> Iterator[pa.RecordBatch]:
    """Split a batch into blocks of rows with the same hyperparameters."""
    params = np.column_stack([batch[name].to_numpy() for name in HYPERPARAMETERS])
    sizes = batch[months_col].value_lengths().to_numpy()
    for param_set in np.unique(params, axis=0):
        row_indices = np.flatnonzero((params == param_set).all(axis=1))
        num_blocks = min(
            math.ceil(sizes[row_indices].sum() / _BLOCK_MONTHS), len(row_indices)
        )
        yield from (
            batch.take(block_indices)
            for block_indices in np.array_split(row_indices, max(num_blocks, 1))
        )


def _fit_distinct_requests(block: pa.RecordBatch) -> trees.Forest:
    """Return a model for every request, fitting requests with identical training data only once."""
    sizes = block["train"].value_lengths().to_numpy()
    train_sets = np.split(
        np.column_stack(_extract_train_fields(block)), sizes.cumsum()[:-1]
    )
    first_row_by_data: dict[bytes, int] = {}
    source_rows = [
        first_row_by_data.setdefault(train_set.tobytes(), row)
        for row, train_set in enumerate(train_sets)
    ]
    if len(first_row_by_data) == len(block):
        return _fit_each(block)
    distinct_rows, inverse_indices = np.unique(source_rows, return_inverse=True)
    *model_arrays, fitted = _fit_each(block.take(distinct_rows))
    fitted = (
        _to_list_array(fitted, sizes[distinct_rows])
        .take(inverse_indices)
        .flatten()
        .to_numpy()
    )
    return trees.Forest(
        *(array.take(inverse_indices, axis=-1) for array in model_arrays), fitted
    )


def _fit_each(block: pa.RecordBatch) -> trees.Forest:
    month_no, row_counts, mean = _extract_train_fields(block)
    if not np.isfinite(mean).all():
        raise ValueError("the values to learn from are not all finite")
    params = (block[name][0].as_py() for name in HYPERPARAMETERS)
    return trees.fit(
        _build_points(block, "train", month_no), row_counts.astype(float), mean, *params
    )


def _extract_train_fields(block: pa.RecordBatch) -> list[np.ndarray]:
    train = block["train"].flatten()
    return [
        train.field(name).to_numpy(zero_copy_only=False)
        for name in ("month_no", "rows", "mean")
    ]


def _build_points(
    block: pa.RecordBatch, months_col: str, month_no: np.ndarray
) -> trees.Points:
    sizes = block[months_col].value_lengths().to_numpy().astype(np.intp)
    month_since_start = month_no - block["origin"].to_numpy().repeat(sizes)
    return trees.Points(
        sizes, np.array([month_no // 12, month_no % 12 + 1, month_since_start], np.intp)
    )


def _predict_stages(
    forest: trees.Forest, block: pa.RecordBatch, first_stage: int, every: int
) -> np.ndarray:
    """Return predictions for the requested months, with one column per boosting stage."""
    points = _build_points(block, "ask", block["ask"].flatten().to_numpy())
    return np.column_stack(
        list(islice(trees.staged_predictions(forest, points), first_stage, None, every))
    )


def _read_predicted(forest: trees.Forest, block: pa.RecordBatch) -> pa.Array:
    return _to_list_array(
        _predict_stages(forest, block, len(forest.leaf), 1).ravel(),
        block["ask"].value_lengths(),
    )


def _read_staged(forest: trees.Forest, block: pa.RecordBatch, every: int) -> pa.Array:
    return _to_list_array(
        _matrix_to_list_array(_predict_stages(forest, block, 0, every)),
        block["ask"].value_lengths(),
    )


def _read_gains(forest: trees.Forest, block: pa.RecordBatch) -> pa.Array:
    gains = [
        (forest.gain * (forest.feature == index)).sum(axis=(0, 1))
        for index in range(len(trees.FEATURES))
    ]
    return _matrix_to_list_array(np.column_stack(gains))


def _read_trees(forest: trees.Forest, block: pa.RecordBatch) -> pa.Array:
    arrays = {
        "feature": forest.feature,
        "threshold": forest.threshold,
        "leaf": forest.leaf,
    }
    fields = [
        _matrix_to_list_array(array.transpose(2, 0, 1).reshape(-1, array.shape[1]))
        for array in arrays.values()
    ]
    return _to_list_array(
        pa.StructArray.from_arrays(fields, list(arrays)),
        np.full(len(block), len(forest.leaf)),
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return _to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def _to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | pa.Array
) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))), values)


PREDICTED = ModelOutput("predicted array<double>", _read_predicted)
FITTED = ModelOutput(
    "fitted array<double>",
    lambda forest, block: _to_list_array(forest.fitted, block["train"].value_lengths()),
)
GAINS = ModelOutput("gains array<double>", _read_gains)
BASE_VALUE = ModelOutput(
    "base_value double", lambda forest, block: pa.array(forest.base)
)
TREES = ModelOutput(
    "trees array<struct<feature: array<tinyint>, threshold: array<float>, leaf: array<double>>>",
    _read_trees,
)
