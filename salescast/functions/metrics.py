"""Error metrics, growth rates and medians."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def forecast_error(
    actual: str = "units_sold", predicted: str = "predicted_units_sold"
) -> Column:
    """Return the signed error per row, positive when the prediction is too high."""
    return F.col(predicted) - F.col(actual)


def mae(error: Column) -> Column:
    """Return the mean absolute error aggregate, ignoring nulls."""
    return F.avg(F.abs(error))


def rmse(error: Column) -> Column:
    """Return the root mean squared error aggregate, clamped so rounding cannot push it below the MAE."""
    return F.greatest(F.sqrt(F.avg(error * error)), mae(error))


def error_scores(error: Column) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``n`` aggregates used to evaluate every model."""
    return [
        mae(error).alias("mae"),
        rmse(error).alias("rmse"),
        F.count(error).alias("n"),
    ]


def pct_change(current: Column, previous: Column, decimals: int | None = 2) -> Column:
    """Return the percentage change, rounded half away from zero, or null if ``previous`` is 0."""
    change = F.try_divide(F.lit(100.0) * (current - previous), previous)
    return change if decimals is None else F.round(change, decimals)


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted, non-empty array, averaging the middle two values if its length is even."""
    last_index = F.size(values) - 1
    return values[F.floor(last_index / 2)] / 2 + values[F.ceil(last_index / 2)] / 2
