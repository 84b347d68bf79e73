"""Ranking, running totals and top-k selection without shuffling an entire group into one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.sources.layout import sort_with_salt
from salescast.sources.workspace import materialize

# Log-scale buckets have a relative width of about 0.1 percent; fewer than a million cover all doubles.
_BUCKETS_PER_LOG = 1024


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    by: Sequence[str] = (),
    size: str | None = None,
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a one-based row number within each ``by`` group as the bigint column ``output_col``.

    ``size`` names an optional column for the group's row count. ``running_sums`` maps output columns
    to the input columns that they sum, up to and including the current row.

    Rows are range-partitioned, sorted and numbered within each partition. Only one row per group and
    partition passes through a group-wide window, to compute that partition's offset.
    """
    running_sums = running_sums or {}
    helper_columns = {
        "_group": F.struct(F.lit(0), *by),
        "_slice": F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    # Range boundaries are sampled, so materialize to give both branches of the plan the same partitions.
    partitioned = materialize(
        sort_with_salt(df, [*by, *order_by]).withColumns(helper_columns)
    )

    group_window = Window.partitionBy("_group")
    preceding_partitions = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def sum_preceding(subtotal: Column) -> Column:
        return F.coalesce(F.sum(subtotal).over(preceding_partitions), F.lit(0))

    offsets = partitioned.groupBy("_group", "_slice").agg(
        (sum_preceding(F.count("*")) + 1 - F.min("_position")).alias(output_col),
        *([F.sum(F.count("*")).over(group_window).alias(size)] if size else []),
        *(
            sum_preceding(F.sum(value_col)).alias(sum_col)
            for sum_col, value_col in running_sums.items()
        ),
    )
    # Without grouping keys there is only one offset per shuffle partition, so broadcasting is safe.
    offsets = broadcast_if_small(offsets) if by else F.broadcast(offsets)
    partition_window = Window.partitionBy("_group", "_slice").orderBy("_position")
    sum_exprs = {
        sum_col: F.col(sum_col) + F.sum(value_col).over(partition_window)
        for sum_col, value_col in running_sums.items()
    }
    return (
        partitioned.join(offsets, ["_group", "_slice"])
        .withColumns({output_col: F.col(output_col) + F.col("_position"), **sum_exprs})
        .drop(*helper_columns)
    )


def get_nth_smallest(
    df: DataFrame,
    value_col: str,
    by: Sequence[str],
    rank_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return the exact value at rank ``rank_fn(row_count)`` per group, omitting groups with too few rows.

    Values must be non-negative. A histogram locates the target bucket first, so only that bucket is sorted.
    """
    bucketed = df.select(
        *by, value_col, F.floor(F.log1p(value_col) * _BUCKETS_PER_LOG).alias("_bucket")
    )
    group_window = Window.partitionBy(*by)
    preceding_count = F.sum("count").over(group_window.orderBy("_bucket")) - F.col(
        "count"
    )
    target_buckets = (
        bucketed.groupBy(*by, "_bucket")
        .count()
        .withColumn(
            "_wanted", rank_fn(F.sum("count").over(group_window)) - preceding_count
        )
        .filter(F.col("_wanted").between(1, F.col("count")))
    )
    candidates = lookup_join(
        bucketed, broadcast_if_small(target_buckets), [*by, "_bucket"]
    )
    return (
        with_row_number(candidates, [value_col], "_place", by)
        .filter(F.col("_place") == F.col("_wanted"))
        .select(*by, value_col)
    )


def get_top_k_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    k: int,
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows of each ``by`` group, with a one-based row number in ``output_col``.

    Spark limits each partition to ``k`` rows per group before the shuffle.
    """
    if by:
        row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
        return df.withColumn(output_col, row_number).filter(F.col(output_col) <= k)
    # With all k rows in one partition, their IDs are consecutive from 0 in sort order.
    top_rows = df.orderBy(*order_by).limit(k).coalesce(1)
    return top_rows.withColumn(
        output_col, (F.monotonically_increasing_id() + 1).cast("int")
    )
