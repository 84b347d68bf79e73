"""Join, broadcast and union helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.functions.text import named
from salescast.sources.workspace import materialize

# In-memory overhead per field, in bytes.
_FIELD_OVERHEAD = 16


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a lookup table with few rows per key.

    No broadcast is forced. Spark broadcasts the lookup if it is small, and otherwise splits skewed
    partitions. It can split them only if neither of the join's shuffles is shared with another
    operator, such as an adjacent aggregate on the same keys. Adding a hash of the keys to the join
    keys guarantees dedicated shuffles, and lets the join sort by a number instead of by strings.
    """
    key_hash = F.xxhash64(*(F.col(name).cast(df.schema[name].dataType) for name in on))
    left = df.withColumn("_key_hash", key_hash)
    right = lookup.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table, then hint a broadcast join if it is small or a sort-merge join otherwise.

    Spark estimates an aggregate of a large table to be large, and corrects that only after it has
    shuffled the other side of the join. The limit is ``spark.sql.autoBroadcastJoinThreshold``.
    """
    lookup = materialize(lookup)
    return lookup.hint("broadcast" if is_broadcastable(lookup) else "merge")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` fits the broadcast threshold. This scans it, so it should be cheap to read."""
    field_sizes = (
        F.coalesce(F.octet_length(named(name).cast("string")), F.lit(0))
        for name in df.columns
    )
    total_bytes = (
        df.agg(F.sum(sum(size + _FIELD_OVERHEAD for size in field_sizes))).first()[0]
        or 0
    )
    return total_bytes <= get_broadcast_threshold(df.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def prefilter_by_batch_keys(
    df: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Filter a large table to a small batch's keys with a broadcast semi join, ahead of joining the two.

    If the keys are too large to broadcast, the table is returned unchanged, since filtering would also need a shuffle.
    """
    keys = materialize(batch.select(*on).distinct())
    return (
        df.join(F.broadcast(keys), list(on), "left_semi")
        if is_broadcastable(keys)
        else df
    )


def split_by_shared_months(
    left: DataFrame, right: DataFrame, month_column: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split off rows that cannot match a join whose keys include the date ``month_column``, so they skip the shuffle.

    Returns ``left`` and ``right`` filtered to their shared months, and the rest of ``left``, including null months.
    Both inputs are read more than once, so they should be materialized.
    """
    # Spark builds a much smaller hash table for an integer than for a date.
    epoch_day = F.unix_date(month_column)
    left_days, right_days = (
        side.select(epoch_day.alias("_day")).distinct() for side in (left, right)
    )
    # Safe to broadcast: there is at most one row per calendar date.
    shared = F.broadcast(left_days.join(right_days, "_day", "left_semi"))
    on = epoch_day == F.col("_day")
    return (
        left.join(shared, on, "left_semi"),
        right.join(shared, on, "left_semi"),
        left.join(shared, on, "left_anti"),
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
