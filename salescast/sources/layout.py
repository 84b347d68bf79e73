"""Sorting and clustering helpers that keep partitions balanced under data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sort_with_salt(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort globally, salting the sort key so that rows with equal keys can span multiple partitions.

    The salt is the row's source partition ID, which is stable across task retries.
    """
    return (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*order_by, "_source")
        .drop("_source")
    )


def cluster_by_month(df: DataFrame, month: str) -> DataFrame:
    """Cluster rows by month and sort them by body type and make. Spark splits skewed months across partitions.

    Unlike range partitioning, this needs no sampling pass. Spark's fast prefix sort covers only the first key, on
    which most rows here tie, so rows are presorted by a single numeric key to make the exact sort cheap.
    """
    presorted = (
        df.hint("rebalance", month)
        .withColumn("_place", _clustering_key(month))
        .sortWithinPartitions("_place")
    )
    # Add an order-dependent column so the optimizer does not eliminate the presort.
    indexed = presorted.withColumn("_place", F.monotonically_increasing_id())
    return indexed.sortWithinPartitions(month, "body_type", "make", "_place").drop(
        "_place"
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has fewer partitions; otherwise return it unchanged."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(min_partitions)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def _clustering_key(month: str) -> Column:
    """Pack a hash of month and body type and the first three characters of make into a sort key, 16 bits each."""
    sort_key = F.xxhash64(month, "body_type")
    for position in (1, 2, 3):
        code_point = F.least(F.ascii(F.substring("make", position, 1)), F.lit(0xFFFF))
        sort_key = F.shiftleft(sort_key, 16).bitwiseOR(code_point)
    return sort_key
