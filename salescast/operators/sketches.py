"""Single-pass approximate aggregations using fixed-size sketches, for when exact results are too expensive."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.functions.parsing import parse_count
from salescast.functions.text import is_filled, named, trim_key
from salescast.operators.series import filter_dated_rows

# 2**14 HyperLogLog registers have a standard error of 0.8 percent.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.02 percent.
_KLL_SIZE = 16_384
# A frequent-items sketch of this size has a count error below 0.03 percent of the rows.
_TRACKED_ITEMS = 10_000
# Sketches are merged into this many groups first, so that no single task merges one from every partition.
_MERGE_GROUPS = 512


def estimate_distinct_counts(
    df: DataFrame, column_groups: Mapping[str, Sequence[str]]
) -> DataFrame:
    """For each named column group, count the rows with no nulls and estimate their distinct count."""
    hashes = []
    for subject, columns in column_groups.items():
        all_non_null = F.lit(True)
        for name in columns:
            all_non_null &= named(name).isNotNull()
        hashes.append(
            F.when(all_non_null, F.xxhash64(*map(named, columns))).alias(subject)
        )
    partial_aggs = [
        F.struct(
            F.count(named(subject)).alias("rows"),
            _build_hll_sketch(named(subject)).alias("sketch"),
        ).alias(subject)
        for subject in column_groups
    ]
    final_aggs = [
        F.struct(
            F.lit(subject).alias("subject"),
            F.coalesce(F.sum(named(subject).rows), F.lit(0)).alias("filled_rows"),
            _estimate_cardinality(named(subject).sketch).alias("approx_distinct"),
        )
        for subject in column_groups
    ]
    partial_sketches = (
        df.select(*hashes, _merge_group_id()).groupBy("_merge_group").agg(*partial_aggs)
    )
    return partial_sketches.agg(F.array(final_aggs).alias("subjects")).select(
        F.inline("subjects")
    )


def estimate_units_quantiles(
    raw_df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate quantiles of valid unit counts per body type. Results are observed values, not interpolated."""
    parsed = raw_df.select(
        trim_key("body_type").alias("body_type"),
        parse_count("units_sold").alias("units"),
    )
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.map_from_arrays(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        parsed.filter(is_filled("body_type") & (F.col("units") > 0))
        .select("*", _merge_group_id())
        .groupBy("body_type", "_merge_group")
        .agg(
            F.count("*").alias("n"),
            F.kll_sketch_agg_bigint("units", _KLL_SIZE).alias("sketch"),
        )
        .groupBy("body_type")
        .agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select("body_type", "n", F.explode(quantiles).alias("pct", "approx_units"))
        .select("body_type", "pct", "n", "approx_units")
    )


def find_frequent_makes(raw_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return the source makes whose estimated share of rows with a non-blank make is at least ``min_share``."""
    partial_sketch = F.expr(f"approx_top_k_accumulate(make, {_TRACKED_ITEMS})")
    merged_sketch = F.expr(f"approx_top_k_combine(sketch, {_TRACKED_ITEMS})")
    top_makes = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})")
    return (
        raw_df.filter(is_filled("make"))
        .select(trim_key("make").alias("make"), _merge_group_id())
        .groupBy("_merge_group")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        # Spark cannot merge zero sketches. Group by a constant so that empty input produces no groups.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(top_makes).alias("make", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= min_share * F.col("total_rows"))
    )


def build_monthly_sketches(df: DataFrame) -> DataFrame:
    """Build mergeable HyperLogLog sketches of the ``makes`` and ``series`` with sales in each month."""
    return (
        filter_dated_rows(df)
        .groupBy("year_month")
        .agg(
            _build_hll_sketch(F.xxhash64("make")).alias("makes"),
            _build_hll_sketch(F.xxhash64(*SERIES_KEY)).alias("series"),
        )
    )


def estimate_trailing_activity(
    sketches: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate active makes and series over each trailing ``window_months``, from ``build_monthly_sketches`` output."""
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_months - 1)))
        )
        .groupBy(F.add_months("year_month", "age").alias("year_month"))
        .agg(
            F.min("age").alias("newest"),
            F.count("*").cast("int").alias("months_present"),
            _estimate_cardinality(F.col("makes")).alias("approx_makes"),
            _estimate_cardinality(F.col("series")).alias("approx_series"),
        )
        .filter(F.col("newest") == 0)
        .drop("newest")
    )


def _build_hll_sketch(hashed: Column) -> Column:
    return F.hll_sketch_agg(hashed, _HLL_BITS)


def _estimate_cardinality(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))


def _merge_group_id() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("_merge_group")
