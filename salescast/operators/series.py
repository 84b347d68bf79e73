"""Summarize, split, filter and sample monthly time series.

A series' row count is unbounded, but its number of months is small. Rows are therefore aggregated by
month before a window or list aggregation is applied, and the results are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY, TEST, TRAIN, VALIDATION
from salescast.functions.months import calendar_features, month_number
from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.operators.ranking import with_row_number
from salescast.sources.layout import sort_with_salt


@dataclass(frozen=True)
class SplitRule:
    """Minimum series length for modelling, and the Train/Validation/Test split of the observed months."""

    min_months: int = 16
    train_pct: int = 80
    validation_pct: int = 10

    def __post_init__(self) -> None:
        if (
            min(
                self.train_pct,
                self.validation_pct,
                100 - self.train_pct - self.validation_pct,
            )
            <= 0
        ):
            raise ValueError(
                "Train, Validation and Test each need a share above 0 percent"
            )

    def train_end(self, month_count: Column) -> Column:
        """Return the one-based position of the last Train month."""
        return F.floor(month_count * self.train_pct / 100).cast("int")

    def validation_end(self, month_count: Column) -> Column:
        """Return the one-based position of the last Validation month."""
        return F.floor(month_count * (self.train_pct + self.validation_pct) / 100).cast(
            "int"
        )

    def admits(self, month_count: Column) -> Column:
        """Check that a series meets the minimum length and has no empty split."""
        train_end = self.train_end(month_count)
        return (
            (month_count >= self.min_months)
            & (train_end > 0)
            & (self.validation_end(month_count) > train_end)
        )

    def label(self, position: Column, month_count: Column) -> Column:
        """Return the split label for the month at the one-based ``position``."""
        return (
            F.when(position <= self.train_end(month_count), TRAIN)
            .when(position <= self.validation_end(month_count), VALIDATION)
            .otherwise(TEST)
        )


DEFAULT_SPLIT = SplitRule()


def without_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def filter_dated_rows(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``year_month``."""
    return without_nulls(df, ["year_month"])


def filter_by_splits(df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Keep rows in the given splits."""
    return df.filter(F.col("split").isin(*labels))


def select_series(df: DataFrame, **key_values: object) -> DataFrame:
    """Keep rows matching the given key values. The filter is pushed down to the scan."""
    for key, value in key_values.items():
        df = df.filter(F.col(key).eqNullSafe(value))
    return df


def sort_series(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Sort rows by series and month, the order used in exports."""
    return sort_with_salt(df, [*keys, "year_month"])


def compute_monthly_totals(
    df: DataFrame, by: Sequence[str] = SERIES_KEY, *extra_aggs: Column
) -> DataFrame:
    """Sum ``units_sold`` per key and month, and add the month index ``month_no``."""
    totals = df.groupBy(*by, "year_month").agg(
        F.sum("units_sold").alias("units_sold"), *extra_aggs
    )
    return totals.withColumn("month_no", month_number("year_month"))


def build_series_window(keys: Sequence[str] = SERIES_KEY) -> WindowSpec:
    """Build a per-series window ordered by ``month_no``, so range frames are measured in calendar months."""
    return Window.partitionBy(*keys).orderBy("month_no")


def first_month(df: DataFrame) -> Column:
    """Return the table's earliest month as a scalar subquery."""
    return df.agg(F.min("year_month")).scalar()


def last_month(df: DataFrame) -> Column:
    """Return the table's latest month as a scalar subquery."""
    return df.agg(F.max("year_month")).scalar()


def describe_series(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Summarize each series with its distinct ``months``, ``row_count``, ``total_units`` and ``first_month``.

    Distinct dates are counted with 64-month bitmaps, so a task shuffles a row or two per series, not one per month.
    """
    month_no = month_number("year_month")
    bitmap_keys = [
        F.shiftright(month_no, 6).alias("_span"),
        F.dayofmonth("year_month").alias("_day"),
    ]
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), month_no.bitwiseAND(63)
    )
    return (
        df.groupBy(*keys, *bitmap_keys)
        .agg(
            F.bit_or(F.coalesce(month_bit, F.lit(0))).alias("_seen"),
            F.count("*").alias("row_count"),
            F.sum("units_sold").alias("total_units"),
            F.min("year_month").alias("first_month"),
        )
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum(F.bit_count("_seen")), F.lit(0)).alias("months"),
            F.sum("row_count").alias("row_count"),
            F.sum("total_units").alias("total_units"),
            F.min("first_month").alias("first_month"),
        )
    )


def summarize_eligible_series(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Return the ``describe_series`` summary for series that are long enough to model."""
    return describe_series(df, keys).filter(rule.admits(F.col("months")))


def series_count(summary: DataFrame) -> DataFrame:
    """Return one row with the number of series in ``summary``."""
    return summary.agg(F.count("*").alias("series_count"))


def rank_series_by_length(
    summary: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Rank series in ``length_rank`` by month count, then row count, both descending."""
    order_by = [F.desc("months"), F.desc("row_count"), *keys]
    return with_row_number(
        summary.select(*keys, "months", "row_count"), order_by, "length_rank"
    )


def filter_eligible_series(
    df: DataFrame, summary: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Keep rows whose series appears in ``summary``."""
    return lookup_join(
        df, broadcast_if_small(summary.select(*keys)), keys, "left_semi"
    ).select(df.columns)


def split_months(
    monthly_totals: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Keep the dated monthly totals of eligible series, adding ``place``, ``months`` and ``split``."""
    window_columns = {
        "place": F.row_number().over(build_series_window(keys)),
        "months": F.count("*").over(Window.partitionBy(*keys)),
    }
    return (
        filter_dated_rows(monthly_totals)
        .withColumns(window_columns)
        .filter(rule.admits(F.col("months")))
        .withColumn("split", rule.label(F.col("place"), F.col("months")))
    )


def time_split(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Keep the dated rows of eligible series, adding calendar features and ``split``."""
    month = F.col("year_month")
    split_bounds = (
        split_months(compute_monthly_totals(df, keys), keys, rule)
        .groupBy(*keys)
        .agg(
            F.min(month).alias("_first"),
            F.max(F.when(F.col("split") == TRAIN, month)).alias("_train_end"),
            F.max(F.when(F.col("split") == VALIDATION, month)).alias("_validation_end"),
        )
    )
    split_label = (
        F.when(month <= F.col("_train_end"), TRAIN)
        .when(month <= F.col("_validation_end"), VALIDATION)
        .otherwise(TEST)
    )
    new_columns = {**calendar_features(month, "_first"), "split": split_label}
    joined = lookup_join(filter_dated_rows(df), broadcast_if_small(split_bounds), keys)
    return joined.withColumns(new_columns).select(
        *dict.fromkeys([*df.columns, *new_columns])
    )


def stratified_sample(
    df: DataFrame,
    stratum_col: str = "body_type",
    downsample_factor: int = 10,
    seed: int = 0,
    keys: Sequence[str] = SERIES_KEY,
    rule: SplitRule = DEFAULT_SPLIT,
) -> DataFrame:
    """Sample one in ``downsample_factor`` eligible series per stratum, rounded up, and add a sampling ``weight``.

    Sampling uses a seeded hash of the keys, so it is deterministic regardless of row order or retries.
    """
    hash_order = [F.xxhash64(F.lit(seed), *keys), *keys]
    ranked = with_row_number(
        summarize_eligible_series(df, keys, rule),
        hash_order,
        "draw",
        [stratum_col],
        size="stratum_size",
    )
    sample_size = F.ceil(F.col("stratum_size") / downsample_factor)
    return ranked.filter(F.col("draw") <= sample_size).select(
        *keys,
        "row_count",
        "total_units",
        "stratum_size",
        (F.col("stratum_size") / sample_size).alias("weight"),
    )
