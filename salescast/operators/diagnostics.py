"""Time series diagnostics: gaps, sales streaks, seasonality and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.functions.metrics import sorted_median
from salescast.functions.months import months_since
from salescast.operators.series import (
    filter_dated_rows,
    last_month,
    compute_monthly_totals,
    build_series_window,
)


def fill_gaps(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Return one row per month in each series' date range, with both zero-filled and linearly interpolated units."""
    series_window = build_series_window(keys)
    deltas_to_next = {
        "span": F.coalesce(
            F.lead("month_no").over(series_window) - F.col("month_no"), F.lit(1)
        ),
        "rise": F.coalesce(
            F.lead("units_sold").over(series_window) - F.col("units_sold"), F.lit(0)
        ),
    }
    step = F.col("step")
    return (
        compute_monthly_totals(filter_dated_rows(df), keys)
        .withColumns(deltas_to_next)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            *keys,
            F.add_months("year_month", step).alias("year_month"),
            (step == 0).alias("observed"),
            F.when(step == 0, F.col("units_sold")).otherwise(0).alias("units_sold"),
            (F.col("units_sold") + F.col("rise") * (step / F.col("span"))).alias(
                "interpolated_units"
            ),
        )
    )


def find_sales_streaks(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Find each series' streaks of consecutive months with sales, and the gaps between them (gaps and islands)."""
    streak_id = F.col("month_no") - F.row_number().over(build_series_window(keys))
    streak_window = Window.partitionBy(*keys).orderBy("first_month")
    return (
        compute_monthly_totals(filter_dated_rows(df), keys)
        .withColumn("spell", streak_id)
        .groupBy(*keys, "spell")
        .agg(
            F.min("year_month").alias("first_month"),
            F.max("year_month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("units_sold").alias("total_units"),
        )
        .select(
            *keys,
            F.row_number().over(streak_window).alias("spell_no"),
            "first_month",
            "last_month",
            "months",
            "total_units",
            (
                months_since("first_month", F.lag("last_month").over(streak_window)) - 1
            ).alias("gap_before"),
        )
        .withColumn("ongoing", F.col("last_month") == last_month(df))
    )


def classify_demand(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    max_interval: float = 1.32,
    max_variation: float = 0.49,
) -> DataFrame:
    """Classify each series with at least two months of sales by demand frequency and variability.

    ``mean_interval`` is the mean number of months between sales, and ``variation`` is the squared
    coefficient of variation of the monthly totals. The classes and default thresholds are from Syntetos,
    Boylan and Croston, "On the categorization of demand patterns" (2005).
    """
    is_intermittent = F.col("mean_interval") > max_interval
    is_erratic = F.col("variation") > max_variation
    pattern = (
        F.when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return (
        compute_monthly_totals(filter_dated_rows(df), keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("months"),
            F.try_divide(F.max("month_no") - F.min("month_no"), F.count("*") - 1).alias(
                "mean_interval"
            ),
            F.try_divide(F.var_samp("units_sold"), F.avg("units_sold") ** 2).alias(
                "variation"
            ),
        )
        .filter(F.col("months") > 1)
        .withColumn("pattern", pattern)
    )


def seasonal_index(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute the mean ratio of sales to their centred 12-month moving average, per series and calendar month."""
    series_window = build_series_window(keys)
    is_contiguous = (
        F.lead("month_no", 6).over(series_window)
        - F.lag("month_no", 6).over(series_window)
        == 12
    )
    endpoint_sum = F.lag("units_sold", 6).over(series_window) + F.lead(
        "units_sold", 6
    ).over(series_window)
    trend = (
        F.sum("units_sold").over(series_window.rowsBetween(-6, 6)) - endpoint_sum / 2
    ) / 12
    return (
        compute_monthly_totals(filter_dated_rows(df), keys)
        .withColumn("ratio", F.when(is_contiguous, F.try_divide("units_sold", trend)))
        .filter(F.col("ratio").isNotNull())
        .groupBy(*keys, F.month("year_month").alias("month"))
        .agg(
            F.count("*").cast("int").alias("ratios"),
            F.avg("ratio").alias("seasonal_index"),
        )
    )


def detect_outliers(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    half_window: int = 6,
    min_periods: int = 7,
    threshold: float = 6,
) -> DataFrame:
    """Find months more than ``threshold`` median absolute deviations from the +/- ``half_window``-month rolling median."""
    window_values = F.collect_list("units_sold").over(
        build_series_window(keys).rangeBetween(-half_window, half_window)
    )
    abs_deviations = F.transform(
        "nearby", lambda value: F.abs(value - F.col("local_median"))
    )
    residual = F.col("units_sold") - F.col("local_median")
    direction = F.when(residual > 0, "spike").otherwise("dip")
    return (
        compute_monthly_totals(filter_dated_rows(df), keys)
        .withColumn("nearby", window_values)
        .filter(F.size("nearby") >= min_periods)
        .withColumn("nearby", F.sort_array("nearby"))
        .withColumn("local_median", sorted_median(F.col("nearby")))
        .withColumn("deviations", F.sort_array(abs_deviations))
        .withColumn("local_mad", sorted_median(F.col("deviations")))
        # Use explode instead of a filter: predicate pushdown would recompute the medians many times.
        .withColumn(
            "direction",
            F.explode(
                F.when(
                    F.abs(residual) > threshold * F.col("local_mad"), F.array(direction)
                )
            ),
        )
        .select(
            *keys, "year_month", "units_sold", "local_median", "local_mad", "direction"
        )
    )


def seasonal_profiles(df: DataFrame, keys: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Compute the seasonal ``profile`` and ``level`` of each series with sales in all twelve calendar months.

    The profile is an array of the mean total for each calendar month; the level is the mean of that array.
    """
    monthly_means = [
        F.avg(F.when(F.month("year_month") == month, F.col("units_sold")))
        for month in range(1, 13)
    ]
    return (
        compute_monthly_totals(filter_dated_rows(df), keys)
        .groupBy(*keys)
        .agg(
            F.array(monthly_means).alias("profile"),
            (sum(monthly_means) / 12).alias("level"),
        )
        .filter(F.col("level").isNotNull())
    )
