"""A like-for-like market index that is not distorted by series entering or leaving the market.

Log sales are decomposed into series and month fixed effects by alternating means. Each series is collected
into one row, so an iteration is one scan of those rows and a sum per month, with no shuffle by series.
Only one value per month is collected to the driver after an iteration and sent to the executors for the next.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.functions.months import month_from_number
from salescast.operators.series import filter_dated_rows, compute_monthly_totals
from salescast.sources.workspace import materialize


def compute_like_for_like_index(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, iterations: int = 20
) -> DataFrame:
    """Compute each month's ``series_count`` and ``market_index``, with the first month as base 100."""
    series = materialize(
        compute_monthly_totals(filter_dated_rows(df), keys)
        .filter(F.col("units_sold") > 0)
        .withColumn("value", F.ln("units_sold"))
        .groupBy(*keys)
        .agg(
            F.collect_list(F.struct("month_no", "value")).alias("months"),
            F.avg("value").alias("mean"),
        )
        .select("months", "mean")
    )
    monthly_stats = materialize(
        series.select("mean", F.inline("months"))
        .groupBy("month_no")
        .agg(
            F.count("*").alias("series_count"),
            F.sum(F.col("value") - F.col("mean")).alias("deviation"),
        )
    )
    months, series_count, deviation = (
        column.to_numpy()
        for column in monthly_stats.toArrow().sort_by("month_no").columns
    )

    effects = np.zeros(len(months))
    for _ in range(iterations if len(months) else 0):
        effects = (
            deviation + _sum_mean_effects_per_month(series, months, effects)
        ) / series_count

    market_index = _lookup_month_value(
        F.col("month_no"), months, 100 * np.exp(effects - effects[:1])
    )
    return monthly_stats.select(
        month_from_number(F.col("month_no")).alias("year_month"),
        "series_count",
        market_index.alias("market_index"),
    )


def _sum_mean_effects_per_month(
    series: DataFrame, months: np.ndarray, effects: np.ndarray
) -> np.ndarray:
    """For each month, sum the mean month effect of every series observed in it."""
    series_months = F.col("months.month_no")
    total_effect = F.aggregate(
        series_months,
        F.lit(0.0),
        lambda acc, month: acc + _lookup_month_value(month, months, effects),
    )
    mean_effects = series.select(
        series_months.alias("own"),
        (total_effect / F.size(series_months)).alias("effect"),
    )
    monthly_sums = (
        mean_effects.select(F.explode("own").alias("month_no"), "effect")
        .groupBy("month_no")
        .sum("effect")
    )
    return monthly_sums.toArrow().sort_by("month_no")[1].to_numpy()


def _lookup_month_value(
    month_no: Column, months: np.ndarray, values: np.ndarray
) -> Column:
    """Look up a month's value in a dense array literal that covers the full month range."""
    min_month = int(months[0]) if len(months) else 0
    dense_values = np.zeros(months.max(initial=min_month) - min_month + 1)
    dense_values[months - min_month] = values
    return F.from_json(F.lit(json.dumps(dense_values.tolist())), "array<double>")[
        month_no - min_month
    ]
