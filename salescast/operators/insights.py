"""The standard sales reports: best-selling makes, the monthly trend and the fastest growth.

Rows with a null month are included. They are grouped as a separate month, which sorts first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.functions.metrics import pct_change
from salescast.functions.months import month_label
from salescast.operators.joins import union_all
from salescast.operators.ranking import get_top_k_rows
from salescast.operators.series import compute_monthly_totals

BY_MAKE = ("make",)


def sum_sales(df: DataFrame, by: Sequence[str] = BY_MAKE) -> DataFrame:
    """Sum units sold into ``total_sales`` per key."""
    return df.groupBy(*by).agg(F.sum("units_sold").alias("total_sales"))


def get_top_sellers(
    df: DataFrame, by: Sequence[str] = BY_MAKE, k: int = 10
) -> DataFrame:
    """Return the ``k`` best-selling keys, breaking ties by ascending key."""
    top_sellers = get_top_k_rows(
        sum_sales(df, by), [F.desc("total_sales"), *by], k, "place"
    )
    return top_sellers.select("place", *by, "total_sales")


def compute_monthly_trend(df: DataFrame) -> DataFrame:
    """Compute market-wide ``total_units`` per month ``ym``."""
    monthly_totals = compute_monthly_totals(df, by=())
    return monthly_totals.select(
        month_label("year_month").alias("ym"), F.col("units_sold").alias("total_units")
    )


def first_months(trend: DataFrame, k: int = 12) -> DataFrame:
    """Return the earliest ``k`` months of a trend."""
    return get_top_k_rows(trend, ["ym"], k, "place")


def last_months(trend: DataFrame, k: int = 12) -> DataFrame:
    """Return the latest ``k`` months of a trend, numbered in ascending order."""
    return first_months(trend.orderBy(F.desc("ym")).limit(k), k)


def with_previous_units(df: DataFrame, by: Sequence[str] = BY_MAKE) -> DataFrame:
    """Return ``monthly_units`` per key and ``ym``, with ``prev_units`` from the key's previous observed month."""
    prev_units = F.lag("units_sold").over(Window.partitionBy(*by).orderBy("year_month"))
    return compute_monthly_totals(df, by).select(
        *by,
        month_label("year_month").alias("ym"),
        F.col("units_sold").alias("monthly_units"),
        prev_units.alias("prev_units"),
    )


def compute_monthly_growth(df: DataFrame, by: Sequence[str] = BY_MAKE) -> DataFrame:
    """Compute each key's percentage change from its previous observed month, even across a gap."""
    with_previous = with_previous_units(df, by).filter(F.col("prev_units").isNotNull())
    return with_previous.withColumn(
        "growth_pct", pct_change(F.col("monthly_units"), F.col("prev_units"))
    )


def top_growth(df: DataFrame, by: Sequence[str] = BY_MAKE, k: int = 10) -> DataFrame:
    """Return the ``k`` largest monthly growth rates; a key can appear more than once."""
    growth_rates = compute_monthly_growth(df, by).filter(F.col("prev_units") != 0)
    return get_top_k_rows(growth_rates, [F.desc("growth_pct"), *by, "ym"], k, "place")


def build_insights_report(df: DataFrame, by: Sequence[str] = BY_MAKE) -> DataFrame:
    """Union all reports into one DataFrame. They share one scan and one shuffle of the input."""
    monthly_totals = compute_monthly_totals(df, by)
    trend = compute_monthly_trend(monthly_totals).withColumnRenamed(
        "total_units", "units"
    )
    reports = {
        "top_makes": get_top_sellers(monthly_totals, by).withColumnRenamed(
            "total_sales", "units"
        ),
        "first_months": first_months(trend),
        "last_months": last_months(trend),
        "top_growth": top_growth(df, by).withColumnRenamed("monthly_units", "units"),
    }
    combined = union_all(
        *(report.withColumn("report", F.lit(name)) for name, report in reports.items())
    )
    return combined.select(
        "report", "place", *by, "ym", "units", "prev_units", "growth_pct"
    )
