"""Market analysis over the monthly table: year-over-year growth, market share, subtotals, ABC classes and cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.functions.metrics import pct_change
from salescast.functions.months import months_since
from salescast.operators.insights import BY_MAKE, sum_sales
from salescast.operators.joins import lookup_join
from salescast.operators.ranking import with_row_number
from salescast.operators.series import (
    filter_dated_rows,
    first_month,
    last_month,
    compute_monthly_totals,
    build_series_window,
)


def compute_year_over_year(df: DataFrame) -> DataFrame:
    """Compute year-over-year growth per make and month, with year-to-date and trailing twelve-month totals."""
    make_window = build_series_window(BY_MAKE)
    ytd_window = Window.partitionBy("make", F.year("year_month")).orderBy("month_no")
    total_units = F.sum("units_sold")
    return (
        compute_monthly_totals(filter_dated_rows(df), BY_MAKE)
        .withColumn(
            "prior_year_units", total_units.over(make_window.rangeBetween(-12, -12))
        )
        .select(
            "make",
            "year_month",
            F.col("units_sold").alias("units"),
            "prior_year_units",
            pct_change(
                F.col("units_sold"), F.col("prior_year_units"), decimals=None
            ).alias("growth_pct"),
            total_units.over(ytd_window).alias("ytd_units"),
            total_units.over(make_window.rangeBetween(-11, 0)).alias("trailing_units"),
        )
    )


def compute_market_share(df: DataFrame) -> DataFrame:
    """Compute each make's share and rank per body type and month, and that segment's Herfindahl index.

    A segment can hold any number of makes, so the windows run over its distinct unit counts. This
    bounds each window partition by the square root of twice the segment's total units.
    """
    segment_keys = ["body_type", "year_month"]
    make_totals = compute_monthly_totals(filter_dated_rows(df)).withColumnRenamed(
        "units_sold", "units"
    )
    segment_window = Window.partitionBy(*segment_keys)
    preceding_window = segment_window.orderBy(F.desc("units")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    units = F.col("units")
    count = F.col("count")
    share = F.col("share")
    rankings = (
        make_totals.groupBy(*segment_keys, "units")
        .count()
        .withColumn(
            "share_rank", F.coalesce(F.sum(count).over(preceding_window), F.lit(0)) + 1
        )
        .withColumn(
            "share", F.try_divide(units, F.sum(units * count).over(segment_window))
        )
        .withColumn("concentration", F.sum(share * share * count).over(segment_window))
    )
    return lookup_join(
        make_totals, rankings.hint("merge"), [*segment_keys, "units"]
    ).select(*segment_keys, "make", "units", "share", "share_rank", "concentration")


def compute_subtotals(df: DataFrame) -> DataFrame:
    """Compute totals for every subset of make, body type and year; ``rolled_up`` is the grouping ID bitmask.

    The cube runs over one row per series and year. Flagging the first year of each series then gives
    exact series counts without a distinct count.
    """
    yearly = df.groupBy(*SERIES_KEY, F.year("year_month").alias("year")).agg(
        F.sum("units_sold").alias("units"), F.count("*").alias("rows")
    )
    is_first_year = (
        F.row_number().over(Window.partitionBy(*SERIES_KEY).orderBy("year")) == 1
    )
    series_count = F.when(
        F.grouping("year") == 1, F.count_if("is_first_year")
    ).otherwise(F.count("*"))
    return (
        yearly.withColumn("is_first_year", is_first_year)
        .cube(*SERIES_KEY, "year")
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            F.sum("units").alias("total_units"),
            F.sum("rows").alias("row_count"),
            series_count.alias("series_count"),
        )
        .select(
            "rolled_up", *SERIES_KEY, "year", "total_units", "row_count", "series_count"
        )
    )


def assign_abc_classes(df: DataFrame, a_pct: int = 80, b_pct: int = 95) -> DataFrame:
    """Rank and classify makes by sales: A covers the first ``a_pct`` percent of sales, B up to ``b_pct``, C the rest."""
    ranked = with_row_number(
        sum_sales(df),
        [F.desc("total_sales"), "make"],
        "place",
        running_sums={"so_far": "total_sales"},
    )
    market_total = F.col("market").cast("decimal(19, 0)")
    prior_sales_x100 = (F.col("so_far") - F.col("total_sales")).cast(
        "decimal(19, 0)"
    ) * 100
    volume_class = (
        F.when(prior_sales_x100 < market_total * a_pct, "A")
        .when(prior_sales_x100 < market_total * b_pct, "B")
        .otherwise("C")
    )
    return ranked.withColumn("market", df.agg(F.sum("units_sold")).scalar()).select(
        "make",
        "total_sales",
        "place",
        F.try_divide("so_far", "market").alias("cumulative_share"),
        volume_class.alias("volume_class"),
    )


def compute_launch_cohorts(df: DataFrame) -> DataFrame:
    """Compute sales and survival for each launch-year cohort of series, by months since launch.

    Series present in the table's first month are excluded, as they may have launched earlier.
    """
    cohort_keys = ["launch_year", "age_months"]
    is_new = F.col("launch") > first_month(df)
    histogram = (
        compute_monthly_totals(filter_dated_rows(df))
        .withColumn("launch", F.min("year_month").over(Window.partitionBy(*SERIES_KEY)))
        .filter(is_new)
        .groupBy(
            F.year("launch").alias("launch_year"),
            months_since("year_month", "launch").alias("age_months"),
            "units_sold",
        )
        .count()
    )
    # Compute the median from value counts so that no task holds all series of a cohort.
    cohort_window = Window.partitionBy(*cohort_keys)
    units, count = F.col("units_sold"), F.col("count")
    midpoint_offset = 2 * F.sum(count).over(cohort_window.orderBy(units)) - F.sum(
        count
    ).over(cohort_window)
    lower_median = F.min(F.when(F.col("past_middle") >= 0, units))
    upper_median = F.min(F.when(F.col("past_middle") > 0, units))
    cohort_sales = (
        histogram.withColumn("past_middle", midpoint_offset)
        .groupBy(*cohort_keys)
        .agg(
            F.sum(count).alias("selling_series"),
            F.sum(units * count).alias("total_units"),
            (lower_median / 2 + upper_median / 2).alias("median_units"),
        )
    )
    launches = (
        df.groupBy(*SERIES_KEY)
        .agg(F.min("year_month").alias("launch"))
        .filter(is_new)
        .groupBy("launch")
        .count()
        .withColumn("oldest_age", months_since(last_month(df), "launch"))
        .groupBy(F.year("launch").alias("launch_year"))
        .agg(F.collect_list(F.struct("oldest_age", "count")).alias("launch_months"))
    )
    observable_launches = F.filter(
        "launch_months", lambda month: month.oldest_age >= F.col("age_months")
    )
    observable_count = F.aggregate(
        observable_launches,
        F.lit(0).cast("bigint"),
        lambda acc, month: acc + month["count"],
    )
    return (
        cohort_sales.join(launches, "launch_year")
        .withColumn("observable_series", observable_count)
        .withColumn(
            "selling_share", F.col("selling_series") / F.col("observable_series")
        )
        .select(
            *cohort_keys,
            "selling_series",
            "observable_series",
            "selling_share",
            "total_units",
            "median_units",
        )
    )
