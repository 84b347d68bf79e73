"""Jobs for time series diagnostics, similarity search and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import diagnostics
from salescast.operators.clustering import seasonal_clusters
from salescast.operators.neighbours import find_similar_series
from salescast.sources.tables import read_table


def fill_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing months in each series, for methods that require evenly spaced values.

    Returns every month from a series' first to its last. Months that were not ``observed`` have 0 units,
    with ``interpolated_units`` linearly interpolated between the adjacent observations.
    """
    return diagnostics.fill_gaps(read_table(spark, data_dir, "sales_history"))


def series_selling_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive sales months in each series (gaps and islands).

    Returns each streak with its total units, the preceding gap, and whether it is ongoing as of the
    table's latest month.
    """
    return diagnostics.find_sales_streaks(read_table(spark, data_dir, "sales_history"))


def demand_pattern_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify series as smooth, erratic, intermittent or lumpy, to identify those suited to calendar-based models.

    Returns the ``pattern`` and its two underlying metrics for each series with at least two months.
    """
    return diagnostics.classify_demand(read_table(spark, data_dir, "sales_history"))


def seasonal_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index for each series and calendar month.

    An index of 1 is an average month. Only observations with six months of sales on both sides are used;
    ``ratios`` holds their count.
    """
    return diagnostics.seasonal_index(read_table(spark, data_dir, "sales_history"))


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in monthly totals for review, using a test that is robust to other outliers.

    Returns each spike or dip with the median and median absolute deviation of the surrounding year.
    """
    return diagnostics.detect_outliers(read_table(spark, data_dir, "sales_history"))


def similar_series_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each series by seasonal profile.

    Returns each series and neighbour with the correlation of their calendar-month means, highest first.
    """
    return find_similar_series(read_table(spark, data_dir, "sales_history"))


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group series into six clusters by seasonal profile, so that similar series can be planned together.

    Returns each series with sales in all calendar months, along with its cluster, the cluster size and
    its distance from the centroid.
    """
    return seasonal_clusters(read_table(spark, data_dir, "sales_history"))
