"""Jobs that prepare the monthly table for modelling: features, groups, splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.columns import CLEAN_COLUMNS, SERIES_MONTH_KEY, SERIES_KEY
from salescast.operators import features, series
from salescast.operators.deliveries import monthly_deliveries
from salescast.operators.insights import sum_sales
from salescast.operators.joins import union_all
from salescast.operators.trees import FEATURES
from salescast.session import run_concurrently
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse
from salescast.sources.workspace import materialize


def build_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the monthly table to CSV, with and without the models' calendar features.

    Month offsets are relative to the earliest month in the table. Returns the feature export, read back from CSV.
    """
    warehouse = Warehouse(spark, out_dir)
    feature_table = features.add_time_features(
        read_table(spark, data_dir, "sales_history"), origin="table"
    )
    export_features(warehouse, feature_table)
    return warehouse.read_export("features", feature_table.schema)


def prepare_series_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the series eligible for modelling: those with at least 16 distinct months.

    Exports and returns them with their month and row counts, ranked longest first.
    """
    groups = series.rank_series_by_length(
        series.summarize_eligible_series(read_table(spark, data_dir, "sales_history"))
    )
    export_groups(Warehouse(spark, out_dir), groups)
    return groups


def series_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each series chronologically into Train, Validation and Test sets.

    Returns the dated rows of the eligible series with their features and ``split``.
    """
    return series.time_split(
        read_table(spark, data_dir, "sales_history").select(
            *SERIES_MONTH_KEY, "units_sold"
        )
    )


def one_hot_feature_vectors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build feature vectors for cross-series models, with make and body type one-hot encoded.

    Saves a sparse vector and target per dated row as ``feature_vectors``. Returns the rows with the
    vector size, the one-hot indices and the three calendar features.
    """
    vectors = features.feature_vectors(
        read_table(spark, data_dir, "sales_history").select(
            *SERIES_MONTH_KEY, "units_sold"
        )
    )
    saved_vectors = Warehouse(spark, out_dir).save_table(vectors, "feature_vectors")
    return saved_vectors.select(
        *SERIES_MONTH_KEY,
        "units_sold",
        "vector_size",
        "make_position",
        "body_type_position",
        *FEATURES,
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lag and rolling features for each series-month without target leakage.

    Returns the 1, 3 and 12-month lagged totals, plus the count, mean and standard deviation over the
    previous 12 months.
    """
    return features.lagged_features(read_table(spark, data_dir, "sales_history"))


def deliveries_to_monthly_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate individual deliveries into net units per series and month for modelling.

    Resent records are deduplicated. Saves and returns the months with positive net units, along with
    their delivery and dealer counts.
    """
    monthly_sales = monthly_deliveries(read_table(spark, data_dir, "dealer_deliveries"))
    return Warehouse(spark, out_dir).save_table(monthly_sales, "monthly_deliveries")


def stratified_series_sample(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample 10% of the eligible series, stratified by body type.

    Saves all rows of the sampled series as ``series_sample``. Returns the sampled series, each with a
    sampling ``weight``: the number of series it represents.
    """
    history = read_table(spark, data_dir, "sales_history")
    sampled_series = series.stratified_sample(history, seed=seed)
    Warehouse(spark, out_dir).save_table(
        series.filter_eligible_series(history, sampled_series), "series_sample"
    )
    return sampled_series


def selective_history_reads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the monthly table clustered for selective reads, then query it by series, body type and month.

    The lookups are for the best-selling series, the rarest body type and the latest month. Their
    values are collected first, so each filter can be pushed down to the scan for data skipping.
    """
    history = Warehouse(spark, out_dir).write_clustered(
        read_table(spark, data_dir, "sales_history"), "sales_history"
    )
    top_series, rarest_body_type, latest = run_concurrently(
        spark,
        sum_sales(history, SERIES_KEY)
        .orderBy(F.desc("total_sales"), *SERIES_KEY)
        .select(*SERIES_KEY)
        .first,
        history.groupBy("body_type")
        .count()
        .orderBy("count", "body_type")
        .select("body_type")
        .first,
        history.agg(F.max("year_month").alias("month")).first,
    )
    empty_df = history.limit(0)
    lookups = {
        "series": (
            series.select_series(history, **top_series.asDict())
            if top_series
            else empty_df
        ),
        "body_type": (
            series.select_series(history, **rarest_body_type.asDict())
            if rarest_body_type
            else empty_df
        ),
        "month": (
            history.filter(F.col("year_month") == latest.month.isoformat())
            if latest.month
            else empty_df
        ),
    }
    return union_all(
        *(
            df.select(F.lit(name).alias("lookup"), *CLEAN_COLUMNS)
            for name, df in lookups.items()
        )
    )


def export_features(
    warehouse: Warehouse, feature_table: DataFrame, save_as: str | None = None
) -> None:
    """Export a feature table sorted by series and month, with and without its feature columns.

    Also saves it as a table if ``save_as`` is set. The sorted rows are materialized once for all writes.
    """
    sorted_features = materialize(series.sort_series(feature_table))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export(sorted_features.drop(*FEATURES), "clean_sales"),
        lambda: warehouse.export(sorted_features, "features"),
        lambda: save_as and warehouse.save_table(sorted_features, save_as),
    )


def export_groups(warehouse: Warehouse, groups: DataFrame, top_n: int = 20) -> None:
    """Export the ranked series, the ``top_n`` longest series and the series count."""
    longest_series = groups.orderBy("length_rank").limit(top_n)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.export(groups, "groups", ["length_rank"]),
        lambda: warehouse.export(longest_series, "longest_groups"),
        lambda: warehouse.export(series.series_count(groups), "group_count"),
    )
