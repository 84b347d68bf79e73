"""Sales reporting and analytics jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import insights, market, sketches
from salescast.operators.cleaning import clean_source_rows
from salescast.operators.dimensions import attach_make_name
from salescast.operators.forecasting import forecast
from salescast.operators.market_index import compute_like_for_like_index
from salescast.operators.translation import translate_totals
from salescast.plans.cleaning import save_clean_tables
from salescast.plans.intake import read_inputs
from salescast.sources.tables import find_referenced_tables, run_query, read_table
from salescast.sources.warehouse import Warehouse

# Tables available to ad hoc SQL: the inputs, then the derived tables that are built on demand if missing.
SQL_TABLES = (
    "raw_sales",
    "make_translations",
    "sales_history",
    "sales_corrections",
    "forecast_archive",
    "dealer_deliveries",
)
CLEAN_TABLES = ("makes", "clean_sales")
MODEL_TABLES = ("predictions", "scores")

MODEL_COVERAGE = """
WITH sold AS (
    SELECT make_id, sum(units_sold) AS total_sales, count(DISTINCT body_type) AS series_count
    FROM clean_sales
    GROUP BY make_id
), scored AS (
    SELECT make, count(*) AS modelled_series FROM scores GROUP BY make
), predicted AS (
    SELECT make_id, sum(units_sold) AS modelled_units,
           avg(abs(predicted_units_sold - units_sold)) FILTER (WHERE split <> 'Train') AS mae
    FROM predictions
    GROUP BY make_id
)
SELECT make_id, coalesce(total_sales, 0) AS total_sales, coalesce(series_count, 0) AS series_count,
       coalesce(modelled_series, 0) AS modelled_series, coalesce(modelled_units, 0) AS modelled_units, mae
FROM makes
LEFT JOIN scored USING (make)
LEFT JOIN sold USING (make_id)
LEFT JOIN predicted USING (make_id)
"""

MAKE_SCORECARD = """
WITH entries AS (
    SELECT trim(BOTH ' ' FROM make) AS source_make, min(make_english) AS make_english
    FROM make_translations
    GROUP BY 1
), feed AS (
    SELECT coalesce(make_english, source_make) AS make, CAST(sum(raw_rows) AS BIGINT) AS raw_rows
    FROM (SELECT trim(BOTH ' ' FROM make) AS source_make, count(*) AS raw_rows FROM raw_sales GROUP BY 1)
    LEFT JOIN entries USING (source_make)
    GROUP BY 1
), sales AS (
    SELECT make, CAST(sum(units_sold) AS BIGINT) AS total_units, max(year_month) AS last_month
    FROM sales_history
    GROUP BY make
), accuracy AS (
    SELECT make, sum(abs(units_sold - predicted_units_sold)) / sum(units_sold) AS latest_wape
    FROM forecast_archive
    WHERE split = 'Test'
      AND predicted_units_sold IS NOT NULL
      AND run_date = (SELECT max(run_date) FROM forecast_archive)
    GROUP BY make
)
SELECT make, total_units, last_month, coalesce(raw_rows, 0) AS raw_rows, latest_wape
FROM sales
LEFT JOIN feed USING (make)
LEFT JOIN accuracy USING (make)
"""


def sales_insights_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-selling makes, the earliest and latest monthly totals, and the highest monthly growth.

    Returns the four reports in one DataFrame, identified by ``report`` and ranked by ``place``.
    """
    return insights.build_insights_report(read_table(spark, data_dir, "sales_history"))


def top_makes_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten makes without building the clean table first.

    The raw rows are cleaned on the fly, so the totals match the clean table.
    """
    raw, lookup = read_inputs(spark, data_dir).values()
    return insights.get_top_sellers(translate_totals(clean_source_rows(raw), lookup))


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales by month; rows with a null month form their own group."""
    return insights.compute_monthly_trend(read_table(spark, data_dir, "sales_history"))


def make_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month sales growth for each make.

    Returns every month after a make's first, with its units, the units of the previous available month,
    and the percentage change.
    """
    return insights.compute_monthly_growth(read_table(spark, data_dir, "sales_history"))


def year_over_year_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth for each make to control for seasonality.

    Returns the growth against the same month of the prior year, year-to-date units and trailing
    12-month units per make and month.
    """
    return market.compute_year_over_year(read_table(spark, data_dir, "sales_history"))


def segment_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each make's market share by body type and month.

    Returns the make's units, share and rank, plus the segment's Herfindahl index (sum of squared shares).
    """
    return market.compute_market_share(read_table(spark, data_dir, "sales_history"))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of sales totals over make, body type and year.

    Returns units, row count and series count per group. ``rolled_up`` is the grouping ID bitmask of the
    rolled-up columns: 4 for make, 2 for body type and 1 for year.
    """
    return market.compute_subtotals(read_table(spark, data_dir, "sales_history"))


def make_volume_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an ABC analysis to separate high-volume makes from the long tail.

    Returns each make's total sales, rank, cumulative share and class.
    """
    return market.assign_abc_classes(read_table(spark, data_dir, "sales_history"))


def launch_cohort_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare launch-year cohorts by months since launch.

    Returns, per launch year and age in months, the number of series with sales, the number old enough
    to be observed at that age, and the total and median units of those with sales.
    """
    return market.compute_launch_cohorts(read_table(spark, data_dir, "sales_history"))


def like_for_like_market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a like-for-like market index that controls for changes in the series mix.

    Returns a monthly index (first month = 100) of the active series' sales relative to their own
    baselines.
    """
    return compute_like_for_like_index(read_table(spark, data_dir, "sales_history"))


def approx_active_series(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the number of active makes and series without recomputing distinct counts for every window.

    Saves one sketch per month as ``monthly_sketches``. Returns trailing 12-month make and series counts
    for each month, estimated from the sketches alone.
    """
    monthly_sketches = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "sales_history")
    )
    return sketches.estimate_trailing_activity(
        Warehouse(spark, out_dir).save_table(monthly_sketches, "monthly_sketches")
    )


def ad_hoc_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str = MAKE_SCORECARD,
    out_dir: str | None = None,
) -> DataFrame:
    """Run an ad hoc SQL query against the input tables and any tables stored in ``out_dir``.

    A stored table takes precedence over an input with the same name. The clean and model tables are built
    first if the query references one that is missing. The default query is a scorecard of each make's sales,
    raw row count and latest forecast error.
    """
    warehouse = Warehouse(spark, out_dir)
    missing_tables = set(
        find_referenced_tables(sql, (*CLEAN_TABLES, *MODEL_TABLES))
    ) - set(warehouse.table_names())
    if missing_tables and not set(CLEAN_TABLES) <= set(warehouse.table_names()):
        save_clean_tables(warehouse, *read_inputs(spark, data_dir).values())
    if missing_tables & set(MODEL_TABLES):
        _save_model_tables(warehouse)
    stored_tables = warehouse.tables_in(sql)
    input_tables = {
        name: read_table(spark, data_dir, name)
        for name in find_referenced_tables(sql, SQL_TABLES)
        if name not in stored_tables
    }
    return run_query(spark, sql, input_tables | stored_tables)


def sql_over_built_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the clean and model tables, then query them for model coverage and accuracy per make.

    Returns every make in the dimension table with its total and modelled sales and series counts, and its
    held-out MAE. Use ``ad_hoc_sql`` with the same ``out_dir`` to run further queries.
    """
    warehouse = Warehouse(spark, out_dir)
    save_clean_tables(warehouse, *read_inputs(spark, data_dir).values())
    _save_model_tables(warehouse)
    coverage = run_query(spark, MODEL_COVERAGE, warehouse.tables_in(MODEL_COVERAGE))
    return attach_make_name(coverage, warehouse.table("makes")).select(
        "make_id", "make", *coverage.columns[1:]
    )


def _save_model_tables(warehouse: Warehouse) -> None:
    backtest = forecast(warehouse.table("clean_sales"))
    warehouse.save_table(backtest.predictions, "predictions")
    warehouse.save_table(backtest.scores, "scores")
