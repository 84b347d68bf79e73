"""Check every batch job that can be expressed in SQL against its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from salescast.plans import (
    cleaning,
    cleaning_sql,
    intake,
    intake_sql,
    maintenance,
    maintenance_sql,
    modelling,
    modelling_sql,
    names,
    names_sql,
    patterns,
    patterns_sql,
    planning,
    planning_sql,
    preparation,
    preparation_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
)
from tests.support.compare import assert_matches_sql
from tests.support.settings import LARGE_DATA_CONF, changed_settings

REFERENCE_QUERIES = {
    intake.verify_raw_inputs: intake_sql.NULL_PROFILE,
    intake.restage_raw_tables: intake_sql.ROWS_PER_MAKE,
    intake.raw_value_patterns: intake_sql.VALUE_PATTERNS,
    intake.reporting_lag: intake_sql.ARRIVAL_CURVES,
    cleaning.clean_sales_table: cleaning_sql.CLEAN_SALES,
    cleaning.make_dimension: cleaning_sql.MAKE_DIMENSION,
    cleaning.cleaning_stage_counts: cleaning_sql.STAGE_COUNTS,
    cleaning.quarantine_rejected_rows: cleaning_sql.REJECTED_ROWS,
    cleaning.dedupe_keep_largest: cleaning_sql.LARGEST_ROWS,
    cleaning.repeated_series_months: cleaning_sql.REPEATED_MONTHS,
    cleaning.restated_figures: cleaning_sql.RESTATEMENTS,
    names.translation_coverage: names_sql.COVERAGE,
    names.resolve_rename_chains: names_sql.FINAL_NAMES,
    names.make_alias_groups: names_sql.ALIAS_GROUPS,
    preparation.build_feature_table: preparation_sql.FEATURE_TABLE,
    preparation.prepare_series_groups: preparation_sql.SERIES_GROUPS,
    preparation.series_time_split: preparation_sql.TIME_SPLIT,
    preparation.one_hot_feature_vectors: preparation_sql.ONE_HOT_POSITIONS,
    preparation.lag_features: preparation_sql.LAG_FEATURES,
    preparation.deliveries_to_monthly_sales: preparation_sql.MONTHLY_DELIVERIES,
    preparation.selective_history_reads: preparation_sql.HISTORY_LOOKUPS,
    patterns.fill_month_gaps: patterns_sql.FILLED_MONTHS,
    patterns.series_selling_spells: patterns_sql.SELLING_SPELLS,
    patterns.demand_pattern_classes: patterns_sql.DEMAND_CLASSES,
    patterns.seasonal_indices: patterns_sql.SEASONAL_INDICES,
    patterns.sales_outliers: patterns_sql.OUTLIERS,
    modelling.baseline_backtest: modelling_sql.BASELINE_SCORES,
    modelling.seasonal_smoothing_forecast: modelling_sql.SMOOTHING_FORECAST,
    scoring.score_archived_forecasts: scoring_sql.RANKED_SCORES,
    scoring.best_series_chart_data: scoring_sql.CHART_DATA,
    scoring.split_bands: scoring_sql.SPLIT_BANDS,
    scoring.scale_free_test_errors: scoring_sql.SCALE_FREE_ERRORS,
    scoring.run_error_summary: scoring_sql.ERROR_SUMMARY,
    scoring.forecast_run_drift: scoring_sql.RUN_DRIFT,
    scoring.prediction_intervals: scoring_sql.PREDICTION_INTERVALS,
    scoring.bottom_up_forecast_totals: scoring_sql.BOTTOM_UP_TOTALS,
    planning.sales_against_deliveries: planning_sql.SOURCE_GAPS,
    planning.allocate_forecasts_to_dealers: planning_sql.DEALER_ALLOCATIONS,
    reports.sales_insights_report: reports_sql.INSIGHTS,
    reports.top_makes_from_raw: reports_sql.TOP_MAKES,
    reports.monthly_sales_trend: reports_sql.MONTHLY_TREND,
    reports.make_monthly_growth: reports_sql.MONTHLY_GROWTH,
    reports.year_over_year_growth: reports_sql.YEAR_OVER_YEAR,
    reports.segment_market_share: reports_sql.MARKET_SHARES,
    reports.sales_subtotals: reports_sql.SUBTOTALS,
    reports.make_volume_classes: reports_sql.VOLUME_CLASSES,
    reports.launch_cohort_curves: reports_sql.LAUNCH_COHORTS,
    reports.like_for_like_market_index: reports_sql.MARKET_INDEX,
    reports.ad_hoc_sql: reports.MAKE_SCORECARD,
    maintenance.merge_loads_incrementally: maintenance_sql.LOADED_FIGURES,
    maintenance.upsert_clean_into_history: maintenance_sql.MERGED_HISTORY,
    maintenance.apply_sales_corrections: maintenance_sql.CORRECTED_HISTORY,
    maintenance.correction_versions: maintenance_sql.FIGURE_VERSIONS,
    maintenance.correction_impact: maintenance_sql.CORRECTION_IMPACT,
    maintenance.stable_make_ids: maintenance_sql.STABLE_IDS,
}


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single job this small leaves most cores idle.

    The edge-case dataset runs with settings that force the query plans used for large tables.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = [
        params["job"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(job):
        assert_matches_sql(job(spark, data_dir), REFERENCE_QUERIES[job], data_dir)

    with changed_settings(
        spark, LARGE_DATA_CONF if request.param == "odd_dir" else {}
    ), ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in jobs}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_query(comparisons, job):
    comparisons[job].result()
