"""Tests for merge idempotency, order independence and recovery after interruption."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from salescast.operators import corrections, forecasting
from salescast.plans import cleaning_sql, maintenance, maintenance_sql, reports
from salescast.sources.files import Journal
from salescast.sources.warehouse import Warehouse
from salescast.streaming import feeds
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
    get_shuffle_row_counts,
)
from tests.support.tables import (
    append_file,
    create_dataframe,
    month,
    read_rows,
    build_series_rows,
    write_tables,
)

HISTORY = [*build_series_rows("A", [10] * 20), *build_series_rows("B", [5] * 16)]
APRIL_CORRECTIONS = [
    (1, datetime(2020, 4, 1), "upsert", "A", "SUV", month(19), 100, None),
    (2, datetime(2020, 4, 1), "upsert", "A", "SUV", month(1), 77, None),
    (3, datetime(2020, 4, 1), "upsert", "A", "SUV", month(18), 30, None),
]
SEPTEMBER_CORRECTIONS = [
    (4, datetime(2020, 9, 1), "upsert", "A", "SUV", month(19), 30, None),
    (5, datetime(2020, 9, 1), "delete", "A", "SUV", month(1), None, None),
]


def build_raw_row(make, units, loaded_at):
    return make, "SUV", "2023-01", str(units), None, None, None, loaded_at


@pytest.fixture
def trained(monkeypatch):
    """Record the set of series keys used in each training pass."""
    original_evaluate_grid = forecasting.evaluate_grid
    training_passes = []

    def record_and_evaluate(df):
        training_passes.append(
            set(collect_rows(df.select("make", "body_type").distinct()))
        )
        return original_evaluate_grid(df)

    monkeypatch.setattr(forecasting, "evaluate_grid", record_and_evaluate)
    return training_passes


def test_incremental_merge_resumes_after_interruption(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_append = Journal.append
    attempted_labels = []

    def interrupt_third_append(journal, label, content):
        attempted_labels.append(label.partition(".")[0])
        if len(attempted_labels) == 3:
            raise KeyboardInterrupt
        original_append(journal, label, content)

    monkeypatch.setattr(Journal, "append", interrupt_third_append)
    with pytest.raises(KeyboardInterrupt):
        maintenance.merge_loads_incrementally(spark, odd_dir, tmp_path)
    resumed_df = maintenance.merge_loads_incrementally(spark, odd_dir, tmp_path)
    assert attempted_labels[:-1] == ["2017", "2018", "2019", "2019", "2020"]
    assert_matches_sql(resumed_df, cleaning_sql.CLEAN_FIGURES, odd_dir)


def test_merging_out_of_order_files_matches_full_refresh(spark, odd_dir, tmp_path):
    data_dir = str(tmp_path / "my input")
    rows = read_rows(odd_dir, "raw_sales")
    append_file(data_dir, "make_translations", read_rows(odd_dir, "make_translations"))
    for batch in (rows[:700], rows[700:]):
        append_file(data_dir, "raw_sales", batch)
        merged_df = maintenance.merge_loads_incrementally(
            spark, data_dir, tmp_path / "out"
        )
    assert_matches_sql(merged_df, cleaning_sql.CLEAN_FIGURES, odd_dir)


def test_incremental_merge_reads_only_new_or_changed_files_regardless_of_row_age(
    spark, tmp_path
):
    data_dir = str(tmp_path / "in")
    out_dir = tmp_path / "out"
    june = datetime(2023, 6, 1)

    def run_merge():
        return maintenance.merge_loads_incrementally(spark, data_dir, out_dir).select(
            "make", "units_sold"
        )

    append_file(data_dir, "make_translations", [])
    append_file(
        data_dir,
        "raw_sales",
        [build_raw_row("A", 10, june), build_raw_row("C", 1, june)],
    )
    run_merge()
    append_file(
        data_dir,
        "raw_sales",
        [build_raw_row("A", 99, datetime(2023, 3, 1)), build_raw_row("B", 5, june)],
    )
    assert_same_rows(run_merge(), [("A", 99), ("B", 5), ("C", 1)])
    assert Warehouse(spark, out_dir).table("loads").count() == 2

    (tmp_path / "in" / "raw_sales.parquet" / "part-1.parquet").unlink()
    append_file(data_dir, "raw_sales", [build_raw_row("D", 7, june)])
    assert_same_rows(run_merge(), [("A", 99), ("B", 5), ("C", 1), ("D", 7)])


@pytest.mark.parametrize(
    "feeds_in_turn",
    [
        (APRIL_CORRECTIONS, SEPTEMBER_CORRECTIONS),
        (SEPTEMBER_CORRECTIONS, APRIL_CORRECTIONS),
    ],
    ids=["in order", "reversed"],
)
def test_corrections_are_order_independent_across_runs(spark, tmp_path, feeds_in_turn):
    for feed in feeds_in_turn:
        data_dir = write_tables(
            tmp_path / "in", sales_history=HISTORY, sales_corrections=feed
        )
        corrected_df = maintenance.apply_sales_corrections(
            spark, data_dir, tmp_path / "out"
        )
    changed_df = corrected_df.filter(
        (F.col("make") == "A")
        & F.col("year_month").isin(month(1), month(18), month(19))
    )
    assert_same_rows(
        changed_df, [("A", "SUV", month(18), 30, 3), ("A", "SUV", month(19), 30, 4)]
    )


def test_retraining_retains_earlier_corrections_and_skips_unchanged_series(
    spark, tmp_path, trained
):
    for feed in (
        SEPTEMBER_CORRECTIONS,
        APRIL_CORRECTIONS,
        APRIL_CORRECTIONS + SEPTEMBER_CORRECTIONS,
    ):
        data_dir = write_tables(
            tmp_path / "in", sales_history=HISTORY, sales_corrections=feed
        )
        scores_df = maintenance.retrain_changed_series(
            spark, data_dir, tmp_path / "out"
        )
    assert trained == [{("A", "SUV"), ("B", "SUV")}, {("A", "SUV")}, {("A", "SUV")}]
    assert_same_rows(
        scores_df,
        [("A", "SUV", True, 10.0, 200**0.5, 4), ("B", "SUV", False, 0.0, 0.0, 4)],
    )


def test_ad_hoc_sql_resolves_clean_model_merge_and_stream_tables(spark, tmp_path):
    sales = [
        (
            "A",
            "SUV",
            f"{month(step):%Y-%m}",
            "3",
            None,
            None,
            None,
            datetime(2020, 1, 1),
        )
        for step in range(16)
    ]
    invalid_correction = (
        9,
        datetime(2020, 1, 1),
        "other",
        "A",
        "SUV",
        month(0),
        1,
        None,
    )
    feed = [*SEPTEMBER_CORRECTIONS, invalid_correction]
    data_dir = write_tables(
        tmp_path / "in", raw_sales=sales, sales_history=HISTORY, sales_corrections=feed
    )
    maintenance.apply_sales_corrections(spark, data_dir, tmp_path / "out")
    feeds.stream_latest_corrections(spark, data_dir, tmp_path / "out")
    tables = (
        "clean_sales",
        "predictions",
        "corrected_history",
        "latest_corrections",
        "invalid_corrections",
    )
    sql = " UNION ALL ".join(
        f"SELECT count(*), sum(units_sold) FROM {name}" for name in tables
    )
    expected = [(16, 48), (16, 48), (35, 290), (2, 30), (1, 1)]
    assert_same_rows(
        reports.ad_hoc_sql(spark, data_dir, sql, tmp_path / "out"), expected
    )
    assert_same_rows(
        reports.ad_hoc_sql(spark, str(tmp_path / "no inputs"), sql, tmp_path / "out"),
        expected,
    )


@pytest.mark.parametrize(
    "job",
    [
        maintenance.upsert_clean_into_history,
        maintenance.apply_sales_corrections,
        maintenance.stable_make_ids,
    ],
)
def test_merge_is_idempotent(spark, odd_dir, tmp_path, job):
    first_run_rows = collect_rows(job(spark, odd_dir, tmp_path).drop("origin"))
    assert_same_rows(job(spark, odd_dir, tmp_path).drop("origin"), first_run_rows)


def test_upsert_origin_shuffles_only_overlapping_months(spark, as_if_large):
    def create_year_of_sales(start):
        rows = [
            (1, f"Make {n}", "SUV", month(start + step), 1)
            for step in range(12)
            for n in range(500)
        ]
        return create_dataframe(spark, "sales_history", rows)

    result_df = corrections.with_upsert_origin(
        create_year_of_sales(11), create_year_of_sales(0)
    )
    assert max(get_shuffle_row_counts(result_df)) == 500
    assert_same_rows(
        result_df.groupBy("origin").count(), [("replaced", 500), ("inserted", 5500)]
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_upsert_origin_preserves_duplicates_and_never_matches_null_keys(spark, copies):
    def create_sales(*keys):
        return create_dataframe(
            spark,
            "sales_history",
            [(1, make, "SUV", year_month, 1) for make, year_month in keys],
        )

    existing_keys = [("A", month(0)), ("", month(0))]
    null_keys = [(None, month(0)), ("A", None)]
    new_keys = [("a", month(0)), ("A", month(1)), *null_keys]
    result_df = corrections.with_upsert_origin(
        create_sales(*(existing_keys + new_keys) * 2),
        create_sales(*(existing_keys + null_keys) * copies),
    )
    expected = [
        (*key, "replaced" if copies and key in existing_keys else "inserted")
        for key in existing_keys + new_keys
    ]
    assert_same_rows(result_df.select("make", "year_month", "origin"), expected * 2)


def test_incremental_retraining_matches_full_retraining(spark, odd_dir, trained):
    changed_keys = {
        row[:2] for row in run_sql(maintenance_sql.LATEST_CHANGES, odd_dir)[1]
    }
    corrected = plain.get_eligible_series(
        row[:4] for row in run_sql(maintenance_sql.CORRECTED_HISTORY, odd_dir)[1]
    )
    assert (
        ("Fifteen", "SUV") in corrected
        and ("Sixteen", "SUV") not in corrected
        and set(corrected) - changed_keys
    )

    expected = [
        (*key, key in changed_keys, *series.held_out_scores())
        for key, series in corrected.items()
    ]
    assert_same_rows(maintenance.retrain_changed_series(spark, odd_dir), expected, 1e-7)
    assert len(trained) == 2 and trained[1] <= changed_keys
