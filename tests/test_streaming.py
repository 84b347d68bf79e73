"""Test that streaming jobs match the batch results across multiple input files and mid-batch failures."""

import os
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salescast.sources.warehouse import Warehouse
from salescast.streaming import deliveries, deliveries_sql, feeds, feeds_sql, runner
from tests.support import plain
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.tables import SCHEMAS, append_file, month, read_rows

REFERENCE_QUERIES = {
    feeds.stream_clean_sales: ("raw_sales", feeds_sql.CLEAN_ROWS),
    feeds.stream_latest_corrections: (
        "sales_corrections",
        feeds_sql.CURRENT_CORRECTIONS,
    ),
    deliveries.stream_monthly_growth: (
        "dealer_deliveries",
        deliveries_sql.DELIVERY_GROWTH,
    ),
    deliveries.stream_forecast_alerts: (
        "dealer_deliveries",
        deliveries_sql.FORECAST_ALERTS,
    ),
    deliveries.stream_month_close: ("dealer_deliveries", deliveries_sql.CLOSING_TOTALS),
}

parametrize_jobs = pytest.mark.parametrize(
    "job", REFERENCE_QUERIES, ids=lambda job: job.__name__
)


@pytest.fixture
def run_interrupted(spark, odd_dir, tmp_path, monkeypatch):
    """Stream an edge-case table as three files, failing after the second batch is written but before it commits."""

    def fail_after_second_batch(stream, warehouse, name, process_batch):
        def process_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("made-up failure")

        runner.catch_up(stream, warehouse, name, process_then_fail)

    def run(job, source_table):
        data_dir = str(tmp_path / "in")
        out_dir = tmp_path / "out"
        rows = read_rows(odd_dir, source_table)
        for name in SCHEMAS:
            append_file(
                data_dir,
                name,
                rows[0::3] if name == source_table else read_rows(odd_dir, name),
            )
        append_file(data_dir, source_table, rows[1::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(
                f"{job.__module__}.catch_up", fail_after_second_batch
            )  # Must match the job's runner import
            job(spark, data_dir, out_dir, files_per_batch=1)
        append_file(data_dir, source_table, rows[2::3])
        return job(spark, data_dir, out_dir, files_per_batch=1)

    return run


def read_warehouse_table(spark, out_dir, name):
    return Warehouse(spark, out_dir).table(name)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, small_dir, job):
    assert_matches_sql(job(spark, small_dir), REFERENCE_QUERIES[job][1], small_dir)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), REFERENCE_QUERIES[job][1], empty_dir)


@parametrize_jobs
def test_matches_sql_after_batch_failure_and_restart(
    spark, odd_dir, tmp_path, run_interrupted, job
):
    source_table, sql = REFERENCE_QUERIES[job]
    result_df = run_interrupted(job, source_table)
    assert_matches_sql(result_df, sql, odd_dir)
    if job is deliveries.stream_month_close:
        late_df = read_warehouse_table(spark, tmp_path / "out", "late_deliveries")
        assert (
            late_df.count()
            == late_df.distinct().count()
            == sum(row.late_deliveries for row in result_df.collect())
            > 0
        )
    if job is feeds.stream_latest_corrections:
        invalid_rows = [
            row
            for row in read_rows(odd_dir, source_table)
            if None in row[3:6]
            or not (row[2] == "delete" or (row[2] == "upsert" and (row[6] or 0) > 0))
        ]
        assert_same_rows(
            read_warehouse_table(spark, tmp_path / "out", "invalid_corrections"),
            invalid_rows,
        )


def test_deduplicates_export_files_by_content(
    spark, odd_dir, tmp_path, run_interrupted
):
    copies = defaultdict(list)
    for file_id, _, received_at, content in read_rows(odd_dir, "export_files"):
        copies[content].append((file_id, received_at))
    exports = {content: plain.CsvExport(content) for content in copies}
    expected = [
        (
            *map(min, zip(*copies[content])),
            len(copies[content]),
            not export.missing,
            len(export.loaded),
        )
        for content, export in exports.items()
    ]
    assert_same_rows(
        run_interrupted(feeds.stream_export_files, "export_files"), expected
    )
    stored_df = read_warehouse_table(spark, tmp_path / "out", "export_rows").drop(
        "digest", "file_id"
    )
    assert_same_rows(
        stored_df, [record for export in exports.values() for record in export.loaded]
    )


def score_rows(rows, history):
    eligible_series = plain.get_eligible_series(history)
    for _, *key, day, units in rows:
        if day and (series := eligible_series.get(tuple(key))):
            status = "seen" if day <= series.train[-1][0] else "new"
            yield *key, day, units, status, plain.fit(
                series.train, plain.GRID[0]
            ).predict(day)
        else:
            yield *key, day, units, "no_model" if day else "no_month", None


def test_scores_new_records_with_stored_models(spark, odd_dir, tmp_path):
    data_dir = str(tmp_path / "in")
    history = read_rows(odd_dir, "sales_history")
    new_rows = [
        (1, make, "SUV", month(offset), 10**6)
        for make in ("Sixteen", "Fifteen")
        for offset in (-3, 6, 50)
    ]
    append_file(data_dir, "sales_history", history)
    feeds.stream_model_scoring(spark, data_dir, tmp_path / "out")
    append_file(data_dir, "sales_history", new_rows)
    assert_same_rows(
        feeds.stream_model_scoring(spark, data_dir, tmp_path / "out"),
        score_rows(history + new_rows, history),
    )


def test_scoring_recovers_from_batch_failure(odd_dir, run_interrupted):
    rows = read_rows(odd_dir, "sales_history")
    result_df = run_interrupted(feeds.stream_model_scoring, "sales_history")
    assert_same_rows(result_df, score_rows(rows, history=rows[0::3] + rows[1::3]))


def test_upserts_write_only_changed_rows(spark, tmp_path):
    def make_upserts(start_id, count):
        ids = range(start_id, start_id + count)
        return [
            (
                n,
                datetime(2020, 3, 1),
                "upsert",
                f"Make {n % 3000}",
                "SUV",
                month(n % 60),
                n,
                None,
            )
            for n in ids
        ]

    row_counts = []
    for corrections in (make_upserts(1, 3000), make_upserts(3001, 50)):
        append_file(tmp_path / "in", "sales_corrections", corrections)
        current_df = feeds.stream_latest_corrections(
            spark, tmp_path / "in", tmp_path / "out"
        )
        part_files = (tmp_path / "out" / "tables" / "latest_corrections").rglob(
            "*.parquet"
        )
        row_counts.append(
            sum(pq.read_metadata(part_file).num_rows for part_file in part_files)
        )
    assert row_counts == [3000, 3050]
    assert sorted(row.units_sold for row in current_df.collect()) == list(
        range(51, 3051)
    )


def test_alert_is_raised_cleared_and_raised_again(spark, tmp_path):
    data_dir = str(tmp_path / "in")
    event_time = datetime(2018, 1, 5)
    append_file(
        data_dir,
        "forecast_archive",
        [(month(0), "Alpha", "SUV", month(0), 1, "Test", 100.0)],
    )
    alerts = []
    for delivery_id, units in enumerate((10, 90, 150)):
        append_file(
            data_dir,
            "dealer_deliveries",
            [(delivery_id, event_time, event_time, 1, "Alpha", "SUV", units)],
        )
        current_df = deliveries.stream_forecast_alerts(
            spark, data_dir, tmp_path / "out"
        )
        alerts.append(collect_rows(current_df.select("delivered_units", "alert")))
    assert alerts == [[(10, "under")], [], [(250, "over")]]


def test_processes_new_file_with_old_modification_time(spark, odd_dir, tmp_path):
    data_dir = tmp_path / "in"
    rows = read_rows(odd_dir, "sales_corrections")
    append_file(data_dir, "sales_corrections", rows[:100])
    feeds.stream_latest_corrections(spark, data_dir, tmp_path / "out")
    append_file(data_dir, "sales_corrections", rows[100:])
    old_timestamp = datetime(2001, 1, 1).timestamp()
    os.utime(
        data_dir / "sales_corrections.parquet" / "part-1.parquet",
        (old_timestamp, old_timestamp),
    )
    current_df = feeds.stream_latest_corrections(spark, data_dir, tmp_path / "out")
    assert_matches_sql(current_df, feeds_sql.CURRENT_CORRECTIONS, odd_dir)


def test_rerun_is_idempotent_and_leaves_no_active_streams(spark, odd_dir, tmp_path):
    first_run_rows = collect_rows(
        deliveries.stream_monthly_growth(spark, odd_dir, tmp_path)
    )
    assert_same_rows(
        deliveries.stream_monthly_growth(spark, odd_dir, tmp_path), first_run_rows
    )
    assert spark.streams.active == []
