"""End-to-end pipeline tests covering CSV input, staged execution, failure recovery and the CLI."""

import csv

import pytest

from salescast import cli
from salescast.errors import MissingColumnError, MissingInputError
from salescast.plans import cleaning_sql, forecast_run, forecast_run_sql
from salescast.plans.forecast_run import STAGES, ForecastRun, run_pipeline
from salescast.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    read_export,
    run_sql,
)
from tests.support.tables import SCHEMAS, read_rows, write_tables

INPUT_TABLES = ("raw_sales", "make_translations")


@pytest.fixture(scope="module")
def csv_inputs(odd_dir, tmp_path_factory):
    """Write the edge-case input tables as CSV with upper-case headers, using semicolons for the lookup table."""
    csv_dir = tmp_path_factory.mktemp("csv")
    for name, sep in zip(INPUT_TABLES, ",;"):
        with open(csv_dir / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            header = [field.split()[0].upper() for field in SCHEMAS[name].split(", ")]
            csv.writer(file, delimiter=sep).writerows(
                [header, *read_rows(odd_dir, name)]
            )
    return [str(csv_dir / f"{name}.csv") for name in INPUT_TABLES]


def test_pipeline_produces_scores_charts_and_reports_from_csv(
    spark, odd_dir, csv_inputs, tmp_path
):
    parsed_tables = {
        name: [
            [None if cell in plain.NULL_TOKENS else cell for cell in row]
            for row in read_rows(odd_dir, name)
        ]
        for name in INPUT_TABLES
    }
    data_dir = write_tables(tmp_path / "as_read", **parsed_tables)
    out_dir = tmp_path / "out"
    _, clean_rows = run_sql(cleaning_sql.CLEAN_SALES, data_dir)
    eligible_series = plain.get_eligible_series(clean_rows)

    run = run_pipeline(spark, *csv_inputs, out_dir)
    assert_same_rows(
        run.scores(),
        [(*key, *series.held_out_scores()) for key, series in eligible_series.items()],
        1e-7,
    )
    assert_matches_sql(run.summary(), forecast_run_sql.OUTPUT_COUNTS, data_dir)
    assert len(read_export(out_dir, "clean_sales")) == len(clean_rows)
    top_keys = [
        (row["make"], row["body_type"]) for row in read_export(out_dir, "scores")[:5]
    ]
    assert (
        list(
            dict.fromkeys(
                (row["make"], row["body_type"])
                for row in read_export(out_dir, "chart_data")
            )
        )
        == top_keys
    )
    reports = {row["report"] for row in read_export(out_dir, "insights")}
    assert reports == {"top_makes", "first_months", "last_months", "top_growth"}

    # Rerunning in the same output directory overwrites all output from the first run.
    csv_body = "".join(
        f"Solo,Van,{2018 + offset // 12}-{offset % 12 + 1:02d},3\n"
        for offset in range(16)
    )
    (tmp_path / "raw.csv").write_text(
        f"make,body_type,year_month,units_sold\n{csv_body}"
    )
    (tmp_path / "lookup.csv").write_text("make,make_english\nSolo,Solo\n")
    rerun = run_pipeline(
        spark, str(tmp_path / "raw.csv"), str(tmp_path / "lookup.csv"), out_dir
    )
    assert_same_rows(rerun.scores(), [("Solo", "Van", 0.0, 0.0, 4)])
    for name in rerun.warehouse.table_names():
        assert {
            row[0] for row in rerun.warehouse.table(name).select("make").collect()
        } == {"Solo"}
    for export in (out_dir / "exports").iterdir():
        records = read_export(out_dir, export.name)
        assert len(records) < 40 and {
            record.get("make") or record.get("Make") for record in records
        } <= {"Solo", None}
    assert read_export(out_dir, "group_count") == [{"series_count": "1"}]


def test_stages_are_skipped_rerun_or_invalidated(spark, odd_dir, tmp_path, monkeypatch):
    summary_df = forecast_run.staged_run_with_restart(spark, odd_dir, tmp_path)
    assert_matches_sql(summary_df, forecast_run_sql.OUTPUT_COUNTS, odd_dir)
    run = ForecastRun(
        Warehouse(spark, tmp_path),
        lambda: pytest.fail("the inputs are not needed again"),
    )
    assert run.run() == []

    def interrupt_after_partial_write(warehouse, predictions, scores):
        warehouse.export(predictions.limit(1), "chart_data")
        raise KeyboardInterrupt

    chart_rows = read_export(tmp_path, "chart_data")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(forecast_run, "save_chart_data", interrupt_after_partial_write)
        run.run(["charts"], resume=False)
    assert run.finished_stages() == set(STAGES) - {"charts"}
    assert run.run() == ["charts"]
    assert len(read_export(tmp_path, "chart_data")) == len(chart_rows) > 1

    run.run(["features"], resume=False)
    assert run.finished_stages() == set(STAGES) - {"groups", "train", "charts"}


def test_missing_upstream_stage_or_unknown_stage_raises(spark, csv_inputs, tmp_path):
    with pytest.raises(MissingInputError, match="'train' needs stage 'features'"):
        run_pipeline(spark, *csv_inputs, tmp_path, stages=["train"])
    with pytest.raises(ValueError, match="Unknown stages"):
        run_pipeline(spark, *csv_inputs, tmp_path, stages=["plot"])


def test_invalid_inputs_fail_before_any_table_is_written(spark, csv_inputs, tmp_path):
    raw_path, lookup_path = csv_inputs
    with pytest.raises(MissingInputError):
        run_pipeline(spark, raw_path, str(tmp_path / "absent.csv"), tmp_path)
    with pytest.raises(MissingColumnError, match="year_month"):
        run_pipeline(spark, lookup_path, lookup_path, tmp_path)
    assert Warehouse(spark, tmp_path).table_names() == []


def test_command_line(spark, csv_inputs, odd_dir, tmp_path, capsys):
    out_dir = str(tmp_path)
    for _ in range(2):
        assert (
            cli.main(["run", *csv_inputs, out_dir, "--stages", "verify", "stage"]) == 0
        )
    assert cli.main(["job", "monthly_sales_trend", odd_dir, "--out-dir", out_dir]) == 0
    capsys.readouterr()

    sql = "SELECT count(*) AS raw, (SELECT max(ym) FROM monthly_sales_trend_result) AS latest FROM raw_sales"
    assert cli.main(["sql", out_dir, sql]) == 0
    latest_month = max(row[3] for row in read_rows(odd_dir, "sales_history") if row[3])
    assert (
        f"|{len(read_rows(odd_dir, 'raw_sales'))}|{latest_month:%Y-%m}|"
        in capsys.readouterr().out
    )

    assert cli.main(["job", "monthly_sales_trend", out_dir]) == 1
    assert "Input not found" in capsys.readouterr().err
    assert cli.main(["compact", out_dir]) == 1
    assert (
        cli.main(["job", "stable_make_ids", odd_dir, "--out-dir", out_dir])
        == cli.main(["compact", out_dir])
        == 0
    )
    assert "stable_makes" in capsys.readouterr().out
    assert cli.main(["jobs"]) == 0
    assert "stream_month_close" in capsys.readouterr().out
