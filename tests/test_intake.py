"""Loading exports, compared with Python's CSV parser, and what the intake jobs save."""

import os
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from salescast.errors import MissingInputError
from salescast.plans import cleaning, intake
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse
from tests.support.compare import assert_same_rows, read_export
from tests.support.plain import CsvExport
from tests.support.tables import read_rows, write_tables

parametrize_data_dirs = pytest.mark.parametrize(
    "folder", ["small_dir", "odd_dir", "empty_dir"]
)


@parametrize_data_dirs
def test_ingested_records_and_reported_problems(spark, request, tmp_path, folder):
    data_dir = request.getfixturevalue(folder)
    files = {
        file_id: CsvExport(content)
        for file_id, _, _, content in read_rows(data_dir, "export_files")
    }
    assert_same_rows(
        intake.ingest_export_files(spark, data_dir, tmp_path),
        [
            (file_id, *record)
            for file_id, file in files.items()
            for record in file.loaded
        ],
    )
    report = read_export(tmp_path, "ingest_problems")
    problems = [
        (int(row["file_id"]), row["outcome"], row["record_no"]) for row in report
    ]
    rejected = [
        (file_id, "rejected_file", "")
        for file_id, file in files.items()
        if file.missing
    ]
    surplus = [
        (file_id, "surplus_fields", str(row[0]))
        for file_id, file in files.items()
        for row in file.surplus
    ]
    assert_same_rows(problems, rejected + surplus)


@parametrize_data_dirs
def test_export_audit(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected, first_with = [], {}
    for file_id, _, _, content in sorted(read_rows(data_dir, "export_files")):
        file = CsvExport(content)
        counts = (
            (None, None)
            if file.missing
            else (len(file.loaded) + len(file.surplus), len(file.surplus))
        )
        dialect = (
            file.encoding,
            file.separator,
            ",".join(file.missing),
            not file.missing,
        )
        expected.append((file_id, *dialect, *counts, first_with.get(content)))
        first_with.setdefault(content, file_id)
    assert_same_rows(intake.export_file_audit(spark, data_dir), expected)


def test_stray_quotes_do_not_swallow_later_records(spark, tmp_path):
    # A made-up file with deliberately broken quoting.
    content = b'make,body_type,year_month,units_sold\n5" Wheel,SUV,2018-01,1\nB,SUV,2018-01,2\n"C,SUV,2018-01,3\nD,,,4'
    data_dir = write_tables(tmp_path, export_files=[(1, "broken.csv", None, content)])
    loaded = intake.ingest_export_files(spark, data_dir).select("make", "units_sold")
    assert_same_rows(loaded, [('5" Wheel', "1"), ("B", "2"), ('"C', "3"), ("D", "4")])


def test_verified_copies_keep_every_value(spark, odd_dir, tmp_path):
    intake.verify_raw_inputs(spark, odd_dir, tmp_path)
    for name in intake.INPUT_COLUMNS:
        copy = Warehouse(spark, tmp_path).table(f"verified_{name}")
        assert copy.columns == [
            column.title() for column in read_table(spark, odd_dir, name).columns
        ]
        assert_same_rows(copy, read_rows(odd_dir, name))
        assert len(read_export(tmp_path, f"preview_{name}")) == 5


def test_a_missing_input_is_an_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="raw_sales"):
        intake.verify_raw_inputs(spark, str(tmp_path))


def test_staged_tables_are_in_the_catalog_unchanged(spark, odd_dir, tmp_path):
    intake.stage_raw_tables(
        spark, odd_dir, os.path.relpath(tmp_path / "out dir"), database="staging_test"
    )
    for name in intake.INPUT_COLUMNS:
        assert_same_rows(
            spark.table(f"staging_test.{name}").drop(intake.SALES_MONTH),
            read_rows(odd_dir, name),
        )


def test_staging_twice_writes_twice_but_lays_out_the_raw_rows_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    inputs = intake.read_inputs(spark, odd_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    inputs["raw_sales"] = inputs["raw_sales"].mapInArrow(
        counted, inputs["raw_sales"].schema
    )
    monkeypatch.setattr(intake, "read_inputs", lambda *_: inputs)
    with patch.object(
        Warehouse, "save_table", autospec=True, side_effect=Warehouse.save_table
    ) as save:
        intake.restage_raw_tables(spark, odd_dir, tmp_path)
    assert sorted(call.args[2] for call in save.call_args_list) == sorted(
        [*intake.INPUT_COLUMNS] * 2
    )
    assert rows_read.value == len(read_rows(odd_dir, "raw_sales"))


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_staging_twice_leaves_the_same_files_as_staging_once(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)

    def staged_files(job):
        job(spark, data_dir, tmp_path / job.__name__)
        parts = sorted((tmp_path / job.__name__ / "tables").rglob("*.parquet"))
        return [
            (part.parent.name, pq.ParquetFile(part).read().to_pylist())
            for part in parts
        ]

    assert staged_files(intake.stage_raw_tables) == staged_files(
        intake.restage_raw_tables
    )
    assert_same_rows(
        spark.table("salescast.raw_sales").drop(intake.SALES_MONTH),
        read_rows(data_dir, "raw_sales"),
    )


def test_accepted_and_quarantined_rows_together_are_the_input(spark, odd_dir, tmp_path):
    cleaning.quarantine_rejected_rows(spark, odd_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    accepted = warehouse.table("accepted_sales")
    quarantine = warehouse.table("quarantine")
    assert quarantine.select("reason").distinct().count() == 7
    assert_same_rows(
        accepted.union(quarantine.drop("reason")), read_rows(odd_dir, "raw_sales")
    )
