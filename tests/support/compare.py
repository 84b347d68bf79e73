"""Helpers for comparing results regardless of row order and reading job output."""

import csv
import math
import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def collect_rows(result):
    """Collect a DataFrame or any iterable of rows into a list of tuples."""
    return [
        tuple(row)
        for row in (result.collect() if isinstance(result, DataFrame) else result)
    ]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, including duplicate counts. Floats are compared within the tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), (actual_row, expected_row)


def run_sql(sql, data_dir):
    """Run a DuckDB query against the Parquet tables in a directory and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df, sql, data_dir):
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def read_export(out_dir, name):
    """Read the records of a CSV export as dicts, in file order."""
    records = []
    for part_path in sorted(Path(out_dir, "exports", name).glob("part-*.csv")):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def get_executed_plan(df):
    """Execute a DataFrame and return the text of its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the row count of each shuffle stage."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    return [
        int(float(count))
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", plan.getvalue()
        )
    ]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]
