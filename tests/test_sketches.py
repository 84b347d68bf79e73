"""Test sketch-based estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from salescast.operators import sketches
from salescast.plans import intake, reports
from salescast.plans.cleaning_sql import PARSED_ROWS
from tests.support.compare import collect_rows, run_sql
from tests.support.tables import SCHEMAS


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2 if count else 0)


def test_column_cardinality(spark, data_dir):
    column_sets = {
        field.split()[0]: field.split()[0] for field in SCHEMAS["raw_sales"].split(", ")
    }
    column_sets |= {
        "series": "make, body_type",
        "series_month": "make, body_type, year_month",
    }
    expected = {}
    for name, columns in column_sets.items():
        non_null_sql = f"(SELECT {columns} FROM raw_sales) WHERE COLUMNS(*) IS NOT NULL"
        _, [(row_count, distinct_count)] = run_sql(
            f"SELECT count(*), count(DISTINCT row({columns})) FROM {non_null_sql}",
            data_dir,
        )
        expected[name] = (row_count, approx_count(distinct_count))
    assert {
        row[0]: row[1:]
        for row in collect_rows(intake.approx_column_cardinality(spark, data_dir))
    } == expected


def test_units_quantiles(spark, data_dir):
    sql = f"SELECT body, list(units ORDER BY units) FROM ({PARSED_ROWS}) WHERE body <> '' AND units > 0 GROUP BY body"
    values = dict(run_sql(sql, data_dir)[1])
    result = collect_rows(intake.approx_units_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == [
        (body, pct) for body in sorted(values) for pct in (25, 50, 75, 95, 99)
    ]
    for body_type, pct, n, units in result:
        min_rank = bisect_left(values[body_type], units) + 1
        max_rank = bisect_right(values[body_type], units)
        assert n == len(values[body_type]) and min_rank <= max_rank
        assert min_rank - 0.001 * n - 1 <= n * pct / 100 <= max_rank + 0.001 * n + 1


def test_quantiles_of_large_high_cardinality_values(spark):
    raw_df = spark.range(2**62, 2**62 + 1_000_000, numPartitions=16).select(
        F.lit("SUV").alias("body_type"), F.col("id").cast("string").alias("units_sold")
    )
    for row in sketches.estimate_units_quantiles(raw_df).collect():
        assert abs(row.approx_units - 2**62 - 10_000 * row.pct) <= 1000


def assert_heavy_hitters(result_df, exact_counts):
    total = sum(exact_counts.values())
    estimates = {
        make: (row_count, total_rows)
        for make, row_count, total_rows in collect_rows(result_df)
    }
    assert {
        make for make, row_count in exact_counts.items() if row_count >= 0.002 * total
    } <= set(estimates)
    for make, (row_count, total_rows) in estimates.items():
        assert total_rows == total and exact_counts[make] >= 0.001 * total
        assert abs(row_count - exact_counts[make]) <= math.ceil(0.0005 * total)


def test_frequent_makes(spark, data_dir):
    _, counts = run_sql(
        "SELECT trim(make, ' ') AS name, count(*) FROM raw_sales WHERE name <> '' GROUP BY 1",
        data_dir,
    )
    assert_heavy_hitters(intake.approx_heavy_makes(spark, data_dir), dict(counts))


def test_frequent_makes_when_cardinality_exceeds_sketch_capacity(spark):
    make = (
        F.when(F.col("id") % 10 == 0, F.col("id") % 500)
        .otherwise(F.col("id"))
        .cast("string")
    )
    raw_df = spark.range(400_000, numPartitions=16).select(make.alias("make"))
    assert_heavy_hitters(
        sketches.find_frequent_makes(raw_df),
        dict(raw_df.groupBy("make").count().toPandas().values),
    )


def test_active_series(spark, data_dir):
    _, exact_rows = run_sql(
        """SELECT ends.year_month, count(DISTINCT sold.year_month), count(DISTINCT make),
                  count(DISTINCT (make, body_type))
           FROM (SELECT DISTINCT year_month FROM sales_history) ends
           JOIN sales_history sold ON date_diff('month', sold.year_month, ends.year_month) BETWEEN 0 AND 11
           GROUP BY 1 ORDER BY 1""",
        data_dir,
    )
    expected = [
        (day, months, approx_count(makes), approx_count(series))
        for day, months, makes, series in exact_rows
    ]
    assert (
        sorted(collect_rows(reports.approx_active_series(spark, data_dir))) == expected
    )
