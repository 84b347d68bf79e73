"""Tests for cleaning and its reports, using synthetic dirty data and hand-computed expected results."""

from datetime import date, datetime

import pytest

from salescast.errors import MissingColumnError
from salescast.operators import cleaning, dimensions, insights, translation
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_dataframe

LOOKUP = [
    ("甲汽", "Alpha"),
    ("乙汽", "Beta"),
    ("乙新", "Beta"),
    (" 丙汽 ", "Gamma"),
    ("丁汽", None),
    ("戊汽", "Delta"),
    ("未用", "Unused"),
]
RAW_ROWS = [
    ("甲汽", "SUV", "2023-01", "100"),
    (" 甲汽 ", "SUV ", "2023/01", "1,250"),
    ("甲汽", "SUV", "2023-01-15", "40"),
    ("甲汽", "SUV", "2023-02", "12.7"),
    ("甲汽", "SUV", "2023-04", "30 units"),
    ("乙汽", "Sedan", "2023-01", "10"),
    ("乙新", "Sedan", "2023-01", "20"),
    ("乙汽", "Sedan", "2023-02", "45"),
    ("丙汽", "MPV", "2023-13", "7"),
    ("丙汽", "MPV", "2023-03", "14"),
    ("丁汽", "MPV", "2023-01", "5"),
    ("mini", "Hatchback", "2023-01", "9"),
    ("戊汽", "SUV", "2023-01", "0"),
    ("甲汽", "SUV", "2023-05", "-5"),
    ("甲汽", "SUV", "2023-06", "abc"),
    ("甲汽", "SUV", "2023-07", "  "),
    ("甲汽", "SUV", "2023-08", None),
    (None, "SUV", "2023-01", "1"),
    ("  ", "SUV", "2023-01", "1"),
    ("甲汽", None, "2023-01", "1"),
    ("甲汽", "SUV", "202309", "1"),
    ("甲汽", "SUV", None, "1"),
]
EXPECTED_CLEAN_ROWS = [
    (3, "Alpha", "SUV", date(2023, 1, 1), 1250),
    (3, "Alpha", "SUV", date(2023, 1, 1), 40),
    (3, "Alpha", "SUV", date(2023, 2, 1), 12),
    (3, "Alpha", "SUV", date(2023, 4, 1), 30),
    (4, "Beta", "Sedan", date(2023, 1, 1), 10),
    (4, "Beta", "Sedan", date(2023, 1, 1), 20),
    (4, "Beta", "Sedan", date(2023, 2, 1), 45),
    (6, "Gamma", "MPV", None, 7),
    (6, "Gamma", "MPV", date(2023, 3, 1), 14),
    (8, "丁汽", "MPV", date(2023, 1, 1), 5),
    (7, "mini", "Hatchback", date(2023, 1, 1), 9),
]


@pytest.fixture
def raw(spark):
    return spark.createDataFrame(
        RAW_ROWS, "MAKE string, Body_Type string, year_month string, Units_Sold string"
    )


@pytest.fixture
def lookup(spark):
    return create_dataframe(spark, "make_translations", LOOKUP).toDF(
        "Make", "Make_English"
    )


@pytest.fixture
def clean(spark):
    return create_dataframe(spark, "sales_history", EXPECTED_CLEAN_ROWS)


def test_clean_sales_ignores_header_case(raw, lookup, settings):
    with settings({"spark.sql.caseSensitive": "true"}):
        assert_same_rows(cleaning.clean_sales(raw, lookup), EXPECTED_CLEAN_ROWS)


def test_clean_sales_deduplicates_and_optionally_drops_invalid_dates(raw, lookup):
    cleaned_df = cleaning.clean_sales(
        raw.union(raw), lookup.union(lookup), drop_invalid_dates=True
    )
    assert_same_rows(cleaned_df, [row for row in EXPECTED_CLEAN_ROWS if row[3]])


def test_missing_column_error_includes_column_name(raw, lookup):
    with pytest.raises(MissingColumnError, match="year_month"):
        cleaning.clean_sales(raw.drop("year_month"), lookup)
    with pytest.raises(MissingColumnError, match="make_english"):
        cleaning.clean_sales(raw, lookup.drop("Make_English"))


def test_counts_rows_by_stage(raw):
    counts_df = cleaning.count_rows_by_stage(raw).select("row_count", "removed_rows")
    assert collect_rows(counts_df) == [(22, 0), (18, 4), (14, 4), (13, 1), (11, 2)]


def test_discarded_units_do_not_overflow_at_max_bigint(spark):
    rows = [
        ("A", "SUV", "2023-01", str(units), None, None, None, datetime(2023, 2, 1))
        for units in (2**63 - 1, 5)
    ]
    deduplicated_row = cleaning.deduplicate_with_stats(
        create_dataframe(spark, "raw_sales", rows), carry=[]
    ).first()
    assert (deduplicated_row.units_sold, deduplicated_row.discarded_units) == (
        2**63 - 1,
        5,
    )


def test_dimension_assigns_ids_to_makes_from_dropped_rows(raw, lookup, clean):
    dimension_df = dimensions.build_dimension(
        translation.get_distinct_make_names(raw, lookup)
    )
    assert_same_rows(
        dimension_df,
        enumerate([None, "", "Alpha", "Beta", "Delta", "Gamma", "mini", "丁汽"], 1),
    )
    assert_same_rows(
        dimensions.attach_make_name(clean.drop("make"), dimension_df).select(
            clean.columns
        ),
        EXPECTED_CLEAN_ROWS,
    )


def test_top_makes(clean):
    assert collect_rows(insights.get_top_sellers(clean, k=3)) == [
        (1, "Alpha", 1332),
        (2, "Beta", 75),
        (3, "Gamma", 21),
    ]


def test_null_month_sorts_first_in_trend(clean):
    trend_df = insights.compute_monthly_trend(clean)
    assert collect_rows(insights.first_months(trend_df, 2)) == [
        (None, 7, 1),
        ("2023-01", 1334, 2),
    ]
    assert collect_rows(insights.last_months(trend_df, 2)) == [
        ("2023-03", 14, 1),
        ("2023-04", 30, 2),
    ]


def test_growth_is_computed_across_gaps_and_null_months(clean):
    assert collect_rows(insights.top_growth(clean)) == [
        ("Alpha", "2023-04", 30, 12, 150.0, 1),
        ("Gamma", "2023-03", 14, 7, 100.0, 2),
        ("Beta", "2023-02", 45, 30, 50.0, 3),
        ("Alpha", "2023-02", 12, 1290, -99.07, 4),
    ]
