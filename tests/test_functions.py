"""Tests for column expressions, using synthetic and deliberately malformed input."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salescast.functions import metrics, months, parsing, text


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return [row[0] for row in df.select(column_fn(F.col("value"))).collect()]

    return evaluate_expression


def test_parse_count(evaluate):
    cases = {
        "1,234": 1234,
        " 42 ": 42,
        "\t8": 8,
        "12.7": 12,
        "12abc": 12,
        "1e3": 1,
        "+7": 7,
        "-5": -5,
    }
    cases |= {"0" * 30 + "3": 3, str(2**63 - 1): 2**63 - 1}
    cases |= dict.fromkeys([str(2**63), "abc", "", " ", "+", "１２", "~3", None])
    assert evaluate(parsing.parse_count, cases) == list(cases.values())


def test_canonical_period(evaluate):
    cases = {
        "2023/01": "2023-01",
        "2023-01/15": "2023-01-15",
        "01/2023": "01/2023",
        "2023/1": "2023/1",
        None: None,
    }
    assert evaluate(parsing.canonical_period, cases) == list(cases.values())


def test_parse_month(evaluate):
    cases = {
        "2023-01": date(2023, 1, 1),
        "2023/12/99": date(2023, 12, 1),
        "0001-01": date(1, 1, 1),
        None: None,
    }
    cases |= dict.fromkeys(
        [
            "2023-13",
            "2023-00",
            "0000-01",
            "2023-1-",
            "01/2023",
            "2023.01",
            " 2023-01",
            "202301",
        ]
    )
    assert evaluate(parsing.parse_month, cases) == list(cases.values())


def test_only_ascii_spaces_are_trimmed(evaluate):
    ideographic_space = "\N{IDEOGRAPHIC SPACE}"
    assert evaluate(text.trim_key, [" a ", "\ta", f"a{ideographic_space} "]) == [
        "a",
        "\ta",
        f"a{ideographic_space}",
    ]
    assert evaluate(text.is_filled, ["a", "\t", "  ", "", None]) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_fold_name(evaluate):
    names = [
        "ＡＢ Ｃ",
        "Citroe\N{COMBINING DIAERESIS}n\t",
        "\N{IDEOGRAPHIC SPACE}",
        None,
    ]
    assert evaluate(text.fold_name, names) == ["abc", "citroën", "", None]


def test_slug_and_pattern(evaluate):
    assert evaluate(lambda _: text.series_slug("value", "value"), ["A B/C"]) == [
        "A_B_C_A_B_C"
    ]
    assert evaluate(text.value_pattern, ["1,250 pcs", "１辆"]) == ["9,999 AAA", "１辆"]


def test_month_arithmetic_uses_calendar_months(evaluate):
    dates = [date(2022, 11, 1), date(2022, 12, 1), date(2023, 3, 31)]
    assert evaluate(
        lambda col: months.months_since(col, F.lit(date(2022, 11, 20))), dates, "date"
    ) == [0, 1, 4]
    round_trip = evaluate(
        lambda col: months.month_from_number(months.month_number(col)), dates, "date"
    )
    assert round_trip == [value.replace(day=1) for value in dates]


def test_month_start_handles_boundary_timestamps(evaluate):
    timestamps = [datetime(2023, 1, 1), datetime(2023, 1, 31, 23, 59, 59)]
    assert (
        evaluate(months.month_start, timestamps, "timestamp_ntz")
        == [date(2023, 1, 1)] * 2
    )


def test_pct_change_rounds_exact_halves_away_from_zero(evaluate):
    pairs = [[20201, 20000], [19799, 20000], [801, 800], [12, 1290], [5, 0]]
    pct_changes = evaluate(
        lambda pair: metrics.pct_change(pair[0], pair[1]), pairs, "array<bigint>"
    )
    assert pct_changes == [1.01, -1.01, 0.13, -99.07, None]


def test_sorted_median(evaluate):
    assert evaluate(
        metrics.sorted_median, [[4], [1, 2], [1, 2, 9], [1, 2, 5, 9]], "array<int>"
    ) == [4, 1.5, 2, 3.5]


def test_error_scores(spark):
    rows = [(10, 12.0), (20, 18.0), (30, 33.0), (40, 40.0), (50, None)]
    predictions_df = spark.createDataFrame(
        rows, "units_sold bigint, predicted_units_sold double"
    )
    assert tuple(
        predictions_df.agg(*metrics.error_scores(metrics.forecast_error())).first()
    ) == (1.75, 4.25**0.5, 4)
