"""Lenient parsing of unit counts and months. Malformed input returns null, even in ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEADING_INTEGER = r"^\s*([+-]?[0-9]+)"
_LEADING_MONTH = r"^(?!0000)[0-9]{4}[-/](?:0[1-9]|1[0-2])"

# CSV values that are treated as null.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def parse_count(text: Column | str) -> Column:
    """Parse the leading integer, ignoring commas: ``1,250`` is 1250, ``12.7`` and ``12 pcs`` are 12.

    Returns null if the text does not start with an integer or the value overflows a bigint.
    """
    digits = F.regexp_extract(F.replace(text, F.lit(",")), _LEADING_INTEGER, 1)
    return F.nullif(digits, F.lit("")).try_cast("bigint")


def canonical_period(text: Column) -> Column:
    """Normalize periods like ``2023/01`` to ``2023-01``, leaving other formats unchanged."""
    is_year_first = (F.length(text) >= 7) & F.substring(text, 5, 1).isin("-", "/")
    return F.when(is_year_first, F.replace(text, F.lit("/"), F.lit("-"))).otherwise(
        text
    )


def month_start_text(period: Column | str) -> Column:
    """Return the period's first seven characters followed by ``-01``, or null if it has fewer than seven."""
    return F.when(
        F.length(period) >= 7, F.concat(F.substring(period, 1, 7), F.lit("-01"))
    )


def starts_with_month(text: Column | str) -> Column:
    """Check whether the text starts with a year (0001-9999), ``-`` or ``/``, and a month (01-12)."""
    return F.rlike(text, F.lit(_LEADING_MONTH))


def parse_month(text: Column | str) -> Column:
    """Parse the leading year and month as the first day of that month, or return null if invalid."""
    iso_date = F.replace(month_start_text(text), F.lit("/"), F.lit("-"))
    return F.when(starts_with_month(text), iso_date.try_cast("date"))


def null_if_token(value: Column) -> Column:
    """Replace values listed in ``NULL_TOKENS`` with null."""
    return F.when(~value.isin(*NULL_TOKENS), value)
