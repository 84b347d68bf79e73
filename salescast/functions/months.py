"""Calendar-month arithmetic that does not depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_number(date: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(date) * 12 + F.month(date) - 1


def month_from_number(number: Column) -> Column:
    """Convert a ``month_number`` value back to the first day of that month."""
    return F.make_date((number / 12).cast("int"), number % 12 + 1, F.lit(1))


def month_start(moment: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(moment), "month")


def months_since(date: Column | str, origin: Column | str) -> Column:
    """Count the calendar months from ``origin`` to ``date``, ignoring the day of the month."""
    return month_number(date) - month_number(origin)


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date, "yyyy-MM")


def calendar_features(date: Column | str, origin: Column | str) -> dict[str, Column]:
    """Return the three model features keyed by column name, for use with ``withColumns``."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "month_since_start": months_since(date, origin),
    }
