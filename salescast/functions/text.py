"""Column expressions for names and other strings."""

from __future__ import annotations

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def trim_key(name: Column | str) -> Column:
    """Trim ASCII spaces from a name. Tabs and full-width spaces are preserved, so they produce distinct keys."""
    return F.trim(name)


def is_filled(name: Column | str) -> Column:
    """Check whether a name is non-null and non-empty after trimming. Never returns null."""
    return F.coalesce(trim_key(name) != "", F.lit(False))


def series_slug(*keys: str) -> Column:
    """Join the keys into a slug for file names, replacing spaces and slashes with underscores."""
    return F.translate(F.concat_ws("_", *keys), " /", "__")


def value_pattern(text: Column | str) -> Column:
    """Return a value's format mask: each ASCII digit becomes ``9`` and each ASCII letter ``A``."""
    replacements = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return F.translate(text, string.digits + string.ascii_letters, replacements)


def fold_name(name: Column | str) -> Column:
    """Normalize a name for matching: apply NFKC, lowercase it, and remove spaces and tabs.

    Spark has no built-in Unicode normalization, so this uses a pandas UDF; deduplicate the names first.
    """
    return F.pandas_udf(_normalize_names, "string")(name)


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: unicodedata.normalize("NFKC", name)
        .lower()
        .replace(" ", "")
        .replace("\t", ""),
        na_action="ignore",
    )
