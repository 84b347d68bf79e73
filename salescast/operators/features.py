"""Feature engineering: calendar features, lags and one-hot vectors."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.functions.months import calendar_features
from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.operators.ranking import with_row_number
from salescast.operators.series import (
    DEFAULT_SPLIT,
    SplitRule,
    filter_dated_rows,
    describe_series,
    first_month,
    compute_monthly_totals,
    build_series_window,
)
from salescast.sources.workspace import materialize


def add_time_features(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    origin: Literal["series", "table"] | date = "series",
) -> DataFrame:
    """Add ``year``, ``month`` and ``month_since_start``; all are null when ``year_month`` is null.

    ``origin`` sets the start: each series' first month, the table's first month, or a given date.
    """
    rows = df
    if origin == "series":
        start_months = df.groupBy(*keys).agg(F.min("year_month").alias("_start"))
        rows = lookup_join(df, start_months, keys, "left")
        start = F.col("_start")
    elif origin == "table":
        start = first_month(df)
    elif isinstance(origin, date):
        start = F.lit(origin)
    else:
        raise ValueError(f"origin must be 'series', 'table' or a date, not {origin!r}")
    features = calendar_features("year_month", start)
    return rows.withColumns(features).select(*dict.fromkeys([*df.columns, *features]))


def lagged_features(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    lags: Sequence[int] = (1, 3, 12),
    window: int = 12,
) -> DataFrame:
    """Compute monthly totals with lags and rolling statistics over prior calendar months, including gaps."""
    series_window = build_series_window(keys)
    rolling_window = series_window.rangeBetween(-window, -1)
    return compute_monthly_totals(filter_dated_rows(df), keys).select(
        *keys,
        "year_month",
        "units_sold",
        *(
            F.max("units_sold")
            .over(series_window.rangeBetween(-lag, -lag))
            .alias(f"lag_{lag}")
            for lag in lags
        ),
        F.count("*").over(rolling_window).cast("int").alias(f"months_{window}"),
        F.avg("units_sold").over(rolling_window).alias(f"mean_{window}"),
        F.stddev_samp("units_sold").over(rolling_window).alias(f"stddev_{window}"),
    )


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], fit_on: DataFrame
) -> DataFrame:
    """Add each category's one-hot index as ``<column>_position``, and the total ``indicator_count``.

    The vocabulary holds the values seen in ``fit_on``, ordered by column and then by ascending value.
    An unseen value has a null position. The vocabulary stays a DataFrame, so it can be of any size.
    """
    values = (
        fit_on.select(F.posexplode(F.array(*columns)).alias("column_no", "value"))
        .dropna()
        .distinct()
    )
    vocabulary = materialize(with_row_number(values, ["column_no", "value"], "number"))
    for column_no, column in enumerate(columns):
        positions = vocabulary.filter(F.col("column_no") == column_no).select(
            F.col("value").alias(column),
            (F.col("number") - 1).alias(f"{column}_position"),
        )
        df = lookup_join(df, positions, [column], "left")
    return df.withColumn("indicator_count", vocabulary.agg(F.count("*")).scalar())


def assemble_features(
    encoded: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Add the sparse vector ``features``: the ``one_hot_encode`` indicators, then unscaled numeric columns.

    The struct matches the schema of an MLlib sparse vector, so the saved column can be read as one.
    """
    one_hot_indices = F.array_except(
        F.array(*(f"{column}_position" for column in categorical)), F.array(F.lit(None))
    )
    numeric_indices = F.array(
        *(F.col("indicator_count") + offset for offset in range(len(numeric)))
    )
    size = F.col("indicator_count") + len(numeric)
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        size.cast("int").alias("size"),
        F.concat(one_hot_indices, numeric_indices).cast("array<int>").alias("indices"),
        F.concat(
            F.array_repeat(F.lit(1.0), F.size(one_hot_indices)), F.array(*numeric)
        ).alias("values"),
    )
    return encoded.withColumns({"vector_size": size, "features": vector})


def feature_vectors(
    df: DataFrame, keys: Sequence[str] = SERIES_KEY, rule: SplitRule = DEFAULT_SPLIT
) -> DataFrame:
    """Build a vector of one-hot encoded keys and calendar features for every dated row.

    Only series eligible for modelling have Train rows, so the vocabulary is fitted on their keys alone.
    """
    series = materialize(
        describe_series(df, keys).select(*keys, "months", "first_month")
    )
    encoded = one_hot_encode(
        series, keys, fit_on=series.filter(rule.admits(F.col("months")))
    )
    numeric = calendar_features("year_month", "first_month")
    rows = lookup_join(
        filter_dated_rows(df), broadcast_if_small(encoded), keys
    ).withColumns(numeric)
    return assemble_features(rows, keys, list(numeric)).drop(
        "months", "first_month", "indicator_count"
    )
