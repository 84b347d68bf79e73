"""Profile input data: shape, null counts, value formats and arrival times."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from salescast.functions.months import month_start, months_since
from salescast.functions.parsing import parse_month
from salescast.functions.text import named, value_pattern
from salescast.operators.joins import union_all


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, or ``n`` arbitrary rows if no order is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def shape(df: DataFrame) -> DataFrame:
    """Return one row with the table's ``row_count`` and ``column_count``."""
    return df.agg(*build_null_count_exprs(df)).drop("columns")


def null_profile(df: DataFrame) -> DataFrame:
    """Compute each column's null count and null rank, along with the table's shape, in a single pass."""
    return build_null_profile_from_counts(df.agg(*build_null_count_exprs(df)))


def build_null_count_exprs(df: DataFrame) -> list[Column]:
    """Build the aggregate expressions for a null profile. They also work as observed metrics during a write."""
    non_null_counts = [
        F.struct(F.count(named(name)).alias("filled"), F.lit(name).alias("name"))
        for name in df.columns
    ]
    return [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
        F.sort_array(F.array(non_null_counts)).alias("columns"),
    ]


def build_null_profile_from_counts(counts: DataFrame) -> DataFrame:
    """Build a null profile from the single row aggregated with ``build_null_count_exprs``."""
    return counts.select("*", F.posexplode("columns")).select(
        F.col("col.name").alias("column_name"),
        "row_count",
        "column_count",
        (F.col("row_count") - F.col("col.filled")).alias("null_count"),
        (F.col("pos") + 1).alias("null_rank"),
    )


def get_top_null_columns(profile: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` columns with the most nulls from a null profile."""
    return profile.filter(F.col("null_rank") <= k)


def build_stage_report(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Report each output's row count, and its total units if it has a numeric ``units_sold`` column."""

    def summarize_output(name: str, df: DataFrame) -> DataFrame:
        has_units = "units_sold" in df.columns and isinstance(
            df.schema["units_sold"].dataType, NumericType
        )
        return df.agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            (F.sum("units_sold") if has_units else F.lit(None))
            .cast("bigint")
            .alias("total_units"),
        )

    return union_all(*(summarize_output(name, df) for name, df in outputs.items()))


def profile_value_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the value patterns in the given string columns, with the frequency and an example of each."""
    unpivoted = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .groupBy("column_name", value_pattern("value").alias("pattern"))
        .agg(
            F.sum("count").alias("row_count"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("example"),
        )
        .withColumn("share", F.col("row_count") / df.agg(F.count("*")).scalar())
        .select(
            "column_name", "pattern", "row_count", "share", "distinct_values", "example"
        )
    )


def compute_arrival_curves(raw_df: DataFrame) -> DataFrame:
    """Compute each sales month's row count and cumulative share of rows by load lag in months."""
    month_window = Window.partitionBy("year_month")
    total_rows = F.sum("row_count")
    return (
        raw_df.groupBy("year_month", month_start("loaded_at").alias("load_month"))
        .count()
        .withColumn("year_month", parse_month("year_month"))
        .filter(F.col("year_month").isNotNull())
        .groupBy(
            "year_month", months_since("load_month", "year_month").alias("lag_months")
        )
        .agg(F.sum("count").alias("row_count"))
        .withColumn(
            "cumulative_share",
            total_rows.over(month_window.orderBy("lag_months"))
            / total_rows.over(month_window),
        )
    )
