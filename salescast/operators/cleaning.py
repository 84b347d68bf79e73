"""Clean raw sales rows into monthly sales records.

Raw rows repeat a sales count for every model, province and resend, so deduplication keeps the maximum
per source make, body type and period string. Names are translated and periods truncated to months
only afterwards, so a clean series can still contain duplicate months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.columns import CLEAN_COLUMNS, SERIES_MONTH_KEY, RAW_COLUMNS
from salescast.functions.months import months_since
from salescast.functions.parsing import (
    canonical_period,
    parse_count,
    parse_month,
    starts_with_month,
)
from salescast.functions.text import is_filled, trim_key
from salescast.operators.dimensions import attach_make_id, build_dimension
from salescast.operators.joins import lookup_join, union_all
from salescast.operators.translation import (
    get_distinct_make_names,
    normalize_lookup,
    translate,
)
from salescast.sources.tables import require_columns

SOURCE_KEY = ("source_make", "body_type", "period")
STAGES = ("raw", "filtered", "positive", "deduplicated", "clean")


def clean_sales(
    raw: DataFrame,
    lookup: DataFrame,
    dimension: DataFrame | None = None,
    drop_invalid_dates: bool = False,
) -> DataFrame:
    """Build the clean table: validate, parse, deduplicate and translate raw rows, and add make ids.

    A period that passes the length check but is not a valid month, such as ``2023-13``, parses to null.
    These rows are kept so that they count towards totals, unless ``drop_invalid_dates`` is set.
    """
    if dimension is None:
        dimension = build_dimension(get_distinct_make_names(raw, lookup))
    sales = clean_source_rows(raw)
    if drop_invalid_dates:
        sales = sales.filter(F.col("year_month").isNotNull())
    make_lookup = _build_make_lookup(lookup, dimension)
    make = F.coalesce("make", "source_make")
    return select_clean_columns(
        lookup_join(sales, make_lookup, ["source_make"], "left").withColumn(
            "make", make
        )
    )


def clean_figures(raw: DataFrame, lookup: DataFrame, *extras: Column) -> DataFrame:
    """Return clean rows with their source make, period and any extra aggregates, but without make ids."""
    return translate(clean_source_rows(raw, *extras), lookup)


def clean_source_rows(raw: DataFrame, *extras: Column) -> DataFrame:
    """Clean and deduplicate raw rows without translating make names."""
    filtered = drop_short_periods(drop_missing(standardize(raw)))
    # A group's maximum is positive iff any of its counts is, so filter after aggregating to parse each count only once.
    return finalize_sales_rows(
        filtered.groupBy(*SOURCE_KEY).agg(F.max("units").alias("units"), *extras)
    )


def finalize_sales_rows(deduplicated: DataFrame) -> DataFrame:
    """Keep deduplicated rows with a positive count, parse ``year_month`` and rename ``units`` to ``units_sold``."""
    with_month = keep_positive(deduplicated).withColumn(
        "year_month", parse_month("period")
    )
    return with_month.withColumnRenamed("units", "units_sold")


def standardize(raw: DataFrame) -> DataFrame:
    """Trim the body type, and add the trimmed ``source_make``, canonical ``period`` and parsed ``units``."""
    return require_columns(raw, RAW_COLUMNS).withColumns(
        {
            "source_make": trim_key("make"),
            "body_type": trim_key("body_type"),
            "period": canonical_period(F.col("year_month")),
            "units": parse_count("units_sold"),
        }
    )


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows with a missing make, body type or count."""
    return df.filter(_is_complete())


def keep_positive(df: DataFrame) -> DataFrame:
    """Keep standardized rows whose parsed count is non-null and at least 1."""
    return df.filter(_is_positive())


def drop_short_periods(df: DataFrame) -> DataFrame:
    """Drop standardized rows whose period string is too short to contain a year and a month."""
    return df.filter(_is_long_enough("period"))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *extras: Column,
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values per key, along with any extra aggregates.

    Uses an aggregation rather than a window so that a hot key is reduced before the shuffle. Spark runs
    it as a sort-based aggregate, which is much faster when the grouping keys are prefixed with a hash.
    """
    value_columns = [name for name in df.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_kept")
    grouped = df.groupBy(F.xxhash64(*keys).alias("_key_hash"), *keys)
    return (
        grouped.agg(max_row, *extras).select("*", "_kept.*").drop("_key_hash", "_kept")
    )


def select_clean_columns(df: DataFrame) -> DataFrame:
    """Select the five columns of the clean table in schema order."""
    return df.select(*CLEAN_COLUMNS)


def deduplicate_with_stats(raw: DataFrame, carry: Sequence[str]) -> DataFrame:
    """Return deduplicated rows with their ``carry`` columns, plus the row count and discarded units per key."""
    valid_rows = keep_positive(drop_missing(standardize(raw))).select(
        *SOURCE_KEY, "units", *carry
    )
    # Sum as a decimal because the total may overflow bigint even when the difference does not.
    discarded_units = F.sum(F.col("units").cast("decimal(19, 0)")) - F.max("units")
    aggregates = [
        F.count("*").alias("row_count"),
        discarded_units.cast("bigint").alias("discarded_units"),
    ]
    return deduplicate(valid_rows, SOURCE_KEY, ["units", *carry], *aggregates).select(
        F.col("source_make").alias("make"),
        "body_type",
        "period",
        F.col("units").alias("units_sold"),
        *carry,
        "row_count",
        "discarded_units",
    )


def count_rows_by_stage(raw: DataFrame) -> DataFrame:
    """Count the remaining and removed rows for each cleaning stage in a single pass."""
    counts_by_key = (
        standardize(raw)
        .groupBy(*SOURCE_KEY)
        .agg(
            F.count("*").alias("raw"),
            F.count_if(_is_complete()).alias("filtered"),
            F.count_if(_is_complete() & _is_positive()).alias("positive"),
        )
    )
    has_positive_rows = F.col("positive") > 0
    stage_counts = counts_by_key.agg(
        *(
            F.coalesce(F.sum(stage), F.lit(0)).alias(stage)
            for stage in ("raw", "filtered", "positive")
        ),
        F.count_if(has_positive_rows).alias("deduplicated"),
        F.count_if(has_positive_rows & _is_long_enough("period")).alias("clean"),
    )
    stage_structs = [
        F.struct(
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.col(stage).alias("row_count"),
            (F.col(previous_stage) - F.col(stage)).alias("removed_rows"),
        )
        for stage_no, (previous_stage, stage) in enumerate(
            zip((STAGES[0], *STAGES), STAGES), start=1
        )
    ]
    return stage_counts.select(F.inline(F.array(stage_structs)))


def validate(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into valid and rejected rows, recording each rejected row's first failed check in ``reason``.

    This is stricter than cleaning, which allows invalid months.
    """
    units = parse_count("units_sold")
    units_error = (
        F.when(F.col("units_sold").isNull(), "missing_units")
        .when(units.isNull(), "unreadable_units")
        .otherwise("non_positive_units")
    )
    month_error = F.when(_is_long_enough("year_month"), "invalid_month").otherwise(
        "short_period"
    )
    reason = (
        F.when(~is_filled("make"), "missing_make")
        .when(~is_filled("body_type"), "missing_body_type")
        .when(F.coalesce(units, F.lit(0)) < 1, units_error)
        .when(~starts_with_month("year_month").eqNullSafe(True), month_error)
    )
    with_reason = require_columns(raw, RAW_COLUMNS).withColumn("reason", reason)
    is_valid = F.col("reason").isNull()
    return with_reason.filter(is_valid).drop("reason"), with_reason.filter(~is_valid)


def find_duplicate_months(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Find series months still duplicated after cleaning, and count their distinct source names and periods."""
    sales = clean_figures(raw, lookup).filter(F.col("year_month").isNotNull())
    monthly_stats = sales.groupBy(*SERIES_MONTH_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("source_make").alias("source_names"),
        F.count_distinct("period").alias("period_texts"),
        F.sum("units_sold").alias("total_units"),
        F.max("units_sold").alias("max_units"),
    )
    return monthly_stats.filter(F.col("row_count") > 1)


def find_restatements(
    raw: DataFrame, lookup: DataFrame, grace_months: int = 1
) -> DataFrame:
    """Find monthly totals per make that were changed by rows loaded more than ``grace_months`` months late."""
    is_on_time = months_since("loaded_at", parse_month("period")) <= grace_months
    published_units = F.max(
        F.when(is_on_time & _is_positive(), F.col("units")).otherwise(0)
    )
    return (
        clean_figures(raw, lookup, published_units.alias("published"))
        .filter(F.col("year_month").isNotNull())
        .groupBy("make", "year_month")
        .agg(
            F.sum("published").alias("first_units"),
            F.sum("units_sold").alias("final_units"),
        )
        .withColumn("added_units", F.col("final_units") - F.col("first_units"))
        .filter(F.col("added_units") != 0)
    )


def _build_make_lookup(lookup: DataFrame, dimension: DataFrame) -> DataFrame:
    """Map each ``source_make`` to its ``make`` and ``make_id``, so that the sales rows need only one join."""
    translations = (
        normalize_lookup(lookup)
        .withColumnRenamed("make_english", "make")
        .filter(F.col("make").isNotNull())
    )
    candidates = union_all(
        attach_make_id(translations, dimension).withColumn(
            "untranslated", F.lit(False)
        ),
        dimension.withColumns(
            {"source_make": F.col("make"), "untranslated": F.lit(True)}
        ),
    )
    best_matches = candidates.groupBy("source_make").agg(
        F.min(F.struct("untranslated", "make", "make_id")).alias("chosen")
    )
    return best_matches.select("source_make", "chosen.make", "chosen.make_id")


def _is_complete() -> Column:
    return is_filled("make") & is_filled("body_type") & F.col("units_sold").isNotNull()


def _is_positive() -> Column:
    return F.col("units") > 0


def _is_long_enough(period_column: str) -> Column:
    return F.length(period_column) >= len("yyyy-MM")
