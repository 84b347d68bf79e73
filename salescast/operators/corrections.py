"""Update stored sales records with audit corrections and restatements from newer loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY
from salescast.functions.months import month_start
from salescast.operators import cleaning
from salescast.operators.joins import split_by_shared_months, lookup_join, union_all
from salescast.operators.ranking import with_row_number
from salescast.operators.series import compute_monthly_totals
from salescast.operators.translation import translate
from salescast.sources.workspace import materialize_as_table

ISSUE_ORDER = ("issued_at", "correction_id")
# Sort key that is greater for rows loaded earlier.
LOADED_AT_DESC_KEY = "TIMESTAMP_NTZ '1970-01-01' - loaded_at"


def is_valid() -> Column:
    """Check that a correction has non-null keys and is a delete or an upsert of at least 1 unit. Never null."""
    change_type = F.col("change_type")
    condition = (change_type == "delete") | (
        (change_type == "upsert") & (F.col("units_sold") >= 1)
    )
    for name in SERIES_MONTH_KEY:
        condition &= F.col(name).isNotNull()
    return condition.eqNullSafe(True)


def get_valid_changes(corrections: DataFrame) -> DataFrame:
    """Return the valid corrections with a ``deleted`` flag and, for upserts, the new units."""
    is_delete = F.col("change_type") == "delete"
    return corrections.filter(is_valid()).select(
        *SERIES_MONTH_KEY,
        "correction_id",
        "issued_at",
        is_delete.alias("deleted"),
        F.when(~is_delete, F.col("units_sold")).alias("units_sold"),
    )


def get_latest_changes(*changes: DataFrame) -> DataFrame:
    """Return the latest change per series month. Deletes remain as tombstones so older upserts cannot undo them."""
    return cleaning.deduplicate(union_all(*changes), SERIES_MONTH_KEY, ISSUE_ORDER)


def get_newer_changes(changes: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the latest change per series month, if it is newer than any already ``applied`` for that key."""
    sort_key = F.struct(*ISSUE_ORDER)
    joined = get_latest_changes(changes).join(
        applied.select(*SERIES_MONTH_KEY, sort_key.alias("applied")),
        list(SERIES_MONTH_KEY),
        "left",
    )
    return joined.filter(
        F.col("applied").isNull() | (sort_key > F.col("applied"))
    ).drop("applied")


def apply_changes(history: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Replace all rows of each upserted series month with a single row, and drop deleted series months."""
    unchanged = lookup_join(
        history, latest_changes.select(*SERIES_MONTH_KEY), SERIES_MONTH_KEY, "left_anti"
    )
    return union_all(
        unchanged,
        latest_changes.filter(~F.col("deleted")).select(
            *SERIES_MONTH_KEY, "units_sold", "correction_id"
        ),
    )


def build_version_history(history: DataFrame, corrections: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each corrected series month, with its total in ``history`` as version 0.

    The number of corrections per key is unbounded, so the next version is found with a self-join
    on the version number rather than a window.
    """
    keys = list(SERIES_MONTH_KEY)
    changes = with_row_number(
        get_valid_changes(corrections).distinct(), ISSUE_ORDER, "version", keys
    )
    next_versions = changes.select(
        *keys,
        (F.col("version") - 1).alias("version"),
        F.col("issued_at").alias("valid_to"),
    )
    initial_versions = compute_monthly_totals(history).withColumn("version", F.lit(0))
    return (
        union_all(
            initial_versions, changes.withColumnRenamed("issued_at", "valid_from")
        )
        .join(next_versions.hint("merge"), [*keys, "version"], "left")
        .filter((F.col("version") > 0) | F.col("valid_to").isNotNull())
        .select(
            *keys,
            F.col("version").cast("int"),
            "correction_id",
            "units_sold",
            "valid_from",
            "valid_to",
        )
    )


def monthly_impact(versions: DataFrame) -> DataFrame:
    """Compute the net and cumulative effect of corrections on each make's all-time total, per issue month.

    Each version from ``build_version_history`` adds its units at ``valid_from`` and subtracts them at ``valid_to``.
    """
    units = F.coalesce("units_sold", F.lit(0))
    start_event = F.struct(
        F.col("valid_from").alias("at"), units.alias("units"), F.lit(1).alias("issued")
    )
    end_event = F.struct(
        F.col("valid_to").alias("at"), (-units).alias("units"), F.lit(0).alias("issued")
    )
    return (
        versions.select("make", F.inline(F.array(start_event, end_event)))
        .filter(F.col("at").isNotNull())
        .groupBy("make", month_start("at").alias("issue_month"))
        .agg(F.sum("issued").alias("corrections"), F.sum("units").alias("net_units"))
        .withColumn(
            "cumulative_units",
            F.sum("net_units").over(Window.partitionBy("make").orderBy("issue_month")),
        )
    )


def with_upsert_origin(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Mark incoming clean rows as ``replaced`` if their key is in ``existing``, and as ``inserted`` otherwise."""
    incoming, existing, new_month_rows = split_by_shared_months(
        materialize_as_table(incoming), existing, "year_month"
    )
    existing_keys = (
        existing.select(*SERIES_MONTH_KEY)
        .distinct()
        .withColumn("origin", F.lit("replaced"))
    )
    joined = lookup_join(
        incoming, existing_keys.hint("merge"), SERIES_MONTH_KEY, "left"
    )
    return union_all(joined, new_month_rows).fillna("inserted", ["origin"])


def clean_load(raw: DataFrame, lookup: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean a load, keeping each record's source key and the earliest ``loaded_at`` of its maximum count.

    Pass ``by`` to clean several loads independently in one pass.
    """
    filtered = cleaning.drop_short_periods(
        cleaning.drop_missing(cleaning.standardize(raw))
    )
    filtered = filtered.select(*by, *cleaning.SOURCE_KEY, "units", "loaded_at")
    deduplicated = cleaning.deduplicate(
        filtered, [*by, *cleaning.SOURCE_KEY], ["units", F.expr(LOADED_AT_DESC_KEY)]
    )
    return translate(cleaning.finalize_sales_rows(deduplicated), lookup)
