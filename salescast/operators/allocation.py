"""Allocate forecasts to dealers in whole vehicles, using the largest remainder method."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY, SERIES_KEY, TEST
from salescast.functions.months import month_number
from salescast.operators.deliveries import filter_valid_deliveries
from salescast.operators.joins import broadcast_if_small, lookup_join, union_all
from salescast.operators.ranking import with_row_number
from salescast.operators.series import (
    filter_by_splits,
    compute_monthly_totals,
    without_nulls,
)
from salescast.sources.workspace import materialize

TARGET_KEY = ("run_date", *SERIES_MONTH_KEY)

# The largest double that fits in a bigint.
_MAX_UNITS = float(2**63 - 1024)
# The product of two bigints fits in twice this precision.
_EXACT_DECIMAL_TYPE = "decimal(19, 0)"
# A window over this many claims (target-dealer pairs) takes 1-2 MB. Larger targets are ranked across several tasks.
_CLAIMS_PER_WINDOW = 10_000
# Each task sorts its claims twice, which Spark does not account for when it sizes partitions by shuffle bytes.
_CLAIMS_PER_TASK = 100_000


def forecast_targets(archive: DataFrame) -> DataFrame:
    """Compute ``target_units`` per run, series and Test month: the rounded mean prediction, clamped to at least 0."""
    rounded = F.round(F.avg("predicted_units_sold"))
    units = F.greatest(F.least(rounded, F.lit(_MAX_UNITS)), F.lit(0.0)).cast("bigint")
    predictions = without_nulls(
        filter_by_splits(archive, [TEST]), ["predicted_units_sold"]
    )
    return predictions.groupBy(*TARGET_KEY).agg(units.alias("target_units"))


def allocate(targets: DataFrame, deliveries: DataFrame, months: int = 12) -> DataFrame:
    """Split each target among the dealers with positive net ``dealer_units`` in the preceding ``months``.

    Each dealer gets its exact quota rounded down. Leftover units go to the largest remainders, with ties broken
    by the smaller dealer id. A target with no eligible dealers keeps its units in one row with a null dealer.

    Most targets have few dealers and are ranked with a window function after a single shuffle. The few skewed
    targets are ranked in slices, so that the work per task does not grow with the number of dealers.
    """
    targets = materialize(targets)
    claims = materialize(_join_targets_to_dealers(targets, deliveries, months))
    totals = materialize(
        claims.groupBy(*TARGET_KEY).agg(
            _sum_dealer_units().alias("total"), F.count("*").alias("dealers")
        )
    )

    is_skewed = F.col("dealers") > _CLAIMS_PER_WINDOW
    has_skew, n_unskewed_claims = totals.agg(
        F.bool_or(is_skewed), F.sum(F.when(~is_skewed, totals.dealers))
    ).first()
    skewed_targets = totals.filter(is_skewed).drop("dealers")
    # Spark optimizes away joins with a table that is known to be empty.
    skewed_targets = (
        broadcast_if_small(skewed_targets) if has_skew else skewed_targets.limit(0)
    )
    n_partitions = (n_unskewed_claims or 0) // _CLAIMS_PER_TASK + 1
    unskewed_claims = lookup_join(
        claims, skewed_targets, TARGET_KEY, "left_anti"
    ).repartition(n_partitions, *TARGET_KEY)
    ranked = union_all(
        _rank_in_windows(unskewed_claims),
        _rank_in_slices(lookup_join(claims, skewed_targets, TARGET_KEY)),
    )
    gets_extra_unit = F.col("place") <= F.col("target_units") - F.col("given")
    allocated = ranked.withColumn(
        "allocated_units", F.col("whole") + gets_extra_unit.cast("int")
    )

    unmatched = targets.join(totals, list(TARGET_KEY), "left_anti").withColumn(
        "allocated_units", F.col("target_units")
    )
    result = union_all(allocated, unmatched)
    return result.select(
        *TARGET_KEY, "dealer_id", "target_units", "dealer_units", "allocated_units"
    )


def _rank_in_windows(claims: DataFrame) -> DataFrame:
    """Add each claim's quota, its rank by remainder (``place``) and its target's sum of whole units (``given``)."""
    target_window = Window.partitionBy(*TARGET_KEY)
    quotas = _with_quotas(
        claims.withColumn("total", _sum_dealer_units().over(target_window))
    )
    rank_window = target_window.orderBy(F.desc("remainder"), "dealer_id")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return quotas.withColumns(
        {
            "place": F.row_number().over(rank_window),
            "given": F.sum("whole").over(full_window),
        }
    )


def _rank_in_slices(claims: DataFrame) -> DataFrame:
    """Rank like ``_rank_in_windows``, but spread each target's dealers across tasks. Requires a ``total`` column."""
    quotas = _with_quotas(claims)
    whole_totals = broadcast_if_small(
        quotas.groupBy(*TARGET_KEY).agg(F.sum("whole").alias("given"))
    )
    return lookup_join(
        with_row_number(
            quotas, [F.desc("remainder"), "dealer_id"], "place", TARGET_KEY
        ),
        whole_totals,
        TARGET_KEY,
    )


def _sum_dealer_units() -> Column:
    return F.sum(F.col("dealer_units").cast(_EXACT_DECIMAL_TYPE))


def _with_quotas(claims: DataFrame) -> DataFrame:
    """Add the exact quota as an integer quotient (``whole``) and a ``remainder`` modulo ``total``."""
    product = F.col("target_units").cast(_EXACT_DECIMAL_TYPE) * F.col(
        "dealer_units"
    ).cast(_EXACT_DECIMAL_TYPE)
    total = F.col("total")
    return claims.withColumns(
        {"whole": F.call_function("div", product, total), "remainder": product % total}
    )


def _join_targets_to_dealers(
    targets: DataFrame, deliveries: DataFrame, months: int
) -> DataFrame:
    """Pair targets with eligible dealers. Both sides are aggregated into arrays, so a dealer joins once per series."""
    keys = [*SERIES_KEY, "dealer_id"]
    deduped = (
        filter_valid_deliveries(deliveries, keys)
        .select("delivery_id", *keys, "year_month", "units_sold")
        .distinct()
    )
    monthly_units = F.collect_list(F.struct("month_no", "units_sold")).alias(
        "delivered"
    )
    dealers = compute_monthly_totals(deduped, keys).groupBy(*keys).agg(monthly_units)
    target_list = F.collect_list(F.struct("run_date", "year_month", "target_units"))
    targets_by_series = targets.groupBy(*SERIES_KEY).agg(target_list.alias("all"))

    def add_if_recent(acc: Column, month: Column) -> Column:
        is_recent = (month_number("year_month") - month["month_no"]).between(1, months)
        return F.when(is_recent, acc + month["units_sold"]).otherwise(acc)

    return (
        lookup_join(dealers, targets_by_series.hint("merge"), SERIES_KEY)
        .select(*keys, "delivered", F.inline("all"))
        .withColumn(
            "dealer_units",
            F.aggregate("delivered", F.lit(0).cast("bigint"), add_if_recent),
        )
        .filter(F.col("dealer_units") > 0)
        .drop("delivered")
    )
