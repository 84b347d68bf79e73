"""Aggregate transactions by month. Cleaning would drop transactions, as it keeps only each month's largest row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.columns import SERIES_MONTH_KEY, SERIES_KEY
from salescast.functions.months import month_start
from salescast.operators.joins import union_all
from salescast.operators.series import filter_dated_rows, without_nulls
from salescast.sources.workspace import materialize

# Flag delivered units above double or below half of a positive forecast. Written in SQL so that a table can store it.
ALERT_EXPR = """
CASE WHEN expected_units <= 0 THEN NULL
     WHEN delivered_units > expected_units * 2 THEN 'over'
     WHEN delivered_units < expected_units / 2 THEN 'under' END
"""


def filter_valid_deliveries(
    deliveries: DataFrame, keys: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Keep deliveries with non-null keys, timestamp and units, and add the delivery month as ``year_month``."""
    valid_deliveries = without_nulls(deliveries, [*keys, "delivered_at", "units_sold"])
    return valid_deliveries.withColumn("year_month", month_start("delivered_at"))


def monthly_deliveries(deliveries: DataFrame) -> DataFrame:
    """Aggregate net units, deliveries and distinct dealers per series month, keeping those with positive net units."""
    deduplicated = (
        filter_valid_deliveries(deliveries)
        .select("delivery_id", *SERIES_MONTH_KEY, "dealer_id", "units_sold")
        .distinct()
    )
    monthly_totals = deduplicated.groupBy(*SERIES_MONTH_KEY).agg(
        F.sum("units_sold").alias("units_sold"),
        F.count("*").alias("deliveries"),
        F.count_distinct("dealer_id").alias("dealers"),
    )
    return monthly_totals.filter(F.col("units_sold") > 0)


def reconcile_with_sales(deliveries: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile reported and delivered units per series month, for months present in both sources.

    The status is ``agrees`` if the absolute difference is at most 10% of the reported units.
    """
    deduplicated = (
        filter_valid_deliveries(deliveries)
        .select("delivery_id", *SERIES_MONTH_KEY, "units_sold")
        .distinct()
    )
    sources = {
        "reported_units": filter_dated_rows(sales),
        "delivered_units": deduplicated,
    }
    combined = union_all(
        *(
            df.select(*SERIES_MONTH_KEY, F.col("units_sold").alias(name))
            for name, df in sources.items()
        )
    )
    totals = materialize(
        combined.groupBy(*SERIES_MONTH_KEY).agg(
            *(F.sum(name).alias(name) for name in sources)
        )
    )

    reported, delivered = map(F.col, sources)
    difference = F.coalesce(reported, F.lit(0)) - F.coalesce(delivered, F.lit(0))
    status = (
        F.when(delivered.isNull(), "sales_only")
        .when(reported.isNull(), "deliveries_only")
        .when(
            F.abs(difference) <= F.call_function("div", reported, F.lit(10)), "agrees"
        )
        .otherwise("differs")
    )
    # Safe to broadcast: there is at most one row per month.
    shared_months = (
        totals.groupBy("year_month")
        .agg(F.least(*map(F.count, sources)).alias("keys"))
        .filter(F.col("keys") > 0)
    )
    shared_month_totals = totals.join(
        F.broadcast(shared_months), "year_month", "left_semi"
    )
    return shared_month_totals.select(
        *SERIES_MONTH_KEY,
        *sources,
        difference.alias("gap_units"),
        status.alias("status"),
    )


def monthly_shipments(line_items: DataFrame, parts: DataFrame) -> DataFrame:
    """Sum shipped quantity as ``units_sold`` per brand, part type and month, keeping positive totals."""
    quantity = F.col("l_quantity")
    return (
        line_items.filter(F.abs(quantity) < float("inf"))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .transform(without_nulls, ["p_brand", "p_type", "l_shipdate"])
        .groupBy("p_brand", "p_type", month_start("l_shipdate").alias("year_month"))
        .agg(F.sum(quantity).alias("units_sold"))
        .filter(F.col("units_sold") > 0)
    )


def is_late(grace_days: int = 10) -> Column:
    """Check whether a delivery was first reported more than ``grace_days`` full days after month end."""
    return F.to_date("reported_at") >= F.date_add(
        F.add_months("year_month", 1), grace_days
    )


def closing_totals(deliveries: DataFrame, grace_days: int = 10) -> DataFrame:
    """Aggregate units and deliveries per series month, split into those reported before and after month-end close."""
    aggregates = []
    for prefix, condition in (
        ("closed", ~is_late(grace_days)),
        ("late", is_late(grace_days)),
    ):
        aggregates.append(
            F.sum(F.when(condition, F.col("units_sold")).otherwise(0)).alias(
                f"{prefix}_units"
            )
        )
        aggregates.append(F.count_if(condition).alias(f"{prefix}_deliveries"))
    return deliveries.groupBy(*SERIES_MONTH_KEY).agg(*aggregates)


def expected_units(archive: DataFrame) -> DataFrame:
    """Return the mean prediction for each series month from the latest run that predicted it."""
    return (
        archive.filter(F.col("predicted_units_sold").isNotNull())
        .groupBy(*SERIES_MONTH_KEY, "run_date")
        .agg(F.avg("predicted_units_sold").alias("expected_units"))
        .groupBy(*SERIES_MONTH_KEY)
        .agg(F.max_by("expected_units", "run_date").alias("expected_units"))
    )
