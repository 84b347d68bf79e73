"""Hierarchical forecasting: forecast series, makes and the market independently, then reconcile the totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.columns import SERIES_KEY
from salescast.functions.months import month_from_number
from salescast.operators.forecasting import forecast_ahead
from salescast.operators.joins import lookup_join, union_all
from salescast.operators.series import (
    DEFAULT_SPLIT,
    filter_dated_rows,
    compute_monthly_totals,
)
from salescast.sources.workspace import materialize

NODE_KEYS = ("scope", *SERIES_KEY)
# Grouping keys for each level of the hierarchy.
_SCOPES = {"series": SERIES_KEY, "make": ("make",), "market": ()}


def build_base_forecasts(df: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast ``base_units`` beyond the table's latest month, for nodes with sales in its last twelve months.

    Nodes with enough history get a model tuned on their monthly totals; the rest fall back to their mean. Keys
    that do not apply to a node's scope are null.
    """
    monthly_totals = materialize(compute_monthly_totals(filter_dated_rows(df)))
    latest_month = F.lit(monthly_totals.agg(F.max("month_no")).first()[0]).cast("int")
    # Models require non-null keys, so unused keys hold empty strings until the final step.
    series_node, *parent_nodes = (
        F.struct(
            F.lit(scope).alias("scope"),
            *(key if key in scope_keys else F.lit("").alias(key) for key in SERIES_KEY),
        )
        for scope, scope_keys in _SCOPES.items()
    )
    parent_totals = compute_monthly_totals(
        monthly_totals.select(
            F.inline(F.array(parent_nodes)), "year_month", "units_sold"
        ),
        NODE_KEYS,
    )
    nodes = materialize(
        union_all(
            monthly_totals.select(
                F.inline(F.array(series_node)), "year_month", "units_sold", "month_no"
            ),
            parent_totals,
        )
        .groupBy(*NODE_KEYS)
        .agg(
            F.collect_list(F.struct("year_month", "units_sold")).alias("sums"),
            F.avg("units_sold").alias("base_units"),
            F.max("month_no").alias("last"),
        )
        .filter(F.col("last") > latest_month - 12)
    )
    node_totals = nodes.repartition(*NODE_KEYS).select(*NODE_KEYS, F.inline("sums"))
    # A make with a single body type has the same totals as that series, so they share a model.
    model_forecasts = forecast_ahead(
        node_totals, NODE_KEYS, horizon, after=latest_month, together=("make", "points")
    )
    forecast_month = F.explode(
        F.transform(
            F.sequence(latest_month + 1, latest_month + horizon), month_from_number
        )
    )
    forecasts = union_all(
        model_forecasts.select(
            *NODE_KEYS, "year_month", F.col("predicted_units_sold").alias("base_units")
        ),
        nodes.filter(~DEFAULT_SPLIT.admits(F.size("sums"))).select(
            *NODE_KEYS, forecast_month.alias("year_month"), "base_units"
        ),
    )
    scopes_by_key = {
        key: [scope for scope, scope_keys in _SCOPES.items() if key in scope_keys]
        for key in SERIES_KEY
    }
    return forecasts.withColumns(
        {
            key: F.when(F.col("scope").isin(scopes), F.col(key))
            for key, scopes in scopes_by_key.items()
        }
    )


def reconcile(forecasts: DataFrame) -> DataFrame:
    """Add ``series_count`` and ``reconciled_units``, which roll up from series to makes to the market each month.

    Minimizes the sum of (reconciled - base)^2 / max(1, base), treating the denominators as variances. On a tree this
    needs no matrix algebra. A bottom-up pass combines each node's forecast with its children's sum by inverse-variance
    weighting. A top-down pass distributes each node's adjustment to its children in proportion to their variances.
    """
    forecasts = materialize(forecasts)
    scope, base = F.col("scope"), F.col("base_units")
    variance = F.greatest(base, F.lit(1.0))
    # The ``below`` and ``spread`` columns hold the summed forecasts and variances of a node's children.
    child_sum = F.col("below")
    child_variance = F.col("spread")

    def sum_for_scope(value: Column, scope_name: str) -> Column:
        return F.sum(F.when(scope == scope_name, value))

    parents = materialize(
        forecasts.groupBy("make", "year_month")
        .agg(
            F.max(F.when(scope != "series", F.struct("scope", "base_units"))).alias(
                "own"
            ),
            F.count_if(scope == "series").alias("series_count"),
            sum_for_scope(base, "series").alias("below"),
            sum_for_scope(variance, "series").alias("spread"),
        )
        .select("*", "own.*")
    )
    adjustment_factor = (base - child_sum) / (child_variance + variance)
    combined_units = child_sum + child_variance * adjustment_factor
    combined_variance = child_variance * variance / (child_variance + variance)
    market = parents.groupBy("year_month").agg(
        F.lit("market").alias("scope"),
        F.sum("series_count").alias("series_count"),
        sum_for_scope(base, "market").alias("base_units"),
        sum_for_scope(combined_units, "make").alias("below"),
        sum_for_scope(combined_variance, "make").alias("spread"),
    )

    # Safe to broadcast: the market has only one row per forecast month.
    market_factors = F.broadcast(
        market.select("year_month", adjustment_factor.alias("market_pull"))
    )
    makes = parents.filter(scope == "make").join(market_factors, "year_month")
    makes = makes.withColumn(
        "reconciled_units", combined_units + combined_variance * F.col("market_pull")
    )
    make_factors = makes.select(
        "make",
        "year_month",
        ((F.col("reconciled_units") - child_sum) / child_variance).alias("make_pull"),
    )
    series = lookup_join(
        forecasts.filter(scope == "series"), make_factors, ["make", "year_month"]
    )
    return union_all(
        series.withColumns(
            {
                "series_count": F.lit(1),
                "reconciled_units": base + variance * F.col("make_pull"),
            }
        ),
        makes,
        market.withColumn("reconciled_units", combined_units),
    ).select(*NODE_KEYS, "year_month", "series_count", "base_units", "reconciled_units")
