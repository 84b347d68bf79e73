"""Scalability tests for large and skewed tables, based on query plans and partition sizes."""

import math
import random
import re
from datetime import date
from itertools import accumulate, groupby
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from salescast.operators import aliases, exports, forecasting, series
from salescast.operators.cleaning import clean_sales
from salescast.operators.joins import broadcast_if_small, lookup_join
from salescast.operators.market_index import compute_like_for_like_index
from salescast.operators.ranking import (
    get_nth_smallest,
    with_row_number,
    get_top_k_rows,
)
from salescast.operators.training import ModelCandidate
from salescast.plans import cleaning, patterns, preparation, reports
from salescast.plans.intake import read_inputs, verify_raw_inputs
from salescast.sources.layout import cluster_by_month, sort_with_salt
from salescast.sources.tables import read_table
from salescast.sources.workspace import cached_on_disk
from tests.support import plain
from tests.support.compare import assert_same_rows, get_executed_plan
from tests.support.tables import read_rows

NUM_ROWS = 90_000


@pytest.fixture
def skewed_history(spark):
    """Return a sales history with half of its rows in a single month of one series."""
    row_id = F.col("id")
    is_hot = row_id % 2 == 0
    month_offset = F.when(is_hot, 0).otherwise(row_id / 1000 % 20).cast("int")
    return spark.range(NUM_ROWS, numPartitions=16).select(
        F.when(is_hot, 1).otherwise(row_id % 1000).cast("string").alias("make"),
        F.lit("SUV").alias("body_type"),
        F.add_months(F.lit("2018-01-01"), month_offset).alias("year_month"),
        (row_id + 1).alias("units_sold"),
    )


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_row_numbers_and_running_sums_continue_across_partitions(spark, as_if_large):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), rng.randrange(50), row_id)
        for row_id in range(3000)
    ]
    df = spark.createDataFrame(rows, "key string, value bigint, id int")
    numbered_df = with_row_number(
        df, [F.desc("value"), "id"], "place", ["key"], "size", {"so_far": "value"}
    )
    expected = []
    for key in ("hot", "cold", None):
        group = sorted(
            (row for row in rows if row[0] == key), key=lambda row: (-row[1], row[2])
        )
        sums = accumulate(row[1] for row in group)
        expected += [
            (*row, rank, len(group), total)
            for rank, (row, total) in enumerate(zip(group, sums), 1)
        ]
    assert_same_rows(numbered_df, expected)
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_nth_smallest_is_exact_for_tied_and_close_values(spark, as_if_large):
    rng = random.Random(1)
    groups = {
        "tied": [0.0] * 950 + [1e300] * 50,
        "close": [1 + rng.random() * 1e-6 for _ in range(1000)],
        "spread": [rng.expovariate(1) for _ in range(1000)],
        "few": [1.0],
    }
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]],
        "key string, value double",
    )
    result_df = get_nth_smallest(df, "value", ["key"], lambda row_count: F.lit(900))
    assert_same_rows(
        result_df,
        [(key, sorted(groups[key])[899]) for key in ("tied", "close", "spread")],
        tolerance=0,
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, skewed_history, settings
):
    def get_join_plan(width):
        lookup_df = spark.range(100).select(
            F.col("id").cast("string").alias("make"), F.repeat(F.lit("x"), width)
        )
        return get_executed_plan(
            lookup_join(
                skewed_history.limit(10), broadcast_if_small(lookup_df), ["make"]
            )
        )

    with settings({"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


def test_salted_sort_spreads_hot_key_across_partitions(skewed_history, as_if_large):
    assert (
        max(get_partition_sizes(sort_with_salt(skewed_history, ["make", "year_month"])))
        < NUM_ROWS / 4
    )


@pytest.mark.parametrize("k", [3, 100])
def test_top_k_ranks_rows_in_order_even_if_k_exceeds_row_count(spark, as_if_large, k):
    top_k_df = get_top_k_rows(
        spark.range(50, numPartitions=4), [F.desc("id")], k, "place"
    )
    assert_same_rows(
        top_k_df.distinct(), [(50 - rank, rank) for rank in range(1, min(k, 50) + 1)]
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed_history):
    plan = get_executed_plan(
        get_top_k_rows(skewed_history, ["units_sold"], 5, "place", ["make"])
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_time_split_uses_skew_join_for_hot_series(
    skewed_history, settings, as_if_large
):
    thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(thresholds):
        assert "skew=true" in get_executed_plan(series.time_split(skewed_history))


def test_training_input_has_one_point_per_month_and_uses_all_cores(
    spark, skewed_history
):
    points_df = forecasting.collect_series_points(skewed_history)
    assert points_df.agg(F.max(F.size("points"))).first()[0] == 20
    assert points_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_refitting_best_candidates_uses_all_cores(
    spark, skewed_history, settings, adaptive
):
    num_cores = spark.sparkContext.defaultParallelism
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(num_cores),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings({**shuffle_conf, "spark.sql.adaptive.enabled": adaptive}):
        tuned_df = forecasting.with_tuned_parameters(
            skewed_history, grid=[ModelCandidate(1, 0.1, 1), ModelCandidate(2, 0.1, 1)]
        )
        assert tuned_df.rdd.getNumPartitions() == num_cores


@pytest.mark.parametrize(
    ("job", "scans", "shuffles"),
    [
        (cleaning.cleaning_stage_counts, 1, 2),
        (cleaning.dedupe_keep_largest, 1, 1),
        (reports.top_makes_from_raw, 2, 3),
        (reports.sales_insights_report, 1, 4),
        (reports.year_over_year_growth, 1, 2),
        (preparation.lag_features, 1, 2),
        (patterns.seasonal_indices, 1, 2),
        (patterns.fill_month_gaps, 1, 2),
    ],
)
def test_plans_avoid_python_udfs_and_limit_scans_and_shuffles(
    spark, small_dir, job, scans, shuffles
):
    plan = get_executed_plan(job(spark, small_dir))
    assert plan.count("FileScan") == scans
    assert plan.count("+- Exchange") <= shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|remark|make_id", plan)


def test_exports_are_split_into_records_once_without_shuffle(spark, odd_dir):
    plan = get_executed_plan(
        exports.parse_exports(read_table(spark, odd_dir, "export_files"))
    )
    assert plan.count("array_remove") == 1
    assert not re.search("Exchange|Python", plan)


def test_size_estimates_stay_bounded_for_long_alias_chain(spark):
    chain_df = spark.range(2000).selectExpr(
        "string(id) AS make", "string(id + 1) AS make_english"
    )
    resolved_df = aliases.resolve_aliases(chain_df)
    assert resolved_df.agg(F.max("hops")).first()[0] == 2000
    assert (
        resolved_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**1000
    )


def test_market_index_matches_twenty_reference_iterations(spark, odd_dir):
    sums = plain.compute_monthly_sums(read_rows(odd_dir, "sales_history"))
    log_series = [
        {day: math.log(units) for day, units in months.items()}
        for months in sums.values()
    ]
    effects = {day: 0.0 for logs in log_series for day in logs}
    for _ in range(20):
        levels = [
            fmean(value - effects[day] for day, value in logs.items())
            for logs in log_series
        ]
        effects = {
            day: fmean(
                logs[day] - level
                for logs, level in zip(log_series, levels)
                if day in logs
            )
            for day in effects
        }
    expected = [
        (day, 100 * math.exp(effect - effects[min(effects)]))
        for day, effect in effects.items()
    ]
    assert_same_rows(
        compute_like_for_like_index(read_table(spark, odd_dir, "sales_history")).drop(
            "series_count"
        ),
        expected,
    )


def test_clean_sales_scans_and_joins_raw_sales_once(spark, small_dir, as_if_large):
    plan = get_executed_plan(clean_sales(*read_inputs(spark, small_dir).values()))
    plan_above_scan, _, remaining_plan = plan.partition("raw_sales.parquet")
    assert (plan_above_scan.count("Join"), plan_above_scan.count("+- Exchange")) == (
        1,
        2,
    )
    assert "raw_sales.parquet" not in remaining_plan


def test_scoring_joins_holdout_rows_with_one_row_per_month(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "sales_history")
    grid = [ModelCandidate(1, 0.1, 1), ModelCandidate(2, 0.1, 1)]
    plan = get_executed_plan(forecasting.evaluate_grid(history_df, grid=grid))
    assert (plan.count("FileScan"), plan.count("SortMergeJoin")) == (1, 1)
    assert re.search(
        r"SortMergeJoin.*Exchange.*BroadcastHashJoin[^\n]*LeftSemi.*FileScan",
        plan,
        re.DOTALL,
    )


def test_prediction_rows_are_contiguous_per_series(skewed_history, as_if_large):
    predictions_df = forecasting.forecast(
        skewed_history, grid=[ModelCandidate(1, 0.1, 1)]
    ).predictions
    makes = [row.make for row in predictions_df.select("make").collect()]
    assert len(makes) == NUM_ROWS
    assert len(list(groupby(makes))) == len(set(makes))


def test_describe_series_avoids_shuffling_one_row_per_month(spark, capsys):
    history_df = spark.range(50 * 120, numPartitions=2).selectExpr(
        "string(id div 120) AS make",
        "'SUV' AS body_type",
        "add_months(DATE '2010-01-01', int(id % 120)) AS year_month",
        "2 AS units_sold",
    )
    stats_df = series.describe_series(history_df)
    assert [row[2:] for row in stats_df.collect()] == [
        (120, 120, 240, date(2010, 1, 1))
    ] * 50
    stats_df.explain("formatted")
    assert (
        max(map(float, re.findall(r"rowCount=([\d.E+]+)", capsys.readouterr().out)))
        <= 50 * 3
    )


def test_describe_series_counts_distinct_dates(spark):
    days = [
        date(2018, 1, 1),
        date(2018, 1, 1),
        date(2018, 1, 2),
        date(2023, 5, 1),
        date(9999, 12, 1),
        None,
    ]
    rows = [("Alpha", "SUV", day, 1) for day in days] + [(None, "SUV", None, None)]
    history_df = spark.createDataFrame(
        rows, "make string, body_type string, year_month date, units_sold bigint"
    )
    expected = [
        ("Alpha", "SUV", 4, 6, 6, date(2018, 1, 1)),
        (None, "SUV", 0, 1, None, None),
    ]
    assert_same_rows(series.describe_series(history_df), expected)


def test_cluster_by_month_presorts_by_numeric_key_and_returns_exact_order(spark):
    makes = [
        None,
        "",
        "a",
        "Make 2",
        "Make 10",
        "Make",
        "甲汽",
        "\uffffz",
        "\U00020001",
        "\U00020000b",
    ]
    rows = [
        (date(2020, month, 1), body, make)
        for month in (1, 2)
        for body in (None, "SUV", "Sedan")
        for make in makes
    ] * 2
    random.Random(2).shuffle(rows)
    df = spark.createDataFrame(rows, "year_month date, body_type string, make string")
    clustered_df = cluster_by_month(df, "year_month")
    assert clustered_df.collect() == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    assert re.search(
        r"Sort \[year_month.*Sort \[_place#\w+ ASC NULLS FIRST\]",
        get_executed_plan(clustered_df),
        re.DOTALL,
    )


def test_cached_layout_splits_skewed_month_and_unpersists_on_exit(
    spark, skewed_history, settings
):
    with settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k"}):
        clustered_df = cluster_by_month(skewed_history, "year_month")
        with cached_on_disk(clustered_df):
            assert (
                clustered_df.storageLevel.useDisk
                and not clustered_df.storageLevel.useMemory
            )
            assert max(get_partition_sizes(clustered_df)) < NUM_ROWS / 4
            assert (
                spark.conf.get("spark.sql.inMemoryColumnarStorage.compressed") == "true"
            )
    assert not clustered_df.storageLevel.useDisk


def test_null_profile_requires_no_extra_scan(spark, odd_dir):
    assert "FileScan" not in get_executed_plan(verify_raw_inputs(spark, odd_dir))
