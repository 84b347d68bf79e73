"""Tests for time splits, features, sampling and the exports of the preparation and scoring jobs."""

import math
from collections import Counter
from datetime import date

import pytest
from pyspark.ml.linalg import VectorUDT
from pyspark.sql.types import StructType

from salescast.operators import features, series
from salescast.plans import preparation, scoring
from salescast.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.compare import assert_same_rows, read_export, collect_rows
from tests.support.tables import (
    create_dataframe,
    read_rows,
    build_series_rows,
    write_tables,
)


def test_split_sizes_count_distinct_months(spark):
    rows = [
        row
        for months in (15, 16, 19, 21, 80)
        for row in build_series_rows(str(months), [1, None] * months)
    ]
    split_df = series.time_split(create_dataframe(spark, "sales_history", rows * 2))
    sizes_df = (
        split_df.distinct()
        .groupBy("make")
        .pivot("split", ["Train", "Validation", "Test"])
        .count()
    )
    assert_same_rows(
        sizes_df,
        [("16", 12, 2, 2), ("19", 15, 2, 2), ("21", 16, 2, 3), ("80", 64, 8, 8)],
    )


def test_series_with_empty_split_is_excluded(spark):
    history_df = create_dataframe(
        spark,
        "sales_history",
        build_series_rows("Five", [1] * 5) + build_series_rows("Six", [1] * 6),
    )
    assert collect_rows(
        series.summarize_eligible_series(
            history_df, rule=series.SplitRule(min_months=1)
        ).select("make")
    ) == [("Six",)]
    with pytest.raises(ValueError, match="share"):
        series.SplitRule(train_pct=90, validation_pct=10)


@pytest.mark.parametrize(
    ("origin", "offsets"),
    [("series", [0, 1, 4]), ("table", [10, 11, 14]), (date(2018, 12, 20), [-1, 0, 3])],
)
def test_month_offsets_are_relative_to_origin(spark, origin, offsets):
    rows = build_series_rows("Early", [1]) + build_series_rows(
        "Late", [1, 1, None, None, 1], start=10
    )
    late_df = features.add_time_features(
        create_dataframe(spark, "sales_history", rows), origin=origin
    ).filter("make = 'Late'")
    assert sorted(row.month_since_start for row in late_df.collect()) == offsets


def test_saved_vectors_load_as_mllib_vectors(spark, tmp_path):
    rows = (
        build_series_rows("B", [1] * 16)
        + build_series_rows("A", [1] * 16, "Van")
        + build_series_rows("Unseen", [1, 2], start=1)
    )
    preparation.one_hot_feature_vectors(
        spark, write_tables(tmp_path / "in", sales_history=rows), tmp_path
    )
    schema = StructType.fromDDL("make string, year_month date").add(
        "features", VectorUDT()
    )
    vectors_df = spark.read.schema(schema).parquet(
        Warehouse(spark, tmp_path).table_path("feature_vectors")
    )
    march_rows = vectors_df.filter("year_month = '2018-03-01'").collect()
    assert {row.make: row.features.toArray().tolist() for row in march_rows} == {
        "A": [1, 0, 0, 1, 2018, 3, 2],
        "B": [0, 1, 1, 0, 2018, 3, 2],
        "Unseen": [0, 0, 1, 0, 2018, 3, 1],
    }


def test_feature_exports_are_globally_sorted(spark, odd_dir, tmp_path, as_if_large):
    preparation.build_feature_table(spark, odd_dir, tmp_path)
    for name in ("clean_sales", "features"):
        sort_keys = [
            (row["make"], row["body_type"], row["year_month"])
            for row in read_export(tmp_path, name)
        ]
        assert sort_keys == sorted(sort_keys) and len(sort_keys) == len(
            read_rows(odd_dir, "sales_history")
        )


def test_group_exports(spark, small_dir, tmp_path, as_if_large):
    count = preparation.prepare_series_groups(spark, small_dir, tmp_path).count()
    groups = read_export(tmp_path, "groups")
    assert [int(row["length_rank"]) for row in groups] == list(range(1, count + 1))
    assert read_export(tmp_path, "longest_groups") == groups[:20]
    assert read_export(tmp_path, "group_count") == [{"series_count": str(count)}]


def test_score_and_chart_exports_are_sorted(spark, odd_dir, tmp_path, as_if_large):
    scores_df = scoring.score_archived_forecasts(spark, odd_dir, tmp_path)
    sort_keys = [
        (row["run_date"], int(row["mae_rank"]))
        for row in read_export(tmp_path, "archive_scores")
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == scores_df.count()
    chart_df = scoring.best_series_chart_data(spark, odd_dir, tmp_path)
    chart_rows = read_export(tmp_path, "chart_data")
    sort_keys = [
        (row["run_date"], row["series_rank"], row["slug"], row["year_month"])
        for row in chart_rows
    ]
    assert sort_keys == sorted(sort_keys) and len(sort_keys) == chart_df.count()


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_samples_ten_percent_of_series_per_body_type_with_all_rows(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    history = read_rows(data_dir, "sales_history")
    eligible = plain.get_eligible_series(history)
    stratum_sizes = Counter(body_type for _, body_type in eligible)
    sample = {
        row[:2]: row[2:]
        for row in collect_rows(
            preparation.stratified_series_sample(spark, data_dir, tmp_path)
        )
    }

    quotas = {
        body_type: math.ceil(size / 10) for body_type, size in stratum_sizes.items()
    }
    assert Counter(body_type for _, body_type in sample) == quotas and set(
        sample
    ) <= set(eligible)
    for key, stats in sample.items():
        units, size = [row[4] for row in history if row[1:3] == key], stratum_sizes[
            key[1]
        ]
        assert stats == (len(units), sum(units), size, size / quotas[key[1]])
    assert_same_rows(
        Warehouse(spark, tmp_path).table("series_sample"),
        [row for row in history if row[1:3] in sample],
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    rows = [
        row for i in range(1000) for row in build_series_rows(f"{i:04d}", [i + 1] * 16)
    ]

    def sample_makes(rows, seed):
        sample_df = series.stratified_sample(
            create_dataframe(spark, "sales_history", rows), seed=seed
        )
        return {int(row.make) for row in sample_df.collect()}

    sampled = sample_makes(rows, 1)
    assert sampled == sample_makes(rows[::-1], 1)
    assert len(sampled & sample_makes(rows, 2)) < 25
    assert 35 < sum(i < 500 for i in sampled) < 65
