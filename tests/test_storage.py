"""Tests for warehouse tables, incremental merges and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salescast.errors import MissingInputError, SalescastError
from salescast.operators.series import select_series
from salescast.plans import intake
from salescast.sources import workspace
from salescast.sources.incremental import MergeRule
from salescast.sources.warehouse import Warehouse
from tests.support.compare import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    get_shuffle_row_counts,
)
from tests.support.tables import create_dataframe, month, read_rows

SCHEMA = "year int, units bigint"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def inject_failure(df):
    return df.withColumn("units", F.raise_error("made-up failure").cast("bigint"))


def test_save_table_overwrites_all_partitions(spark, warehouse, settings):
    with settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.save_table(
            rows(spark, (2020, 1), (2021, 2)), "sales", partition_by=["year"]
        )
        warehouse.save_table(rows(spark, (2021, 3)), "sales", partition_by=["year"])
    assert collect_rows(warehouse.table("sales").select("year", "units")) == [(2021, 3)]


def test_partially_written_table_is_treated_as_missing(spark, warehouse):
    warehouse.save_table(rows(spark, (2020, 1)), "sales")
    with pytest.raises(PySparkException):
        warehouse.save_table(inject_failure(rows(spark, (2020, 2))), "sales")
    assert warehouse.table_names() == []
    with pytest.raises(MissingInputError, match="sales"):
        warehouse.table("sales")


def test_clustered_table_supports_partition_pruning_and_predicate_pushdown(
    spark, warehouse, odd_dir
):
    history = read_rows(odd_dir, "sales_history")
    stored_df = warehouse.write_clustered(
        create_dataframe(spark, "sales_history", history), "history"
    )
    assert_same_rows(stored_df, history)
    month_filter_plan = get_executed_plan(
        stored_df.filter(F.col("year_month") == date(2019, 3, 1))
    )
    assert (
        "= 2019-03-01)]"
        in month_filter_plan.partition("PartitionFilters")[2].partition(
            "PushedFilters"
        )[0]
    )
    assert (
        "(make,Alpha)"
        in get_executed_plan(select_series(stored_df, make="Alpha")).partition(
            "PushedFilters"
        )[2]
    )


@pytest.mark.parametrize(
    ("name", "month"), [("history", "year_month"), ("raw_sales", intake.SALES_MONTH)]
)
def test_clustered_layout_enables_row_group_pruning(
    spark, warehouse, monkeypatch, name, month
):
    monkeypatch.setattr("salescast.sources.warehouse._ROWS_PER_GROUP", 100)
    # 6 months x 4 body types x 1,000 makes.
    sales_df = spark.range(24_000).selectExpr(
        "format_string('Make %03d', id div 24) AS make",
        "concat('Type ', id % 4) AS body_type",
        "make_date(2018, id div 4 % 6 + 1, 1) AS year_month",
        "1 AS units_sold",
    )
    if name == "history":
        warehouse.write_clustered(sales_df, name)
    else:
        raw_df = sales_df.withColumn(
            "year_month", F.date_format("year_month", "yyyy/MM")
        )
        intake.stage_inputs(
            warehouse,
            {
                name: raw_df,
                "make_translations": create_dataframe(spark, "make_translations", []),
            },
        )

    row_groups = []
    for file in Path(warehouse.table_path(name)).rglob("*.parquet"):
        for group in pq.read_metadata(file).to_dict()["row_groups"]:
            stats = {
                column["path_in_schema"]: column["statistics"]
                for column in group["columns"]
            }
            partition = file.parent.name.removeprefix(f"{month}=")
            row_groups.append(
                {
                    **stats,
                    month: {"min": partition, "max": partition},
                    "rows": group["num_rows"],
                }
            )

    def count_scanned_rows(**filters):
        matches = (
            g
            for g in row_groups
            if all(
                g[key]["min"] <= value <= g[key]["max"]
                for key, value in filters.items()
            )
        )
        return sum(group["rows"] for group in matches)

    assert count_scanned_rows(**{month: "2018-03-01"}) == 4_000
    assert count_scanned_rows(body_type="Type 2") == 6_000
    assert count_scanned_rows(body_type="Type 2", make="Make 345") == 6 * 100


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            MergeRule(),
            [
                (2020, 1),
                (2021, 5),
                (2021, 5),
                (None, 3),
                (2021, 4),
                (2021, 2),
                (2020, 7),
            ],
        ),
        (MergeRule(["year"]), [(2020, 7), (None, 3), (2021, 4), (2021, 2)]),
        (MergeRule(["year"], greatest=["-units"]), [(2020, 1), (2021, 2), (None, 3)]),
        (
            MergeRule(["year"], summed=["units"], derived={"odd": "units % 2"}),
            [(2020, 8, 0), (2021, 16, 0), (None, 3, 1)],
        ),
    ],
    ids=["append", "replace", "greatest", "sum"],
)
def test_merge_writes_only_new_batch_and_compaction_preserves_rows(
    spark, warehouse, rule, expected
):
    table = warehouse.merge_table("sales", SCHEMA, rule)
    assert table.read().collect() == []
    table.merge(rows(spark, (2020, 1), (2021, 5), (2021, 5), (None, 3)), "first")
    table.merge(rows(spark, (2021, 4), (2021, 2)), "second/b")
    assert table.finished_batches() == ["first", "second/b"]
    assert [
        pq.read_table(Path(warehouse.table_path("sales"), folder)).num_rows
        for folder in table.folders()
    ] == [4, 2]

    assert warehouse.compact() == ["sales"]
    reopened = warehouse.merge_table("sales", SCHEMA, rule)
    reopened.merge(rows(spark, (2020, 7)))
    reopened.merge(rows(spark, (2020, 99)), "first")
    assert reopened.folders() == ["v2", "v3"]
    assert_same_rows(warehouse.table("sales"), expected)


def test_merge_can_delete_keys(spark, warehouse):
    table = warehouse.merge_table("sales", SCHEMA, MergeRule(["year"]))
    table.merge(rows(spark, (2020, 1), (2021, 2), (2022, 3)))
    table.merge(rows(spark, (2022, 4)), cleared=rows(spark, (2021, 0), (2022, 0)))
    assert_same_rows(table.read(), [(2020, 1), (2022, 4)])


def test_read_shuffles_only_months_updated_by_later_batches(
    spark, warehouse, as_if_large
):
    schema = "store int, day date, units bigint"
    table = warehouse.merge_table("sales", schema, MergeRule(["store", "day"]))
    first_batch = [
        (store, month(offset), 1) for offset in range(12) for store in range(500)
    ]
    second_batch = [
        (store, month(offset), 2) for offset in range(11, 20) for store in range(500)
    ]
    table.merge(spark.createDataFrame(first_batch, schema))
    assert get_shuffle_row_counts(table.read()) == []
    table.merge(spark.createDataFrame(second_batch, schema))
    assert max(get_shuffle_row_counts(table.read())) == 500
    assert_same_rows(
        table.read(), [row for row in first_batch if row[1] != month(11)] + second_batch
    )


def test_upsert_by_month_preserves_null_keys_and_duplicates_across_batches(
    spark, warehouse
):
    schema, (jan, feb, mar, apr) = "store int, day date, units bigint", map(
        month, range(4)
    )
    table = warehouse.merge_table("sales", schema, MergeRule(["store", "day"]))
    null_key_rows = [(None, jan, 0), (1, None, 0)]
    batches = [
        [
            (1, jan, 1),
            (1, jan, 1),
            (2, jan, 2),
            (2, jan, 2),
            (1, feb, 3),
            (1, feb, 3),
            *null_key_rows,
        ],
        [(1, jan, 4), (1, mar, 5), (1, apr, 6), *null_key_rows],
        [],
        [(1, mar, 7), (1, mar, 7), *null_key_rows],
    ]
    for batch in batches:
        table.merge(spark.createDataFrame(batch, schema))
    expected = [
        (1, jan, 4),
        (1, apr, 6),
        *[(2, jan, 2), (1, feb, 3), (1, mar, 7)] * 2,
        *null_key_rows * 3,
    ]
    assert_same_rows(table.read(), expected)
    table.merge(
        spark.createDataFrame([], schema),
        cleared=spark.createDataFrame([(1, feb, 0)], schema),
    )
    assert_same_rows(table.read(), [row for row in expected if row[1] != feb])


def test_merge_is_atomic_and_idempotent(spark, warehouse):
    table = warehouse.merge_table("sales", SCHEMA)
    table.merge(rows(spark, (2020, 1)), batch=0)
    with pytest.raises(PySparkException):
        table.merge(inject_failure(rows(spark, (2020, 2))), batch=1)
    reopened = warehouse.merge_table("sales", SCHEMA)
    assert collect_rows(reopened.read()) == [(2020, 1)]
    for batch_id in (1, 1, 0):
        reopened.merge(rows(spark, (2020, 2)), batch=batch_id)
    assert_same_rows(reopened.read(), [(2020, 1), (2020, 2)])


def test_replayed_batch_overwrites_previous_attempt(spark, warehouse):
    log = warehouse.batch_log("sales", SCHEMA)
    for batch_id, units in ((0, 1), (1, 2), (1, 3)):
        log.append(batch_id, rows(spark, (2020, units)))
    assert_same_rows(log.read(), [(2020, 1), (2020, 3)])
    assert collect_rows(log.read(before=1)) == [(2020, 1)]


def test_partitioned_log_reads_only_requested_partitions(spark, warehouse):
    log = warehouse.batch_log("sales", SCHEMA, F.col("year").cast("string"))
    for batch_id in (0, 1, 1):
        log.append(batch_id, rows(spark, (2020, batch_id), (2021, batch_id)))
    pruned_df = log.read(before=1, beside=rows(spark, (2021, 9), (2030, 9)))
    assert collect_rows(pruned_df) == [(2021, 0)] and all(
        "part=2021" in file for file in pruned_df.inputFiles()
    )
    assert_same_rows(
        warehouse.table("sales"), [(2020, 0), (2021, 0), (2020, 1), (2021, 1)]
    )


def test_default_warehouse_root_is_under_checkpoint_dir(spark):
    checkpoint_dir = workspace.get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
    assert Path(Warehouse(spark).root).parent == Path(
        workspace.get_checkpoint_dir(spark)
    )


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SalescastError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))
