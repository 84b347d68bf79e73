"""End-to-end pipeline from two inputs to predictions, scores, chart data and reports.

The pipeline has eight stages. Each stage after the first reads only tables saved upstream, so a run can
stop between any two stages, and each stage can be rerun on its own.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from salescast.errors import MissingInputError
from salescast.operators.features import add_time_features
from salescast.operators.insights import build_insights_report
from salescast.operators.profiling import get_top_null_columns, build_stage_report
from salescast.operators.series import rank_series_by_length, summarize_eligible_series
from salescast.plans.cleaning import save_clean_tables
from salescast.plans.intake import (
    INPUT_COLUMNS,
    read_inputs,
    stage_inputs,
    verify_inputs,
)
from salescast.plans.modelling import save_backtest
from salescast.plans.preparation import export_features, export_groups
from salescast.plans.scoring import save_chart_data
from salescast.session import run_concurrently
from salescast.sources import files
from salescast.sources.csv_files import read_csv
from salescast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Stages in execution order, each mapped to its upstream dependency.
UPSTREAM_STAGE = {
    "verify": None,
    "stage": "verify",
    "clean": "stage",
    "features": "clean",
    "groups": "features",
    "train": "features",
    "charts": "train",
    "reports": "clean",
}
STAGES = tuple(UPSTREAM_STAGE)

# Maps each output in the run summary to its table name.
OUTPUT_TABLES = {
    "raw": "raw_sales",
    "translations": "make_translations",
    "makes": "makes",
    "clean": "clean_sales",
    "features": "features",
    "groups": "groups",
    "predictions": "predictions",
    "scores": "scores",
}


def run_pipeline(
    spark: SparkSession,
    raw_path: str,
    lookup_path: str,
    out_dir: str | None = None,
    stages: Sequence[str] = STAGES,
    resume: bool = False,
) -> ForecastRun:
    """Run the pipeline on two CSV inputs, overwriting existing outputs unless ``resume`` is set."""

    def read_csv_inputs() -> dict[str, DataFrame]:
        tables = run_concurrently(
            spark,
            lambda: read_csv(spark, raw_path),
            lambda: read_csv(spark, lookup_path),
        )
        return dict(zip(INPUT_COLUMNS, tables))

    run = ForecastRun(Warehouse(spark, out_dir), read_csv_inputs)
    run.run(stages, resume)
    return run


def staged_run_with_restart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline through cleaning, resume it in a new run, and summarize the outputs.

    The second run recovers its state only from the output directory, as it would after a crash. Returns the
    row count and, where applicable, the total units of each saved table.
    """
    initial_run = ForecastRun(
        Warehouse(spark, out_dir), lambda: read_inputs(spark, data_dir)
    )
    initial_run.run(STAGES[: STAGES.index("clean") + 1])
    resumed_run = ForecastRun(
        Warehouse(spark, initial_run.warehouse.root),
        lambda: read_inputs(spark, data_dir),
    )
    resumed_run.run()
    return resumed_run.summary()


class ForecastRun:
    """A pipeline run for one output directory. ``load_inputs`` is called only if the first stage runs."""

    def __init__(
        self, warehouse: Warehouse, load_inputs: Callable[[], Mapping[str, DataFrame]]
    ):
        self.warehouse = warehouse
        self._load_inputs = load_inputs
        self._journal = files.Journal(
            warehouse.spark, files.join(warehouse.root, "journal")
        )

    def run(self, stages: Sequence[str] = STAGES, resume: bool = True) -> list[str]:
        """Run the selected stages in order and return those executed; ``resume`` skips finished stages."""
        unknown_stages = sorted(set(stages) - set(STAGES))
        if unknown_stages:
            raise ValueError(
                f"Unknown stages {unknown_stages}; choose from {list(STAGES)}"
            )
        executed_stages = []
        for stage, upstream in UPSTREAM_STAGE.items():
            finished = self.finished_stages()
            if stage not in stages or (resume and stage in finished):
                continue
            if upstream and upstream not in finished:
                raise MissingInputError(
                    f"Stage '{stage}' needs stage '{upstream}' to finish in {self.warehouse.root}"
                )
            log.info("Running stage %s", stage)
            self._journal.append(f"{stage}.started")
            getattr(self, f"_{stage}")()
            self._journal.append(f"{stage}.finished")
            executed_stages.append(stage)
        return executed_stages

    def finished_stages(self) -> set[str]:
        """Return the stages with complete, up-to-date outputs. Starting a stage invalidates all downstream stages."""
        last_index = {
            label: index for index, label in enumerate(self._journal.labels())
        }
        finished = set()
        for stage, upstream in UPSTREAM_STAGE.items():
            start_idx = last_index.get(f"{stage}.started", -1)
            finish_idx = last_index.get(f"{stage}.finished", -1)
            is_up_to_date = not upstream or (
                upstream in finished and last_index[f"{upstream}.finished"] < start_idx
            )
            if start_idx < finish_idx and is_up_to_date:
                finished.add(stage)
        return finished

    def scores(self) -> DataFrame:
        """Return the saved ``mae``, ``rmse`` and ``n`` of each modelled series."""
        return self.warehouse.table("scores")

    def summary(self) -> DataFrame:
        """Return the row count and total units of each output saved so far."""
        saved_tables = self.warehouse.table_names()
        outputs = {
            name: self.warehouse.table(table)
            for name, table in OUTPUT_TABLES.items()
            if table in saved_tables
        }
        return build_stage_report(outputs)

    def _verify(self) -> None:
        profile_df = verify_inputs(self.warehouse, self._load_inputs())
        self.warehouse.export(get_top_null_columns(profile_df), "null_profile")

    def _stage(self) -> None:
        stage_inputs(
            self.warehouse,
            {name: self.warehouse.table(f"verified_{name}") for name in INPUT_COLUMNS},
        )

    def _clean(self) -> None:
        save_clean_tables(self.warehouse, *map(self.warehouse.table, INPUT_COLUMNS))

    def _features(self) -> None:
        features_df = add_time_features(
            self.warehouse.table("clean_sales"), origin="table"
        )
        export_features(self.warehouse, features_df, save_as="features")

    def _groups(self) -> None:
        warehouse = self.warehouse
        groups_df = rank_series_by_length(
            summarize_eligible_series(warehouse.table("features"))
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.save_table(groups_df, "groups"),
            lambda: export_groups(warehouse, groups_df),
        )

    def _train(self) -> None:
        save_backtest(self.warehouse, self.warehouse.table("features"))

    def _charts(self) -> None:
        save_chart_data(
            self.warehouse, self.warehouse.table("predictions"), self.scores()
        )

    def _reports(self) -> None:
        self.warehouse.export(
            build_insights_report(self.warehouse.table("clean_sales")), "insights"
        )
