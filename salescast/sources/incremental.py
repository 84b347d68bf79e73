"""Incremental Parquet tables with exactly-once writes whose cost scales with batch size, not table size.

Each table stores its definition in its own folder, so it can be opened and read given only its path.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescast.operators.joins import split_by_shared_months, lookup_join, union_all
from salescast.sources import files
from salescast.sources.tables import empty_table


@dataclass(frozen=True)
class MergeRule:
    """Strategy for merging rows with the same ``keys``.

    If ``greatest`` or ``summed`` is set, rows are aggregated to one per key. The ``summed`` columns are summed,
    and the rest come from the row that ranks highest by the ``greatest`` SQL expressions, with ties going to the
    latest batch. If neither is set, a key's rows in a later batch replace all of its earlier rows. Without keys,
    all rows are kept.

    ``derived`` maps additional column names to SQL expressions evaluated on the merged row.
    """

    keys: Sequence[str] = ()
    greatest: Sequence[str] = ()
    summed: Sequence[str] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    def resolve(self, df: DataFrame, newest: int) -> DataFrame:
        """Resolve a change history into the current rows. Its ``_version`` column ranges from 0 to ``newest``."""
        if self.greatest or self.summed:
            others = [
                name for name in df.columns if name not in (*self.keys, *self.summed)
            ]
            top_row = F.max_by(
                F.struct(*others), F.struct(*map(F.expr, self.greatest), "_version")
            ).alias("_winner")
            sums = (F.sum(name).alias(name) for name in self.summed)
            return (
                df.groupBy(F.xxhash64(*self.keys), *self.keys)
                .agg(top_row, *sums)
                .select("*", "_winner.*")
            )
        if self.keys and newest > 0:
            return self._not_replaced(df, newest)
        return df

    def _not_replaced(self, df: DataFrame, newest: int) -> DataFrame:
        """Drop rows superseded by a later batch. The latest batch and months without updates bypass the join."""
        version = F.col("_version")
        earlier_df, later_df, passthrough_df = map(
            df.where, (version < newest, version > 0, version == newest)
        )
        if month_col := next(
            (
                name
                for name, dtype in df.dtypes
                if name in self.keys and dtype == "date"
            ),
            None,
        ):
            earlier_df, later_df, unchanged_df = split_by_shared_months(
                earlier_df, later_df, month_col
            )
            passthrough_df = union_all(passthrough_df, unchanged_df)
        latest_versions_df = later_df.groupBy(*self.keys).agg(
            F.max(version).alias("_latest")
        )
        joined_df = lookup_join(earlier_df, latest_versions_df, self.keys, "left")
        return union_all(
            passthrough_df,
            joined_df.filter(version == F.coalesce("_latest", version)).drop("_latest"),
        )


class MergeTable:
    """A merge-on-read table: each merge appends a batch, and reads apply the merge rule across batches.

    A batch is committed once it is recorded in the journal, so an interrupted write leaves the table unchanged.
    ``compact`` rewrites the batches as one to keep reads fast. Committed folders are immutable.
    """

    DEFINITION = "_merge_table.json"

    def __init__(
        self, spark: SparkSession, path: str, schema: str, rule: MergeRule = MergeRule()
    ):
        self._spark = spark
        self._path = path
        self._rule = rule
        self._names = StructType.fromDDL(schema).names
        self._stored = StructType.fromDDL(f"{schema}, _deleted boolean, _version int")
        self._journal = files.Journal(spark, files.join(path, "journal"))
        files.create_json_if_absent(
            spark, path, self.DEFINITION, {"schema": schema, "rule": asdict(rule)}
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> MergeTable:
        definition = files.read_json(spark, files.join(path, cls.DEFINITION))
        return cls(spark, path, definition["schema"], MergeRule(**definition["rule"]))

    def read(self) -> DataFrame:
        """Return a snapshot of the table as of the last committed merge."""
        paths = [files.join(self._path, folder) for folder in self.folders()]
        reader = self._spark.read.schema(self._stored)
        changes_df = (
            reader.parquet(*paths) if paths else empty_table(self._spark, self._stored)
        )
        merged_df = self._rule.resolve(changes_df, newest=len(paths) - 1)
        derived_cols = (
            F.expr(sql).alias(name) for name, sql in self._rule.derived.items()
        )
        return merged_df.filter(~F.col("_deleted")).select(*self._names, *derived_cols)

    def folders(self) -> list[str]:
        """Return the active batch folders, relative to the table path. Older folders can be expired."""
        return [
            f"v{batch_number}"
            for batch_number in range(self._base(), len(self.finished_batches()))
        ]

    def finished_batches(self) -> list[str]:
        """Return the labels of all committed batches, oldest first."""
        return self._journal.labels()

    def merge(
        self,
        changes_df: DataFrame,
        batch: str | int | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Append a batch of changes, unless the same ``batch`` label has already been committed.

        With a replacement rule, existing rows for the keys in ``cleared`` are deleted even if no new rows replace them.
        """
        if batch is not None and str(batch) in self.finished_batches():
            return
        batch_df = changes_df.withColumn("_deleted", F.lit(False))
        if cleared is not None:
            batch_df = union_all(
                batch_df,
                cleared.select(*self._rule.keys, F.lit(True).alias("_deleted")),
            )
        self._append(batch_df, "changes" if batch is None else str(batch), self._base())

    def compact(self) -> None:
        """Rewrite the current snapshot as a single batch that supersedes all earlier batches."""
        if len(self.folders()) > 1:
            self._append(
                self.read().withColumn("_deleted", F.lit(False)),
                "compacted",
                len(self.finished_batches()),
            )

    def _append(self, df: DataFrame, label: str, base_number: int) -> None:
        batch_number = len(self.finished_batches())
        df = df.withColumn("_version", F.lit(batch_number - base_number))
        typed_df = df.select(
            [F.col(column.name).cast(column.dataType) for column in self._stored]
        )
        typed_df.write.parquet(
            files.join(self._path, f"v{batch_number}"), mode="overwrite"
        )
        self._journal.append(label, base_number)

    def _base(self) -> int:
        """Return the number of the first batch not superseded by compaction."""
        return self._journal.latest() or 0


class BatchLog:
    """An append-only table of numbered batches. Replaying a batch overwrites its previous output.

    The optional ``partition`` expression enables partition pruning on read and must produce a short, path-safe
    string for every row. In a partitioned log, a replayed batch must contain the same rows as the original.
    """

    DEFINITION = "_batch_log.json"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition = partition
        files.create_json_if_absent(
            spark, path, self.DEFINITION, self._schema.jsonValue()
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BatchLog:
        """Open an existing batch log for reading."""
        return cls(
            spark,
            path,
            StructType.fromJson(
                files.read_json(spark, files.join(path, cls.DEFINITION))
            ),
        )

    def append(self, batch: int, df: DataFrame) -> None:
        df = df.select(self._schema.names)
        if self._partition is None:
            df.write.parquet(files.join(self._path, f"batch={batch}"), mode="overwrite")
            return
        partitioned_df = df.withColumns(
            {"part": self._partition, "batch": F.lit(batch)}
        ).hint("rebalance", "part")
        writer = partitioned_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._path, mode="overwrite", partitionBy=["part", "batch"])

    def read(
        self, before: int | None = None, beside: DataFrame | None = None
    ) -> DataFrame:
        """Read the log, optionally limited to batch numbers below ``before`` and partitions present in ``beside``."""
        if beside is None:
            paths = [self._path] if files.list_names(self._spark, self._path) else []
        else:
            partition_values = beside.agg(F.collect_set(self._partition)).first()[0]
            folders = (
                files.join(self._path, f"part={value}") for value in partition_values
            )
            paths = [folder for folder in folders if files.exists(self._spark, folder)]
        if not paths:
            return empty_table(self._spark, self._schema)
        read_schema = StructType([*self._schema, *StructType.fromDDL("batch bigint")])
        df = (
            self._spark.read.schema(read_schema)
            .option("basePath", self._path)
            .parquet(*paths)
        )
        return (df if before is None else df.filter(F.col("batch") < before)).select(
            self._schema.names
        )
