"""Job output storage: named Parquet tables for downstream jobs and CSV exports for end users."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from salescast.errors import MissingInputError
from salescast.functions.text import named
from salescast.sources import files
from salescast.sources.csv_files import read_stage, write_csv
from salescast.sources.incremental import BatchLog, MergeRule, MergeTable
from salescast.sources.layout import cluster_by_month
from salescast.sources.tables import find_referenced_tables
from salescast.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Written after the data, so it also serves as the table's success marker.
_SCHEMA_FILE = "_schema.json"
# Gives a typical clustered file about 20 row groups, so filtered reads can skip most of them.
_ROWS_PER_GROUP = 100_000


class Warehouse:
    """Storage for tables under ``<root>/tables`` and exports under ``<root>/exports``.

    ``root`` defaults to a new folder under ``spark.checkpoint.dir``. If ``database`` is set, saved
    tables are also registered in the Spark catalog as ``<database>.<name>``.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, database: str | None = None
    ):
        self.spark = spark
        self.root = str(root) if root else new_scratch_path(spark)
        self.database = database
        if database:
            # The catalog would resolve a relative path against its own warehouse directory.
            self.root = files.to_absolute_uri(spark, self.root)
            sql_args = {"name": database, "folder": files.join(self.root, "tables")}
            spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
                sql_args,
            )

    def save_table(
        self,
        df: DataFrame,
        name: str,
        partition_by: Sequence[str] = (),
        **options: object,
    ) -> DataFrame:
        """Create or replace a table partitioned by ``partition_by``, and return a DataFrame over the saved data."""
        path = self.table_path(name)
        writer = df.write.format("parquet").mode("overwrite")
        writer = writer.options(path=path, partitionOverwriteMode="static", **options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if self.database:
            writer.saveAsTable(f"{self.database}.{name}")
        else:
            writer.save()
        files.create_json_atomic(self.spark, path, _SCHEMA_FILE, df.schema.jsonValue())
        log.info("Saved table %s", path)
        return self._read_saved(path, df.schema)

    def write_clustered(
        self, df: DataFrame, name: str, month: str = "year_month"
    ) -> DataFrame:
        """Save a table clustered for data skipping on make, body type and the ``month`` date column.

        Rows are partitioned by month and sorted within partitions, so each row group covers few body types and makes.
        """
        parquet_options = {"parquet.block.row.count.limit": _ROWS_PER_GROUP}
        return self.save_table(
            cluster_by_month(df, month), name, [month], **parquet_options
        )

    def table(self, name: str) -> DataFrame:
        """Read a saved table, merge table or batch log by name. Raise if it is missing or only partially written."""
        path = self.table_path(name)
        if self._has(name, _SCHEMA_FILE):
            schema = StructType.fromJson(
                files.read_json(self.spark, files.join(path, _SCHEMA_FILE))
            )
            return self._read_saved(path, schema)
        for table_cls in (MergeTable, BatchLog):
            if self._has(name, table_cls.DEFINITION):
                return table_cls.open(self.spark, path).read()
        raise MissingInputError(f"Table '{name}' has not been saved at {path}")

    def table_names(self) -> list[str]:
        """Return the names of all tables that ``table`` can read."""
        marker_files = (_SCHEMA_FILE, MergeTable.DEFINITION, BatchLog.DEFINITION)
        names = files.list_names(self.spark, files.join(self.root, "tables"))
        return [
            name
            for name in names
            if any(self._has(name, marker) for marker in marker_files)
        ]

    def tables_in(self, sql: str) -> dict[str, DataFrame]:
        """Return the stored tables referenced in ``sql``, keyed by name."""
        return {
            name: self.table(name)
            for name in find_referenced_tables(sql, self.table_names())
        }

    def merge_table(
        self, name: str, schema: str, rule: MergeRule = MergeRule()
    ) -> MergeTable:
        """Open or create a table that is updated incrementally by merging batches."""
        return MergeTable(self.spark, self.table_path(name), schema, rule)

    def batch_log(
        self, name: str, schema: StructType | str, partition: Column | None = None
    ) -> BatchLog:
        """Open or create an append-only batch log."""
        return BatchLog(self.spark, self.table_path(name), schema, partition)

    def compact(self) -> list[str]:
        """Compact every merge table into a single batch and return the table names."""
        names = [
            name
            for name in self.table_names()
            if self._has(name, MergeTable.DEFINITION)
        ]
        for name in names:
            MergeTable.open(self.spark, self.table_path(name)).compact()
        return names

    def export(
        self, df: DataFrame, name: str, order_by: Sequence[Column | str] = ()
    ) -> None:
        """Create or replace a CSV export."""
        write_csv(df, self.export_path(name), order_by)
        log.info("Exported %s", self.export_path(name))

    def read_export(self, name: str, schema: StructType | str) -> DataFrame:
        return read_stage(self.spark, self.export_path(name), schema)

    def table_path(self, name: str) -> str:
        return files.join(self.root, "tables", name)

    def export_path(self, name: str) -> str:
        return files.join(self.root, "exports", name)

    def _read_saved(self, path: str, schema: StructType) -> DataFrame:
        # Spark puts partition columns last, so restore the original column order.
        return (
            self.spark.read.schema(schema)
            .parquet(path)
            .select(*map(named, schema.names))
        )

    def _has(self, name: str, file_name: str) -> bool:
        return files.exists(self.spark, files.join(self.table_path(name), file_name))
