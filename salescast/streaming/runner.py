"""Read a table as a file stream, and run a streaming query until all available input is processed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salescast.sources import files
from salescast.sources.tables import read_table
from salescast.sources.warehouse import Warehouse

FILES_PER_BATCH = 10_000

# By default, Spark skips files last modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"

BatchHandler = Callable[[DataFrame, int], None]


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ``<data_dir>/<name>.parquet``, which may be a directory of incoming files or a single file."""
    schema = read_table(spark, data_dir, name).schema
    # Spark can only stream a single file if its path is a glob pattern.
    path_glob = files.join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(path_glob)


def catch_up(
    stream_df: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> None:
    """Pass each unprocessed micro-batch to ``handler``. The last batch may be replayed after a failure."""
    query = (
        stream_df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", files.join(warehouse.root, "streams", name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
