"""Checkpointing and caching of intermediate results that tolerate executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from salescast.errors import SalescastError
from salescast.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_CACHE_SETTINGS = {
    # Required for AQE to split skewed partitions in a cached plan.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Blocks are already compressed when written to disk, and adding columnar compression is slow.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise SalescastError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="salescast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return files.join(get_checkpoint_dir(spark), f"salescast-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(df.sparkSession)
    # toDF assigns new expression IDs, avoiding ambiguous columns when the result is joined with its source.
    return df.toDF(*df.columns).checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. With iterative joins, that estimate is squared on every
    iteration until multiplying the estimates dominates query planning time.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached_on_disk(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` to disk within the context, so it is computed only once for all plans that use it.

    Unlike a checkpoint, the cache preserves sort order information for the planner and is cleaned up on exit.
    Lineage is retained, so partitions lost with an executor are recomputed.
    """
    conf = df.sparkSession.conf
    original_settings = {key: conf.get(key) for key in _CACHE_SETTINGS}
    try:
        for key, value in _CACHE_SETTINGS.items():
            conf.set(key, value)
        df.persist(StorageLevel.DISK_ONLY)
    finally:
        for key, value in original_settings.items():
            conf.set(key, value)
    try:
        yield
    finally:
        df.unpersist()
