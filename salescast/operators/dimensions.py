"""Build and join the make dimension, which maps each make name to an integer surrogate key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.joins import lookup_join
from salescast.operators.ranking import with_row_number


def build_dimension(make_names: DataFrame) -> DataFrame:
    """Assign ids from 1 to distinct makes in name order, nulls first. Adding a name shifts all subsequent ids."""
    return with_row_number(make_names.select("make"), ["make"], "make_id").select(
        "make_id", "make"
    )


def build_new_members(
    dimension: DataFrame, make_names: DataFrame, used_ids: DataFrame | None = None
) -> DataFrame:
    """Return the makes missing from the dimension, with ids assigned in name order after the current maximum.

    ``used_ids`` holds additional ``make_id`` values that must not be reused.
    """
    existing_ids = dimension.select("make_id")
    if used_ids is not None:
        existing_ids = existing_ids.union(used_ids.select("make_id"))
    max_id = existing_ids.agg(F.coalesce(F.max("make_id"), F.lit(0))).scalar()
    new_makes = (
        make_names.select("make").distinct().join(dimension, "make", "left_anti")
    )
    return build_dimension(new_makes).withColumn("make_id", F.col("make_id") + max_id)


def attach_make_id(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``make_id`` by left-joining the dimension on ``make``."""
    return lookup_join(df, dimension.select("make", "make_id"), ["make"], "left")


def attach_make_name(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``make`` by left-joining the dimension on ``make_id``."""
    return lookup_join(df, dimension.select("make_id", "make"), ["make_id"], "left")
