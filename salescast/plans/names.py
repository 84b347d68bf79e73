"""Jobs that help maintain the make name lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salescast.operators import aliases, translation
from salescast.plans.intake import read_inputs
from salescast.sources.tables import read_table


def translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report translation coverage per name to identify lookup entries to add, fix or remove.

    Returns every name in the raw sales or lookup table with its row count in each, its cleaned name, a
    ``status``, and the number of names in the raw sales that map to the same cleaned name.
    """
    return translation.compute_translation_coverage(
        *read_inputs(spark, data_dir).values()
    )


def suggest_translations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match untranslated makes to known names that differ by one typo, or only in case, width or spacing.

    Returns every untranslated name with its raw row count and, if a match exists, the closest known name
    and its translation.
    """
    return translation.find_fuzzy_matches(*read_inputs(spark, data_dir).values())


def resolve_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each name in the lookup table to its current name by following renames transitively.

    Returns the final name and number of ``hops`` for each chain, or sets ``loops`` if it has a cycle.
    """
    return aliases.resolve_aliases(read_table(spark, data_dir, "make_translations"))


def make_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group make aliases into connected components, treating each lookup entry as an undirected edge.

    Returns every name with its group's name, size and raw row count. Each group is named after its
    lexicographically smallest member.
    """
    raw, lookup = read_inputs(spark, data_dir).values()
    return aliases.build_alias_groups(lookup, raw)
