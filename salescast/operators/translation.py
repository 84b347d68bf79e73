"""Translate make names with a manually maintained lookup table, and validate that table against the data.

The lookup grows with the number of makes, so it is never given a broadcast hint.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.columns import LOOKUP_COLUMNS
from salescast.functions.text import fold_name, is_filled, trim_key
from salescast.operators.joins import lookup_join, union_all
from salescast.operators.ranking import with_row_number
from salescast.sources.tables import require_columns
from salescast.sources.workspace import materialize


def normalize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Return the lookup as trimmed ``source_make`` and untrimmed ``make_english``."""
    validated_df = require_columns(lookup_df, LOOKUP_COLUMNS)
    return validated_df.select(trim_key("make").alias("source_make"), "make_english")


def deduplicate_lookup(lookup_df: DataFrame) -> DataFrame:
    """Keep one translation per source name, taking the minimum because row order is undefined."""
    return (
        normalize_lookup(lookup_df)
        .groupBy("source_make")
        .agg(F.min("make_english").alias("make_english"))
    )


def translate(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Add ``make``: the translated ``source_make``, falling back to the original. Preserves the row count."""
    return _apply_translations(df, deduplicate_lookup(lookup_df))


def translate_totals(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Sum ``units_sold`` per source name and look up its translation in a single aggregation."""
    combined_df = union_all(
        df.select("source_make", "units_sold"), normalize_lookup(lookup_df)
    )
    totals_df = combined_df.groupBy("source_make").agg(
        F.coalesce(F.min("make_english"), "source_make").alias("make"),
        F.sum("units_sold").alias("units_sold"),
    )
    return totals_df.where(F.col("units_sold").isNotNull())


def get_distinct_make_names(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return every make name the raw rows could map to, including rejected rows and conflicting translations."""
    names_df = (
        require_columns(raw_df, ["make"])
        .select(trim_key("make").alias("source_make"))
        .distinct()
    )
    return (
        _apply_translations(names_df, normalize_lookup(lookup_df).distinct())
        .select("make")
        .distinct()
    )


def count_source_names(raw_df: DataFrame) -> DataFrame:
    """Count the rows for each trimmed, non-empty source name as ``raw_rows``."""
    non_empty_df = require_columns(raw_df, ["make"]).where(is_filled("make"))
    return non_empty_df.groupBy(trim_key("make").alias("source_make")).agg(
        F.count("*").alias("raw_rows")
    )


def compute_translation_coverage(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """For each name in either table, report its translation status and how many names map to the same make."""
    status = (
        F.when(F.col("raw_rows") == 0, "unused")
        .when(F.col("lookup_rows") == 0, "missing")
        .when(F.col("make_english").isNull(), "blank")
        .when(F.col("conflicting"), "conflict")
        .otherwise("translated")
    )
    names_df = materialize(
        _join_raw_and_lookup_names(raw_df, lookup_df).withColumns(
            {"make": F.coalesce("make_english", "source_make"), "status": status}
        )
    )
    name_counts_df = names_df.groupBy("make").agg(
        F.count_if(F.col("raw_rows") > 0).alias("merged_names")
    )
    return lookup_join(names_df, name_counts_df, ["make"], "left").select(
        "source_make", "make", "raw_rows", "lookup_rows", "status", "merged_names"
    )


def find_fuzzy_matches(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """For each untranslated name, suggest a known name within edit distance 1 after normalization.

    Two names match if and only if they share a pattern from ``_explode_edit_patterns``. Ties go to the
    smallest known name, so only that one is kept per pattern. The join therefore finds at most one
    match per pattern, however many names are similar.
    """
    # Pattern rows store the name's rank, because repeating the name would take space quadratic in its length.
    names_df = with_row_number(
        _join_raw_and_lookup_names(raw_df, lookup_df), ["source_make"], "rank"
    )
    known_df = names_df.where(F.col("make_english").isNotNull())
    unknown_df = names_df.where(
        F.col("make_english").isNull() & (F.col("raw_rows") > 0)
    )

    candidates_df = (
        _explode_edit_patterns(known_df)
        .groupBy("distance", "pattern")
        .agg(F.min("rank").alias("offer"))
    )
    matches_df = (
        lookup_join(
            _explode_edit_patterns(unknown_df),
            candidates_df.hint("merge"),
            ["distance", "pattern"],
        )
        .groupBy("rank")
        .agg(F.min(F.struct("distance", "offer")).alias("best"))
        .select("rank", "best.*")
    )
    entries_df = known_df.select("rank", "source_make", "make_english").toDF(
        "offer", "suggested_source", "suggested_make"
    )
    return unknown_df.join(
        lookup_join(matches_df, entries_df, ["offer"]), "rank", "left"
    ).select(
        "source_make", "raw_rows", "suggested_source", "suggested_make", "distance"
    )


def _apply_translations(df: DataFrame, translations_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(df, translations_df, ["source_make"], "left")
    return joined_df.withColumn("make", F.coalesce("make_english", "source_make")).drop(
        "make_english"
    )


def _join_raw_and_lookup_names(raw_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    entries_df = (
        normalize_lookup(lookup_df)
        .where(is_filled("source_make"))
        .groupBy("source_make")
        .agg(
            F.count("*").alias("lookup_rows"),
            F.min("make_english").alias("make_english"),
            (F.min("make_english") != F.max("make_english")).alias("conflicting"),
        )
    )
    return (
        count_source_names(raw_df)
        .join(entries_df, "source_make", "full")
        .fillna(0, ["raw_rows", "lookup_rows"])
    )


def _explode_edit_patterns(names: DataFrame) -> DataFrame:
    """Explode each normalized name into hashed patterns with no wildcard (``distance`` 0) or one wildcard."""
    patterns = F.pandas_udf(_hash_edit_patterns_udf, "array<binary>")(
        fold_name("source_make")
    )
    exploded_df = names.select(
        "rank", F.posexplode_outer(patterns).alias("place", "pattern")
    )
    return exploded_df.select(
        "rank", F.least("place", F.lit(1)).alias("distance"), "pattern"
    )


def _hash_edit_patterns_udf(names: pd.Series) -> pd.Series:
    return names.map(_hash_edit_patterns)


def _hash_edit_patterns(name: str) -> list[bytes]:
    """Hash the name and each wildcard insertion and substitution, in linear time using prefix and suffix hashes."""

    def hash_pair(left: bytes, right: bytes) -> bytes:
        return blake2b(left + right, digest_size=16).digest()

    characters = [character.encode() for character in name]
    prefixes = list(accumulate(characters, hash_pair, initial=bytes(16)))
    suffixes = list(accumulate(reversed(characters), hash_pair, initial=bytes(16)))[
        ::-1
    ]
    return [
        prefixes[-1],
        *map(hash_pair, prefixes, suffixes),
        *map(hash_pair, prefixes, suffixes[1:]),
    ]
