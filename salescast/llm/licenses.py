"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

The filters follow Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008),
applied to containment: the fraction of a template's distinct words that appear in a block of text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.license_texts import PHRASES, TEMPLATES, LicenseTemplate
from salescast.llm.text import (
    BARE_WORD,
    ascii_lower,
    bind_once,
    sanitize_text,
    extract_words,
)
from salescast.sources.workspace import materialize_as_table

_MATCHES_SCHEMA = "array<struct<first_word: int, label: string, containment: double>>"
_INDEX_SCHEMA = "array<struct<word: string, label: string, family: string, template: array<string>, needed: int, rest: int>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    min_percent: int = 90,
) -> DataFrame:
    """Scan each document for licenses and return ``doc_id``, ``n_words``, ``places`` and ``matches``.

    ``places`` lists (``first_word``, ``label``) wherever the words of one of ``phrases`` appear consecutively.
    ``matches`` lists (``first_word``, ``label``, ``containment``) for each block that contains at least
    ``min_percent`` of a template's words, keeping the best match per family. Word positions are zero-based.
    Blocks are twice as long as the longest template and overlap by half, so every notice fits within one block.

    Null or empty text yields zero words and two empty arrays. Rows are scanned independently, regardless of
    their id, and other columns are ignored.
    """
    template_words = [_words(template.text) for template in templates]
    if not (
        template_words and phrases and all(template_words) and all(map(_words, phrases))
    ):
        raise ValueError(
            "Give at least one template and one phrase, each with at least one word."
        )
    vocabulary = sorted(set().union(*template_words))
    stride = max(map(len, template_words))

    def extract_features(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _find_phrase_positions(words, phrases).alias("places"),
            _split_into_blocks(words, vocabulary, stride).alias("blocks"),
        )

    feature_cols = F.inline(
        F.array(
            bind_once(
                extract_words(ascii_lower(sanitize_text()), BARE_WORD), extract_features
            )
        )
    )
    # Materialize so the texts are read only once. Later steps use this table, which keeps only template words.
    features = docs.select("doc_id", feature_cols)
    scanned = materialize_as_table(
        features.withColumn("row", F.monotonically_increasing_id())
    )

    pairs = containment_join(
        scanned.select("row", F.inline("blocks")), templates, min_percent
    )
    best_per_family = pairs.groupBy("row", "first_word", "family").agg(
        F.max(F.struct("containment", "overlap", "label")).alias("best")
    )
    matches = best_per_family.groupBy("row").agg(
        F.sort_array(
            F.collect_list(F.struct("first_word", "best.label", "best.containment"))
        ).alias("matches")
    )
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "places",
        F.coalesce("matches", F.array().cast(_MATCHES_SCHEMA)).alias("matches"),
    )


def containment_join(
    blocks: DataFrame, templates: Sequence[LicenseTemplate], min_percent: int
) -> DataFrame:
    """Join each block to every template with at least ``min_percent`` containment in its distinct ``words``.

    Adds ``label``, ``family``, ``overlap`` and ``containment``. Uses prefix filtering: with both sides sorted
    by ascending word frequency in ``blocks``, a pair with enough overlap must share a word in their prefixes.
    Only prefix words are used as join keys, so frequent words are rarely joined on.
    """
    word_order = _sort_words_by_frequency(
        blocks,
        sorted({word for template in templates for word in _words(template.text)}),
    )
    entries = _build_prefix_entries(templates, word_order, min_percent)
    min_overlap = min(entry["needed"] for entry in entries)

    # array_intersect preserves the order of its first argument.
    sorted_words = F.explode(
        F.array(F.array_intersect(_typed_literal(word_order, "array<string>"), "words"))
    )
    sorted_blocks = blocks.filter(F.size("words") >= min_overlap).select(
        "*", sorted_words.alias("ordered")
    )
    size = F.size("ordered")
    prefix = F.slice("ordered", 1, F.greatest(size - min_overlap + 1, F.lit(0)))
    probes = sorted_blocks.select("*", F.posexplode(prefix).alias("position", "word"))

    length_filter = size >= F.col("needed")
    positional_filter = F.least(size - F.col("position"), F.col("rest")) >= F.col(
        "needed"
    )
    candidates = probes.join(
        F.broadcast(_build_prefix_index(blocks.sparkSession, entries)), "word"
    ).filter(length_filter & positional_filter)
    # A pair can join on several words; deduplicate by keeping only the row for its first common word.
    common_words = F.array_intersect("template", "ordered")
    return candidates.filter(
        (F.size(common_words) >= F.col("needed"))
        & (F.get(common_words, 0) == F.col("word"))
    ).select(
        *blocks.columns,
        "label",
        "family",
        F.size(common_words).alias("overlap"),
        (F.size(common_words) / F.size("template")).alias("containment"),
    )


def _words(text: str) -> list[str]:
    return re.findall(BARE_WORD, text.encode().lower().decode())


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    def find_occurrences(phrase: list[str], label: str) -> Column:
        def matches_at(start: Column) -> Column:
            return F.slice(words, start + 1, len(phrase)) == F.lit(phrase)

        has_all_words = F.forall(
            F.lit(phrase), lambda word: F.array_contains(words, word)
        )
        starts = F.when(
            has_all_words, F.filter(F.sequence(F.lit(0), F.size(words) - 1), matches_at)
        ).otherwise(F.array())
        return F.transform(
            starts,
            lambda start: F.struct(
                start.alias("first_word"), F.lit(label).alias("label")
            ),
        )

    return F.sort_array(
        F.concat(
            *(
                find_occurrences(_words(phrase), label)
                for phrase, label in phrases.items()
            )
        )
    )


def _split_into_blocks(words: Column, vocabulary: list[str], stride: int) -> Column:
    """Split words into overlapping blocks, keeping only template words since no others affect containment."""

    def build_block(tokens: Column, start: Column) -> Column:
        block_words = F.array_distinct(
            F.array_compact(F.slice(tokens, start + 1, 2 * stride))
        )
        return F.struct(start.alias("first_word"), block_words.alias("words"))

    starts = F.sequence(
        F.lit(0), F.greatest(F.size(words) - stride - 1, F.lit(0)), F.lit(stride)
    )
    masked_words = F.transform(words, lambda word: F.when(word.isin(vocabulary), word))
    blocks = bind_once(
        masked_words,
        lambda tokens: F.transform(starts, lambda start: build_block(tokens, start)),
    )
    return F.filter(blocks, lambda block: F.size(block["words"]) > 0)


def _sort_words_by_frequency(blocks: DataFrame, vocabulary: list[str]) -> list[str]:
    """Sort template words by the number of blocks containing them. Collects one row per word to the driver."""
    words = blocks.select(F.explode("words").alias("word")).filter(
        F.col("word").isin(vocabulary)
    )
    frequency = dict(words.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def _build_prefix_entries(
    templates: Sequence[LicenseTemplate], word_order: list[str], min_percent: int
) -> list[dict]:
    """Build an index entry for each of a template's rarest words, enough that any match must contain one."""
    rank = {word: i for i, word in enumerate(word_order)}
    entries = []
    for label, family, text in templates:
        words = sorted(set(_words(text)), key=rank.get)
        min_overlap = -(-len(words) * min_percent // 100)
        template_fields = {
            "label": label,
            "family": family,
            "template": words,
            "needed": min_overlap,
        }
        entries += [
            {"word": words[i], "rest": len(words) - i, **template_fields}
            for i in range(len(words) - min_overlap + 1)
        ]
    return entries


def _build_prefix_index(spark: SparkSession, entries: list[dict]) -> DataFrame:
    """Convert the index entries to a DataFrame, whose size depends only on the templates."""
    return spark.range(1, numPartitions=1).select(
        F.inline(_typed_literal(entries, _INDEX_SCHEMA))
    )


def _typed_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
