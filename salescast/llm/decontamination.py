"""Detect benchmark questions and answers in training documents using an Aho-Corasick automaton."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.batches import (
    append_columns,
    to_span_array,
    to_byte_buffer,
    merge_ranges,
    lengths_to_offsets,
    find_true_runs,
)
from salescast.llm.text import (
    BARE_WORD,
    ascii_lower,
    bind_once,
    sanitize_text,
    transform_preserving_columns,
    word_ngrams,
    extract_words,
)
from salescast.sources.workspace import materialize_as_table

# Normalizes bytes for matching: lowercases ASCII letters and maps non-word bytes to spaces.
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ")
    for byte in bytes(range(256)).lower()
)
_SCAN_SCHEMA = (
    "n_words long, _words array<struct<start: long, end: long>>, _chars array<struct<start: long, end: long>>, "
    "_items array<string>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    ngram_size: int = 10,
    automaton_bytes: int = 4 << 20,
) -> DataFrame:
    """Match benchmark passages in each document and add ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    ``fields`` are the benchmark's text columns, such as question and answer. A passage is ``ngram_size``
    consecutive words of a field, or the whole field if it is shorter; case and punctuation are ignored. ``n_hit``
    counts the document's words covered by any match, ``spans`` contains the merged matches as code point offsets
    into the original text, and ``item_ids`` lists the matched item ids as sorted strings.

    A single automaton matches all passages in one pass over each text, without a shuffle. It needs about 50 times
    the passages' size in memory, so a benchmark whose passages and ids exceed ``automaton_bytes`` is sharded
    across several automata. Each shard takes one pass, and the result is the same.

    Null or empty text has no words, in both documents and the benchmark. An item with a null id still matches
    but is omitted from ``item_ids``. Duplicate items count once. Each document row is scanned independently,
    regardless of its id.
    """
    empty_spans = F.array().cast("array<struct<start: long, end: long>>")
    hits_df = docs.withColumns(
        {
            "_hits": empty_spans,
            "spans": empty_spans,
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for shard, automaton in enumerate(
        _build_automata(
            _extract_passages(benchmark, fields, ngram_size), automaton_bytes
        )
    ):
        scan = partial(_scan_texts, docs.sparkSession.sparkContext.broadcast(automaton))
        hits_df = append_columns(
            materialize_as_table(hits_df) if shard else hits_df,
            sanitize_text(),
            _SCAN_SCHEMA,
            scan,
        )
        accumulated_columns = {
            "_hits": F.concat("_hits", "_words"),
            "spans": F.concat("spans", "_chars"),
            "item_ids": F.sort_array(F.array_union("item_ids", "_items")),
        }
        hits_df = hits_df.withColumns(accumulated_columns).drop(
            "_words", "_chars", "_items"
        )

    merged_df = hits_df.withColumn("_hits", _merge_runs(F.col("_hits"), F.col("spans")))
    n_hit = F.aggregate(
        "_hits", F.lit(0).cast("long"), lambda acc, hit: acc + hit["words"]
    )
    return merged_df.withColumns(
        {"n_hit": n_hit, "spans": F.col("_hits")["span"]}
    ).drop("_hits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, leaving the rest unchanged."""
    return transform_preserving_columns(
        docs,
        lambda df: find_contamination(df, benchmark, **options).filter("n_hit = 0"),
    )


def _extract_passages(
    benchmark: DataFrame, fields: Sequence[str], ngram_size: int
) -> DataFrame:
    def build_ngrams(words: Column) -> Column:
        is_short = F.size(words).between(1, ngram_size - 1)
        return F.when(is_short, F.array(F.concat_ws(" ", words))).otherwise(
            word_ngrams(words, ngram_size)
        )

    passages = F.concat(
        *(
            bind_once(
                extract_words(ascii_lower(sanitize_text(field)), BARE_WORD),
                build_ngrams,
            )
            for field in fields
        )
    )
    return benchmark.select(
        F.explode(passages).alias("passage"), F.col("item_id").cast("string")
    )


def _build_automata(
    passages_df: DataFrame, automaton_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Hash-partition the passages into shards based on their total size, and yield one automaton per shard.

    There is always at least one shard. Each automaton maps a passage to (word count, item ids).
    """
    row_bytes = F.octet_length(F.concat_ws("", "passage", "item_id"))
    n_shards = (
        passages_df.agg(F.sum(row_bytes)).first()[0] or 0
    ) // automaton_bytes + 1
    shard_col = F.pmod(F.xxhash64("passage", "item_id"), F.lit(n_shards))
    for shard in range(n_shards):
        ids_by_passage = defaultdict(set)
        for passage, item_id in (
            passages_df.filter(shard_col == shard).distinct().collect()
        ):
            ids_by_passage[passage].add(item_id)
        # Intern identical id sets so that a scan processes each set once per text instead of once per match.
        automaton = ahocorasick.Automaton()
        interned_ids = {}
        for passage, ids in ids_by_passage.items():
            non_null_ids = frozenset(ids - {None})
            value = (
                passage.count(" ") + 1,
                interned_ids.setdefault(non_null_ids, non_null_ids),
            )
            automaton.add_word(f" {passage} ".encode().decode("latin-1"), value)
        automaton.make_automaton()
        yield automaton


def _scan_texts(automaton: Broadcast, texts: pa.Array) -> tuple:
    """Return each text's word count, matched word spans, the same spans in code points, and matched item ids."""
    data, offsets = to_byte_buffer(texts)
    # Insert a space before the first text and after each text so that words cannot cross text boundaries.
    data, offsets = np.insert(data, offsets, ord(" ")), offsets + np.arange(
        1, len(offsets) + 1
    )
    normalized_bytes = np.frombuffer(
        data.tobytes().translate(_BYTE_NORMALIZATION_TABLE), np.uint8
    )
    keep_mask = normalized_bytes != ord(" ")
    word_starts, word_ends = find_true_runs(keep_mask)
    keep_mask[word_ends] = keep_mask[0] = True
    normalized_text = normalized_bytes[keep_mask].tobytes().decode("latin-1")
    space_positions = lengths_to_offsets(word_ends - word_starts + 1)
    word_offsets = np.searchsorted(word_starts, offsets)

    match_ends = []
    match_lengths = []
    id_sets_by_row = [set() for _ in range(len(texts))]
    if len(automaton.value):
        bounds = space_positions[word_offsets].tolist()
        for row, id_sets in enumerate(id_sets_by_row):
            for end, (n_words, ids) in automaton.value.iter(
                normalized_text[bounds[row] : bounds[row + 1] + 1]
            ):
                match_ends.append(bounds[row] + end)
                match_lengths.append(n_words)
                id_sets.add(ids)

    span_ends = np.searchsorted(space_positions, np.array(match_ends, np.int64))
    # Shift word indices by the row number so that spans from adjacent texts are not merged.
    shift = np.searchsorted(word_offsets, span_ends - 1, "right") - 1
    span_starts, span_ends = merge_ranges(
        span_ends - np.array(match_lengths, np.int64) + shift, span_ends + shift
    )
    span_offsets = np.searchsorted(
        span_starts, word_offsets + np.arange(len(word_offsets))
    )
    span_rows = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    span_starts = span_starts - span_rows
    span_ends = span_ends - span_rows

    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)

    def to_char_offsets(positions: np.ndarray) -> np.ndarray:
        skipped = np.searchsorted(continuation_bytes, positions) - np.searchsorted(
            continuation_bytes, offsets[span_rows]
        )
        return positions - offsets[span_rows] - skipped

    return (
        np.diff(word_offsets),
        to_span_array(
            span_starts - word_offsets[span_rows],
            span_ends - word_offsets[span_rows],
            span_offsets,
        ),
        to_span_array(
            to_char_offsets(word_starts[span_starts]),
            to_char_offsets(word_ends[span_ends - 1]),
            span_offsets,
        ),
        [list(set().union(*id_sets)) for id_sets in id_sets_by_row],
    )


def _merge_runs(word_spans: Column, char_spans: Column) -> Column:
    """Merge overlapping or adjacent spans into structs of word count (``words``) and code point range (``span``).

    With starts and ends sorted independently, a new span begins wherever a start exceeds the previous end.
    """

    def merge_spans(bounds: Column) -> Column:
        def is_span_start(i: Column) -> Column:
            return F.coalesce(
                F.get(bounds, i)["first_word"] > F.get(bounds, i - 1)["end_word"],
                F.lit(True),
            )

        start_bounds = F.filter(bounds, lambda _, i: is_span_start(i))
        end_bounds = F.filter(bounds, lambda _, i: is_span_start(i + 1))
        return F.zip_with(start_bounds, end_bounds, build_merged_span)

    def build_merged_span(first: Column, last: Column) -> Column:
        span = F.struct(first["start"].alias("start"), last["end"].alias("end"))
        return F.struct(
            (last["end_word"] - first["first_word"]).alias("words"), span.alias("span")
        )

    endpoints = (
        word_spans["start"],
        word_spans["end"],
        char_spans["start"],
        char_spans["end"],
    )
    bounds = F.arrays_zip(*map(F.sort_array, endpoints))
    return bind_once(
        bounds.cast(
            "array<struct<first_word: long, end_word: long, start: long, end: long>>"
        ),
        merge_spans,
    )
