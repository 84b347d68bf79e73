"""Exact substring deduplication across documents, using sharded suffix arrays.

A *window* is a substring of the minimum length that counts as a duplicate. Its *anchor* is its minimizer, the
smallest rolling hash inside it. Identical windows have the same anchor, so sharding suffixes by anchor
co-locates them. Adjacent windows usually share an anchor and are shuffled together as one *excerpt*.
Documents are hash-partitioned into *chunks* of a few megabytes, and then:

1. each chunk sends its anchors to their shards;
2. each shard returns the anchors that occur more than once, since only their windows can be duplicates;
3. each chunk sends the excerpts for those anchors;
4. each shard, whose text is now highly repetitive, sorts its suffixes by prefix-free parsing and flags the
   windows that also occur in an earlier document;
5. each chunk removes the flagged bytes.

Each message between a chunk and a shard is packed into a single row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salescast.llm.batches import (
    to_list_array,
    to_span_array,
    to_byte_buffer,
    from_byte_buffer,
    gather_ranges,
    merge_ranges,
    mix64,
    lengths_to_offsets,
    find_run_starts,
    expand_ranges,
    find_true_runs,
)
from salescast.llm.prefix_free import TRIGGER_BYTES, rolling_hashes, argsort_suffixes
from salescast.llm.text import sanitize_text
from salescast.operators.joins import union_all

# Excerpts overlap, so for a fully duplicated corpus they total about six times the input size.
_SHARDS_PER_CHUNK = 2
_WINDOWS_PER_EXCERPT = 64
# Hash in blocks of this size so that the working set fits in the CPU cache.
_BLOCK_BYTES = 1 << 16
_ROW_BYTES = 16
_CODEC = "zstd"
_NO_ID = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "chunk long, shard long, anchors array<int>, uses array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "chunk long, shard long, anchors array<int>, hot_anchors array<int>"
)
_EXCERPTS_SCHEMA = (
    "chunk long, shard long, text binary, windows array<tinyint>, doc_ids array<long>"
)
_REPEAT_FLAGS_SCHEMA = "chunk long, shard long, repeated binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    chunk_bytes: int = 4 << 20,
    hot_anchor_uses: int = 100_000,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (maximal removed ranges, as UTF-8 byte offsets) and ``kept`` (the
    remaining bytes; a removal may split a multi-byte character). Matches never span documents and are evaluated
    against the original input.

    To mitigate skew, windows whose anchor occurs more than ``hot_anchor_uses`` times are deduplicated within each
    chunk and sharded by a hash of their full content. Neither this threshold nor ``chunk_bytes`` affects the result.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and null ids
    sort last. Each input row produces one output row; other columns are ignored.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().cast("binary").alias("text")
    )
    total_bytes = (
        texts_df.agg(F.sum(F.length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    n_chunks = max(
        total_bytes // chunk_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    steps = _DeduplicationSteps(
        min_bytes, _SHARDS_PER_CHUNK * n_chunks, hot_anchor_uses
    )

    def group_by(key: str, df: DataFrame) -> GroupedData:
        """Group by ``key`` over ``n_chunks`` partitions, so that the data per task does not grow with the corpus."""
        return df.repartition(n_chunks, key).groupBy(key)

    # All three steps that read the texts reuse this shuffle.
    chunks = group_by(
        "chunk",
        texts_df.withColumn(
            "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks))
        ),
    )
    anchors_df = chunks.applyInArrow(
        *_grouped_map_args(steps.list_anchors, _ANCHORS_SCHEMA)
    )
    shared_anchors_df = group_by("shard", anchors_df).applyInArrow(
        *_grouped_map_args(steps.find_shared_anchors, _SHARED_ANCHORS_SCHEMA)
    )
    shared_anchors_df = shared_anchors_df.where(F.size("anchors") > 0)
    excerpts_df = chunks.cogroup(group_by("chunk", shared_anchors_df)).applyInArrow(
        *_cogrouped_map_args(steps.send_excerpts, _EXCERPTS_SCHEMA)
    )
    repeat_flags_df = group_by("shard", excerpts_df).applyInArrow(
        *_grouped_map_args(steps.mark_repeats, _REPEAT_FLAGS_SCHEMA)
    )
    shard_results = group_by("chunk", union_all(shared_anchors_df, repeat_flags_df))
    return chunks.cogroup(shard_results).applyInArrow(
        *_cogrouped_map_args(steps.cut_out, _RESULT_SCHEMA)
    )


class _Excerpts(NamedTuple):
    """Runs of consecutive windows in a chunk. Each key packs the shard (high 32 bits) and anchor (low 32 bits)."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> _Excerpts:
        return _Excerpts(*(column[selection] for column in self))

    def positions(self) -> np.ndarray:
        return expand_ranges(self.starts, self.windows)


class _Chunk:
    """A chunk's document texts, concatenated into one byte buffer in ascending id order."""

    def __init__(self, docs: pa.Table):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.doc_ids = docs["doc_id"]
        self.data, self.offsets = to_byte_buffer(docs["text"].combine_chunks())

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self.doc_ids.fill_null(_NO_ID).to_numpy()[self.rows_at(positions)]


@dataclass(frozen=True)
class _DeduplicationSteps:
    """The five deduplication steps. Each maps the rows of one chunk or shard to a list of output columns."""

    min_bytes: int
    shards: int
    hot_anchor_uses: int

    def list_anchors(self, docs: pa.Table) -> list:
        keys, counts = np.unique(self._excerpts(_Chunk(docs)).keys, return_counts=True)
        routing_columns, shard_offsets = _route_to_shards(docs, keys)
        return [
            *routing_columns,
            to_list_array(keys.astype(np.int32), shard_offsets),
            to_list_array(counts, shard_offsets),
        ]

    def find_shared_anchors(self, table: pa.Table) -> list:
        anchors, row_offsets = _flatten_lists(table["anchors"])
        _, inverse = np.unique(anchors, return_inverse=True)
        counts = np.bincount(inverse, _flatten_lists(table["uses"])[0])[inverse]
        indices_by_threshold = (
            np.flatnonzero(counts > threshold)
            for threshold in (1, self.hot_anchor_uses)
        )
        anchor_lists = (
            to_list_array(anchors[indices], np.searchsorted(indices, row_offsets))
            for indices in indices_by_threshold
        )
        return [table["chunk"], table["shard"], *anchor_lists]

    def send_excerpts(self, docs: pa.Table, shared_anchors: pa.Table) -> list:
        chunk = _Chunk(docs)
        excerpts, _ = self._select_excerpts(chunk, shared_anchors)
        routing_columns, shard_offsets = _route_to_shards(docs, excerpts.keys)
        text, offsets = self._text_of(chunk, excerpts)
        # This is the largest shuffle, and zstd compresses text much better than the built-in shuffle compression.
        compressed = [
            pa.compress(text[start:end], _CODEC, asbytes=True)
            for start, end in pairwise(offsets[shard_offsets])
        ]
        return [
            *routing_columns,
            compressed,
            *(
                to_list_array(column, shard_offsets)
                for column in (excerpts.windows, chunk.ids_at(excerpts.starts))
            ),
        ]

    def mark_repeats(self, table: pa.Table) -> list:
        window_counts, row_offsets = _flatten_lists(
            table["windows"].cast(pa.list_(pa.int64()))
        )
        doc_ids, _ = _flatten_lists(table["doc_ids"])
        offsets = lengths_to_offsets(window_counts + self.min_bytes - 1)
        sizes = np.diff(offsets[row_offsets]).tolist()
        decompressed = map(
            partial(pa.decompress, codec=_CODEC), table["text"].to_pylist(), sizes
        )
        # Deduplicate excerpts before sorting, keeping the smallest document id for each.
        excerpts = from_byte_buffer(
            np.frombuffer(b"".join(decompressed), np.uint8), offsets
        ).dictionary_encode()
        indices = excerpts.indices.to_numpy()
        excerpt_min_ids = np.full(len(excerpts.dictionary), _NO_ID)
        np.minimum.at(excerpt_min_ids, indices, doc_ids)
        window_min_ids, window_offsets = _find_earliest_documents(
            excerpts.dictionary, excerpt_min_ids, self.min_bytes
        )

        is_repeated = (
            np.repeat(doc_ids, window_counts)
            > gather_ranges(window_min_ids, window_offsets[indices], window_counts)[0]
        )
        flags_by_row = np.split(
            is_repeated, lengths_to_offsets(window_counts)[row_offsets[1:-1]]
        )
        return [
            table["chunk"],
            table["shard"],
            [np.packbits(flags).tobytes() for flags in flags_by_row],
        ]

    def cut_out(self, docs: pa.Table, shard_results: pa.Table) -> list:
        chunk = _Chunk(docs)
        has_flags = shard_results["repeated"].is_valid()
        # Recomputing the excerpts is cheaper than shuffling their positions.
        excerpts, duplicate_pairs = self._select_excerpts(
            chunk, shard_results.filter(pc.invert(has_flags))
        )
        packed_flags, offsets = to_byte_buffer(
            shard_results.filter(has_flags)
            .sort_by("shard")["repeated"]
            .combine_chunks()
        )
        windows_per_shard = np.diff(
            lengths_to_offsets(excerpts.windows)[
                _route_to_shards(docs, excerpts.keys)[1]
            ]
        )
        is_repeated = np.zeros(len(chunk.data), bool)
        is_repeated[excerpts.positions()] = gather_ranges(
            np.unpackbits(packed_flags), 8 * offsets[:-1], windows_per_shard
        )[0]
        for duplicates, originals in reversed(duplicate_pairs):
            in_later_doc = np.repeat(
                chunk.ids_at(duplicates.starts) > chunk.ids_at(originals.starts),
                duplicates.windows,
            )
            is_repeated[duplicates.positions()] = (
                is_repeated[originals.positions()] | in_later_doc
            )
        return _remove_repeated_windows(chunk, is_repeated, self.min_bytes)

    def _excerpts(self, chunk: _Chunk) -> _Excerpts:
        """Group all windows of a chunk into consecutive runs with the same document and anchor."""
        run_starts, anchors = _find_anchor_runs(chunk.data, self.min_bytes)
        window_ends = np.maximum(
            chunk.offsets[1:] - self.min_bytes + 1, chunk.offsets[:-1]
        )
        boundaries = np.sort(np.concatenate([run_starts, chunk.offsets, window_ends]))
        boundaries = boundaries[find_run_starts(boundaries)]
        valid_indices = np.flatnonzero(
            boundaries[:-1] < window_ends[chunk.rows_at(boundaries[:-1])]
        )
        starts = boundaries[valid_indices]
        ends = boundaries[valid_indices + 1]
        keys = self._keys(anchors[np.searchsorted(run_starts, starts, "right") - 1])

        excerpt_counts = -((starts - ends) // _WINDOWS_PER_EXCERPT)
        excerpt_starts = np.repeat(
            starts, excerpt_counts
        ) + _WINDOWS_PER_EXCERPT * expand_ranges(
            np.zeros_like(excerpt_counts), excerpt_counts
        )
        window_counts = np.minimum(
            np.repeat(ends, excerpt_counts) - excerpt_starts, _WINDOWS_PER_EXCERPT
        )
        return _Excerpts(excerpt_starts, window_counts, np.repeat(keys, excerpt_counts))

    def _select_excerpts(
        self, chunk: _Chunk, shared_anchors: pa.Table
    ) -> tuple[_Excerpts, list[tuple[_Excerpts, _Excerpts]]]:
        """Return the excerpts to shuffle, sorted by shard, and (duplicates, originals) pairs from local deduplication."""
        excerpts = self._excerpts(chunk)
        distinct, excerpt_duplicates = self._hold_back_copies(
            chunk, excerpts.take(_is_listed(excerpts.keys, shared_anchors, "anchors"))
        )

        is_hot = _is_listed(distinct.keys, shared_anchors, "hot_anchors")
        hot_windows, window_duplicates = self._hold_back_copies(
            chunk, self._single_windows(chunk, distinct.take(is_hot))
        )
        selected = _Excerpts(
            *map(np.concatenate, zip(distinct.take(~is_hot), hot_windows))
        )
        return selected.take(np.argsort(selected.keys >> 32, kind="stable")), [
            excerpt_duplicates,
            window_duplicates,
        ]

    def _hold_back_copies(
        self, chunk: _Chunk, excerpts: _Excerpts
    ) -> tuple[_Excerpts, tuple[_Excerpts, _Excerpts]]:
        """Deduplicate excerpts given in text order. Return the first occurrences and a (duplicates, originals) pair."""
        content_ids = (
            from_byte_buffer(*self._text_of(chunk, excerpts))
            .dictionary_encode()
            .indices.to_numpy()
        )
        first_indices = np.unique(content_ids, return_index=True)[1][content_ids]
        is_duplicate = first_indices != np.arange(len(first_indices))
        return excerpts.take(~is_duplicate), (
            excerpts.take(is_duplicate),
            excerpts.take(first_indices[is_duplicate]),
        )

    def _single_windows(self, chunk: _Chunk, excerpts: _Excerpts) -> _Excerpts:
        text, offsets = self._text_of(chunk, excerpts)
        hashes = rolling_hashes(text, self.min_bytes)[
            expand_ranges(offsets[:-1], excerpts.windows)
        ]
        return _Excerpts(
            excerpts.positions(), np.ones(len(hashes), np.int64), self._keys(hashes)
        )

    def _text_of(
        self, chunk: _Chunk, excerpts: _Excerpts
    ) -> tuple[np.ndarray, np.ndarray]:
        return gather_ranges(
            chunk.data, excerpts.starts, excerpts.windows + self.min_bytes - 1
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (mix64(hashes) % np.uint64(self.shards << 32)).astype(np.int64)


def _find_anchor_runs(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start position and anchor of each run of consecutive windows that share an anchor."""
    anchor_bytes = max(2 * width // 3, 1)
    hashes_per_window = width - anchor_bytes + 1
    block_positions = [np.empty(0, np.int64)]
    block_anchors = [np.empty(0, np.uint64)]
    for block_start in range(0, len(data) - width + 1, _BLOCK_BYTES):
        min_hashes = rolling_hashes(
            data[block_start : block_start + _BLOCK_BYTES + width - 1], anchor_bytes
        )
        n_covered = 1
        while n_covered < hashes_per_window:
            step = min(n_covered, hashes_per_window - n_covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        run_starts = find_run_starts(min_hashes)
        block_positions.append(block_start + run_starts)
        block_anchors.append(min_hashes[run_starts])
    anchors = np.concatenate(block_anchors)
    run_starts = find_run_starts(anchors)
    return np.concatenate(block_positions)[run_starts], anchors[run_starts]


def _find_earliest_documents(
    excerpts: pa.Array, doc_ids: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest document id containing each window, and the offsets that delimit each excerpt's windows.

    Identical windows are adjacent in the suffix array.
    """
    text, offsets = to_byte_buffer(excerpts)
    starts = offsets[:-1]
    window_counts = np.diff(offsets) - width + 1
    # Insert a trigger before each excerpt so that its phrases do not depend on adjacent excerpts.
    text = np.insert(text, np.repeat(starts, TRIGGER_BYTES), 0)
    positions = expand_ranges(
        starts + TRIGGER_BYTES * np.arange(1, len(starts) + 1), window_counts
    )

    order = argsort_suffixes(text, positions, width)
    group_starts = _mark_distinct_windows(text, positions[order], width)
    group_min_ids = np.minimum.reduceat(
        np.repeat(doc_ids, window_counts)[order], group_starts
    )
    window_min_ids = np.empty(len(order), np.int64)
    window_min_ids[order] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(order))
    )
    return window_min_ids, lengths_to_offsets(window_counts)


def _mark_distinct_windows(
    text: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return the indices into ``positions`` where a window differs from the previous one, by exact byte comparison."""
    word_bytes = min(8, 1 << (width.bit_length() - 1))
    uint_view = np.ndarray(
        len(text) - word_bytes + 1, f"u{word_bytes}", text, strides=1
    )
    is_group_start = np.zeros(len(positions), bool)
    for offset in {*range(0, width - word_bytes, word_bytes), width - word_bytes}:
        is_group_start[find_run_starts(uint_view[positions + offset])] = True
    return np.flatnonzero(is_group_start)


def _remove_repeated_windows(
    chunk: _Chunk, is_repeated: np.ndarray, width: int
) -> list:
    """Remove the windows whose start positions are flagged in ``is_repeated`` and return the result columns."""
    starts, ends = find_true_runs(is_repeated)
    doc_boundaries = chunk.offsets[
        np.searchsorted(starts, chunk.offsets)
        > np.searchsorted(ends, chunk.offsets, "right")
    ]
    starts = np.union1d(starts, doc_boundaries)
    ends = np.union1d(ends, doc_boundaries)
    # Shift each document by its row index so that ranges from adjacent documents are not merged.
    shift = chunk.rows_at(starts)
    starts, ends = merge_ranges(starts + shift, ends + width - 1 + shift)
    span_offsets = np.searchsorted(
        starts, chunk.offsets + np.arange(len(chunk.offsets))
    )
    row_indices = np.repeat(np.arange(len(span_offsets) - 1), np.diff(span_offsets))
    starts = starts - row_indices
    ends = ends - row_indices

    segment_offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(chunk.data)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_offsets) - 1) % 2 == 0, np.diff(segment_offsets)
    )
    deduplicated_texts = from_byte_buffer(
        chunk.data[keep_mask],
        chunk.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    removed_spans = to_span_array(
        starts - chunk.offsets[row_indices],
        ends - chunk.offsets[row_indices],
        span_offsets,
    )
    return [chunk.doc_ids, np.diff(chunk.offsets), removed_spans, deduplicated_texts]


def _route_to_shards(
    docs: pa.Table, keys: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Given keys sorted by shard, return the chunk and shard columns (one row per shard) and offsets into ``keys``."""
    shard_starts = find_run_starts(keys >> 32)
    return [
        np.full(len(shard_starts), docs["chunk"][0].as_py()),
        keys[shard_starts] >> 32,
    ], np.append(shard_starts, len(keys))


def _is_listed(keys: np.ndarray, shared_anchors: pa.Table, column: str) -> np.ndarray:
    anchors, row_offsets = _flatten_lists(shared_anchors[column])
    lookup_keys = np.repeat(
        shared_anchors["shard"].to_numpy() << 32, np.diff(row_offsets)
    ) | anchors.view(np.uint32)
    return pc.is_in(keys, pa.array(lookup_keys)).to_numpy(zero_copy_only=False)


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def _grouped_map_args(step: Callable, schema: str) -> tuple[Callable, str]:
    """Build the ``applyInArrow`` arguments for a step that processes a single group."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        lambda table: pa.table(step(table), arrow_schema.names).cast(arrow_schema),
        schema,
    )


def _cogrouped_map_args(step: Callable, schema: str) -> tuple[Callable, str]:
    """Build the ``applyInArrow`` arguments for a step that processes a chunk's documents and its shard results."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return (
        lambda docs, shard_results: pa.table(
            step(docs, shard_results), arrow_schema.names
        ).cast(arrow_schema),
        schema,
    )
