"""Build training sequences that never cross document boundaries and need no padding.

Each document is split by the binary decomposition of its length, and the pieces are bucketed by length. A batch
is sampled from one bucket, so its sequences have equal length (Pouransari et al., "Dataset Decomposition",
2024).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescast.llm.batches import from_byte_buffer, lengths_to_offsets, slice_batch
from salescast.llm.encoding import distribute_encoder
from salescast.llm.text import sanitize_text
from salescast.operators.ranking import with_row_number
from salescast.sources.workspace import materialize_as_table

# Pieces are hash-partitioned into shards ("lanes") of about this size, and each shard is numbered independently.
_PIECES_PER_LANE = 4096


def pack(
    docs: DataFrame, vocabulary: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize, split and bucket documents by applying ``split_into_pieces`` and then ``bucket_sequences``."""
    return bucket_sequences(split_into_pieces(docs, vocabulary, end_id, max_length))


def split_into_pieces(
    docs: DataFrame, vocabulary: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the ids into power-of-two lengths up to ``max_length``.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian
    uint32). The longest pieces come first. Null or empty text yields a single piece containing only
    ``end_id``. Duplicate rows and rows with a null id are processed like any other; other columns are ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}.")
    get_encoder = distribute_encoder(docs.sparkSession, vocabulary)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            sub_batch
            for batch in batches
            for sub_batch in slice_batch(batch, batch["text"])
        ):
            ids, offsets = get_encoder().encode(sub_batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
            doc_lengths = np.diff(offsets) + 1
            doc_indices, piece_lengths = _decompose_into_powers_of_two(
                doc_lengths, max_length
            )
            piece_offsets = lengths_to_offsets(piece_lengths)
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"].take(doc_indices),
                    "start": piece_offsets[:-1]
                    - lengths_to_offsets(doc_lengths)[doc_indices],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": from_byte_buffer(ids.view(np.uint8), 4 * piece_offsets).cast(
                        pa.binary()
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def bucket_sequences(pieces: DataFrame) -> DataFrame:
    """Turn each piece into a sequence by adding ``bucket`` (log2 of its length), ``sequence_id`` and ``offset`` (0).

    Sequence ids are contiguous from 0 and assigned bucket by bucket, longest sequences first. Each bucket is
    shuffled deterministically based on the data, so any id range within it is a well-mixed batch. Although
    there are few buckets, each is sharded so that a task processes only some of its shards.
    """
    materialized = materialize_as_table(pieces)
    shuffle_key = F.xxhash64("doc_id", "doc_tokens", "start")
    sharded = materialized.withColumn(
        "_lane",
        F.pmod(shuffle_key, F.lit(materialized.count() // _PIECES_PER_LANE + 1)),
    )
    shard_counts = with_row_number(
        sharded.groupBy("length", "_lane").count(),
        [F.desc("length"), "_lane"],
        "place",
        running_sums={"end": "count"},
    )
    shard_offsets = shard_counts.select(
        "length", "_lane", (F.col("end") - F.col("count")).alias("_first")
    )
    shard_row_number = F.row_number().over(
        Window.partitionBy("length", "_lane").orderBy(shuffle_key, "doc_id", "start")
    )
    sequence_cols = {
        "bucket": F.bit_count(F.col("length") - 1),
        "sequence_id": F.col("_first") + shard_row_number - 1,
        "offset": F.lit(0).cast("long"),
    }
    numbered = sharded.join(shard_offsets, ["length", "_lane"]).withColumns(
        sequence_cols
    )
    return numbered.select(*pieces.drop(*sequence_cols).columns, *sequence_cols)


def _decompose_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decompose each total into descending powers of two, returning each term's index in ``totals`` and its size."""
    sizes = max_length >> np.arange(max_length.bit_length())
    counts = (totals[:, None] & sizes) // sizes
    counts[:, 0] = totals // max_length
    return np.repeat(np.arange(len(totals)), counts.sum(axis=1)), np.repeat(
        np.tile(sizes, len(totals)), counts.ravel()
    )
