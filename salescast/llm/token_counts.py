"""Exact token counts for documents of any size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salescast.llm.batches import append_columns
from salescast.llm.encoding import distribute_encoder
from salescast.llm.splicing import CHUNK_CHARS, OVERLAP_CHARS
from salescast.llm.text import sanitize_text


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``n_chunks``, using the given ``tokenizers`` or SentencePiece file.

    The count matches the library's count for the full text, without added special tokens. Encoding takes about
    100 times a text's size in memory, so a text longer than ``chunk_chars`` is encoded in overlapping
    chunks that are spliced at stable boundaries (see ``splicing.splice``). No shuffle is required.

    A null or empty text has 0 tokens in 1 chunk. Each row is counted independently, regardless of its id.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def count_batch(texts: pa.Array) -> tuple:
        encoder = get_encoder()
        needs_chunking = pc.greater(pc.utf8_length(texts), chunk_chars)
        _, offsets = encoder.encode(pc.if_else(needs_chunking, "", texts))
        n_tokens = np.diff(offsets)
        n_chunks = np.ones(len(texts), np.int64)
        for row in pc.indices_nonzero(needs_chunking).to_pylist():
            chunk_lengths = list(
                map(
                    len,
                    encoder.encode_in_chunks(
                        texts[row].as_py(), chunk_chars, overlap_chars
                    ),
                )
            )
            n_tokens[row], n_chunks[row] = sum(chunk_lengths), len(chunk_lengths)
        return pc.binary_length(texts), n_tokens, n_chunks

    return append_columns(
        docs, sanitize_text(), "n_bytes long, n_tokens long, n_chunks long", count_batch
    )
