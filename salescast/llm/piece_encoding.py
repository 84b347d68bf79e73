"""Batch text tokenization with a SentencePiece model."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from salescast.llm.batches import lengths_to_offsets
from salescast.llm.splicing import CHUNK_CHARS, OVERLAP_CHARS, Tokens, splice


class SentencePieceEncoder:
    """Encoder that produces the same token ids as SentencePiece, without BOS or EOS tokens.

    SentencePiece does not pre-tokenize text into words. However, a token cannot span two characters that are never
    adjacent in any vocabulary piece, so those positions serve as word boundaries when splicing chunks.
    """

    def __init__(self, model_proto: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (processor.is_byte, processor.is_unknown, processor.is_control)
        piece_ids = (
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        )
        self._pieces = {
            piece_id: processor.id_to_piece(piece_id) for piece_id in piece_ids
        }
        self._joinable = {
            pair for piece in self._pieces.values() for pair in pairwise(piece)
        }
        self._longest_piece = max(map(len, self._pieces.values()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts and the offsets that delimit each text."""
        encoded = [
            np.fromiter(self._ids(text), np.uint32) for text in texts.to_pylist()
        ]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), lengths_to_offsets(
            [len(ids) for ids in encoded]
        )

    def encode_in_chunks(
        self, text: str, chunk_chars: int, overlap_chars: int
    ) -> Iterator[list[int]]:
        """Encode a large text in chunks, yielding consecutive lists of token ids."""
        return splice(
            self._tokens, self._longest_piece, text, chunk_chars, overlap_chars
        )

    def _ids(self, text: str) -> Iterator[int]:
        if len(text) <= CHUNK_CHARS:
            return iter(self._processor.encode(text))
        return chain.from_iterable(
            self.encode_in_chunks(text, CHUNK_CHARS, OVERLAP_CHARS)
        )

    def _tokens(self, text: str) -> Tokens:
        encoding = self._processor.encode(text, return_type="offset_mapping")
        word_ids = accumulate(
            (self._always_parted(*pair) for pair in pairwise(encoding["ids"])),
            initial=0,
        )
        return Tokens(encoding["ids"], list(word_ids), encoding["offsets"])

    def _always_parted(self, left_id: int, right_id: int) -> bool:
        left = self._pieces.get(left_id)
        right = self._pieces.get(right_id)
        return bool(left and right) and (left[-1], right[0]) not in self._joinable
