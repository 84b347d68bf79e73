"""Tokenise a large text in overlapping chunks, producing the same ids as encoding it in one pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

from tokenizers import Tokenizer

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
# Maximum lookahead of the pre-tokenizer patterns past the end of a word.
_LOOKAHEAD_CHARS = 4


class Tokens(NamedTuple):
    """The id, word index and code point offsets of each token. Merges never cross word boundaries."""

    ids: list[int]
    words: list[int]
    offsets: list[tuple[int, int]]


class _Chunk:
    """The tokens of ``text[begin:end]``."""

    def __init__(
        self, encode: Callable[[str], Tokens], text: str, begin: int, end: int
    ):
        self.begin, self.end = begin, min(end, len(text))
        self.ids, self._words, self._offsets = encode(text[begin:end])

    def words_within(self, min_offset: int, max_offset: int) -> dict[tuple, int]:
        """Map each whole word between two text offsets, keyed by (start, next start, *ids), to its first token index."""
        starts = [
            (self.begin + start, idx)
            for idx, (start, _) in enumerate(self._offsets)
            if min_offset <= self.begin + start <= max_offset
            and idx
            and self._words[idx] != self._words[idx - 1]
        ]
        return {
            (start, end, *self.ids[idx:next_idx]): idx
            for (start, idx), (end, next_idx) in pairwise(starts)
        }


def spliced_ids(
    tokenizer: Tokenizer,
    text: str,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> Iterator[list[int]]:
    """Run ``splice`` with a tokenizer from the ``tokenizers`` library."""

    def encode(chunk: str) -> Tokens:
        encoding = tokenizer.encode(chunk, add_special_tokens=False)
        return Tokens(encoding.ids, encoding.word_ids, encoding.offsets)

    max_special_chars = max(
        (len(token.content) for token in tokenizer.get_added_tokens_decoder().values()),
        default=0,
    )
    return splice(encode, max_special_chars, text, chunk_chars, overlap_chars)


def splice(
    encode: Callable[[str], Tokens],
    max_special_chars: int,
    text: str,
    chunk_chars: int,
    overlap_chars: int,
) -> Iterator[list[int]]:
    """Yield the token ids of ``text`` chunk by chunk, keeping only two chunks' encodings in memory.

    Adjacent chunks are spliced before a word that has the same offsets and ids in both. This boundary is
    stable: the tokenizer splits words from left to right and never merges across them, so the left chunk
    matches the full-text encoding up to the boundary and the right chunk matches it from there on. Words
    near a chunk's edge are ignored, since a truncated special token or lookahead may have changed them.

    If no word matches, the overlap is doubled until one does or the text ends.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("The overlap must be positive and at most as long as a chunk.")
    margin = _LOOKAHEAD_CHARS + max_special_chars
    left, start_idx, overlap = (
        _Chunk(encode, text, 0, chunk_chars + overlap_chars),
        0,
        overlap_chars,
    )
    while left.end < len(text):
        right = _Chunk(encode, text, left.end - overlap, left.end + chunk_chars)
        left_words, right_words = (
            chunk.words_within(right.begin + margin, left.end - margin)
            for chunk in (left, right)
        )
        boundary_word = next((word for word in left_words if word in right_words), None)
        if boundary_word is None:
            left, overlap = (
                _Chunk(encode, text, left.begin, left.end + overlap),
                2 * overlap,
            )
        else:
            yield left.ids[start_idx : left_words[boundary_word]]
            left, start_idx, overlap = right, right_words[boundary_word], overlap_chars
    yield left.ids[start_idx:]
