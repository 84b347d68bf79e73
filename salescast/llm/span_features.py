"""Candidate segment generation and segment-level features for PII detection."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator, Sequence
from string import punctuation

import numpy as np

from salescast.llm.batches import mix64, lengths_to_offsets
from salescast.llm.semi_crf import FEATURE_SLOTS, Segments

MAX_TOKENS = 18
_STARTS_PER_BLOCK = 2048
_CUE_WINDOW = 4

# Words that appear inside an entity.
_ENTITY_PART_WORDS = {
    "title": "mr mrs ms dr prof herr frau mme mlle sr sra",
    "street": "street st avenue ave road rd lane drive boulevard blvd court square",
    "domain": "com org net edu gov io info",
    "at": "at",
    "dot": "dot",
}
# Context words that indicate the type of the value that follows.
_CUE_WORDS = {
    "phone cue": "phone tel telephone call mobile fax telefon téléphone teléfono",
    "card cue": "card visa mastercard amex",
    "id cue": "ssn passport security",
    "secret cue": "token password passwd secret key apikey bearer",
    "name cue": "name dear regards sincerely signed",
    "harmless cue": "version order invoice isbn commit checksum sha md5 page pages serial",
}
_WORD_CLASSES = {
    word: name
    for name, words in (_ENTITY_PART_WORDS | _CUE_WORDS).items()
    for word in words.split()
}
_TITLES = [title.capitalize() for title in _ENTITY_PART_WORDS["title"].split()]

_INTRODUCTION = r"(?:[Mm]y name is|[Ff]ull name:|Dear|[Rr]egards,|Sincerely,|[Ss]igned by) [A-ZÀ-ÖØ-Þ]"

# Every entity contains the last character of an anchor: a digit, an at sign, a bracketed "at", a title, or the
# capital letter after a phrase that introduces a person.
ANCHOR = rf"[0-9@]|[\[(]at[\])]|\b(?:{'|'.join(_TITLES)})\b|\b{_INTRODUCTION}"
_TOKEN = re.compile(r"[^\W_]+|\S")
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_TOKEN_FEATURES_DTYPE = np.dtype(
    [(name, np.uint32) for name in ("shape", "kind", "cue")]
    + [
        (name, np.uint8)
        for name in (
            "digits",
            "luhn_even",
            "luhn_odd",
            "is_word",
            "is_octet",
            "is_at",
            "is_dot",
        )
    ]
)


class TokenizedLines:
    """Flattened tokens of a batch of lines. A token is an alphanumeric run or any other non-whitespace character."""

    def __init__(self, lines: Sequence[str]):
        text = "\n".join(lines)
        vocab: dict[str, int] = {}
        tokens = (
            (*match.span(), vocab.setdefault(match[0], len(vocab)))
            for match in _TOKEN.finditer(text)
        )
        starts, ends, token_ids = np.fromiter(tokens, (np.int32, 3)).T
        line_starts = lengths_to_offsets([len(line) + 1 for line in lines])
        self.first_tokens = np.searchsorted(starts, line_starts)
        self.lines = np.repeat(np.arange(len(lines)), np.diff(self.first_tokens))
        self.starts, self.ends = (
            starts - line_starts[self.lines],
            ends - line_starts[self.lines],
        )

        self._traits = np.array(
            [_traits(token) for token in vocab], _TOKEN_FEATURES_DTYPE
        )[token_ids]
        self._is_glued = np.append(False, starts[1:] == ends[:-1])
        anchors = np.fromiter(
            (match.end() - 1 for match in re.finditer(ANCHOR, text)), np.int32
        )
        self._anchors_before = lengths_to_offsets(
            np.searchsorted(anchors, ends) > np.searchsorted(anchors, starts)
        )

    def candidates(self) -> Iterator[Segments]:
        """Yield, in blocks, every single-line span of up to ``MAX_TOKENS`` tokens that contains an anchor."""
        max_ends = np.minimum(
            np.arange(len(self.lines)) + MAX_TOKENS, self.first_tokens[self.lines + 1]
        )
        starts = np.flatnonzero(
            self._anchors_before[max_ends] > self._anchors_before[:-1]
        )
        for offset in range(0, len(starts), _STARTS_PER_BLOCK):
            block = starts[offset : offset + _STARTS_PER_BLOCK, None]
            ends = block + np.arange(1, MAX_TOKENS + 1)
            last_idx = np.minimum(ends, max_ends[block]) - 1
            has_anchor = (
                self._anchors_before[last_idx + 1] > self._anchors_before[block]
            )
            rows, columns = np.nonzero((ends <= max_ends[block]) & has_anchor)
            slots = [
                np.broadcast_to(_hash_features(index, *feature), ends.shape)[
                    rows, columns
                ]
                % np.uint64(FEATURE_SLOTS)
                for index, feature in enumerate(self._features(block, last_idx))
            ]
            yield Segments(
                block[rows, 0], columns + 1, np.column_stack(slots).astype(np.int32)
            )

    def _features(self, first_idx: np.ndarray, last_idx: np.ndarray) -> list[tuple]:
        """Compute feature tuples for each start token (rows) and span length (columns), using cumulative sums."""
        tokens = self._traits[last_idx]
        has_gap = ~self._is_glued[last_idx] & (last_idx > first_idx)
        length = np.arange(1, MAX_TOKENS + 1)

        def cumsum(values: np.ndarray) -> np.ndarray:
            return np.cumsum(values, axis=1, dtype=np.uint64)

        def hash_prefixes(field: str) -> np.ndarray:
            return cumsum(_hash_features(tokens[field], has_gap, length))

        digits = cumsum(tokens["digits"])
        words = cumsum(tokens["is_word"])
        gaps = cumsum(has_gap)
        at_signs = cumsum(tokens["is_at"])
        dots = cumsum(tokens["is_dot"])
        kind_hashes = hash_prefixes("kind")
        has_odd_offset = (digits - tokens["digits"]) % 2 == 1
        luhn_even = cumsum(
            np.where(has_odd_offset, tokens["luhn_odd"], tokens["luhn_even"])
        )
        luhn_odd = cumsum(
            np.where(has_odd_offset, tokens["luhn_even"], tokens["luhn_odd"])
        )
        passes_luhn = np.where(digits % 2 == 0, luhn_even, luhn_odd) % 10 == 0

        first_shape = tokens["shape"][:, :1]
        cue = np.zeros(first_idx.shape, np.uint32)
        for offset in range(-1, -_CUE_WINDOW - 1, -1):
            cue = np.where(cue > 0, cue, self._beside(first_idx, offset, "cue"))
        prev_kind = self._beside(first_idx, -1, "kind") * self._is_glued[first_idx]
        next_kind = self._beside(last_idx, 1, "kind") * self._is_glued.take(
            last_idx + 1, mode="clip"
        )
        next2_kind = (
            (next_kind > 0)
            * self._beside(last_idx, 2, "kind")
            * self._is_glued.take(last_idx + 2, mode="clip")
        )
        return [
            (),
            (hash_prefixes("shape"),),
            (kind_hashes,),
            (kind_hashes, cue),
            (cue, self._beside(first_idx, -1, "kind"), first_shape),
            (np.minimum(digits, 24), passes_luhn, words > 0),
            (at_signs, np.minimum(dots, 2), gaps > 0, tokens["shape"]),
            (cumsum(tokens["is_octet"]), dots, length),
            (words, gaps),
            (first_shape, prev_kind),
            (tokens["shape"], next_kind, next2_kind),
            (prev_kind, next_kind, next2_kind > 0),
        ]

    def _beside(self, token_idx: np.ndarray, offset: int, field: str) -> np.ndarray:
        """Return feature ``field`` of the tokens ``offset`` positions away, or 0 if they are outside the line."""
        neighbour_idx = token_idx + offset
        lines = self.lines[token_idx]
        is_same_line = (neighbour_idx >= self.first_tokens[lines]) & (
            neighbour_idx < self.first_tokens[lines + 1]
        )
        return self._traits[field].take(neighbour_idx, mode="clip") * is_same_line


def _traits(token: str) -> tuple:
    """Return a token's features as a ``_TOKEN_FEATURES_DTYPE`` row. ``shape`` is finer-grained than ``kind``."""
    digits = [int(digit) for digit in re.findall("[0-9]", token)]
    word_class = _WORD_CLASSES.get(token.lower())
    if len(digits) == len(token):
        kind, shape = "number", f"number {min(len(token), 20)}"
    elif digits:
        kind = shape = "code" if len(token) < 16 else "long code"
    elif token[0].isalnum():
        kind, shape = "word", f"{word_class} {token[0].isupper()}"
    else:
        kind = shape = token if token in punctuation else "sign"
    luhn = [
        (
            sum(_LUHN_DOUBLED[digit] for digit in digits[parity::2])
            + sum(digits[1 - parity :: 2])
        )
        % 10
        for parity in (0, 1)
    ]
    class_hashes = (
        zlib.crc32(name.encode())
        for name in (shape, kind, word_class if word_class in _CUE_WORDS else "")
    )
    is_octet = kind == "number" and len(token) <= 3 and int(token) <= 255
    separator_flags = (
        token == "@" or word_class == "at",
        token == "." or word_class == "dot",
    )
    return (
        *class_hashes,
        min(len(digits), 255),
        *luhn,
        kind == "word",
        is_octet,
        *separator_flags,
    )


def _hash_features(*parts: np.ndarray | int) -> np.ndarray:
    hashed = np.ones(1, np.uint64)
    for part in parts:
        hashed = mix64(hashed + np.asarray(part).astype(np.uint64))
    return hashed
