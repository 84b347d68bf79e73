"""Suffix sorting by prefix-free parsing (Boucher et al., "Prefix-Free Parsing for Building Big BWTs", 2019).

A rolling hash selects some windows of the text as triggers. A phrase runs from one trigger to the end of the
next, so repeated text parses into the same phrases, and each distinct phrase is stored and sorted once.
No phrase suffix that is longer than a trigger is a proper prefix of another. Text suffixes can therefore be
ordered by their leading phrase suffix, with ties broken by the rest of the parse.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from salescast.llm.batches import to_byte_buffer, from_byte_buffer, gather_ranges, mix64

# An all-zero window hashes to 0, so it is always a trigger.
TRIGGER_BYTES = 4
_PHRASE_BYTES = 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class PrefixFreeParse(NamedTuple):
    """Dictionary-encoded phrases: ``starts`` holds their text offsets and ``entries`` their dictionary indices."""

    starts: np.ndarray
    entries: np.ndarray
    dictionary: np.ndarray
    entry_offsets: np.ndarray


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the bit-mixed Karp-Rabin hash of every ``width``-byte window, doubling the hashed width each step."""
    if len(data) < width:
        return np.empty(0, np.uint64)
    byte_values = data.astype(np.uint64)
    hashes, hashed_width = byte_values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-hashed_width]
            * np.uint64(pow(_HASH_MULTIPLIER, hashed_width, 1 << 64))
            + hashes[hashed_width:]
        )
        hashed_width *= 2
        if bit == "1":
            hashes = (
                hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + byte_values[hashed_width:]
            )
            hashed_width += 1
    return mix64(hashes)


def parse(data: np.ndarray) -> PrefixFreeParse:
    triggers = (
        np.flatnonzero(
            rolling_hashes(data, TRIGGER_BYTES)[1:] % np.uint64(_PHRASE_BYTES) == 0
        )
        + 1
    )
    starts = np.append(0, triggers)
    ends = np.append(triggers + TRIGGER_BYTES, len(data))
    phrases = from_byte_buffer(
        *gather_ranges(data, starts, ends - starts)
    ).dictionary_encode()
    return PrefixFreeParse(
        starts, phrases.indices.to_numpy(), *to_byte_buffer(phrases.dictionary)
    )


def argsort_suffixes(data: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions`` by at least their first ``depth`` bytes."""
    parsed = parse(data)
    phrase_indices = np.searchsorted(parsed.starts, positions, "right") - 1
    entry_starts = parsed.entry_offsets[parsed.entries]
    dictionary_positions = (
        entry_starts[phrase_indices] + positions - parsed.starts[phrase_indices]
    )

    dictionary_ranks = _dictionary_ranks(
        parsed, np.concatenate([dictionary_positions, entry_starts]), depth
    )
    parse_ranks = _parse_ranks(dictionary_ranks[entry_starts], parsed.starts, depth)
    next_ranks = np.append(parse_ranks, 0)[phrase_indices + 1]
    return np.argsort(
        dictionary_ranks[dictionary_positions] * (parse_ranks.max() + 1) + next_ranks
    )


def _dictionary_ranks(
    parsed: PrefixFreeParse, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the dictionary's 1-based inverse suffix array, set only at ``positions``. Equal suffixes share a rank."""
    ranks = np.zeros(len(parsed.dictionary), np.int64)
    ranks[positions] = 1
    suffix_starts = np.flatnonzero(ranks)
    entry_ends = parsed.entry_offsets[
        np.searchsorted(parsed.entry_offsets, suffix_starts, "right")
    ]
    suffixes = from_byte_buffer(
        *gather_ranges(
            parsed.dictionary,
            suffix_starts,
            np.minimum(entry_ends - suffix_starts, depth),
        )
    )
    ranks[suffix_starts] = pc.rank(suffixes, tiebreaker="dense").to_numpy()
    return ranks


def _parse_ranks(ranks: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Compute the parse's 1-based inverse suffix array by prefix doubling until ``depth`` bytes are compared."""
    step = 1
    while step < len(ranks) and (starts[step:] - starts[:-step]).min() < depth:
        next_ranks = np.append(ranks[step:], np.zeros(step, np.int64))
        ranks = (
            np.unique(ranks * (ranks.max() + 1) + next_ranks, return_inverse=True)[1]
            + 1
        )
        step *= 2
    return ranks
