"""One-permutation MinHash signatures and LSH banding.

A single hash function assigns a set's elements to bins, and each bin keeps its minimum. Empty bins are
densified as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (2017).
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from salescast.llm.batches import to_list_array, mix64, lengths_to_offsets

_HALF_HASH_BITS = np.uint64(32)


def compute_signatures(
    hashes: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a signature of ``n_bins`` values per set from the concatenated element hashes. Sets must be non-empty.

    Two signatures agree in a bin with a probability equal to the Jaccard similarity of their sets.
    """
    bin_indices = np.repeat(np.arange(len(sizes)) * n_bins, sizes) + _hashes_to_bins(
        hashes, n_bins
    )
    min_hashes = np.full(len(sizes) * n_bins, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(min_hashes, bin_indices, hashes)
    is_filled = np.zeros(len(min_hashes), bool)
    is_filled[bin_indices] = True

    # Densify: each empty bin follows its own probe sequence, the same for all sets, and copies the first filled bin.
    empty_bins = np.flatnonzero(~is_filled)
    for attempt in count(1):
        if not len(empty_bins):
            return min_hashes.reshape(-1, n_bins)
        probe_targets = _hashes_to_bins(
            mix64(np.arange(attempt * n_bins, (attempt + 1) * n_bins, dtype=np.uint64)),
            n_bins,
        )
        probed_bins = (
            empty_bins + (probe_targets - np.arange(n_bins))[empty_bins % n_bins]
        )
        is_hit = is_filled[probed_bins]
        min_hashes[empty_bins[is_hit]] = min_hashes[probed_bins[is_hit]]
        empty_bins = empty_bins[~is_hit]


def compute_lsh_buckets(hash_sets: pa.Array, bands: int, rows: int) -> pa.Array:
    """Compute one bucket per band of ``rows`` signature values for each list of 64-bit hashes; empty lists get none."""
    sizes = pc.list_value_length(hash_sets).to_numpy()
    signatures = compute_signatures(
        hash_sets.flatten().to_numpy().view(np.uint64), sizes[sizes > 0], bands * rows
    )
    salted_hashes = mix64(signatures + mix64(np.arange(bands * rows, dtype=np.uint64)))
    buckets = (
        salted_hashes.reshape(-1, rows).sum(axis=1, dtype=np.uint64).view(np.int64)
    )
    return to_list_array(buckets, lengths_to_offsets(bands * (sizes > 0)))


def _hashes_to_bins(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (
        ((hashes >> _HALF_HASH_BITS) * np.uint64(n_bins)) >> _HALF_HASH_BITS
    ).astype(np.int64)
