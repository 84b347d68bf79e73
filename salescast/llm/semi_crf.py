"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004) over hashed features.

A path splits a token sequence into labelled segments and outside tokens. Its score is the sum of each
segment's feature weights for its label, plus a transition weight for each pair of adjacent segments.
Outside tokens score 0.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

FEATURE_SLOTS = 1 << 18
_EPOCHS = 4
_LEARNING_RATE = 0.4
# Initial AdaGrad accumulator value. Prevents a feature seen only once from getting a large weight.
_PRIOR_GRADIENT = 0.3


class Segments(NamedTuple):
    """Candidate segments, as token ranges with one row of feature slots each."""

    starts: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class TrainingBatch(NamedTuple):
    """A batch of training sequences. ``labels`` holds each segment's gold label, or -1 for a non-gold segment."""

    segments: Segments
    sequence_starts: np.ndarray
    labels: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray
    transitions: np.ndarray


def train(batches: Sequence[TrainingBatch], n_labels: int) -> Model:
    """Maximise the conditional likelihood of the gold paths with AdaGrad. Training is deterministic."""
    model = Model(
        np.zeros((FEATURE_SLOTS, n_labels), np.float32),
        np.zeros((n_labels, n_labels), np.float32),
    )
    accumulators = Model(*(np.full_like(params, _PRIOR_GRADIENT) for params in model))
    batches = [batch for batch in batches if len(batch.labels)]
    for batch in batches * _EPOCHS:
        features = batch.segments.features
        segment_grad, transition_grad = _compute_gradient(model, batch)
        slots, inverse = np.unique(features.ravel(), return_inverse=True)
        slot_grad = np.column_stack(
            [
                np.bincount(inverse, np.repeat(grad, features.shape[1]))
                for grad in segment_grad.T
            ]
        )
        for params, sum_squares, rows, gradient in zip(
            model, accumulators, (slots, slice(None)), (slot_grad, transition_grad)
        ):
            sum_squares[rows] += gradient**2
            params[rows] -= _LEARNING_RATE * gradient / np.sqrt(sum_squares[rows])
    return model


def viterbi_decode(
    model: Model, blocks: Iterable[Segments]
) -> list[tuple[int, int, int]]:
    """Return the (start, end, label) segments of the highest-scoring path, using the Viterbi algorithm.

    A segment that scores below 0 even with the best transitions is worse than outside tokens. Pruning these
    block by block keeps the result exact and leaves few segments in memory, even for long sequences.
    """
    gains = np.maximum(model.transitions, 0)
    max_gain = gains.max(axis=0) + gains.max(axis=1)
    segments_by_start = defaultdict(list)
    for block in blocks:
        scores = _scores(model, block)
        for row, label in np.argwhere(scores + max_gain > 0).tolist():
            start = int(block.starts[row])
            segments_by_start[start].append(
                (start + int(block.lengths[row]), label, float(scores[row, label]))
            )

    # A path is (score, last segment, previous path). ``best`` is the best path ending before the current position.
    best = (0.0, None, None)
    paths_by_end = defaultdict(list)
    for pos in sorted(
        {
            *segments_by_start,
            *(end for segments in segments_by_start.values() for end, _, _ in segments),
        }
    ):
        adjacent_paths = paths_by_end.pop(pos, [])
        for end, label, score in segments_by_start.get(pos, ()):
            candidates = [
                (best[0], best),
                *(
                    (p[0] + model.transitions[p[1][2], label], p)
                    for p in adjacent_paths
                ),
            ]
            prefix_score, prev_path = max(
                candidates, key=lambda candidate: candidate[0]
            )
            paths_by_end[end].append(
                (float(prefix_score) + score, (pos, end, label), prev_path)
            )
        best = max([best, *adjacent_paths], key=lambda path: path[0])

    segments = []
    while best[1]:
        _, segment, best = best
        segments.append(segment)
    return segments[::-1]


def compute_marginals(
    model: Model, segments: Segments, sequence_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-segment label probabilities and expected transition counts, using forward-backward."""
    seq_idx = np.searchsorted(sequence_starts, segments.starts, "right") - 1
    positions = segments.starts - sequence_starts[seq_idx]
    steps = positions.max() + segments.lengths.max()
    max_len = segments.lengths.max()
    n_labels = len(model.transitions)
    potentials = np.zeros((steps, max_len, len(sequence_starts), n_labels))
    potentials[positions, segments.lengths - 1, seq_idx] = np.exp(
        _scores(model, segments), dtype=np.float64
    )
    exp_transitions = np.exp(model.transitions, dtype=np.float64)

    # Forward pass: total weight of the paths up to a position that end a segment, start one, or end outside.
    alpha_end, alpha_start = (
        np.zeros((steps + max_len + 1, *potentials.shape[2:])) for _ in range(2)
    )
    alpha_outside = np.ones((len(sequence_starts), 1))
    for t in range(steps):
        alpha_start[t] = alpha_outside + alpha_end[t] @ exp_transitions
        alpha_end[t + 1 : t + 1 + max_len] += alpha_start[t] * potentials[t]
        alpha_outside = alpha_outside + alpha_end[t].sum(axis=1, keepdims=True)
    normalizer = alpha_outside + alpha_end[steps].sum(axis=1, keepdims=True)

    # Backward pass: total weight of the suffixes that follow a segment, start with one, or follow an outside token.
    beta_end = np.ones_like(alpha_end)
    beta_start = np.zeros_like(alpha_end)
    beta_outside = np.ones_like(alpha_outside)
    for t in reversed(range(steps)):
        beta_start[t] = (potentials[t] * beta_end[t + 1 : t + 1 + max_len]).sum(axis=0)
        beta_end[t] = beta_outside + beta_start[t] @ exp_transitions.T
        beta_outside = beta_outside + beta_start[t].sum(axis=1, keepdims=True)

    segment_potentials = potentials[positions, segments.lengths - 1, seq_idx]
    unnormalized = (
        alpha_start[positions, seq_idx]
        * segment_potentials
        * beta_end[positions + segments.lengths, seq_idx]
    )
    return unnormalized / normalizer[seq_idx], exp_transitions * np.einsum(
        "tsj,tsk->jk", alpha_end / normalizer, beta_start
    )


def _scores(model: Model, segments: Segments) -> np.ndarray:
    return model.weights[segments.features.T].sum(axis=0)


def _compute_gradient(
    model: Model, batch: TrainingBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected minus observed counts for each (segment, label) pair and each transition."""
    segment_grad, transition_grad = compute_marginals(
        model, batch.segments, batch.sequence_starts
    )
    gold_idx = np.flatnonzero(batch.labels >= 0)
    labels = batch.labels[gold_idx]
    starts = batch.segments.starts[gold_idx]
    segment_grad[gold_idx, labels] -= 1
    is_adjacent = (starts + batch.segments.lengths[gold_idx])[:-1] == starts[1:]
    is_adjacent &= ~np.isin(starts[1:], batch.sequence_starts)
    np.subtract.at(
        transition_grad, (labels[:-1][is_adjacent], labels[1:][is_adjacent]), 1
    )
    return segment_grad, transition_grad
