"""Batched inference for linear-chain conditional random fields.

See Lafferty, McCallum and Pereira, "Conditional random fields" (2001). ``emissions`` has one row per token and one
column per tag, with all sequences concatenated; ``transitions[a, b]`` scores the transition from tag a to tag b.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from barcast.llm.batches import lengths_to_offsets, expand_ranges


class PackedSequenceOrder:
    """Time-major token order: the first token of every sequence, then every second token, and so on.

    Sequences are sorted by descending length, so those that continue form a prefix of each time step and no padding
    is needed.
    """

    def __init__(self, lengths: np.ndarray):
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
        self.tokens = lengths_to_offsets(lengths)[
            longest_first[expand_ranges(0, batch_sizes)]
        ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.steps = [
            slice(start, stop)
            for start, stop in pairwise(lengths_to_offsets(batch_sizes).tolist())
        ]

    def moves(self) -> list[tuple[slice, slice]]:
        """Return (predecessor tokens, current tokens) slices for each time step after the first."""
        return [
            (slice(prev_step.start, prev_step.start + step.stop - step.start), step)
            for prev_step, step in pairwise(self.steps)
        ]

    def restore(self, values: np.ndarray) -> np.ndarray:
        restored = np.empty_like(values)
        restored[self.tokens] = values
        return restored


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, order: PackedSequenceOrder
) -> np.ndarray:
    """Return each token's tag on the highest-scoring path through its sequence."""
    scores = np.ascontiguousarray(emissions.take(order.tokens, axis=0).T)
    step_pairs = order.moves()
    for prev_step, step in step_pairs:
        scores[:, step] += (scores[:, None, prev_step] + transitions[:, :, None]).max(
            axis=0
        )
    # The argmax is only valid for the last token of each sequence. Backtrack from there to recover the other tags.
    tags = scores.argmax(axis=0)
    for prev_step, step in reversed(step_pairs):
        tags[prev_step] = (
            scores[:, prev_step] + transitions.take(tags[step], axis=1)
        ).argmax(axis=0)
    return order.restore(tags)


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, order: PackedSequenceOrder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal tag probabilities for each token and the expected transition counts."""
    exp_transitions = np.exp(transitions)
    step_pairs = order.moves()
    exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        order.tokens
    ]
    forward = _normalized(exp_emissions)
    backward = np.ones_like(exp_emissions)
    pair_weights = np.zeros_like(exp_transitions)
    for prev_step, step in step_pairs:
        forward[step] = _normalized(
            forward[prev_step] @ exp_transitions * exp_emissions[step]
        )
    for prev_step, step in reversed(step_pairs):
        weighted_backward = exp_emissions[step] * backward[step]
        unscaled_backward = weighted_backward @ exp_transitions.T
        normalizer = (forward[prev_step] * unscaled_backward).sum(axis=1, keepdims=True)
        pair_weights += (forward[prev_step] / normalizer).T @ weighted_backward
        backward[prev_step] = unscaled_backward / normalizer
    return order.restore(forward * backward), pair_weights * exp_transitions


def _normalized(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
