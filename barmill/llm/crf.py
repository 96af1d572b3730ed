"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over batches of sequences.

Every token has one symbol. A label's score at a token is the sum of an emission weight for each symbol
within ``CONTEXT_RADIUS`` positions and a transition weight from the previous label. Sequences are packed in
time-major order, longest first, so each step of a recursion is vectorised over all active sequences.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from barmill.llm.arrays import offsets_of, parent_indices, concat_ranges

CONTEXT_RADIUS = 3
# Pads both ends of a sequence. Real symbols start at 1.
PADDING_SYMBOL = 0

_FORBIDDEN_SCORE = -1e4


class Lattice:
    """Packed sequences. The n-th packed token has input index ``tokens[n]`` and context ``features[:, n]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        batch_sizes = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        step_offsets = offsets_of(batch_sizes)
        sequence_ids = longest_first[concat_ranges(0, batch_sizes)]
        self.tokens = offsets[sequence_ids] + parent_indices(step_offsets)

        padded = np.insert(symbols, np.repeat(offsets, CONTEXT_RADIUS), PADDING_SYMBOL)
        positions = self.tokens + CONTEXT_RADIUS * sequence_ids
        self.features = np.stack(
            [
                padded[offset:].take(positions)
                for offset in range(2 * CONTEXT_RADIUS + 1)
            ]
        )

        starts, batch_sizes = step_offsets.tolist(), batch_sizes.tolist()
        self.first = slice(0, batch_sizes[0] if batch_sizes else 0)
        # Aligned (previous, current) token slices for each time step after the first.
        self.steps = [
            (slice(prev_start, prev_start + count), slice(start, start + count))
            for prev_start, start, count in zip(starts, starts[1:], batch_sizes[1:])
        ]


class Crf(NamedTuple):
    """CRF weights: ``emission[offset, symbol, label]``, ``transition[previous, label]`` and ``opening[label]``."""

    emission: np.ndarray
    transition: np.ndarray
    opening: np.ndarray

    def viterbi(self, lattice: Lattice) -> np.ndarray:
        """Return the labels of each sequence's best path, in input token order. Ties go to the lowest label."""
        best_scores = np.ascontiguousarray(self.scores(lattice).T)
        transitions = self.transition[:, :, None]
        for prev, curr in lattice.steps:
            best_scores[:, curr] += (best_scores[:, None, prev] + transitions).max(
                axis=0
            )

        path = np.empty(len(lattice.tokens), np.int64)
        is_last = np.ones(len(path), bool)
        for prev, _ in lattice.steps:
            is_last[prev] = False
        path[is_last] = best_scores[:, is_last].argmax(axis=0)
        for prev, curr in reversed(lattice.steps):
            path[prev] = (
                best_scores[:, prev] + self.transition.take(path[curr], axis=1)
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[lattice.tokens] = path
        return labels

    def scores(self, lattice: Lattice) -> np.ndarray:
        """Return each token's score for each label, excluding transition weights."""
        scores = self.emission[0].take(lattice.features[0], axis=0)
        for weights, symbols in zip(self.emission[1:], lattice.features[1:]):
            scores += weights.take(symbols, axis=0)
        scores[lattice.first] += self.opening
        return scores

    def marginals(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label marginals and expected transition counts using scaled forward-backward."""
        scores = self.scores(lattice).astype(float)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        transitions = np.exp(self.transition.astype(float))
        forward = emissions.copy()
        scale = emissions.sum(axis=1, keepdims=True)
        forward[lattice.first] /= scale[lattice.first]
        for prev, curr in lattice.steps:
            forward[curr] *= forward[prev] @ transitions
            scale[curr] = forward[curr].sum(axis=1, keepdims=True)
            forward[curr] /= scale[curr]

        backward = np.ones_like(forward)
        expected = np.zeros_like(transitions)
        for prev, curr in reversed(lattice.steps):
            message = emissions[curr] * backward[curr] / scale[curr]
            backward[prev] = message @ transitions.T
            expected += forward[prev].T @ message
        return forward * backward, expected * transitions


def fit_crf(
    lattice: Lattice,
    labels: np.ndarray,
    symbol_count: int,
    allowed: np.ndarray,
    steps: int = 60,
    decay: float = 0.05,
) -> Crf:
    """Fit a CRF to ``labels`` with ``steps`` Rprop iterations and an L2 penalty of ``decay / 2 * sum(weights**2)``.

    Label b may follow label a only where ``allowed[a, b]``, and sequences start as if preceded by label 0.
    """
    label_count = len(allowed)
    one_hot = np.eye(label_count)[labels[lattice.tokens]]
    observed_transitions = sum(
        (one_hot[prev].T @ one_hot[curr] for prev, curr in lattice.steps),
        np.zeros(allowed.shape),
    )
    transition_mask = np.where(allowed, 0, _FORBIDDEN_SCORE).astype(np.float32)
    feature_ids = (
        lattice.features + symbol_count * np.arange(len(lattice.features))[:, None]
    ).ravel()

    def build_model(weights: np.ndarray) -> Crf:
        emission = weights[label_count:].reshape(-1, symbol_count, label_count)
        return Crf(
            emission, weights[:label_count] + transition_mask, transition_mask[0]
        )

    weights = np.zeros(
        (label_count + len(lattice.features) * symbol_count, label_count), np.float32
    )
    step_size = np.full(weights.shape, 0.1)
    prev_sign = np.zeros(weights.shape)
    for _ in range(steps):
        probs, expected_transitions = build_model(weights).marginals(lattice)
        errors = np.tile((probs - one_hot).T, len(lattice.features))
        emission_grad = np.array(
            [
                np.bincount(feature_ids, error, len(weights) - label_count)
                for error in errors
            ]
        )
        grad_sign = np.sign(
            np.vstack((expected_transitions - observed_transitions, emission_grad.T))
            + decay * weights
        )
        sign_flipped = grad_sign * prev_sign < 0
        step_size = np.minimum(
            step_size * np.select([sign_flipped, prev_sign != 0], [0.5, 1.2], 1), 1
        )
        prev_sign = np.where(sign_flipped, 0, grad_sign)
        weights -= prev_sign * step_size
    return build_model(weights)
