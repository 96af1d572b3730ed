"""A small gated recurrent network (Cho et al., 2014) that predicts the next symbol from a fixed vocabulary.

The output is class-factored (Goodman, 2001): one softmax over ``CLASSES`` classes, and one over the
``CLASS_SIZE`` symbols of a class. Activations use softsign, x / (1 + |x|), which is much cheaper than tanh.
Documents are batched into parallel streams and processed one window of time steps at a time. The hidden state
carries across windows and resets only at document boundaries; gradients stop at each window's start (truncated BPTT).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from barmill.llm.arrays import offsets_of

CLASSES = 24
CLASS_SIZE = 16
SYMBOLS = CLASSES * CLASS_SIZE
# End-of-document symbol, also used as the start symbol.
END_SYMBOL = 0
EMBEDDING_DIM = 8
HIDDEN = 16
BPTT_STEPS = 16

_SCORING_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 256


class Network(NamedTuple):
    """GRU weights. Biases are the last column of ``driving`` (input weights) and the last row of each output layer."""

    embedding: np.ndarray
    driving: np.ndarray
    recurrent: np.ndarray
    to_class: np.ndarray
    to_symbol: np.ndarray

    @classmethod
    def initial(cls, counts: np.ndarray, seed: int = 0) -> Network:
        """Initialise a network to approximate the unigram distribution of ``counts``, which must be positive."""
        normal = np.random.default_rng(seed).normal
        shapes = (
            (SYMBOLS, EMBEDDING_DIM),
            (3 * HIDDEN, EMBEDDING_DIM + 1),
            (3 * HIDDEN, HIDDEN),
        )
        output_shapes = (HIDDEN + 1, CLASSES), (CLASSES, HIDDEN + 1, CLASS_SIZE)
        network = cls(
            *(normal(0, 0.3, shape) for shape in shapes),
            *(normal(0, 0.01, shape) for shape in output_shapes),
        )
        counts_by_class = counts.reshape(CLASSES, CLASS_SIZE)
        network.to_class[-1] = np.log(counts_by_class.sum(axis=1) / counts.sum())
        network.to_symbol[:, -1] = np.log(
            counts_by_class / counts_by_class.sum(axis=1, keepdims=True)
        )
        # Spread the update gate biases so that initial time scales range from one word to tens of words.
        network.driving[:HIDDEN, -1] = np.linspace(-8, 2, HIDDEN)
        return network.like(network.flat().astype(np.float32))

    def flat(self) -> np.ndarray:
        return np.concatenate([weights.ravel() for weights in self])

    def like(self, flat: np.ndarray) -> Network:
        """Return a network of the same shape whose weights are views of ``flat``."""
        parts = np.split(flat, np.cumsum([weights.size for weights in self])[:-1])
        return self._make(
            part.reshape(weights.shape) for part, weights in zip(parts, self)
        )


class Window:
    """A forward pass over ``[step, stream]`` symbols from a ``[unit, stream]`` state, cached for the backward pass."""

    def __init__(
        self,
        network: Network,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> None:
        self._network, self._inputs = network, inputs
        self._carried = (inputs != END_SYMBOL).astype(state.dtype)
        self._embedded = np.insert(network.embedding, EMBEDDING_DIM, 1, axis=1).take(
            inputs, axis=0
        )
        self._steps = []
        hidden = np.ones((*inputs.shape, HIDDEN + 1), state.dtype)
        for step, embedded in enumerate(self._embedded):
            prev_state = state * self._carried[step]
            input_proj = network.driving @ embedded.T
            hidden_proj = network.recurrent @ prev_state
            gates, gate_scale = _softsign(
                input_proj[: 2 * HIDDEN] + hidden_proj[: 2 * HIDDEN]
            )
            gates += 1
            gates *= 0.5
            delta, candidate_scale = _softsign(
                input_proj[2 * HIDDEN :] + gates[HIDDEN:] * hidden_proj[2 * HIDDEN :]
            )
            delta -= prev_state
            state = prev_state + gates[:HIDDEN] * delta
            hidden[step, :, :HIDDEN] = state.T
            self._steps.append(
                (
                    prev_state,
                    hidden_proj[2 * HIDDEN :],
                    gates,
                    gate_scale,
                    delta,
                    candidate_scale,
                )
            )
        self.state = state

        # Sort tokens by target class so that each class needs only one matrix multiplication.
        self._order = np.argsort(targets.ravel(), kind="stable")
        self._hidden = hidden.reshape(-1, HIDDEN + 1).take(self._order, axis=0)
        classes, indices_in_class = np.divmod(
            targets.ravel().take(self._order), CLASS_SIZE
        )
        bounds = np.searchsorted(classes, np.arange(CLASSES + 1)).tolist()
        self._of_class = [slice(*pair) for pair in zip(bounds, bounds[1:])]
        logits = np.empty((len(classes), CLASS_SIZE), state.dtype)
        for rows, weights in zip(self._of_class, network.to_symbol):
            np.matmul(self._hidden[rows], weights, out=logits[rows])
        self._class = _Softmax(self._hidden @ network.to_class, classes)
        self._symbol = _Softmax(logits, indices_in_class)

    def log_chances(self) -> np.ndarray:
        """Return the natural log probability of each target."""
        log_probs = np.empty(self._inputs.size, self.state.dtype)
        log_probs[self._order] = self._class.log_chances() + self._symbol.log_chances()
        return log_probs.reshape(self._inputs.shape)

    def gradient(self) -> Network:
        """Return the gradient of the total negative log likelihood, backpropagated through this window."""
        network = self._network
        d_class_logits = self._class.errors()
        d_symbol_logits = self._symbol.errors()
        d_symbol_weights = np.empty_like(network.to_symbol)
        d_hidden_sorted = d_class_logits @ network.to_class[:HIDDEN].T
        for class_id, rows in enumerate(self._of_class):
            d_symbol_weights[class_id] = self._hidden[rows].T @ d_symbol_logits[rows]
            d_hidden_sorted[rows] += (
                d_symbol_logits[rows] @ network.to_symbol[class_id, :HIDDEN].T
            )
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        d_hidden = d_hidden_sorted.take(
            inverse_order.reshape(self._inputs.shape), axis=0
        )

        d_input_weights = np.zeros_like(network.driving)
        d_recurrent_weights = np.zeros_like(network.recurrent)
        d_embedded = np.empty((EMBEDDING_DIM, *self._inputs.shape), self.state.dtype)
        d_gates = np.empty((3 * HIDDEN, self.state.shape[1]), self.state.dtype)
        d_update, d_reset, d_candidate = np.split(d_gates, 3)
        d_state = np.zeros_like(self.state)
        for step in reversed(range(len(self._steps))):
            prev_state, hidden_proj, gates, gate_scale, delta, candidate_scale = (
                self._steps[step]
            )
            d_state += d_hidden[step].T
            d_delta = d_state * gates[:HIDDEN]
            np.multiply(d_delta, np.square(candidate_scale), out=d_candidate)
            np.multiply(d_state, delta, out=d_update)
            np.multiply(d_candidate, hidden_proj, out=d_reset)
            d_gates[: 2 * HIDDEN] *= 0.5 * np.square(gate_scale)
            d_input_weights += d_gates @ self._embedded[step]
            d_embedded[:, step] = network.driving[:, :EMBEDDING_DIM].T @ d_gates
            d_candidate *= gates[HIDDEN:]
            d_recurrent_weights += d_gates @ prev_state.T
            d_state = (
                d_state - d_delta + network.recurrent.T @ d_gates
            ) * self._carried[step]

        inputs = self._inputs.ravel().astype(np.intp)
        d_embedding = np.column_stack(
            [np.bincount(inputs, grad.ravel(), SYMBOLS) for grad in d_embedded]
        )
        return Network(
            d_embedding,
            d_input_weights,
            d_recurrent_weights,
            self._hidden.T @ d_class_logits,
            d_symbol_weights,
        )


class Trainer:
    """Trains a copy of a network with Adam (Kingma and Ba, 2015), making one update per window.

    The learning rate decays with the inverse square root of the update count, including ``prior_updates``.
    """

    def __init__(
        self, network: Network, prior_updates: int = 0, learning_rate: float = 0.03
    ) -> None:
        self._weights = network.flat()
        self.network = network.like(self._weights)
        self._age = prior_updates
        self._rate = learning_rate
        self._mean, self._square = np.zeros(len(self._weights)), np.zeros(
            len(self._weights)
        )
        self.updates = 0

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over concatenated documents, split into streams of equal length."""
        batch_size = int(
            np.clip(len(symbols) // (16 * BPTT_STEPS), 1, _TRAINING_BATCH_SIZE)
        )
        # Pad the last stream by wrapping around to the start of the first.
        targets = np.resize(symbols, (batch_size, -(-len(symbols) // batch_size)))
        for window in _iter_windows(self.network, np.roll(targets, 1), targets):
            gradient = window.gradient().flat() / (batch_size * BPTT_STEPS)
            self.updates += 1
            self._mean += 0.1 * (gradient - self._mean)
            self._square += 0.01 * (gradient**2 - self._square)
            first_moment = self._mean / (1 - 0.9**self.updates)
            second_moment = self._square / (1 - 0.99**self.updates)
            learning_rate = self._rate / np.sqrt(1 + (self._age + self.updates) / 100)
            self._weights -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )


def log_likelihoods(
    network: Network, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's natural log likelihood. Each document stays in one stream to preserve its state."""
    batch_size = int(np.clip(len(symbols) // lengths.max(), 1, _SCORING_BATCH_SIZE))
    stream_heap = [(0, stream_id) for stream_id in range(batch_size)]
    starts = np.empty_like(lengths)
    stream_ids = np.empty_like(lengths)
    for doc_index in np.argsort(-lengths):
        starts[doc_index], stream_ids[doc_index] = stream_heap[0]
        heapq.heapreplace(
            stream_heap,
            (stream_heap[0][0] + int(lengths[doc_index]), stream_heap[0][1]),
        )

    targets = np.full((batch_size, max(stream_heap)[0]), END_SYMBOL, symbols.dtype)
    for doc_symbols, row, start in zip(
        np.split(symbols, offsets_of(lengths)[1:-1]), stream_ids, starts
    ):
        targets[row, start : start + len(doc_symbols)] = doc_symbols
    log_probs = np.empty(targets.shape, network.embedding.dtype)
    for index, window in enumerate(
        _iter_windows(network, np.roll(targets, 1), targets)
    ):
        log_probs[:, index * BPTT_STEPS : (index + 1) * BPTT_STEPS] = (
            window.log_chances().T
        )
    return np.array(
        [
            log_probs[row, start:end].sum(dtype=float)
            for row, start, end in zip(stream_ids, starts, starts + lengths)
        ]
    )


def _iter_windows(
    network: Network, inputs: np.ndarray, targets: np.ndarray
) -> Iterator[Window]:
    """Yield BPTT windows over ``[stream, step]`` symbols, carrying the hidden state from one to the next."""
    state = np.zeros((HIDDEN, len(inputs)), network.embedding.dtype)
    for start in range(0, inputs.shape[1], BPTT_STEPS):
        steps = slice(start, start + BPTT_STEPS)
        window = Window(
            network, inputs[:, steps].T.copy(), targets[:, steps].T.copy(), state
        )
        state = window.state
        yield window


def _softsign(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply x / (1 + |x|) in place. Return the result and the square root of its derivative."""
    scale = np.abs(values)
    scale += 1
    values *= np.reciprocal(scale, out=scale)
    return values, scale


class _Softmax:
    """Softmax without max subtraction: hidden states lie between -1 and 1, which keeps logits far from overflow."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self._cells = np.arange(0, logits.size, logits.shape[1]) + targets
        self._chosen_logits = logits.take(self._cells)
        self._odds = np.exp(logits, out=logits)
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)

    def log_chances(self) -> np.ndarray:
        return self._chosen_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        d_logits = self._odds * np.reciprocal(self._totals)[:, None]
        d_logits.ravel()[self._cells] -= 1
        return d_logits
