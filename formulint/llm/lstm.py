"""A bidirectional LSTM that outputs one logit per sequence element.

Sequences are concatenated into one matrix. Each time step processes only the active sequences, so
no padding is needed and a very long sequence adds no overhead to the others.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from formulint.llm.logistic import sigmoid


class DirectionWeights(NamedTuple):
    """Weights for one LSTM direction. Gates are ordered input, forget, output, candidate."""

    inputs: np.ndarray
    recurrent: np.ndarray
    bias: np.ndarray
    readout: np.ndarray


class _ForwardCache(NamedTuple):
    """Per-element activations from one direction's forward pass."""

    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class BiLstm(NamedTuple):
    """A bidirectional LSTM that sums the readouts of its two directions."""

    onward: DirectionWeights
    backward: DirectionWeights

    @classmethod
    def untrained(cls, n_features: int, units: int, rng: np.random.Generator) -> BiLstm:
        """Initialize with small random weights, a forget gate bias of 1 and a zero readout."""

        def init_direction() -> DirectionWeights:
            weights = (
                rng.normal(0, 0.02, (n_features, 4 * units)),
                rng.normal(0, 0.5 / np.sqrt(units), (units, 4 * units)),
                np.repeat([0.0, 1.0, 0.0, 0.0], units),
                np.zeros(units),
            )
            return DirectionWeights(*(array.astype(np.float32) for array in weights))

        return cls(init_direction(), init_direction())

    def logits(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return one logit per row of ``inputs``, which holds sequences of the given lengths."""
        passes = zip(self, _time_steps(lengths))
        return sum(
            _read(weights, inputs, steps).states @ weights.readout
            for weights, steps in passes
        )

    def gradients(
        self, inputs: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> BiLstm:
        """Compute the gradient of the mean log loss by backpropagation through time."""
        time_steps = _time_steps(lengths)
        caches = [
            _read(weights, inputs, steps) for weights, steps in zip(self, time_steps)
        ]
        logits = sum(
            cache.states @ weights.readout for weights, cache in zip(self, caches)
        )
        d_logits = (sigmoid(logits) - labels) / len(labels)
        return BiLstm(
            *(
                _backpropagate(*args, inputs, d_logits)
                for args in zip(self, caches, time_steps)
            )
        )

    def train(
        self, batches: Iterable[tuple], n_steps: int, learning_rate: float = 0.02
    ) -> None:
        """Train in place with Adam and linear learning rate decay.

        Each batch is a tuple of arguments for ``gradients``.
        """
        params = [*self.onward, *self.backward]
        first_moments, second_moments = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step, batch in zip(range(1, n_steps + 1), batches):
            grads = [grad for direction in self.gradients(*batch) for grad in direction]
            step_size = (
                learning_rate
                * (1 - (step - 1) / n_steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for param, grad, m, v in zip(params, grads, first_moments, second_moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)


def _time_steps(lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the forward and backward row indices for each time step, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    ends, lengths = np.cumsum(lengths)[order], lengths[order]
    batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    forward = [
        ends[:count] - lengths[:count] + t for t, count in enumerate(batch_sizes)
    ]
    return forward, [ends[:count] - 1 - t for t, count in enumerate(batch_sizes)]


def _read(
    weights: DirectionWeights, inputs: np.ndarray, steps: list[np.ndarray]
) -> _ForwardCache:
    units = len(weights.readout)
    gates = inputs @ weights.inputs + weights.bias
    cells, states = np.zeros((2, len(inputs), units), gates.dtype)
    cell = state = np.zeros_like(cells)
    for rows in steps:
        step_gates = gates[rows] + state[: len(rows)] @ weights.recurrent
        step_gates[:, : 3 * units] = sigmoid(step_gates[:, : 3 * units])
        step_gates[:, 3 * units :] = np.tanh(step_gates[:, 3 * units :])
        input_gate, forget_gate, output_gate, candidate = _split_gates(step_gates)
        cell = forget_gate * cell[: len(rows)] + input_gate * candidate
        state = output_gate * np.tanh(cell)
        gates[rows], cells[rows], states[rows] = step_gates, cell, state
    return _ForwardCache(gates, cells, states)


def _backpropagate(
    weights: DirectionWeights,
    cache: _ForwardCache,
    steps: list[np.ndarray],
    inputs: np.ndarray,
    d_logits: np.ndarray,
) -> DirectionWeights:
    prev_cells, prev_states, d_cells = np.zeros(
        (3, *cache.cells.shape), cache.cells.dtype
    )
    prev_steps = [rows[: len(next_rows)] for rows, next_rows in zip(steps, steps[1:])]
    for rows, prev_rows in zip(steps[1:], prev_steps):
        prev_cells[rows], prev_states[rows] = (
            cache.cells[prev_rows],
            cache.states[prev_rows],
        )

    input_gate, forget_gate, output_gate, candidate = _split_gates(cache.gates)
    tanh_cells = np.tanh(cache.cells)
    d_state_d_cell = output_gate * (1 - tanh_cells**2)
    d_gates = np.hstack(
        [
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ]
    )
    d_states = np.outer(d_logits, weights.readout)
    for rows, prev_rows in reversed(list(zip(steps, [None, *prev_steps]))):
        d_state = d_states[rows]
        d_cell = d_cells[rows] + d_state * d_state_d_cell[rows]
        d_gates[rows] *= np.hstack([d_cell, d_cell, d_state, d_cell])
        if prev_rows is not None:
            d_cells[prev_rows] = d_cell * forget_gate[rows]
            d_states[prev_rows] += d_gates[rows] @ weights.recurrent.T
    return DirectionWeights(
        inputs.T @ d_gates,
        prev_states.T @ d_gates,
        d_gates.sum(axis=0),
        d_logits @ cache.states,
    )


def _split_gates(gates: np.ndarray) -> np.ndarray:
    return gates.reshape(len(gates), 4, gates.shape[1] // 4).swapaxes(0, 1)
