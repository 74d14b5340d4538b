"""A NumPy bidirectional LSTM with backpropagation, for batches of variable-length sequences.

Sequences are packed into one matrix with a row per element. They are processed in descending order of length, so
each time step operates on a prefix of the previous step's state and no padding is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from pulsegrid.llm.arrays import counts_to_offsets
from pulsegrid.llm.optimizer import sigmoid


def time_steps(lengths: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the row indices read at each time step, for the forward and backward directions."""
    order = np.argsort(-lengths, kind="stable")
    offsets = counts_to_offsets(lengths)
    first_rows = offsets[order]
    last_rows = offsets[order + 1] - 1
    batch_sizes = np.searchsorted(
        -lengths[order], -np.arange(lengths.max(initial=0))
    ).tolist()
    return [first_rows[:n] + step for step, n in enumerate(batch_sizes)], [
        last_rows[:n] - step for step, n in enumerate(batch_sizes)
    ]


@dataclass(frozen=True)
class Lstm:
    """A unidirectional LSTM. Weight columns are ordered: input gate, forget gate, output gate, cell candidate."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> Lstm:
        weights = (
            rng.normal(0, fan_in**-0.5, (fan_in, 4 * hidden_size)).astype(np.float32)
            for fan_in in (input_size, hidden_size)
        )
        return cls(*weights, np.repeat(np.float32([0, 1, 0, 0]), hidden_size))

    def forward(
        self, inputs: np.ndarray, steps: list[np.ndarray], cache: list | None = None
    ) -> np.ndarray:
        """Return the hidden state for each row. If given, ``cache`` collects the activations for ``backward``."""
        hidden_size = len(self.state_weights)
        input_proj = inputs @ self.input_weights + self.bias
        states = np.empty((len(inputs), hidden_size), inputs.dtype)
        state = cell = np.zeros(
            (len(steps[0]) if steps else 0, hidden_size), inputs.dtype
        )
        for rows in steps:
            prev_state = state[: len(rows)]
            prev_cell = cell[: len(rows)]
            preactivation = input_proj[rows] + prev_state @ self.state_weights
            gates = sigmoid(preactivation[:, : 3 * hidden_size])
            candidate = np.tanh(preactivation[:, 3 * hidden_size :])
            cell = (
                gates[:, hidden_size : 2 * hidden_size] * prev_cell
                + gates[:, :hidden_size] * candidate
            )
            tanh_cell = np.tanh(cell)
            states[rows] = state = gates[:, 2 * hidden_size :] * tanh_cell
            if cache is not None:
                cache.append((rows, prev_state, prev_cell, gates, candidate, tanh_cell))
        return states

    def backward(
        self, inputs: np.ndarray, cache: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Backpropagate ``d_states`` through time and return the gradients of the inputs and the three parameters."""
        hidden_size = len(self.state_weights)
        d_input_proj = np.empty((len(inputs), 4 * hidden_size), inputs.dtype)
        prev_states = np.empty_like(d_states)
        d_state_next, d_cell_next = np.zeros(
            (2, len(cache[0][0]), hidden_size), inputs.dtype
        )
        for rows, prev_state, prev_cell, gates, candidate, tanh_cell in reversed(cache):
            active = slice(len(rows))
            d_state = d_states[rows] + d_state_next[active]
            d_cell = d_cell_next[active] + d_state * gates[:, 2 * hidden_size :] * (
                1 - tanh_cell**2
            )
            d_gates = np.concatenate(
                [d_cell * candidate, d_cell * prev_cell, d_state * tanh_cell], axis=1
            )
            d_candidate = d_cell * gates[:, :hidden_size] * (1 - candidate**2)
            d_input_proj[rows] = d_preactivation = np.concatenate(
                [d_gates * gates * (1 - gates), d_candidate], axis=1
            )
            d_state_next[active], d_cell_next[active] = (
                d_preactivation @ self.state_weights.T,
                d_cell * gates[:, hidden_size : 2 * hidden_size],
            )
            prev_states[rows] = prev_state
        return d_input_proj @ self.input_weights.T, [
            inputs.T @ d_input_proj,
            prev_states.T @ d_input_proj,
            d_input_proj.sum(axis=0),
        ]
