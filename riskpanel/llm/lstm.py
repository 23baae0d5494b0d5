"""A small character-level bidirectional LSTM with forward and backward passes.

Gates use hard sigmoid and hard tanh, which cost a tenth as much as the smooth versions and make
it feasible to run the network on every character of a corpus. Arrays are batch-last with both
directions stacked, so each time step takes only a few large vectorized operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class BiLstm(NamedTuple):
    """Model weights. Each step's input is a symbol embedding, a bias of 1 and the hidden state."""

    embeddings: np.ndarray
    gates: np.ndarray
    output: np.ndarray

    @classmethod
    def initial(
        cls, vocab_size: int, width: int, hidden_size: int, num_tags: int, seed: int
    ) -> BiLstm:
        """Initialize random weights with gate biases of 0.5 (input, output) and 0.75 (forget)."""
        normal = np.random.default_rng(seed).standard_normal
        gates = normal((2, 4 * hidden_size, width + 1 + hidden_size), np.float32) * 0.08
        gates[:, :, width] = np.repeat([0.5, 0.75, 0.5, 0], hidden_size)
        output = normal((2, num_tags, 1 + hidden_size), np.float32) * 0.1
        return cls(normal((width, vocab_size), np.float32) * 0.5, gates, output)

    def run(
        self, symbols: np.ndarray, cache: list | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the tag scores and per-step inputs.

        ``symbols`` has shape (sequence length, batch size). If ``cache`` is given, the per-step
        activations needed by :meth:`gradients` are appended to it.
        """
        seq_len, batch_size = symbols.shape
        width = len(self.embeddings)
        hidden_size = self.gates.shape[1] // 4
        dtype = self.gates.dtype.type
        # Store the two directions side by side so that each gate is contiguous in memory.
        buffer = np.empty((seq_len + 1, width + 1 + hidden_size, 2, batch_size), dtype)
        inputs = buffer.swapaxes(1, 2)
        states = buffer[:, width + 1 :]
        inputs[:-1, 0, :width] = self.embeddings.T.take(symbols, axis=0).transpose(
            0, 2, 1
        )
        inputs[:-1, 1, :width] = inputs[-2::-1, 0, :width]
        inputs[:, :, width], states[0] = 1, 0

        gates = np.empty((4 * hidden_size, 2, batch_size), dtype)
        gates_by_direction = gates.swapaxes(0, 1)
        sigmoid_gates = gates[: 3 * hidden_size]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4)
        cell, scratch = np.zeros((2, hidden_size, 2, batch_size), dtype)
        minus_one, zero, one = map(dtype, (-1, 0, 1))
        for step_input, state in zip(inputs, states[1:]):
            np.matmul(self.gates, step_input, out=gates_by_direction)
            sigmoid_gates.clip(zero, one, out=sigmoid_gates)
            candidate.clip(minus_one, one, out=candidate)
            if cache is not None:
                cache.append((gates_by_direction.copy(), cell.swapaxes(0, 1).copy()))
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=scratch)
            np.multiply(output_gate, cell.clip(minus_one, one, out=scratch), out=state)

        scores = self.output[0] @ inputs[1:, 0, width:]
        scores += self.output[1] @ inputs[:0:-1, 1, width:]
        return scores, inputs

    def gradients(
        self, symbols: np.ndarray, inputs: np.ndarray, cache: list, d_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Backpropagate score gradients through a cached forward pass; return weight gradients."""
        width = len(self.embeddings)
        gates, prev_cells = (np.stack(part) for part in zip(*cache))
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        cells = forget_gate * prev_cells + input_gate * candidate
        d_gates = np.concatenate(
            [candidate, prev_cells, cells.clip(-1, 1), input_gate], axis=2
        )
        d_gates *= (gates != 0) & (np.abs(gates) < 1)
        dh_dc = output_gate * (np.abs(cells) < 1)

        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hidden = self.output[:, :, 1:].transpose(0, 2, 1) @ d_scores
        d_inputs, d_cell = np.zeros_like(inputs), 0
        for t in reversed(range(len(symbols))):
            d_state = d_hidden[t] + d_inputs[t + 1, :, width + 1 :]
            d_cell = d_cell + d_state * dh_dc[t]
            d_gates[t] *= np.concatenate([d_cell, d_cell, d_state, d_cell], axis=1)
            d_inputs[t] = self.gates.transpose(0, 2, 1) @ d_gates[t]
            d_cell *= forget_gate[t]

        d_embedded = d_inputs[:-1, 0, :width] + d_inputs[-2::-1, 1, :width]
        vocab_size = self.embeddings.shape[1]
        rows = (row.ravel() for row in d_embedded.transpose(1, 0, 2))
        return (
            np.stack([np.bincount(symbols.ravel(), row, vocab_size) for row in rows]),
            (d_gates @ inputs[:-1].swapaxes(2, 3)).sum(axis=0),
            (d_scores @ inputs[1:, :, width:].swapaxes(2, 3)).sum(axis=0),
        )
