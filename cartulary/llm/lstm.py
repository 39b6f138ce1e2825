"""A NumPy bidirectional LSTM for binary sequence labelling.

A batch is one concatenated feature matrix plus the sequence lengths. Sequences are packed by descending
length, so each timestep is one matrix multiplication over the active sequences and no padding is needed.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np

from cartulary.llm.words import lengths_to_offsets, concat_ranges


class SequenceLabeller:
    """A dense input layer, forward and backward LSTMs, and a logistic output layer over all three outputs."""

    def __init__(self, input_size: int, width: int = 32, seed: int = 0):
        rng = np.random.default_rng(seed)

        def init_weights(fan_in: int, fan_out: int) -> np.ndarray:
            return (
                rng.standard_normal((fan_in, fan_out)) / np.sqrt(fan_in + fan_out)
            ).astype(np.float32)

        # Gates are concatenated as input, forget, output, candidate. The forget gate bias is initialised to 1.
        gate_bias = np.repeat(np.float32([0, 1, 0, 0]), width)
        self.weights = {
            "embed": init_weights(input_size, width),
            "embed_bias": np.zeros(width, np.float32),
        }
        for direction in ("onward", "backward"):
            self.weights |= {
                direction: init_weights(2 * width, 4 * width),
                f"{direction}_bias": gate_bias.copy(),
            }
        self.weights |= {
            "out": init_weights(3 * width, 1),
            "out_bias": np.zeros(1, np.float32),
        }

    def predict(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the predicted probability for each sequence element."""
        return self._forward(features, lengths)[0]

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
        num_steps: int,
        learning_rate: float = 0.02,
    ) -> None:
        """Train on (features, lengths, labels) batches using Adam with linear learning rate decay."""
        first_moments, second_moments = (
            {name: np.zeros_like(value) for name, value in self.weights.items()}
            for _ in range(2)
        )
        for step, batch in zip(range(1, num_steps + 1), batches):
            step_size = (
                learning_rate
                * (1 - step / (num_steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*batch).items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-4)
                )

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss using backpropagation through time."""
        probabilities, hidden, passes = self._forward(features, lengths)
        grad_logits = ((probabilities - labels) / len(labels))[:, None]
        grads = {"out": hidden.T @ grad_logits, "out_bias": grad_logits.sum(axis=0)}
        grad_embedded, *grad_states = np.hsplit(grad_logits @ self.weights["out"].T, 3)
        for (direction, lstm_pass), grad_state in zip(passes.items(), grad_states):
            grad_inputs, grads[direction], grads[f"{direction}_bias"] = (
                lstm_pass.gradients(grad_state)
            )
            grad_embedded = grad_embedded + grad_inputs
        grad_embedded *= 1 - np.hsplit(hidden, 3)[0] ** 2
        return grads | {
            "embed": features.T @ grad_embedded,
            "embed_bias": grad_embedded.sum(axis=0),
        }

    def _forward(self, features: np.ndarray, lengths: np.ndarray) -> tuple:
        embedded = np.tanh(
            features @ self.weights["embed"] + self.weights["embed_bias"]
        )
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        seq_lengths = lengths.repeat(lengths)
        passes = {
            direction: _DirectionalPass(
                embedded,
                timesteps,
                seq_lengths,
                self.weights[direction],
                self.weights[f"{direction}_bias"],
            )
            for direction, timesteps in (
                ("onward", positions),
                ("backward", seq_lengths - 1 - positions),
            )
        }
        hidden = np.hstack(
            [embedded, *(lstm_pass.states() for lstm_pass in passes.values())]
        )
        return (
            _sigmoid(hidden @ self.weights["out"] + self.weights["out_bias"])[:, 0],
            hidden,
            passes,
        )


class _DirectionalPass:
    """One direction of the LSTM. Rows are sorted by timestep, then by descending sequence length."""

    def __init__(
        self,
        inputs: np.ndarray,
        timesteps: np.ndarray,
        lengths: np.ndarray,
        weights: np.ndarray,
        bias,
    ):
        self._order = np.lexsort((-lengths, timesteps))
        self._inputs = inputs[self._order]
        self._width = inputs.shape[1]
        self._from_input, self._from_state = np.vsplit(weights, 2)
        offsets = lengths_to_offsets(np.bincount(timesteps)).tolist()
        step_slices = [slice(start, end) for start, end in pairwise(offsets)]
        prev_slices = [
            None,
            *(
                slice(prev_rows.start, prev_rows.start + rows.stop - rows.start)
                for prev_rows, rows in pairwise(step_slices)
            ),
        ]
        self._steps = list(zip(step_slices, prev_slices))
        self._gates = self._inputs @ self._from_input + bias
        self._cells, self._states = np.zeros_like(self._inputs), np.zeros_like(
            self._inputs
        )
        for rows, prev_rows in self._steps:
            gates = self._gates[rows]
            if prev_rows:
                gates += self._states[prev_rows] @ self._from_state
            gates[:, : -self._width] = _sigmoid(gates[:, : -self._width])
            gates[:, -self._width :] = np.tanh(gates[:, -self._width :])
            input_gate, forget_gate, output_gate, candidate = self._split(gates)
            self._cells[rows] = input_gate * candidate + (
                forget_gate * self._cells[prev_rows] if prev_rows else 0
            )
            self._states[rows] = output_gate * np.tanh(self._cells[rows])

    def states(self) -> np.ndarray:
        """Return the hidden states in the original input order."""
        return self._unordered(self._states)

    def gradients(
        self, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Backpropagate the hidden state gradients and return the input, weight and bias gradients."""
        grad_states = grad_states[self._order]
        grad_cells = np.zeros_like(self._cells)
        grad_gates = np.zeros_like(self._gates)
        prev_states = np.zeros_like(self._states)
        for rows, prev_rows in reversed(self._steps):
            input_gate, forget_gate, output_gate, candidate = self._split(
                self._gates[rows]
            )
            grad_input_gate, grad_forget_gate, grad_output_gate, grad_candidate = (
                self._split(grad_gates[rows])
            )
            tanh_cell = np.tanh(self._cells[rows])
            grad_cell = grad_cells[rows] + grad_states[rows] * output_gate * (
                1 - tanh_cell**2
            )
            grad_input_gate[:] = grad_cell * candidate * input_gate * (1 - input_gate)
            grad_output_gate[:] = (
                grad_states[rows] * tanh_cell * output_gate * (1 - output_gate)
            )
            grad_candidate[:] = grad_cell * input_gate * (1 - candidate**2)
            if prev_rows:
                grad_forget_gate[:] = (
                    grad_cell * self._cells[prev_rows] * forget_gate * (1 - forget_gate)
                )
                grad_cells[prev_rows], prev_states[rows] = (
                    grad_cell * forget_gate,
                    self._states[prev_rows],
                )
                grad_states[prev_rows] += grad_gates[rows] @ self._from_state.T
        grad_weights = np.hstack([self._inputs, prev_states]).T @ grad_gates
        return (
            self._unordered(grad_gates @ self._from_input.T),
            grad_weights,
            grad_gates.sum(axis=0),
        )

    def _split(self, gates: np.ndarray) -> np.ndarray:
        return gates.reshape(len(gates), 4, self._width).swapaxes(0, 1)

    def _unordered(self, rows: np.ndarray) -> np.ndarray:
        restored = np.empty_like(rows)
        restored[self._order] = rows
        return restored


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
