"""A small bidirectional LSTM for binary sequence labeling.

Sequences are concatenated row-wise in one matrix and processed as a packed batch, longest first.
Each timestep computes both directions, and no padding or truncation is needed.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from daybook.llm.batches import lengths_to_offsets


class _ForwardCache(NamedTuple):
    """Indices and activations from the forward pass, per direction and in timestep order."""

    order: np.ndarray
    steps: list[slice]
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray


class BiLstm:
    """A ReLU embedding and forward and backward LSTMs, all three feeding one logit per item."""

    def __init__(
        self, input_dim: int, embedding_dim: int = 48, hidden: int = 24, seed: int = 0
    ):
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) * 0.1).astype(np.float32)

        self.hidden = hidden
        self.weights = {
            "embed": init_weights(input_dim, embedding_dim),
            "embed_bias": init_weights(embedding_dim),
            "input": init_weights(2, embedding_dim, 4 * hidden),
            "recurrent": init_weights(2, hidden, 4 * hidden),
            "gate_bias": init_weights(2, 1, 4 * hidden),
            "from_embedding": init_weights(embedding_dim),
            "from_state": init_weights(2, hidden, 1),
            "bias": init_weights(1),
        }
        # Gate order: input, forget, output, candidate. Bias the forget gate to retain cell state.
        self.weights["gate_bias"][..., hidden : 2 * hidden] += 1

    def embed(self, features: np.ndarray) -> np.ndarray:
        """Project feature rows to embeddings. The rows need not form complete sequences."""
        return np.maximum(
            features @ self.weights["embed"] + self.weights["embed_bias"], 0
        )

    def logits(self, embedded: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return the positive-class logit for each row of complete, embedded sequences."""
        return self._logits(embedded, self._read(embedded, lengths))

    def fit(
        self, batches: Iterator[tuple], steps: int, learning_rate: float = 0.02
    ) -> None:
        """Train on ``(features, lengths, labels)`` batches with AdamW and learning rate decay."""
        exp_avg = {name: np.zeros_like(value) for name, value in self.weights.items()}
        exp_avg_sq = {
            name: np.zeros_like(value) for name, value in self.weights.items()
        }
        for step, batch in zip(range(1, steps + 1), batches):
            step_size = learning_rate * (1 - step / (steps + 1))
            for name, gradient in self.gradients(*batch).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
                denom = np.sqrt(exp_avg_sq[name] / (1 - 0.99**step)) + 1e-6
                update = (
                    exp_avg[name] / (1 - 0.9**step) / denom + 0.1 * self.weights[name]
                )
                self.weights[name] -= step_size * update

    def gradients(
        self, features: np.ndarray, lengths: Sequence[int], labels: np.ndarray
    ) -> dict:
        """Compute gradients of the mean cross-entropy loss by backpropagation through time.

        Items with a NaN label are masked from the loss but still provide context.
        """
        weights = self.weights
        embedded = self.embed(features)
        cache = self._read(embedded, lengths)
        d_logits = np.nan_to_num(
            _sigmoid(self._logits(embedded, cache)) - labels
        ) / len(labels)
        d_packed_logits = d_logits[cache.order][..., None]
        d_states = d_packed_logits * weights["from_state"].mT
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.empty_like(cache.gates)
        d_recurrent = np.zeros_like(weights["recurrent"])

        for step, prev_step in pairwise([*reversed(cache.steps), None]):
            prev = prev_step and slice(
                prev_step.start, prev_step.start + step.stop - step.start
            )
            i_gate, f_gate, o_gate, candidate = self._split(cache.gates[:, step])
            tanh_cell = np.tanh(cache.cells[:, step])
            d_cell = d_cells[:, step] + d_states[:, step] * o_gate * (1 - tanh_cell**2)
            d_i_gate, d_f_gate, d_o_gate, d_candidate = self._split(d_gates[:, step])
            d_i_gate[:] = d_cell * candidate * i_gate * (1 - i_gate)
            d_f_gate[:] = (
                d_cell * cache.cells[:, prev] * f_gate * (1 - f_gate) if prev else 0
            )
            d_o_gate[:] = d_states[:, step] * tanh_cell * o_gate * (1 - o_gate)
            d_candidate[:] = d_cell * i_gate * (1 - candidate**2)
            if prev:
                d_cells[:, prev] = d_cell * f_gate
                d_states[:, prev] += d_gates[:, step] @ weights["recurrent"].mT
                d_recurrent += cache.states[:, prev].mT @ d_gates[:, step]

        d_embedded = np.outer(d_logits, weights["from_embedding"])
        for rows, d_input in zip(cache.order, d_gates @ weights["input"].mT):
            d_embedded[rows] += d_input
        d_embedded *= embedded > 0
        return {
            "embed": features.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
            "input": embedded[cache.order].mT @ d_gates,
            "recurrent": d_recurrent,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "from_embedding": d_logits @ embedded,
            "from_state": cache.states.mT @ d_packed_logits,
            "bias": d_logits.sum(keepdims=True),
        }

    def _read(self, embedded: np.ndarray, lengths: Sequence[int]) -> _ForwardCache:
        order, steps = _build_timestep_indices(np.asarray(lengths, np.int64))
        gates = embedded[order] @ self.weights["input"] + self.weights["gate_bias"]
        cells, states = np.empty((2, *order.shape, self.hidden), gates.dtype)
        cell = state = np.zeros((2, len(lengths), self.hidden), gates.dtype)
        for step in steps:
            batch_size = step.stop - step.start
            step_gates = gates[:, step]
            step_gates += state[:, :batch_size] @ self.weights["recurrent"]
            step_gates[..., : -self.hidden] = _sigmoid(step_gates[..., : -self.hidden])
            i_gate, f_gate, o_gate, candidate = self._split(step_gates)
            np.tanh(candidate, out=candidate)
            cells[:, step] = cell = f_gate * cell[:, :batch_size] + i_gate * candidate
            states[:, step] = state = o_gate * np.tanh(cell)
        return _ForwardCache(order, steps, gates, cells, states)

    def _logits(self, embedded: np.ndarray, cache: _ForwardCache) -> np.ndarray:
        logits = embedded @ self.weights["from_embedding"] + self.weights["bias"]
        for rows, state_logits in zip(
            cache.order, cache.states @ self.weights["from_state"]
        ):
            logits[rows] += state_logits[:, 0]
        return logits

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        return [gates[..., i * self.hidden : (i + 1) * self.hidden] for i in range(4)]


def _build_timestep_indices(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return row indices in processing order for each direction, and a slice per timestep."""
    offsets = lengths_to_offsets(lengths)
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    step_ids = np.arange(offsets[-1]) - offsets[seq_ids]
    forward = np.lexsort((seq_ids, -lengths[seq_ids], step_ids))
    backward = (offsets[seq_ids + 1] - 1 - step_ids)[forward]
    steps = [
        slice(a, b)
        for a, b in pairwise(lengths_to_offsets(np.bincount(step_ids)).tolist())
    ]
    return np.stack((forward, backward)), steps


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
