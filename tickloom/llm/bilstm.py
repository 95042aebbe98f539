"""A NumPy bidirectional LSTM for sequence labelling, including its backward pass."""

from __future__ import annotations

import math

import numpy as np

from tickloom.llm.arrays import lengths_to_offsets, ranges


class BiLstm:
    """An input layer, one LSTM per direction, and a logistic output over all three. `weights` is one flat vector."""

    def __init__(
        self,
        input_size: int,
        embedding_size: int,
        hidden_size: int,
        weights: np.ndarray | None = None,
    ) -> None:
        self.sizes = input_size, embedding_size, hidden_size
        shapes = [
            (input_size, embedding_size),
            (embedding_size,),
            (2, embedding_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, 1, 4 * hidden_size),
            (embedding_size,),
            (2, hidden_size, 1),
            (1,),
        ]
        ends = np.cumsum([math.prod(shape) for shape in shapes])
        self.weights = np.zeros(ends[-1], np.float32) if weights is None else weights
        params = [
            param.reshape(shape)
            for param, shape in zip(np.split(self.weights, ends[:-1]), shapes)
        ]
        (
            self.embedding,
            self.embedding_bias,
            self.entering,
            self.recurrent,
            self.gate_bias,
        ) = params[:5]
        self.direct, self.leaving, self.bias = params[5:]

    def randomised(self, rng: np.random.Generator) -> BiLstm:
        """Return a randomly initialised network of the same shape, with the forget gate biases set to 1."""
        network = BiLstm(
            *self.sizes,
            rng.normal(0, 0.1, len(self.weights)).astype(self.weights.dtype),
        )
        network.embedding *= 0.3
        np.split(network.gate_bias, 4, axis=2)[1][:] = 1.0
        return network

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.maximum(features @ self.embedding + self.embedding_bias, 0)

    def logits(
        self, embeddings: np.ndarray, lengths: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Return a logit per element of the concatenated sequences. `tape` records activations for backpropagation."""
        hidden_size = self.sizes[2]
        outputs = np.zeros((2, len(embeddings)), embeddings.dtype)
        hidden = cell = np.zeros((2, len(lengths), hidden_size), embeddings.dtype)
        for indices in _timestep_indices(lengths):
            prev_hidden = hidden[:, : indices.shape[1]]
            prev_cell = cell[:, : indices.shape[1]]
            gates = np.tanh(
                embeddings[indices] @ self.entering
                + prev_hidden @ self.recurrent
                + self.gate_bias
            )
            gates[..., : 3 * hidden_size] = 0.5 * gates[..., : 3 * hidden_size] + 0.5
            input_gate, forget_gate, output_gate, candidate = (
                gates[..., i * hidden_size : (i + 1) * hidden_size] for i in range(4)
            )
            cell = forget_gate * prev_cell + input_gate * candidate
            tanh_cell = np.tanh(cell)
            hidden = output_gate * tanh_cell
            outputs[[[0], [1]], indices] = (hidden @ self.leaving)[..., 0]
            if tape is not None:
                tape.append(
                    (
                        indices,
                        prev_hidden,
                        hidden,
                        prev_cell,
                        tanh_cell,
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                    )
                )
        return outputs.sum(axis=0) + embeddings @ self.direct + self.bias

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the summed cross-entropy. Elements labelled NaN provide context but add no loss."""
        embeddings, tape = self.embed(features), []
        d_logits = np.nan_to_num(
            0.5 * np.tanh(0.5 * self.logits(embeddings, lengths, tape)) + 0.5 - labels
        )
        d_hidden_next, d_cell_next = np.zeros(
            (2, 2, len(lengths), self.sizes[2]), embeddings.dtype
        )
        recurrent_t = self.recurrent.mT.copy()
        output_weights_t = self.leaving.mT
        d_gates_by_step = []
        for (
            indices,
            _,
            _,
            prev_cell,
            tanh_cell,
            input_gate,
            forget_gate,
            output_gate,
            candidate,
        ) in reversed(tape):
            active = slice(indices.shape[1])
            d_hidden = (
                d_hidden_next[:, active] + d_logits[indices, None] * output_weights_t
            )
            d_cell = d_cell_next[:, active] + d_hidden * output_gate * (
                1 - tanh_cell**2
            )
            d_gates = [
                2 * d_cell * candidate * input_gate * (1 - input_gate),
                2 * d_cell * prev_cell * forget_gate * (1 - forget_gate),
                2 * d_hidden * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ]
            d_gates_by_step.append(np.concatenate(d_gates, axis=2))
            d_hidden_next[:, active], d_cell_next[:, active] = (
                d_gates_by_step[-1] @ recurrent_t,
                d_cell * forget_gate,
            )

        indices, prev_hidden, hidden = (
            np.concatenate([step[i] for step in tape], axis=1) for i in range(3)
        )
        d_gates = np.concatenate(d_gates_by_step[::-1], axis=1)
        d_embeddings = d_logits[:, None] * self.direct
        for direction in range(2):
            d_embeddings[indices[direction]] += (
                d_gates[direction] @ self.entering[direction].T
            )
        d_embeddings *= embeddings > 0
        grads = [
            features.T @ d_embeddings,
            d_embeddings.sum(axis=0),
            embeddings[indices].mT @ d_gates,
            prev_hidden.mT @ d_gates,
            d_gates.sum(axis=1),
            d_logits @ embeddings,
            hidden.mT @ d_logits[indices, None],
            d_logits.sum(),
        ]
        return np.concatenate([np.ravel(grad) for grad in grads])


def _timestep_indices(lengths: np.ndarray) -> list[np.ndarray]:
    """Return, per time step, the forward and backward element indices of each active sequence, longest first."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    lengths = lengths[order]
    timesteps = np.arange(lengths.max(initial=0))
    batch_sizes = np.searchsorted(-lengths, -timesteps)
    sequence_ids = ranges(0, batch_sizes)
    positions = np.repeat(timesteps, batch_sizes)
    indices = starts[sequence_ids] + np.stack(
        [positions, lengths[sequence_ids] - 1 - positions]
    )
    return np.split(indices, np.cumsum(batch_sizes), axis=1)[:-1]
