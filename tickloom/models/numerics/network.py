"""Forward and backward passes of stacked recurrent layers with an affine output head, for one block of windows."""

from __future__ import annotations

import numpy as np

from tickloom.models.numerics.cells import (
    LAYERS,
    BATCHED_LAYERS,
    BufferPool,
    RecurrentLayer,
    PerWindowLstmLayer,
)

# Maximum windows per microbatch, which bounds activation memory. Results are accumulated across microbatches.
WINDOWS_PER_MICROBATCH = 128

# Gradients vanish during backpropagation through time, and arithmetic on subnormal numbers is many times slower.
# They are therefore scaled by a power of two, which introduces no rounding error.
LOSS_SCALE = 2.0**100


class Network:
    """A network architecture and its working buffers. Weights are passed in separately as one flat vector.

    Networks with the same architecture and number of windows can be batched to amortise NumPy call overhead. Every
    argument and result then has an extra leading axis that indexes the network.

    When several instances share the same `buffers`, only the most recently created one may be used.
    """

    def __init__(
        self,
        cell: str,
        units: int,
        layers: int,
        outputs: int,
        buffers: BufferPool | None = None,
    ) -> None:
        self.cell = cell
        self.units = units
        self._zeros = (buffers or BufferPool()).lend()
        input_sizes = [1] + [units] * (layers - 1)
        self._shapes = [
            (4 * units, units + input_size + 2) for input_size in input_sizes
        ] + [(outputs, units + 1)]
        self._ends = np.cumsum([rows * columns for rows, columns in self._shapes])
        self._stacks: dict[tuple, list[RecurrentLayer]] = {}
        self.in_use = np.ones(self._ends[-1], bool)
        if cell == "gru":
            for mask in self.matrices(self.in_use)[:-1]:
                mask[2 * units : 3 * units, units + 1 :] = mask[
                    3 * units :, : units + 1
                ] = False

    def matrices(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat vector into matrix views: one per layer, followed by the output head."""
        parts = np.split(flat, self._ends, axis=-1)
        return [
            part.reshape(*flat.shape[:-1], *shape)
            for part, shape in zip(parts, self._shapes)
        ]

    def predict(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return predictions of shape (windows, outputs) for inputs `x` of shape (windows, time)."""
        *matrices, head = self.matrices(weights)
        return np.concatenate(
            [
                (head @ self._forward(matrices, batch)[0]).mT
                for batch in _split_microbatches(x)
            ],
            axis=-2,
        )

    def gradient(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, float | np.ndarray]:
        """Return (gradient, loss), where the loss is the sum of squared errors against targets `y`."""
        with np.errstate(over="ignore", invalid="ignore"):
            gradient, loss = self._gradient(weights, x, y, LOSS_SCALE)
        overflowed = np.isfinite(weights).all(axis=-1) & ~np.isfinite(gradient).all(
            axis=-1
        )
        if overflowed.any():
            gradient[overflowed] = self._gradient(weights, x, y, 1.0)[0][overflowed]
        return gradient, loss

    def _gradient(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, scale: float
    ) -> tuple[np.ndarray, ...]:
        *matrices, head = self.matrices(weights)
        gradient = np.zeros_like(weights)
        loss = np.zeros(weights.shape[:-1])
        *d_matrices, d_head = self.matrices(gradient)
        for inputs, targets in zip(_split_microbatches(x), _split_microbatches(y)):
            last_hidden, layers = self._forward(matrices, inputs)
            error = head @ last_hidden - targets.mT.astype(weights.dtype)
            for network_idx in np.ndindex(loss.shape):
                loss[network_idx] += np.vdot(error[network_idx], error[network_idx])
            d_head += 2 * error @ last_hidden.mT
            d_outputs = [layers[-1].joined(2 * head[..., :-1].mT @ error * scale)]
            for layer, matrix, d_matrix in reversed(
                list(zip(layers, matrices, d_matrices))
            ):
                d_outputs = layer.backward(
                    matrix, d_matrix, d_outputs, onward=layer is not layers[0]
                )
        gradient[..., : self._ends[-2]] /= scale
        return gradient * self.in_use, loss[()]

    def _forward(
        self, matrices: list[np.ndarray], x: np.ndarray
    ) -> tuple[np.ndarray, list[RecurrentLayer]]:
        """Return the last hidden state with a bias row of ones appended, and the layers holding the activations."""
        windows = x.reshape(-1, x.shape[-1])
        if x.shape not in self._stacks:
            layer_cls = (LAYERS if x.ndim == 2 else BATCHED_LAYERS)[self.cell]
            self._stacks[x.shape] = [
                layer_cls(matrix, x.shape[-1], len(windows), self._zeros)
                for matrix in matrices
            ]
        layers = self._stacks[x.shape]
        inputs = windows.T[:, None, :]
        for layer, matrix in zip(layers, matrices):
            inputs = layer.forward(matrix, inputs)
        return (
            np.ascontiguousarray(
                layers[-1].apart(layers[-1].feeds[-1, : self.units + 1])
            ),
            layers,
        )


class SingleWindowLstms:
    """Single-layer LSTMs with one window and one output each, batched to amortise NumPy call overhead.

    All arguments and results have one row per network. Each row of weights uses the same layout as `Network`.
    """

    def __init__(self, units: int) -> None:
        self.units = units
        self.in_use = Network("lstm", units, 1, 1).in_use
        self._layers: dict[tuple, RecurrentLayer] = {}

    def gradient(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each network's gradient and loss, equivalent to calling `Network.gradient` on it separately."""
        with np.errstate(over="ignore", invalid="ignore"):
            gradient, loss = self._gradient(weights, x, y, LOSS_SCALE)
        overflowed = np.isfinite(weights).all(axis=1) & ~np.isfinite(gradient).all(
            axis=1
        )
        if overflowed.any():
            gradient[overflowed] = self._gradient(weights, x, y, 1.0)[0][overflowed]
        return gradient, loss

    def _gradient(
        self, weights: np.ndarray, x: np.ndarray, y: np.ndarray, max_scale: float
    ) -> tuple[np.ndarray, ...]:
        gradient = np.zeros_like(weights)
        (matrices, heads), (d_matrices, d_heads) = self._matrices(
            weights
        ), self._matrices(gradient)
        if x.shape not in self._layers:
            self._layers[x.shape] = PerWindowLstmLayer(matrices, x.shape[1], len(x))
        layer = self._layers[x.shape]
        layer.forward(matrices, x.T[:, None, :])
        last_hidden = np.ascontiguousarray(layer.feeds[-1, : self.units + 1].T)
        error = (heads[:, None, :] @ last_hidden[:, :, None])[:, 0] - y.astype(
            weights.dtype
        )
        d_heads += 2 * error * last_hidden
        # Unscaled prices produce large errors and inputs, so reduce the loss scale to avoid overflow.
        exponent = np.frexp(error)[1].clip(0) + np.frexp(
            np.abs(x).max(axis=1, keepdims=True)
        )[1].clip(0)
        scale = np.ldexp(max_scale, -exponent).clip(1).astype(weights.dtype)
        layer.backward(
            matrices, d_matrices, [(2 * heads[:, :-1] * error * scale).T], onward=False
        )
        d_matrices /= scale[:, None]
        return gradient, (error * error)[:, 0].astype(np.float64)

    def _matrices(self, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        layers, heads = np.split(flat, [-self.units - 1], axis=1)
        return layers.reshape(len(flat), 4 * self.units, -1), heads


def _split_microbatches(windows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(
        windows, -(-windows.shape[-2] // WINDOWS_PER_MICROBATCH), axis=-2
    )
