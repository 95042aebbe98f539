"""LSTM (Hochreiter and Schmidhuber, 1997) and GRU (Cho et al., 2014) layers that run over a batch of windows.

Arrays have shape (time, feature, window). A layer's weights are a single matrix of four gate blocks, applied to the
column vector [previous hidden state, 1, input, 1]. Each time step is small, so NumPy call overhead dominates. Layers
therefore preallocate their buffers and views, and vectorise each call over either many steps or several networks.

The activations of all steps do not fit in the CPU cache, and memory is only fast when accessed sequentially.
Operations with strided access, such as matrix multiplication, therefore use small scratch buffers shared by all steps.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from itertools import count

import numpy as np
from numpy import add, divide, exp, multiply, subtract, tanh

# Number of time steps accumulated into each partial sum of the weight gradient.
_STEPS_PER_CHUNK = 12

_CACHE_LINE_BYTES = 64
_FLOATS_PER_CACHE_LINE = _CACHE_LINE_BYTES // 4
# Maximum weights per gradient matmul. Tiles this small stay in cache, and BLAS need not repack the operands.
_TILE_SIZE = 6144
# NumPy copies contiguous runs of a strided array that are shorter than its buffer. Runs this long gain nothing from it.
_UFUNC_BUFFER_SIZE = 256


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate cache-line-aligned zeros. SIMD instructions that span two cache lines take about twice as long."""
    nbytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(nbytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + nbytes].view(dtype).reshape(shape)


class BufferPool:
    """Buffers reused by successive networks within a task, because allocating new pages from the OS is slow."""

    def __init__(self) -> None:
        self._blocks: dict[int, np.ndarray] = {}

    def lend(self) -> Callable[[tuple[int, ...], np.dtype], np.ndarray]:
        """Return an allocator like `aligned_zeros`. Its arrays overwrite those of this pool's earlier allocators."""
        block_ids = count()

        def allocate_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
            block_id = next(block_ids)
            nbytes = math.prod(shape) * np.dtype(dtype).itemsize
            if block_id not in self._blocks or len(self._blocks[block_id]) < nbytes:
                self._blocks[block_id] = aligned_zeros((nbytes,), np.uint8)
            block = self._blocks[block_id][:nbytes]
            block.fill(0)
            return block.view(dtype).reshape(shape)

        return allocate_zeros


def _round_up_to_cache_line(num_floats: int) -> int:
    return num_floats + -num_floats % _FLOATS_PER_CACHE_LINE


def _cache_aligned_slice(start: int, stop: int) -> slice:
    return slice(start - start % _FLOATS_PER_CACHE_LINE, _round_up_to_cache_line(stop))


def _aligned_copy(values: np.ndarray) -> np.ndarray:
    aligned = aligned_zeros(values.shape, values.dtype)
    aligned[...] = values
    return aligned


def _make_batched_matvec(
    matrix: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that multiplies the i-th stacked matrix by input column i and writes column i of `out`."""
    matrices = np.ascontiguousarray(matrix)
    products, vectors = (
        np.empty((len(matrices), size, 1), matrices.dtype)
        for size in matrices.shape[1:]
    )
    input_view = vectors[..., 0].T
    output_view = products[..., 0].T

    def matvec(columns: np.ndarray, out: np.ndarray) -> np.ndarray:
        input_view[...] = columns
        np.matmul(matrices, vectors, products)
        out[...] = output_view
        return out

    return matvec


class RecurrentLayer(ABC):
    """Base class for recurrent layers.

    `feeds` holds each step's concatenated input vector. `slots` holds its four gate blocks and the other activations
    needed for backpropagation.
    """

    slot_count: int
    # Chunk size of the backward pass: the number of time steps whose derivatives are computed together.
    piece = _STEPS_PER_CHUNK

    def __init__(
        self,
        weights: np.ndarray,
        steps: int,
        num_windows: int,
        allocator: Callable = aligned_zeros,
    ) -> None:
        self.units = weights.shape[-2] // 4
        self.feeds = allocator(
            (steps + 1, weights.shape[-1], num_windows), weights.dtype
        )
        self.feeds[:, self.units :] = 1
        self.outputs = self.feeds[:, : self.units]
        self.slots = allocator(
            (steps + 1, self.slot_count, self.units, num_windows), weights.dtype
        )
        self.steps = list(zip(*self._step_views()))

        self._d_state = allocator((2, self.units, num_windows), weights.dtype)
        self._d_projected = self.apart(self._d_state[0])
        self._d_gates = allocator(
            (self.piece, 4, self.units, num_windows), weights.dtype
        )
        self._stacked = self._d_gates.reshape(self.piece, 4 * self.units, num_windows)
        self._spare = allocator((3, self.piece, self.units, num_windows), weights.dtype)
        self._one = np.ones((), weights.dtype)

        width = _round_up_to_cache_line(weights.shape[-1])
        self._feeds_by_window = allocator(
            (self.piece, num_windows, width), weights.dtype
        )
        self._prepare_sums(width, partial(allocator, dtype=weights.dtype))

    def apart(self, values: np.ndarray) -> np.ndarray:
        """Return a view of `values` (..., feature, window) in the shape required for multiplication by the weights."""
        return values

    def joined(self, values: np.ndarray) -> np.ndarray:
        """Restore the (..., feature, window) shape. This is the inverse of `apart`."""
        return values

    def forward(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Run the forward pass and return the hidden state after each time step."""
        self.feeds[:-1, self.units + 1 : -1] = inputs
        with np.errstate(over="ignore"):
            self._run(weights, self._one)
        return self.outputs[1:]

    def backward(
        self, weights: np.ndarray, d_weights: np.ndarray, d_outputs: list, onward: bool
    ) -> list:
        """Backpropagate through time, accumulating the weight gradient into `d_weights`.

        Return the input gradients if `onward` is set, else an empty list. Both `d_outputs` and the result are in
        reverse time order.
        """
        self._d_state.fill(0)
        project_back = self._projection(self._recurrent(weights).mT)
        d_inputs = []
        input_weights_t = np.ascontiguousarray(weights[..., self.units + 1 : -1].mT)
        d_hidden, d_carry = self._d_state
        with np.errstate():
            np.setbufsize(_UFUNC_BUFFER_SIZE)
            for offset, slots, feeds, views in self._pieces:
                d_gates = self._run_back(
                    project_back, slots, views, d_outputs[offset:], d_hidden, d_carry
                )
                self._add_gradient(d_weights, d_gates, feeds, offset)
                if onward:
                    d_inputs.extend(self.joined(input_weights_t @ self.apart(d_gates)))
        return d_inputs

    @cached_property
    def _pieces(self) -> list[tuple]:
        """Each chunk's (offset from the last step, slots, feeds, views), with chunks and steps in reverse order."""
        slots = self.slots[-2::-1]
        feeds = self.feeds[-2::-1]
        chunks = [
            slice(offset, offset + self.piece)
            for offset in range(0, len(slots), self.piece)
        ]
        return [
            (chunk.start, slots[chunk], feeds[chunk], self._piece_views(slots[chunk]))
            for chunk in chunks
        ]

    @cached_property
    def _back_steps(self) -> list[tuple]:
        return list(zip(*self._back_views()))

    def _prepare_sums(self, width: int, allocator: Callable) -> None:
        self._sums = allocator((4 * self.units, width))
        self._tiles = list(
            self._tile_views(allocator((_STEPS_PER_CHUNK * max(_TILE_SIZE, width),)))
        )

    def _add_gradient(
        self, d_weights: np.ndarray, d_gates: np.ndarray, feeds: np.ndarray, offset: int
    ) -> None:
        d_weights += self._weight_gradient(d_gates, feeds)

    def _projection(
        self, matrix: np.ndarray
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that multiplies `matrix` by its first argument and writes the result to its second."""
        return _aligned_copy(matrix).dot

    def _weight_gradient(self, d_gates: np.ndarray, feeds: np.ndarray) -> np.ndarray:
        steps, width, _ = feeds.shape
        self._feeds_by_window[:steps, :, :width] = feeds.mT
        for rows, tile_feeds, terms, sums in self._tiles:
            add.reduce(
                np.matmul(d_gates[:, rows], tile_feeds[:steps], terms[:steps]),
                axis=0,
                out=sums,
            )
        return self._sums[:, :width]

    def _tile_views(self, terms: np.ndarray) -> Iterator[tuple]:
        """Yield (row slice, feeds, per-step gradient terms, their sum) for each tile of trainable weights."""
        for top, bottom, left, right in self._areas_in_use(self._sums.shape[1]):
            columns = _cache_aligned_slice(left, right)
            height = 2 ** int(
                math.log2(max(_TILE_SIZE // (columns.stop - columns.start), 1))
            )
            for start in range(top, bottom, height):
                rows = slice(start, min(start + height, bottom))
                sums = self._sums[rows, columns]
                step_terms = terms[: _STEPS_PER_CHUNK * sums.size].reshape(
                    _STEPS_PER_CHUNK, *sums.shape
                )
                yield rows, self._feeds_by_window[..., columns], step_terms, sums

    def _areas_in_use(self, width: int) -> list[tuple[int, int, int, int]]:
        """Return the (top, bottom, left, right) bounds of the weight regions that are not fixed at zero."""
        return [(0, 4 * self.units, 0, width)]

    def _recurrent(self, weights: np.ndarray) -> np.ndarray:
        """Return the recurrent (hidden-to-hidden) weights."""
        return weights[..., : self.units]

    def _blocks(self, start: int, stop: int) -> np.ndarray:
        """Return a view of slots `start:stop` as one matrix per time step."""
        return self.slots[:, start:stop].reshape(
            len(self.slots), (stop - start) * self.units, -1
        )

    @abstractmethod
    def _step_views(self) -> tuple[np.ndarray, ...]:
        """Return the arrays that `_run` iterates over, indexed by time step."""

    @abstractmethod
    def _back_views(self) -> tuple[np.ndarray, ...]:
        """Return the arrays that `_run_back` iterates over, indexed by reverse position within a chunk."""

    @abstractmethod
    def _piece_views(self, slots: np.ndarray) -> tuple:
        """Return the views of a chunk's `slots` and of the buffers that `_run_back` uses for whole-chunk operations."""

    @abstractmethod
    def _run(self, weights: np.ndarray, one: np.ndarray) -> None:
        """Run the recurrence over all time steps, populating `slots` and `outputs`."""

    @abstractmethod
    def _run_back(
        self, project_back, slots, views, d_outputs, d_hidden, d_carry
    ) -> np.ndarray:
        """Backpropagate through one chunk and return the gradient of its gate pre-activations.

        `d_hidden` and `d_carry` are updated in place to their values at the step before the chunk.
        """


class LstmLayer(RecurrentLayer):
    """An LSTM layer.

    Slot order: output gate, input gate, forget gate, candidate, previous cell state, tanh of the new cell state.
    """

    slot_count = 6

    def _step_views(self):
        o_gate, _, _, candidate, cell, tanh_cell = self.slots.swapaxes(0, 1)
        blocks = (
            self._blocks(0, 4),
            self._blocks(0, 3),
            self._blocks(1, 3),
            self._blocks(3, 5),
        )
        return (
            self.apart(self.feeds),
            *blocks,
            o_gate,
            candidate,
            cell[1:],
            tanh_cell,
            self.outputs[1:],
        )

    def _back_views(self):
        return self._spare[0], *self._d_gates.swapaxes(0, 1), self.apart(self._stacked)

    def _piece_views(self, slots):
        o_gate, i_gate, f_gate, candidate, _, tanh_cell = slots.swapaxes(0, 1)
        d_gates = self._d_gates[: len(slots)]
        scratch = self._spare[0, : len(slots)]
        activations = (
            slots[:, :4],
            slots[:, :3],
            slots[:, 3:5],
            o_gate,
            i_gate,
            list(f_gate),
            candidate,
            tanh_cell,
        )
        return activations, (
            d_gates,
            d_gates[:, :3],
            d_gates[:, 0],
            d_gates[:, 1:3],
            d_gates[:, 3],
            scratch,
        )

    def _run(self, weights, one):
        # tanh(x) = 2 / (1 + exp(-2x)) - 1, so a single exp call covers the activations of all four blocks.
        neg_weights = -weights
        two = np.full_like(one, 2)
        products = self._stacked[0, : 2 * self.units]
        neg_weights[..., 3 * self.units :, :] *= two
        project = self._projection(neg_weights)
        exponents = self._stacked[0]
        projected = self.apart(exponents)
        input_term = products[: self.units]
        forget_term = products[self.units :]
        for (
            feed,
            gates,
            sigmoids,
            i_f_gates,
            cell_inputs,
            o_gate,
            candidate,
            cell,
            tanh_cell,
            hidden,
        ) in self.steps:
            project(feed, projected)
            add(exp(exponents, gates), one, gates)
            divide(one, sigmoids, sigmoids)
            subtract(divide(two, candidate, candidate), one, candidate)
            multiply(i_f_gates, cell_inputs, products)
            multiply(
                o_gate, tanh(add(input_term, forget_term, cell), tanh_cell), hidden
            )

    def _run_back(self, project_back, slots, views, d_outputs, d_hidden, d_carry):
        (
            gates,
            sigmoids,
            cell_inputs,
            o_gate,
            i_gate,
            f_gates,
            candidate,
            tanh_cell,
        ), one = (views[0], self._one)
        d_gates, d_sigmoids, d_o_gates, d_i_f_gates, d_candidates, scratch = views[1]
        subtract(one, gates, d_gates)
        multiply(d_sigmoids, sigmoids, d_sigmoids)
        multiply(d_o_gates, tanh_cell, d_o_gates)
        multiply(d_i_f_gates, cell_inputs, d_i_f_gates)
        multiply(
            d_candidates,
            multiply(i_gate, add(one, candidate, scratch), scratch),
            d_candidates,
        )
        multiply(
            o_gate,
            subtract(one, multiply(tanh_cell, tanh_cell, scratch), scratch),
            scratch,
        )
        for step, f_gate in enumerate(f_gates):
            cell_deriv, d_o_gate, d_i_gate, d_f_gate, d_candidate, d_step_gates = (
                self._back_steps[step]
            )
            if step < len(d_outputs):
                d_hidden += d_outputs[step]
            d_carry += multiply(cell_deriv, d_hidden, cell_deriv)
            d_o_gate *= d_hidden
            d_i_gate *= d_carry
            d_f_gate *= d_carry
            d_candidate *= d_carry
            d_carry *= f_gate
            project_back(d_step_gates, self._d_projected)
        return self._stacked[: len(slots)]


class PerWindowLstmLayer(LstmLayer):
    """An LSTM layer with separate weights for each window, of shape (window, row, column)."""

    def _projection(self, matrix):
        return _make_batched_matvec(matrix)

    def _weight_gradient(self, d_gates, feeds):
        by_window = [
            np.ascontiguousarray(values.transpose(2, 0, 1))
            for values in (feeds, d_gates)
        ]
        return np.einsum("wtc,wtr->wcr", *by_window).mT


class GruLayer(RecurrentLayer):
    """A GRU layer.

    Slot order: reset gate, update gate, projected hidden state, candidate, update * (previous hidden - candidate).

    The third weight block applies only to the previous hidden state and the fourth only to the input. Their remaining
    entries are zero.
    """

    slot_count = 5

    def _step_views(self):
        return (
            self.apart(self.feeds),
            self._blocks(0, 2),
            *self.slots.swapaxes(0, 1),
            self.outputs[1:],
        )

    def _back_views(self):
        return (
            *self._spare[:2],
            *self._d_gates.swapaxes(0, 1),
            self.apart(self._stacked[:, : 3 * self.units]),
        )

    def _piece_views(self, slots):
        d_gates = self._d_gates[: len(slots)]
        scratch = self._spare[:, : len(slots)]
        return (*slots.swapaxes(0, 1), list(slots[:, 1])), (
            d_gates[:, 0],
            d_gates[:, 1],
            *scratch,
        )

    def _areas_in_use(self, width):
        h_proj_row = 2 * self.units
        x_proj_row = 3 * self.units
        input_col = self.units + 1
        x_proj_region = x_proj_row, 4 * self.units, input_col, width
        if _round_up_to_cache_line(input_col) == width:
            return [(0, x_proj_row, 0, width), x_proj_region]
        return [
            (0, h_proj_row, 0, width),
            (h_proj_row, x_proj_row, 0, input_col),
            x_proj_region,
        ]

    def _recurrent(self, weights):
        return weights[..., : 3 * self.units, : self.units]

    def _run(self, weights, one):
        units, prev_hidden = self.units, self.outputs[0]
        exponents, h_proj, x_proj = np.split(self._stacked[0], [2 * units, 3 * units])
        projected = self.apart(self._stacked[0, : 3 * units])
        x_proj_view = self.apart(x_proj)
        inputs = np.ascontiguousarray(self.apart(self.feeds[:, units + 1 :]))
        x_proj_weights = weights[..., 3 * units :, units + 1 :]
        gate_weights = weights[..., : 2 * units, :]
        h_proj_weights = weights[..., 2 * units : 3 * units, :]
        project = self._projection(
            np.concatenate([-gate_weights, h_proj_weights], axis=-2)
        )
        for x, (
            feed,
            gates,
            reset,
            update,
            saved_h_proj,
            candidate,
            gated_diff,
            hidden,
        ) in zip(inputs, self.steps):
            project(feed, projected)
            np.matmul(x_proj_weights, x, x_proj_view)
            saved_h_proj[...] = h_proj
            divide(one, add(exp(exponents, gates), one, gates), gates)
            tanh(add(x_proj, multiply(reset, h_proj, h_proj), x_proj), candidate)
            multiply(update, subtract(prev_hidden, candidate, gated_diff), gated_diff)
            prev_hidden = add(candidate, gated_diff, hidden)

    def _run_back(self, project_back, slots, views, d_outputs, d_hidden, d_carry):
        (reset, update, h_proj, candidate, gated_diff, update_by_step), one = (
            views[0],
            self._one,
        )
        d_resets, d_updates, candidate_derivs, h_proj_derivs, scratch = views[1]
        one_minus_update = subtract(one, update, candidate_derivs)
        multiply(one_minus_update, gated_diff, d_updates)
        multiply(
            one_minus_update,
            subtract(one, multiply(candidate, candidate, scratch), scratch),
            candidate_derivs,
        )
        multiply(candidate_derivs, reset, h_proj_derivs)
        multiply(
            multiply(h_proj_derivs, h_proj, scratch),
            subtract(one, reset, d_resets),
            d_resets,
        )
        for step, step_update in enumerate(update_by_step):
            (
                candidate_deriv,
                h_proj_deriv,
                d_reset,
                d_update,
                d_h_proj,
                d_candidate,
                d_recurrent,
            ) = self._back_steps[step]
            if step < len(d_outputs):
                d_hidden += d_outputs[step]
            d_carry += d_hidden
            d_reset *= d_carry
            d_update *= d_carry
            multiply(h_proj_deriv, d_carry, d_h_proj)
            multiply(candidate_deriv, d_carry, d_candidate)
            d_carry *= step_update
            project_back(d_recurrent, self._d_projected)
        return self._stacked[: len(slots)]


class BatchedLayer(RecurrentLayer):
    """One layer batched across several networks, with their weight matrices stacked and their windows concatenated.

    All networks must have the same number of windows. Each uses the same products and summation order as it would
    unbatched, so its results are bitwise identical regardless of the other networks in the batch.
    """

    # A single time step across all networks already fills the CPU cache.
    piece = 1

    def __init__(
        self,
        weights: np.ndarray,
        steps: int,
        num_windows: int,
        allocator: Callable = aligned_zeros,
    ) -> None:
        self.networks = len(weights)
        super().__init__(weights, steps, num_windows, allocator)

    def apart(self, values):
        return values.reshape(*values.shape[:-1], self.networks, -1).swapaxes(-2, -3)

    def joined(self, values):
        return values.swapaxes(-2, -3).reshape(*values.shape[:-3], values.shape[-2], -1)

    def _projection(self, matrix):
        if self.feeds.shape[-1] > self.networks:
            return partial(np.matmul, _aligned_copy(matrix))
        # With one window per network the operand is a vector, which BLAS sums in a different order unless contiguous.
        matvec = _make_batched_matvec(matrix)
        return lambda vectors, out: matvec(vectors[..., 0].T, out[..., 0].T)

    def _prepare_sums(self, width, allocator):
        regions = [
            (slice(top, bottom), _cache_aligned_slice(left, right))
            for top, bottom, left, right in self._areas_in_use(width)
        ]
        shapes = [
            (self.networks, rows.stop - rows.start, columns.stop - columns.start)
            for rows, columns in regions
        ]
        self._fetched = allocator(self.feeds[:1].shape)
        end_offsets = np.cumsum([math.prod(shape) for shape in shapes])
        self._terms, self._sums, self._totals = accumulators = allocator(
            (3, end_offsets[-1])
        )
        d_gates = self.apart(self._stacked[0])
        feeds = self.apart(self._feeds_by_window[0].T).mT
        self._tiles = [
            (
                rows,
                columns,
                d_gates[:, rows],
                feeds[..., columns],
                *tile_buffers.reshape(3, *shape),
            )
            for (rows, columns), shape, tile_buffers in zip(
                regions, shapes, np.split(accumulators, end_offsets, axis=1)
            )
        ]

    def _add_gradient(self, d_weights, d_gates, feeds, offset):
        self._fetched[...] = feeds
        self._feeds_by_window[..., : feeds.shape[1]] = self._fetched.mT
        steps_summed = offset % _STEPS_PER_CHUNK
        is_last = offset == len(self.steps) - 1
        for _, _, tile_d_gates, tile_feeds, terms, sums, _ in self._tiles:
            np.matmul(tile_d_gates, tile_feeds, terms if steps_summed else sums)
        if steps_summed:
            self._sums += self._terms
        if offset == 0:
            for d_tile, total in self._beside_totals(d_weights):
                total[...] = d_tile
        if steps_summed == _STEPS_PER_CHUNK - 1 or is_last:
            self._totals += self._sums
        if is_last:
            for d_tile, total in self._beside_totals(d_weights):
                d_tile[...] = total

    def _beside_totals(
        self, d_weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each tile of `d_weights` with its running total, whose contiguous buffer is faster to add to."""
        for rows, columns, *_, totals in self._tiles:
            d_tile = d_weights[:, rows, columns]
            yield d_tile, totals[..., : d_tile.shape[-1]]


class BatchedLstmLayer(BatchedLayer, LstmLayer):
    """An LSTM layer batched across several networks."""


class BatchedGruLayer(BatchedLayer, GruLayer):
    """A GRU layer batched across several networks."""


LAYERS = {"lstm": LstmLayer, "gru": GruLayer}
BATCHED_LAYERS = {"lstm": BatchedLstmLayer, "gru": BatchedGruLayer}
