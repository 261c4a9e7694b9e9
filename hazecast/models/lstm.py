"""Forward and backward passes of a multi-layer LSTM with a linear head, vectorized across models (one batch each).

The cell follows Hochreiter and Schmidhuber (1997), with the forget gate of Gers et al. (2000).
All weights are stored in one flat vector, in the order of :meth:`Lstm.tensors`, so that Spark can shuffle,
store and average them as a single array column.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
from numpy.lib.stride_tricks import as_strided

BackwardFn = Callable[[np.ndarray], np.ndarray]

# Limit on hidden units times samples: large enough to amortize NumPy call overhead, small enough for the CPU cache.
_MAX_STACKED_CELLS = 6_144


@dataclass(frozen=True)
class Lstm:
    """An LSTM architecture. Dropout is applied between layers, and only during training."""

    n_inputs: int
    hidden_size: int
    num_layers: int
    dropout: float = 0.0

    def tensors(self) -> dict[str, tuple[int, ...]]:
        """Return tensor shapes by name. Each layer's rows are ordered by gate: input, forget, cell, output."""
        hidden, shapes = self.hidden_size, {}
        for layer in range(self.num_layers):
            shapes[f"lstm.weight_ih_l{layer}"] = (
                4 * hidden,
                hidden if layer else self.n_inputs,
            )
            shapes[f"lstm.weight_hh_l{layer}"] = (4 * hidden, hidden)
            shapes[f"lstm.bias_ih_l{layer}"] = (4 * hidden,)
            shapes[f"lstm.bias_hh_l{layer}"] = (4 * hidden,)
        return shapes | {"fc.weight": (1, hidden), "fc.bias": (1,)}

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector, or a matrix with one such vector per model, into tensor views."""
        views, start, (*model_dims, size) = [], 0, weights.shape
        for shape in self.tensors().values():
            views.append(
                weights[..., start : (start := start + math.prod(shape))].reshape(
                    *model_dims, *shape
                )
            )
        if start != size:
            raise ValueError(f"{self} has {start} weights, not {size}")
        return views

    def initial_weights(self, rng: np.random.Generator) -> np.ndarray:
        bound = self.hidden_size**-0.5
        return rng.uniform(-bound, bound, sum(map(math.prod, self.tensors().values())))

    def forward(
        self, weights: np.ndarray, x: np.ndarray, rng: np.random.Generator | None = None
    ) -> tuple[np.ndarray, BackwardFn]:
        """Return the outputs for ``x`` of shape (batch, steps, inputs), and the backward function.

        The backward function maps the loss gradient w.r.t. the outputs to the gradient w.r.t. the weights.
        ``rng`` samples the dropout masks; dropout is disabled if it is None.
        """

        def run_forward(taped: bool) -> tuple[np.ndarray, BackwardFn]:
            return LstmStack(self, 1, *x.shape[:2], weights.dtype, taped).forward(
                weights[None], x[None], [rng]
            )

        # Inference does not store activations, so the forward pass is recomputed if a gradient is requested.
        output, backward = run_forward(taped=rng is not None)
        return (
            output[0],
            lambda d_output: (backward if rng else run_forward(taped=True)[1])(
                d_output[None]
            )[0],
        )

    def forward_hiding(self, weights: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Return one output row per variant of ``x``: unmasked, each input zeroed, each step zeroed (oldest first).

        Masking a step does not affect earlier steps, so that variant reuses the unmasked state up to that point.
        """
        *layer_params, head, head_bias = self.split(weights)
        batch_size = len(x)
        size = self.hidden_size
        input_idx = np.arange(self.n_inputs)
        scales = np.repeat([0.5, 0.5, 1, 0.5], size)[:, None]
        matrices = [
            scales * np.c_[w_ih, w_hh, b_ih + b_hh]
            for w_ih, w_hh, b_ih, b_hh in batched(layer_params, 4)
        ]
        states = [
            np.zeros((2, size, (1 + self.n_inputs) * batch_size))
        ] * self.num_layers
        for n_variants, x_t in enumerate(x.transpose(1, 2, 0), 2 + self.n_inputs):
            activations = np.repeat(x_t[:, None], n_variants, axis=1)
            activations[input_idx, 1 + input_idx] = activations[:, -1] = 0
            activations = activations.reshape(self.n_inputs, -1)
            ones = np.ones((1, n_variants * batch_size))
            for layer, matrix in enumerate(matrices):
                hidden, cell = (
                    np.concatenate([state, state[:, :batch_size]], axis=1)
                    for state in states[layer]
                )
                z = matrix @ np.concatenate([activations, hidden, ones])
                i, f, g, o = np.tanh(z, z).reshape(4, size, -1)
                for sigmoids in (z[: 2 * size], o):
                    sigmoids *= 0.5
                    sigmoids += 0.5
                cell *= f
                cell += np.multiply(i, g, g)
                activations = o * np.tanh(cell, g)
                states[layer] = activations, cell
        return (head @ activations + head_bias).reshape(-1, batch_size)

    def stack_width(self, batch_size: int) -> int:
        """Return the preferred number of models per stack. Large networks do not benefit from stacking."""
        return max(_MAX_STACKED_CELLS // (self.hidden_size * batch_size), 1)

    def stack(
        self, n_models: int, batch_size: int, steps: int, dtype: np.dtype
    ) -> LstmStack:
        return LstmStack(self, n_models, batch_size, steps, dtype)


class LstmStack:
    """Vectorized :meth:`Lstm.forward` that reuses its buffers. All arguments and results have a leading model axis.

    No operation mixes values across models, so the results are bit-identical to running each model separately.
    """

    def __init__(
        self,
        lstm: Lstm,
        n_models: int,
        batch_size: int,
        steps: int,
        dtype: np.dtype,
        taped: bool = True,
    ):
        input_sizes = [lstm.n_inputs] + [lstm.hidden_size] * (lstm.num_layers - 1)
        self._lstm = lstm
        self._layers = [
            _LayerBuffers(
                steps,
                input_size,
                lstm.hidden_size,
                (n_models, batch_size),
                dtype,
                taped,
                is_first=not idx,
            )
            for idx, input_size in enumerate(input_sizes)
        ]

    def _mask(
        self, activations: np.ndarray, rngs: Sequence[np.random.Generator]
    ) -> np.ndarray:
        shape = activations[:, :, 0].shape
        size = activations[:, :, 0].size
        draws = [
            rng.bit_generator.random_raw(-(-size // 4))
            .view(np.uint16)[:size]
            .reshape(shape)
            for rng in rngs
        ]
        keep_mask = np.stack(draws, axis=2) >= int(self._lstm.dropout * 2**16)
        return keep_mask * activations.dtype.type(1 / (1 - self._lstm.dropout))

    def forward(
        self,
        weights: np.ndarray,
        x: np.ndarray,
        rngs: Sequence[np.random.Generator | None],
    ) -> tuple[np.ndarray, BackwardFn]:
        *layer_params, head, head_bias = self._lstm.split(weights)
        activations, masks = x.transpose(2, 3, 0, 1), {}
        for idx, layer in enumerate(self._layers):
            if idx and rngs[0] is not None and self._lstm.dropout:
                masks[idx] = self._mask(activations, rngs)
                np.multiply(activations, masks[idx], layer.inputs)
            else:
                layer.inputs[:] = activations
            activations = layer.run(*layer_params[4 * idx : 4 * idx + 4])
        last_hidden = activations[-1].swapaxes(0, 1).copy()

        def backward(d_output: np.ndarray) -> np.ndarray:
            gradients = [
                (last_hidden * d_output[:, None]).sum(axis=2),
                d_output.sum(axis=1),
            ]
            d_activations = (head.transpose(2, 0, 1) * d_output)[None]
            for idx, layer in reversed(list(enumerate(self._layers))):
                d_activations, *layer_gradients = layer.unroll(d_activations)
                if idx in masks:
                    d_activations *= masks[idx]
                gradients = layer_gradients + gradients
            return np.hstack(
                [gradient.reshape(len(weights), -1) for gradient in gradients]
            )

        return (head.swapaxes(1, 2) * last_hidden).sum(axis=1) + head_bias, backward


class _LayerBuffers:
    """Preallocated buffers for one layer, each with axes (steps, rows, models, batch), and their per-step views.

    At these sizes NumPy call overhead dominates the runtime, so each step uses one matrix product with the
    stacked ``[x; h; 1]`` and one ``tanh`` for all gates, since sigmoid(z) = (tanh(z / 2) + 1) / 2.
    """

    def __init__(
        self,
        steps: int,
        width: int,
        size: int,
        batch_dims: tuple[int, int],
        dtype: np.dtype,
        taped: bool,
        is_first: bool,
    ):
        self._width = width
        self._size = size
        self._half = np.array(0.5, dtype)
        # Rows of [x; h; 1] that depend on the weights. The input samples and the constant 1 need no gradient.
        self._derived = slice(width if is_first else 0, width + size)
        # A single model multiplies 2-D matrices, for which dot has less call overhead than matmul.
        use_dot = batch_dims[0] == 1 and min(size, batch_dims[1]) > 1
        self._models, self._product = (
            (0, np.ndarray.dot) if use_dot else (slice(None), np.matmul)
        )
        self._stacked = np.empty((steps + 1, width + size + 1, *batch_dims), dtype)
        self._stacked[0, width:-1], self._stacked[:, -1] = 0, 1
        self.inputs, self._hidden = (
            self._stacked[:-1, :width],
            self._stacked[1:, width:-1],
        )
        # Row layout: gates o, i, f, g, the previous cell state c_prev, then i * g, f * c_prev and tanh(cell).
        # This keeps the sigmoid gates contiguous and aligns [i, f] with [g, c_prev] for a single multiply.
        # Unless activations are stored for backpropagation (``taped``), all steps share the same memory.
        states = np.empty((steps + 1 if taped else 1, 8 * size, *batch_dims), dtype)
        states = (
            states
            if taped
            else as_strided(
                states, (steps + 1, *states.shape[1:]), (0, *states.strides[1:])
            )
        )
        self._gates, self._terms = self._rows(states[:-1], (0, 5), (5, 8))
        (self._cells,) = self._rows(states, (4, 5))

        z, sigmoids, i_and_f, values, o = self._rows(
            self._gates, (0, 4), (0, 3), (1, 3), (3, 5), (0, 1)
        )
        matmul_args = self._matrices(self._stacked), self._matrices(z)
        terms = self._rows(self._terms, (0, 2), (0, 1), (1, 2), (2, 3))
        self._steps = list(
            zip(
                *matmul_args,
                z,
                sigmoids,
                i_and_f,
                values,
                o,
                *terms,
                self._cells[1:],
                self._hidden,
            )
        )

    def _matrices(self, buffer: np.ndarray) -> np.ndarray:
        return buffer.swapaxes(1, 2)[:, self._models]

    def _rows(self, buffer: np.ndarray, *spans: tuple[int, int]) -> list[np.ndarray]:
        return [
            buffer[:, start * self._size : stop * self._size] for start, stop in spans
        ]

    def _blocks(self, buffer: np.ndarray) -> list[np.ndarray]:
        return [
            buffer[:, start : start + self._size]
            for start in range(0, buffer.shape[1], self._size)
        ]

    def run(
        self, w_ih: np.ndarray, w_hh: np.ndarray, b_ih: np.ndarray, b_hh: np.ndarray
    ) -> np.ndarray:
        """Run the forward pass over ``inputs`` from a zero initial state and return the hidden states."""
        self._matrix, half = (
            np.concatenate([w_ih, w_hh, (b_ih + b_hh)[:, :, None]], axis=2),
            self._half,
        )
        w_if, w_g, w_o = self._rows(self._matrix, (0, 2), (2, 3), (3, 4))
        w_scaled = np.concatenate([w_o * half, w_if * half, w_g], axis=1)[self._models]
        matmul = self._product
        self._cells[0] = 0
        for (
            inputs,
            product,
            z,
            sigmoids,
            i_and_f,
            values,
            o,
            terms,
            i_term,
            f_term,
            tanh_c,
            cell,
            hidden,
        ) in self._steps:
            matmul(w_scaled, inputs, product)
            np.tanh(z, z)
            sigmoids *= half
            sigmoids += half
            np.multiply(i_and_f, values, terms)
            np.multiply(o, np.tanh(np.add(i_term, f_term, cell), tanh_c), hidden)
        return self._hidden

    @cached_property
    def _way_back(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[tuple]]:
        """Backward-pass buffers and views per span of steps, last first. Spans share a cache-sized gradient buffer."""
        (steps, size, n_models, batch_size), dtype = (
            self._hidden.shape,
            self._half.dtype,
        )
        span_len = min(max(_MAX_STACKED_CELLS // self._hidden[0].size, 1), steps)
        grads = np.empty((span_len, 6 * size, n_models, batch_size), dtype)
        carry = np.empty(self._hidden[0].size, dtype)
        d_stacked = np.empty_like(self._stacked[:, self._derived])
        d_matrices = np.empty((steps, *self._matrix.shape), dtype)

        def build_views(span: slice) -> tuple:
            hidden = self._hidden[span]
            span_grads = grads[: span.stop - span.start]
            (o, i, f, g, _), (i_term, f_term, tanh_c) = self._blocks(
                self._gates[span]
            ), self._blocks(self._terms[span])
            # Partial derivatives of the cell state w.r.t. the previous cell state, i, f and g, and of the hidden
            # state w.r.t. o and the cell state. All but the first have the form a - b * c.
            d_prev_cell, *partials = self._blocks(span_grads)
            operands = (
                (i_term, i_term, i),
                (f_term, f_term, f),
                (i, i_term, g),
                (hidden, hidden, o),
                (o, hidden, tanh_c),
            )
            flat = span_grads.reshape(len(span_grads), 6, -1)
            d_z = span_grads[:, size : 5 * size]
            d_hidden = d_stacked[1:][span, -size:]
            matrix_views = map(self._matrices, (d_z, d_stacked[span]))
            flat_views = (
                d_hidden.reshape(len(span_grads), -1),
                flat[:, 4],
                flat[:, 5],
                [*flat[1:, 0], carry],
                flat[:, :4],
            )
            matmul_args = (
                d_z.swapaxes(1, 2),
                self._stacked[span].transpose(0, 2, 3, 1),
                d_matrices[span],
            )
            return (
                (d_prev_cell, f),
                list(zip(partials, operands)),
                list(zip(*flat_views, *matrix_views))[::-1],
                matmul_args,
            )

        spans = [
            build_views(slice(max(stop - span_len, 0), stop))
            for stop in range(steps, 0, -span_len)
        ]
        return carry, d_stacked, d_matrices, spans

    def unroll(self, d_outputs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Backpropagate through time from the last hidden states. Return the gradients of the inputs and four tensors."""
        carry, d_stacked, d_matrices, spans = self._way_back
        carry[:], d_stacked[-1] = 0, 0
        w_transposed = self._matrix.swapaxes(1, 2)[self._models, self._derived].copy()
        matmul = self._product
        upstream_grads = list(d_outputs.reshape(len(d_outputs), -1))
        for copy_args, partials, steps, matmul_args in spans:
            np.copyto(*copy_args)
            for derivative, (a, b, c) in partials:
                np.subtract(a, np.multiply(b, c, derivative), derivative)
            for d_hidden, d_o, d_cell, d_carry, d_cell_inputs, d_z, d_inputs in steps:
                if upstream_grads:
                    d_hidden += upstream_grads.pop()
                d_o *= d_hidden
                d_cell *= d_hidden
                d_cell += d_carry
                d_cell_inputs *= d_cell
                matmul(w_transposed, d_z, d_inputs)
            carry[:] = d_cell_inputs[0]
            np.matmul(*matmul_args)

        d_matrix = d_matrices.sum(axis=0)
        width = self._width
        d_bias = d_matrix[:, :, -1]
        return (
            d_stacked[:-1, : -self._size],
            d_matrix[:, :, :width],
            d_matrix[:, :, width:-1],
            d_bias,
            d_bias,
        )
