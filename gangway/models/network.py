"""Feed-forward network forward and backward passes on one batch. ``gangway.models.training`` distributes them."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np

# Score rows in blocks of this size so that every layer's activations stay in the CPU cache.
ROWS_PER_BLOCK = 240
# Below this batch size, matmul rounding depends on memory layout, so ``Workspace`` falls back to ``Network.gradient``.
_SMALL_BATCH_ROWS = 48
# Up to this many multiplications, OpenBLAS multiplies matrices directly instead of copying them first.
_SMALL_MATMUL_SIZE = 1_000_000
_CACHE_LINE_BYTES = 64

# A NumPy function bound to its input and output buffers.
Operation = Callable[[], object]


@dataclass(frozen=True)
class Architecture:
    """Parallel ReLU paths over the features, whose outputs are concatenated and fed through ``head`` to one logit."""

    paths: tuple[tuple[int, ...], ...]
    head: tuple[int, ...] = ()

    def __post_init__(self) -> None:
        if not self.paths or not all(self.paths) or min(sum(self.paths, self.head)) < 1:
            raise ValueError(
                "a network needs at least one hidden layer, and every layer at least one unit"
            )

    @classmethod
    def sequential(cls, *hidden_units: int) -> "Architecture":
        """Create an architecture with a single path of hidden layers."""
        return cls((hidden_units,))

    @property
    def name(self) -> str:
        """A short identifier, e.g. ``64-32``, or ``128-64-32+64>32`` for two paths and a head."""
        paths = "+".join("-".join(map(str, path)) for path in self.paths)
        return ">".join([paths, *map(str, self.head)])

    def layers(self) -> list[tuple[list[int], int]]:
        """Return ``(sources, units)`` per layer. Source 0 is the features; source ``i`` is the ``i``-th layer's output."""
        layers, path_ends = [], []
        for path in self.paths:
            for depth, units in enumerate(path):
                layers.append(([len(layers) if depth else 0], units))
            path_ends.append(len(layers))
        for depth, units in enumerate((*self.head, 1)):
            layers.append(([len(layers)] if depth else path_ends, units))
        return layers


STANDARD_ARCHITECTURE = Architecture.sequential(64, 32)
DEEP_AND_SHALLOW_ARCHITECTURE = Architecture(paths=((128, 64, 32), (64,)), head=(32,))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True, eq=False)
class Network:
    """An architecture with its weights in one flat vector, so that networks can be summed and averaged."""

    architecture: Architecture
    inputs: int
    weights: np.ndarray

    @classmethod
    def initial(
        cls, architecture: Architecture, num_features: int, rng: np.random.Generator
    ) -> "Network":
        """Initialise a network with Glorot-uniform kernels and zero biases."""
        parts = []
        for fan_in, units in _kernel_shapes(architecture, num_features):
            parts += [
                rng.uniform(-1, 1, fan_in * units) * np.sqrt(6 / (fan_in + units)),
                np.zeros(units),
            ]
        return cls(architecture, num_features, np.concatenate(parts, dtype=np.float32))

    def parameters(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's kernel and bias as views of ``weights``."""
        return [
            (matrix[:-1], matrix[-1])
            for matrix in _layer_weight_views(
                self.architecture, self.inputs, self.weights
            )
        ]

    def input_weights(self) -> np.ndarray:
        """Return the concatenated kernels of each path's first layer, with one row per feature."""
        layers = zip(self.architecture.layers(), self.parameters())
        return np.hstack(
            [kernel for (sources, _), (kernel, _) in layers if sources == [0]]
        )

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row."""
        inputs = add_bias_column(features, np.result_type(features, self.weights))
        return Workspace(self, inputs.dtype).logits(inputs)

    def gradient(
        self,
        features: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        l1: float,
        l2: float,
    ) -> np.ndarray:
        """Compute the gradient of the sample-weighted cross-entropy loss plus L1 and L2 penalties on the kernels."""
        layers = self.architecture.layers()
        parameters = self.parameters()
        outputs = self._outputs(features, parameters)
        residuals = (sigmoid(outputs[-1][:, 0]) - targets) * sample_weights
        deltas = {len(layers): residuals[:, None]}
        gradients = []
        for layer_num in range(len(layers), 0, -1):
            (sources, _), (kernel, _), delta = (
                layers[layer_num - 1],
                parameters[layer_num - 1],
                deltas[layer_num],
            )
            kernel_gradient = _concat_outputs(outputs, sources).T @ delta
            if l1 or l2:
                kernel_gradient += l1 * np.sign(kernel) + 2 * l2 * kernel
            gradients = [kernel_gradient.ravel(), delta.sum(axis=0), *gradients]
            if sources != [0]:
                start = 0
                for source in sources:
                    stop = start + outputs[source].shape[1]
                    deltas[source] = delta.dot(kernel[start:stop].T) * (
                        outputs[source] > 0
                    )
                    start = stop
        return np.concatenate(gradients)

    def _outputs(
        self, features: np.ndarray, parameters: list[tuple[np.ndarray, np.ndarray]]
    ) -> list[np.ndarray]:
        outputs = [features]
        for (sources, _), (kernel, bias) in zip(self.architecture.layers(), parameters):
            linear = _concat_outputs(outputs, sources) @ kernel
            linear += bias
            outputs.append(
                linear
                if len(outputs) == len(parameters)
                else np.maximum(linear, 0, out=linear)
            )
        return outputs


def add_bias_column(features: np.ndarray, dtype: np.dtype = np.float32) -> np.ndarray:
    """Append a column of ones to the features, so that a single matmul applies both a layer's kernel and its bias."""
    inputs = np.empty((len(features), features.shape[1] + 1), dtype)
    inputs[:, :-1], inputs[:, -1] = features, 1
    return inputs


class _LayerBuffers(NamedTuple):
    """A layer's weights (``matrix``), their gradients (``slopes``), and its input and output buffers.

    ``junction`` holds the concatenated outputs of the source layers, a bias column (except in the output layer), and
    padding that aligns each row to a cache line. ``inputs`` is ``junction`` without the padding, or the features for
    the first layer of a path. ``transposed`` is a scratch buffer for the transposed kernel.
    """

    matrix: np.ndarray
    slopes: np.ndarray
    inputs: np.ndarray
    outputs: np.ndarray
    junction: np.ndarray | None
    transposed: np.ndarray | None


class _BatchPlan(NamedTuple):
    """Forward operations from ``inputs`` to ``logits``, and backward operations that read residuals from ``logits``."""

    inputs: np.ndarray
    logits: np.ndarray
    forward: list[Operation]
    backward: list[Operation]


class Workspace:
    """Preallocated buffers for running batches of up to ``rows`` rows through networks of the same shape.

    Inputs must include the bias column from ``add_bias_column``. On small batches, creating arrays and views costs
    more than the arithmetic, so they are created once and reused. ``weights`` starts as a copy of the network's
    weights, and may be updated in place or overwritten with another network's.

    With ``stack``, every NumPy call is vectorised over that many networks, with results identical to running each one
    separately. The weights, the results and the arrays passed to ``gradient`` then have a leading network axis.
    """

    def __init__(
        self,
        network: Network,
        dtype: np.dtype = np.float32,
        rows: int = ROWS_PER_BLOCK,
        stack: int | None = None,
    ) -> None:
        self._shape = (network.architecture, network.inputs)
        self._stack = (stack,) if stack else ()
        self.weights, self.slopes = (
            aligned_zeros((*self._stack, len(network.weights)), dtype) for _ in range(2)
        )
        self.weights[:] = network.weights
        rows = max(rows, ROWS_PER_BLOCK) * (stack or 1)
        items_per_line = _CACHE_LINE_BYTES // self.weights.itemsize
        layer_specs = network.architecture.layers()
        self._features = aligned_zeros((rows, network.inputs + 1), dtype)
        # NumPy is slow to multiply a single column by a row, so pad the logits with a second column of zeros.
        inputs = {}
        outputs = {len(layer_specs) - 1: aligned_zeros((2, rows), dtype).T}
        buffers = {}
        for idx, ((sources, units), (fan_in, _)) in enumerate(
            zip(layer_specs, _kernel_shapes(*self._shape))
        ):
            if sources == [0]:
                continue
            input_width, output_width = (
                (fan_in, 2) if idx == len(layer_specs) - 1 else (fan_in + 1, units)
            )
            activations, stop = (
                aligned_zeros(
                    (rows, items_per_line * math.ceil(input_width / items_per_line)),
                    dtype,
                ),
                0,
            )
            for source in sources:
                start = stop
                stop = stop + layer_specs[source - 1][1]
                outputs[source - 1] = activations[:, start:stop]
            activations[:, fan_in:input_width] = 1
            transposed = aligned_zeros(
                (*self._stack, output_width, activations.shape[1]), dtype
            )[..., :fan_in]
            inputs[idx], buffers[idx] = activations[:, :input_width], (
                activations,
                transposed,
            )
        layer_views = enumerate(
            zip(
                _layer_weight_views(*self._shape, self.weights),
                _layer_weight_views(*self._shape, self.slopes),
            )
        )
        self._whole = [
            _LayerBuffers(
                *views,
                inputs.get(idx, self._features),
                outputs[idx],
                *buffers.get(idx, (None, None)),
            )
            for idx, views in layer_views
        ]
        max_size = max(activations.size for activations, _ in buffers.values())
        self._zeros = aligned_zeros((max_size // (stack or 1),), dtype)
        self._active = aligned_zeros((max_size,), bool)
        self._to_score: dict[int, _BatchPlan] = {}
        self._to_learn: dict[int, _BatchPlan] = {}
        self._to_penalise: dict[tuple[float, float], list[Operation]] = {}

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """Return the log-odds for any number of rows. All networks in a stack score the same rows."""
        logits = np.empty((*self._stack, len(inputs)), self.weights.dtype)
        for start in range(0, len(inputs), ROWS_PER_BLOCK):
            block = inputs[start : start + ROWS_PER_BLOCK]
            plan = self._scoring(len(block))
            plan.inputs[...] = block
            run_operations(plan.forward)
            logits[..., start : start + ROWS_PER_BLOCK] = plan.logits
        logits += self.weights[..., -1:]
        return logits

    def room_for(self, rows: int) -> np.ndarray:
        """Return the input buffer for a batch of ``rows`` rows. Filling it directly avoids a copy in ``gradient``."""
        return self._learning(rows).inputs

    def gradient(
        self,
        inputs: np.ndarray,
        targets: np.ndarray,
        sample_weights: np.ndarray,
        l1: float,
        l2: float,
    ) -> np.ndarray:
        """See ``Network.gradient``. Returns the ``slopes`` buffer, which the next call overwrites."""
        if inputs.shape[-2] < _SMALL_BATCH_ROWS:
            for idx in np.ndindex(self._stack):
                network = Network(*self._shape, self.weights[idx])
                features = inputs[idx][:, :-1].copy()
                self.slopes[idx] = network.gradient(
                    features, targets[idx], sample_weights[idx], l1, l2
                )
            return self.slopes
        input_buffer, residuals, forward, backward = self._learning(inputs.shape[-2])
        if inputs is not input_buffer:
            input_buffer[...] = inputs
        run_operations(forward)
        residuals -= targets
        residuals *= sample_weights
        run_operations(backward)
        if l1 or l2:
            run_operations(self._penalising(l1, l2))
        return self.slopes

    def _penalising(self, l1: float, l2: float) -> list[Operation]:
        """Return cached operations that add the L1 and L2 penalty gradients to all kernel gradients at once."""
        if (l1, l2) not in self._to_penalise:
            weights, dtype = self.weights, self.weights.dtype
            penalty_gradient, l2_gradient = (
                aligned_zeros(weights.shape, dtype) for _ in range(2)
            )
            is_positive, is_negative = (
                aligned_zeros(weights.shape, bool) for _ in range(2)
            )
            zero = np.zeros((), dtype)
            signs = is_positive.view(np.int8)
            self._to_penalise[l1, l2] = [
                # Use comparisons because they are SIMD-vectorised, whereas ``np.sign`` handles one float at a time.
                partial(np.greater, weights, zero, is_positive),
                partial(np.less, weights, zero, is_negative),
                partial(np.subtract, signs, is_negative.view(np.int8), signs),
                partial(np.copyto, penalty_gradient, signs),
                partial(
                    np.multiply, penalty_gradient, np.array(l1, dtype), penalty_gradient
                ),
                partial(np.multiply, weights, np.array(2 * l2, dtype), l2_gradient),
                partial(np.add, penalty_gradient, l2_gradient, penalty_gradient),
                *(
                    partial(matrix[..., -1, :].fill, 0)
                    for matrix in _layer_weight_views(*self._shape, penalty_gradient)
                ),
                partial(np.add, self.slopes, penalty_gradient, self.slopes),
            ]
        return self._to_penalise[l1, l2]

    def _scoring(self, rows: int) -> _BatchPlan:
        """Return the cached inference plan: a forward pass that omits the output layer's bias."""
        if rows not in self._to_score:
            features, layers = self._features[:rows], self._layers(rows)
            layers = [
                layer._replace(inputs=features) if layer.junction is None else layer
                for layer in layers
            ]
            self._to_score[rows] = _BatchPlan(
                features, layers[-1].outputs[..., 0], list(self._forward(layers)), []
            )
        return self._to_score[rows]

    def _learning(self, rows: int) -> _BatchPlan:
        """Return the cached training plan: a forward pass ending in an in-place ``sigmoid``, and a backward pass."""
        if rows not in self._to_learn:
            layers = self._layers(rows)
            half = np.array(0.5, self.weights.dtype)
            logits = layers[-1].outputs[..., 0]
            halve = partial(np.multiply, logits, half, logits)
            forward = [
                *self._forward(layers),
                partial(np.add, logits, self.weights[..., -1:], logits),
            ]
            forward += [
                halve,
                partial(np.tanh, logits, logits),
                halve,
                partial(np.add, logits, half, logits),
            ]
            self._to_learn[rows] = _BatchPlan(
                layers[0].inputs, logits, forward, list(self._backward(layers))
            )
        return self._to_learn[rows]

    def _layers(self, rows: int) -> list[_LayerBuffers]:
        """Slice the layer buffers to ``rows`` rows per network, with no gaps between networks."""
        shape = (*self._stack, rows, -1)
        total_rows = math.prod(self._stack) * rows
        return [
            _LayerBuffers(
                matrix,
                gradients,
                *(
                    buf if buf is None else buf[:total_rows].reshape(shape)
                    for buf in row_buffers
                ),
                transposed,
            )
            for matrix, gradients, *row_buffers, transposed in self._whole
        ]

    def _forward(self, layers: list[_LayerBuffers]) -> Iterator[Operation]:
        for layer in layers:
            if layer.junction is not None:
                # ReLU: NumPy compares against an array of zeros several times faster than against a scalar.
                values = layer.junction.reshape(*self._stack, -1)
                yield partial(
                    np.maximum, values, self._zeros[: values.shape[-1]], out=values
                )
            if layer is layers[-1]:
                yield partial(
                    np.matmul,
                    layer.inputs,
                    layer.matrix[..., :-1, :],
                    layer.outputs[..., :1],
                )
            else:
                yield from _blocked_matmul_ops(
                    layer.inputs, layer.matrix, layer.outputs
                )

    def _backward(self, layers: list[_LayerBuffers]) -> Iterator[Operation]:
        """Yield the backpropagation operations. Each layer's deltas overwrite its outputs to reduce cache pressure."""
        zero = np.zeros((), self.weights.dtype)
        for matrix, gradients, inputs, deltas, activations, transposed in reversed(
            layers
        ):
            if deltas is layers[-1].outputs:
                yield partial(
                    np.matmul, inputs.mT, deltas[..., :1], gradients[..., :-1, :]
                )
                yield partial(
                    np.add.reduce, deltas[..., 0], -1, None, gradients[..., -1, 0]
                )
            else:
                yield from _blocked_matmul_ops(inputs.mT, deltas, gradients)
            if activations is not None:
                kernel = matrix[..., :-1, :]
                values = activations.reshape(-1)
                relu_mask = self._active[: activations.size]
                yield partial(np.greater, values, zero, relu_mask)
                yield partial(
                    np.copyto, transposed[..., : kernel.shape[-1], :], kernel.mT
                )
                yield from _blocked_matmul_ops(
                    deltas, transposed, activations[..., : kernel.shape[-2]]
                )
                yield partial(np.multiply, values, relu_mask.view(np.uint8), values)


def run_operations(operations: Iterable[Operation]) -> None:
    """Run the operations in order."""
    for operation in operations:
        operation()


def allocate_workspaces(
    networks: Sequence[Network], dtype: np.dtype, rows: int = ROWS_PER_BLOCK
) -> list[Workspace]:
    """Return a workspace per network. Same-shaped networks share one for cache locality, so load weights before use."""
    networks_by_shape = {
        (network.architecture, network.inputs): network for network in networks
    }
    workspaces = {
        shape: Workspace(network, dtype, rows)
        for shape, network in networks_by_shape.items()
    }
    return [workspaces[network.architecture, network.inputs] for network in networks]


def aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zero-filled array aligned to a cache line."""
    num_bytes = math.prod(shape) * np.dtype(dtype).itemsize
    buffer = np.zeros(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    offset = -buffer.ctypes.data % _CACHE_LINE_BYTES
    return buffer[offset : offset + num_bytes].view(dtype).reshape(shape)


def _kernel_shapes(
    architecture: Architecture, num_features: int
) -> list[tuple[int, int]]:
    layers = architecture.layers()
    widths = [num_features, *(units for _, units in layers)]
    return [
        (sum(widths[source] for source in sources), units) for sources, units in layers
    ]


def _concat_outputs(outputs: list[np.ndarray], sources: list[int]) -> np.ndarray:
    return (
        outputs[sources[0]]
        if len(sources) == 1
        else np.hstack([outputs[source] for source in sources])
    )


def _layer_weight_views(
    architecture: Architecture, num_features: int, flat: np.ndarray
) -> list[np.ndarray]:
    """Split a flat vector, or a stack of them, into per-layer views with the kernel rows followed by the bias row."""
    matrices, stop = [], 0
    for fan_in, units in _kernel_shapes(architecture, num_features):
        start, stop = stop, stop + (fan_in + 1) * units
        matrices.append(
            flat[..., start:stop].reshape(*flat.shape[:-1], fan_in + 1, units)
        )
    return matrices


def _blocked_matmul_ops(
    left: np.ndarray, right: np.ndarray, out: np.ndarray
) -> Iterator[Operation]:
    """Yield operations for ``left @ right``, split by rows if a few blocks suffice to fit ``_SMALL_MATMUL_SIZE``."""
    rows = block_rows = left.shape[-2]
    right_size = math.prod(right.shape[-2:])
    if _SMALL_MATMUL_SIZE < rows * right_size <= 3 * _SMALL_MATMUL_SIZE:
        block_rows = math.ceil(
            rows / math.ceil(rows / max(_SMALL_MATMUL_SIZE // right_size, 1))
        )
    for start in range(0, rows, block_rows):
        yield partial(
            np.matmul,
            left[..., start : start + block_rows, :],
            right,
            out[..., start : start + block_rows, :],
        )
