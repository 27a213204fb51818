"""Results computed with reused buffers match the reference calculations, and buffers do not grow with row count."""

import tracemalloc

import numpy as np
import pytest

from gangway.models import network as networks
from gangway.models.network import (
    DEEP_AND_SHALLOW_ARCHITECTURE,
    STANDARD_ARCHITECTURE,
    Architecture,
    Network,
)

NUM_INPUTS = 50


def random_network(architecture: Architecture, rng: np.random.Generator) -> Network:
    initial_weights = Network.initial(architecture, NUM_INPUTS, rng).weights
    return Network(
        architecture,
        NUM_INPUTS,
        initial_weights + rng.normal(0, 0.05, len(initial_weights)),
    )


def test_scoring_does_not_materialize_activations_for_all_rows():
    rng = np.random.default_rng(0)
    network = random_network(Architecture.sequential(256), rng)
    features = rng.normal(size=(10_001, NUM_INPUTS))
    tracemalloc.start()
    try:
        logits = network.logits(features)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    (kernel, bias), (output_kernel, output_bias) = network.parameters()
    hidden = np.maximum(features @ kernel + bias, 0)
    np.testing.assert_allclose(
        logits, (hidden @ output_kernel + output_bias)[:, 0], rtol=0, atol=1e-12
    )
    assert peak_bytes < hidden.nbytes / 2


@pytest.mark.parametrize(
    "shape",
    [Architecture.sequential(1), STANDARD_ARCHITECTURE, DEEP_AND_SHALLOW_ARCHITECTURE],
    ids=lambda architecture: architecture.name,
)
def test_shared_workspace_computes_correct_gradient_for_each_network(shape):
    rng = np.random.default_rng(0)
    network_pair = [random_network(shape, rng) for _ in range(2)]
    workspace, other_workspace = networks.allocate_workspaces(
        network_pair, np.float64, 256
    )
    assert workspace is other_workspace
    for network, num_rows in zip(network_pair * 3, (256, 100, 1, 256, 49, 100)):
        features = rng.normal(size=(num_rows, NUM_INPUTS))
        targets = rng.random(num_rows)
        sample_weights = rng.random(num_rows)
        workspace.weights[:] = network.weights
        actual = workspace.gradient(
            networks.add_bias_column(features, np.float64),
            targets,
            sample_weights,
            0.3,
            0.2,
        )
        np.testing.assert_allclose(
            actual,
            network.gradient(features, targets, sample_weights, 0.3, 0.2),
            rtol=0,
            atol=1e-11,
        )


def test_wide_layers_use_chunked_matmul(monkeypatch):
    rng = np.random.default_rng(0)
    matmul_sizes = []
    original_matmul = np.matmul
    network = random_network(Architecture.sequential(128, 64, 32), rng)
    features = rng.normal(size=(256, NUM_INPUTS))
    targets = rng.random(256)

    def matmul_spy(left, right, out):
        matmul_sizes.append(len(left) * right.size)
        return original_matmul(left, right, out=out)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    workspace = networks.Workspace(network, np.float64, 256)
    actual = workspace.gradient(
        networks.add_bias_column(features, np.float64), targets, targets, 0, 0
    )
    np.testing.assert_allclose(
        actual, network.gradient(features, targets, targets, 0, 0), rtol=0, atol=1e-11
    )
    assert max(matmul_sizes) <= 1_000_000


def test_regularization_does_not_copy_kernel():
    rng = np.random.default_rng(0)
    network = random_network(Architecture.sequential(1024), rng)
    features = rng.normal(size=(64, NUM_INPUTS))
    targets = rng.random(64)
    workspace = networks.Workspace(network, np.float64)
    inputs = networks.add_bias_column(features, np.float64)
    workspace.gradient(inputs, targets, targets, 0.3, 0.2)
    tracemalloc.start()
    try:
        actual = workspace.gradient(inputs, targets, targets, 0.3, 0.2)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(
        actual,
        network.gradient(features, targets, targets, 0.3, 0.2),
        rtol=0,
        atol=1e-11,
    )
    assert peak_bytes < network.input_weights().nbytes / 2


def test_regularization_avoids_np_sign_and_does_not_penalize_zero_weights(monkeypatch):
    rng = np.random.default_rng(0)
    network = random_network(DEEP_AND_SHALLOW_ARCHITECTURE, rng)
    features = rng.normal(size=(64, NUM_INPUTS))
    zeros = np.zeros(64)
    network.weights[::7], network.weights[::11] = 0.0, -0.0
    expected = network.gradient(features, zeros, zeros, 0.3, 0.2)
    monkeypatch.setattr(
        np, "sign", lambda *_: pytest.fail("the signs were taken one by one")
    )
    workspace = networks.Workspace(network, np.float64)
    inputs = networks.add_bias_column(features, np.float64)
    np.testing.assert_array_equal(
        workspace.gradient(inputs, zeros, zeros, 0.3, 0.2), expected
    )
