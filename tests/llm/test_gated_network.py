"""Gradients of the gated network, against differences of its loss."""

import numpy as np

from snapmetrics.llm.recurrent_lm import GatedNetwork


def test_slopes_are_those_of_the_loss():
    random = np.random.default_rng(1)
    network = GatedNetwork(n_classes=7, hidden=4)
    network.weights = {name: value.astype(float) for name, value in network.weights.items()}
    x, y, state = random.integers(0, 7, (5, 3)), random.integers(0, 7, (5, 3)), random.uniform(-0.5, 0.5, (3, 4))
    slopes = network.slopes(x, y, state)[0]
    for name, weights in network.weights.items():
        for place in random.integers(0, weights.size, 6):
            kept, losses = weights.flat[place], []
            for step in (1e-4, -1e-4):
                weights.flat[place] = kept + step
                losses.append(network.slopes(x, y, state)[2])
            weights.flat[place] = kept
            assert abs((losses[0] - losses[1]) / 2e-4 - slopes[name].flat[place]) < 1e-5


def test_large_weights_do_not_overflow():
    network = GatedNetwork(n_classes=7, hidden=4)
    network.weights["out_bias"] += np.float32(500)
    assert np.isfinite(network.score([np.array([1, 2, 3])])).all()
