"""Test derivative reuse and memory usage within a single training pass of the linear models."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from wellsift.distributed.blocks import Block, _reduce_by_key, add
from wellsift.learning import linear
from wellsift.learning.design import DesignTransform
from wellsift.learning.training import TrainingTask


def test_models_with_same_weights_reuse_derivatives(monkeypatch):
    rng = np.random.default_rng(1)
    n = 500
    batch_sizes = []
    derivatives = linear.Logistic.derivatives
    block = Block(
        0,
        0,
        rng.normal(size=(2, n)),
        rng.integers(0, 3, n),
        np.empty((0, n), int),
        np.arange(n),
    )
    blocks = SimpleNamespace(
        aggregate=lambda partials, finish: _reduce_by_key(partials(block), add)
    )
    data = SimpleNamespace(roles=SimpleNamespace(n_classes=3), blocks=blocks)
    design = DesignTransform("", [0, 1], np.zeros(2))
    model = linear.LinearModel(linear.Basis(0.0, 1.0), rng.normal(size=(3, 3)))

    def spy_derivatives(terms, y_onehot, weights):
        batch_sizes.append(terms.shape[1])
        return derivatives(terms, y_onehot, weights)

    monkeypatch.setattr(linear.Logistic, "derivatives", staticmethod(spy_derivatives))
    actual = linear._derivatives(
        data,
        [TrainingTask(linear.Logistic(c=c), design, None) for c in (1, 2)],
        {0: model, 1: model},
    )
    expected = derivatives(
        model.basis.terms(block.x),
        1.0 * (block.y == np.arange(3)[:, None]),
        model.weights,
    )
    assert batch_sizes == [n]
    for task_index in (0, 1):
        assert all(
            a == pytest.approx(e, rel=1e-4, abs=0.01)
            for a, e in zip(actual[task_index], expected)
        )


def test_interaction_terms_are_aggregated_without_full_materialisation():
    rng, n = np.random.default_rng(2), 60_000
    x = rng.normal(size=(16, n))
    y = rng.integers(0, 3, n)
    folds = rng.integers(0, 5, (1, n))
    block = Block(0, 0, x, y, folds, np.arange(n))
    design = DesignTransform("", np.arange(16), np.zeros(16), products=True)
    blocks = SimpleNamespace(
        aggregate=lambda partials, finish: _reduce_by_key(partials(block), add)
    )
    data = SimpleNamespace(roles=SimpleNamespace(n_classes=3), blocks=blocks)
    model = linear.LinearModel(linear.Basis(0.0, 1.0), rng.normal(size=(3, 137)) / 20)
    tracemalloc.start()
    try:
        actual = linear._derivatives(
            data, [TrainingTask(linear.Logistic(), design, 0)], {0: model}
        )[0]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    (first, second), train_mask = np.triu_indices(16, 1), folds[0] != 0
    terms = np.vstack([x, x[first] * x[second], np.ones(n)])[:, train_mask]
    expected = linear.Logistic.derivatives(
        terms, 1.0 * (y[train_mask] == np.arange(3)[:, None]), model.weights
    )
    assert peak_bytes < terms.nbytes / 3
    assert all(
        np.allclose(a, e, rtol=1e-4, atol=0.02) for a, e in zip(actual, expected)
    )
