"""Test the memory overhead of a Newton pass beyond its input block."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest

from wellsift.distributed.blocks import Block, _reduce_by_key, add
from wellsift.learning import linear
from wellsift.learning.design import DesignTransform
from wellsift.learning.training import TrainingTask


def test_newton_pass_aggregates_all_rows_without_copying_block():
    rng, n = np.random.default_rng(1), 65_536
    block = Block(
        0,
        0,
        rng.normal(size=(34, n)),
        rng.integers(0, 3, n),
        np.empty((0, n), int),
        np.arange(n),
    )
    blocks = SimpleNamespace(
        aggregate=lambda partials, finish: _reduce_by_key(partials(block), add)
    )
    data = SimpleNamespace(roles=SimpleNamespace(n_classes=3), blocks=blocks)
    task = TrainingTask(
        linear.Logistic(), DesignTransform("", np.arange(34), np.zeros(34)), None
    )
    tracemalloc.start()
    try:
        totals = linear._derivatives(
            data,
            [task],
            {0: linear.LinearModel(linear.Basis(0.0, 1.0), np.zeros((3, 35)))},
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < block.x.nbytes and totals[0][0] == pytest.approx(n * np.log(3))
