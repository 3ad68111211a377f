"""Test generating hundreds of tree-based features for a batch of rows."""

from itertools import combinations

import numpy as np

from tests.support import measure_peak_memory
from wellsift.learning.bins import Bins
from wellsift.learning.design import DesignTransform
from wellsift.operators.tree_features import CombinationTree, TreeFeatures


def test_output_matrix_is_allocated_once_per_batch():
    rng = np.random.default_rng(1)
    x = rng.integers(0, 4, (20, 3000))
    trees = []
    expected = []
    for a, b in combinations(range(20), 2):
        leaf_lookup = rng.integers(0, 3 + a, 16, np.uint8)
        counts = rng.integers(1, 99, (3, 3 + a))
        trees.append(
            CombinationTree(
                f"t{a}_{b}",
                (a, b),
                leaf_lookup,
                counts,
                3,
                (b % 2, 0, 1, None),
                0,
                0,
                0.05,
            )
        )
        leaf_counts = counts[:, leaf_lookup[4 * x[a] + x[b]]]
        expected += [leaf_counts.argmax(axis=0)] * (b % 2) + [
            leaf_counts[1] / leaf_counts.sum(axis=0)
        ]
    bins = Bins((np.arange(3) + 0.5,) * 20)
    design = DesignTransform("", np.arange(20), np.zeros(20))
    operator = TreeFeatures(tuple(map(str, range(20))), design, (bins,), tuple(trees))
    features = x.astype(float)
    actual, peak_bytes = measure_peak_memory(
        lambda: operator._outputs(features).T.ravel()
    )
    assert np.array_equal(actual, np.ravel(expected, order="F"))
    assert peak_bytes < 1.5 * actual.nbytes
