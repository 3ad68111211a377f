"""Test the memory usage and row counts of forest training on a wide feature matrix."""

import numpy as np

from tests.support import measure_peak_memory
from wellsift.distributed.blocks import Block, BlockDataset
from wellsift.learning.bins import Layout
from wellsift.learning.gini_trees import GiniTreeBuilder
from wellsift.learning.trees import LEAF, GrowthLimits


def test_tree_counts_all_rows_with_peak_memory_under_twice_binned_input_size():
    rng, n = np.random.default_rng(1), 30_000
    codes = rng.integers(0, 8, (300, n), np.uint8)
    sample_weights = rng.integers(0, 4, n)
    layout = Layout([8] * 300)
    y = codes[:40].sum(axis=0, dtype=int) // 15 % 3
    block = Block(0, 0, codes, y, np.empty((0, n)), np.arange(n))
    builder = GiniTreeBuilder(layout, 3, lambda *_: sample_weights, 70)
    (tree, sums), peak_bytes = measure_peak_memory(
        lambda: builder.grow_in_task(block, [0], GrowthLimits(4))
    )
    leaf_assignments = tree.leaves(0, layout, layout.cells(codes))
    leaves = np.flatnonzero(tree.left == LEAF)
    expected_counts = [
        np.bincount(y, sample_weights * (leaf_assignments == leaf), 3)
        for leaf in leaves
    ]
    assert len(leaves) == 16 and np.array_equal(sums[1:, leaves].T, expected_counts)
    assert peak_bytes < 2 * codes.nbytes
