"""Test that sparse count tables for tree-based features stay compact and exact when merged across blocks."""

from functools import reduce

import numpy as np

from wellsift.operators.tree_features import _merge_sparse_counts


def test_merged_table_uses_at_most_six_bytes_per_cell():
    cells = np.random.default_rng(1).integers(0, 50_000, (12, 20_000), np.int32)
    indices, counts = reduce(
        _merge_sparse_counts, (np.unique(block, return_counts=True) for block in cells)
    )
    assert np.array_equal([indices, counts], np.unique(cells, return_counts=True))
    assert indices.nbytes + counts.nbytes <= 6 * len(indices)


def test_counts_never_overflow():
    table = np.array([3, 9], np.int32), np.array([1, 255], np.uint8)
    for doublings in range(1, 41):
        table = _merge_sparse_counts(table, table)
        assert table[1].tolist() == [1 << doublings, 255 << doublings]
