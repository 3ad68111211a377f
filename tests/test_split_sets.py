"""Test building deep trees with split bitmaps and routing rows to their leaves."""

import numpy as np
import pytest

from wellsift.distributed.blocks import Block
from wellsift.learning import gini_trees, split_sets
from wellsift.learning.bins import Layout, to_row_major
from wellsift.learning.gini_trees import SplitCandidates, GiniTreeBuilder
from wellsift.learning.split_sets import SplitBitmaps
from wellsift.learning.trees import GrowthLimits

LAYOUTS = {
    "ordered": Layout([9, 9, 9, 1, 2, *[32] * 6]),
    "with categories": Layout([9, 9, 9, 1, 2, 32, 1, 5, 40], n_categories=3),
    "constant": Layout([1, 1, 1, 1]),
}


def random_block(layout: Layout, n: int) -> Block:
    """Generate a block with many tied splits: the second feature duplicates the first and the third inverts it."""
    rng = np.random.default_rng(n)
    codes = rng.integers(0, layout.sizes[:, None], (len(layout.sizes), n)).astype(
        np.uint8
    )
    codes[1], codes[2] = codes[0], layout.sizes[0] - 1 - codes[0]
    y = (codes[0] // 3 + codes[-1] // 8 + rng.integers(0, 2, n)) % 3
    return Block(0, 0, codes, y.astype(np.int16), np.empty((0, n)), np.arange(n))


def bootstrap_weights(block: Block, tree: int) -> np.ndarray:
    return np.random.default_rng(tree).poisson(1, len(block.y))


def test_deep_tree_scans_at_most_half_of_rows_per_level_below_root(monkeypatch):
    scan_sizes = []
    count_bitmaps = SplitBitmaps.counts
    count_codes = SplitCandidates.class_counts
    monkeypatch.setattr(
        SplitBitmaps,
        "counts",
        lambda *args: scan_sizes.append(len(args[1])) or count_bitmaps(*args),
    )
    monkeypatch.setattr(
        SplitCandidates,
        "class_counts",
        lambda *args: scan_sizes.append(len(args[2])) or count_codes(*args),
    )
    layout, n = LAYOUTS["ordered"], 5000
    tree, sums = GiniTreeBuilder(layout, 3, lambda *_: np.ones(n, int), 4).grow_in_task(
        random_block(layout, n), [0], GrowthLimits(9)
    )
    assert tree.positions()[1].max() == 9 and sums[0, 0] == n
    assert n < sum(scan_sizes) <= n + 8 * n / 2


@pytest.mark.parametrize("layout", LAYOUTS.values(), ids=LAYOUTS)
@pytest.mark.parametrize(
    ("n", "n_tried", "rules", "kept_cells"),
    [
        (1, 2, GrowthLimits(3), 1e9),
        (3000, 3, GrowthLimits(25), 1e9),
        (3000, None, GrowthLimits(12, min_leaf=7), 5000),
        (220_000, 5, GrowthLimits(3), 1e9),
    ],
)
def test_bitmap_and_per_feature_counting_build_identical_trees(
    layout, n, n_tried, rules, kept_cells, monkeypatch
):
    monkeypatch.setattr(gini_trees, "MAX_KEPT_CELLS", kept_cells)
    monkeypatch.setattr(gini_trees, "NODES_PER_GROUP", 21)
    block = random_block(layout, n)
    builder = GiniTreeBuilder(layout, 3, bootstrap_weights, n_tried)
    assert SplitBitmaps.suit(layout, n, n_tried)
    trees, sums = builder.grow_in_task(block, range(3), rules)
    monkeypatch.setattr(split_sets, "TASK_VALUES", -1)
    assert not SplitBitmaps.suit(layout, n, n_tried)
    expected_trees, expected_sums = builder.grow_in_task(block, range(3), rules)
    assert np.array_equal(trees.cell, expected_trees.cell) and np.array_equal(
        trees.left, expected_trees.left
    )
    assert np.array_equal(sums, expected_sums)


@pytest.mark.parametrize("size", [1, 3, 4, 15, 16, 254, 255, 256, 65_535, 65_536])
def test_counters_do_not_overflow_when_every_bit_is_set(size):
    layout = LAYOUTS["ordered"]
    bitmaps = SplitBitmaps(layout, random_block(layout, 500).x)
    (counts,) = bitmaps.counts(np.zeros(size, np.intp), np.array([[0, size]]))
    assert (counts[:, bitmaps.places] == [[0], [size]]).all()


def test_batched_traversal_matches_per_tree_traversal():
    layout = LAYOUTS["ordered"]
    block = random_block(layout, 2500)
    builder = GiniTreeBuilder(
        layout, 3, lambda rows, tree: bootstrap_weights(rows, tree) * (tree != 4), 3
    )
    (trees, _), cells = builder.grow_in_task(
        block, range(19), GrowthLimits(12)
    ), layout.cells(block.x)
    leaves = list(trees.leaves_in_turn(layout, to_row_major(block.x)))
    assert np.array_equal(
        leaves, [trees.leaves(tree, layout, cells) for tree in range(19)]
    )
