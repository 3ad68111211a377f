"""Test tree growth and evaluation against naive node-by-node reference implementations."""

import heapq

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from wellsift.learning.bins import BundledInputs, Layout
from wellsift.learning.bitmaps import RowBitmaps
from wellsift.learning.boosting import step_weights
from wellsift.learning.trees import LEAF, GrowthLimits, grow_local_trees

LAYOUT = Layout([7, 2, 12])
examples = settings(max_examples=40, deadline=None, database=None, derandomize=True)


def random_table(seed: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    codes = rng.integers(0, LAYOUT.sizes[:, None], (3, n)).astype(np.uint8)
    return codes, np.vstack([np.ones(n), rng.normal(size=(2, n)) + codes[:2] / 3])


def squared_error(targets: np.ndarray) -> float:
    return np.square(targets - targets.mean(axis=1, keepdims=True)).sum()


def reference_best_split(
    codes: np.ndarray, targets: np.ndarray, rows: np.ndarray, min_leaf: int
) -> tuple[float, list]:
    candidates = [(0.0, [])]
    for feature in codes[:, rows]:
        for children in (
            [rows[feature <= threshold], rows[feature > threshold]]
            for threshold in np.unique(feature)
        ):
            if min(map(len, children)) >= min_leaf:
                split_error = sum(
                    squared_error(targets[:, child]) for child in children
                )
                candidates.append(
                    (squared_error(targets[:, rows]) - split_error, children)
                )
    return max(candidates, key=lambda candidate: round(candidate[0], 9))


def reference_best_first_leaves(
    codes: np.ndarray, targets: np.ndarray, limits: GrowthLimits
) -> set[frozenset]:
    """Return the leaves of a best-first tree, splitting by highest minimum path gain with ties in breadth-first order."""

    def make_heap_entry(rows: np.ndarray, path: tuple, parent_priority: float) -> tuple:
        gain, children = (
            reference_best_split(codes, targets, rows, limits.min_leaf)
            if len(path) < limits.max_depth
            else (0, [])
        )
        return -min(gain, parent_priority), len(path), path, rows, children

    leaves = [make_heap_entry(np.arange(codes.shape[1]), (), np.inf)]
    while len(leaves) < limits.max_leaves and leaves[0][0] < 0:
        negated_priority, _, path, _, children = heapq.heappop(leaves)
        for branch, child in enumerate(children):
            heapq.heappush(
                leaves, make_heap_entry(child, (*path, branch), -negated_priority)
            )
    return {frozenset(rows) for *_, rows, _ in leaves}


@examples
@given(
    st.integers(0, 999),
    st.integers(1, 150),
    st.integers(1, 8),
    st.integers(2, 20),
    st.integers(1, 9),
)
def test_level_wise_growth_matches_best_first_reference(
    seed, n, max_depth, max_leaves, min_leaf
):
    (codes, row_stats), limits = random_table(seed, n), GrowthLimits(
        max_depth, max_leaves, min_leaf
    )
    cells = LAYOUT.cells(codes)
    tree, sums = grow_local_trees(LAYOUT, cells, row_stats, np.zeros(n, int), 1, limits)
    leaf_ids = tree.leaves(0, LAYOUT, cells)
    leaves = {frozenset(np.flatnonzero(leaf_ids == leaf)) for leaf in leaf_ids}
    assert leaves == reference_best_first_leaves(codes, row_stats[1:], limits)
    assert sums[:, leaf_ids[0]] == pytest.approx(
        row_stats[:, leaf_ids == leaf_ids[0]].sum(axis=1)
    )


@examples
@given(st.integers(0, 999), st.integers(5, 2500))
def test_bitmap_traversal_matches_row_wise_traversal(seed, n):
    codes, row_stats = random_table(seed, n)
    cells = LAYOUT.cells(codes)
    trees, _ = grow_local_trees(
        LAYOUT,
        cells,
        row_stats,
        np.arange(n) % 5,
        5,
        GrowthLimits(np.array([1, 3, 12, 2, 7])),
    )
    leaves = np.split(np.flatnonzero(trees.left == LEAF), trees.leaf_starts[1:-1])
    for tree, leaf_indices in enumerate(RowBitmaps(LAYOUT, codes).leaf_numbers(trees)):
        assert (leaves[tree][leaf_indices] == trees.leaves(tree, LAYOUT, cells)).all()


@examples
@given(st.integers(0, 999), st.integers(1, 900))
def test_bundled_left_sums_match_unbundled(seed, n):
    (codes, row_stats), (other_codes, _) = random_table(seed, n), random_table(
        seed + 1, n
    )
    codes = np.vstack([codes, codes // 2, other_codes])
    layout = Layout(np.tile(LAYOUT.sizes, 3))
    rows = np.arange(0, n, 2)
    expected = layout.left_sums(
        layout.cells(codes)[rows], row_stats[:, rows], rows % 3, 3
    )
    assert BundledInputs(layout, codes).left_sums(
        row_stats, rows, rows % 3, 3
    ) == pytest.approx(expected, abs=1e-9)


def test_categorical_split_is_one_vs_rest():
    layout = Layout([2, 5], n_categories=1)
    values = np.arange(50) % 5
    cells = layout.cells(np.array([np.arange(50) % 2, values]))
    tree, _ = grow_local_trees(
        layout,
        cells,
        np.array([np.ones(50), values == 2]),
        np.zeros(50, int),
        1,
        GrowthLimits(3),
    )
    assert (tree.leaves(0, layout, cells) == np.where(values == 2, 1, 2)).all()
    assert (layout.n_features, layout.feature_of[tree.cell[0]]) == (5, 2)


def test_dropout_zeroes_and_shrinks_earlier_step_weights():
    base_weights, dropout_weights = (
        step_weights(60, 0.1, dropout, 23) for dropout in (False, True)
    )
    assert base_weights == pytest.approx(0.1 * np.tri(61, 60, -1))
    assert ((dropout_weights == 0) & (base_weights > 0)).any()
    assert (dropout_weights[-1] > 0).all() and dropout_weights[-1].sum() < base_weights[
        -1
    ].sum()
