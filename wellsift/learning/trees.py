"""Binary decision trees over binned features, grown level-wise from aggregated statistics.

The growth loop never reads rows directly. It requests the best split of every open node, which the caller computes
from Spark aggregates. A sums array holds the row count followed by the sum of each target. The gain of a split is
the reduction in squared error of the targets; for one-hot class targets this is the reduction in Gini impurity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, count, pairwise
from typing import NamedTuple

import numpy as np

from wellsift.learning.bins import Layout

LEAF = -1

# Approximate number of splits evaluated per batch, chosen so that the arrays fit in the CPU cache.
SPLITS_PER_BATCH = 16_384

# Rows and trees per traversal batch, also chosen to fit in the CPU cache.
TRAVERSAL_BATCH_ROWS = 1024
TRAVERSAL_BATCH_TREES = 16


@dataclass(frozen=True)
class Trees:
    """Several trees stored as flat node arrays. Node i splits at cell[i] and has children left[i] and left[i] + 1.

    After growth, the nodes of each tree are contiguous.
    """

    roots: np.ndarray
    cell: np.ndarray
    left: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int) -> Trees:
        return cls(
            np.arange(n_trees),
            np.zeros(n_trees, np.int32),
            np.full(n_trees, LEAF, np.int32),
        )

    @classmethod
    def joined(cls, parts: Sequence[Trees]) -> Trees:
        with_offsets = list(
            zip(parts, accumulate((len(part.left) for part in parts), initial=0))
        )
        return cls(
            np.concatenate([part.roots + offset for part, offset in with_offsets]),
            np.concatenate([part.cell for part in parts]),
            np.concatenate(
                [
                    np.where(part.left == LEAF, LEAF, part.left + offset)
                    for part, offset in with_offsets
                ]
            ),
        )

    def in_parts(self, n_trees: int) -> Iterator[Trees]:
        """Yield the grown trees in batches of `n_trees`."""
        for first in range(0, len(self.roots), n_trees):
            roots = self.roots[first : first + n_trees]
            remaining = self.roots[first + n_trees :]
            start = int(roots[0])
            stop = remaining[0] if len(remaining) else len(self.left)
            yield Trees(
                roots - start,
                self.cell[start:stop],
                np.maximum(self.left[start:stop] - start, LEAF),
            )

    @property
    def leaf_starts(self) -> np.ndarray:
        """The start offset of each grown tree in a flat list of all leaves, followed by the total leaf count."""
        return (
            np.append(self.roots, len(self.left)) + np.arange(len(self.roots) + 1)
        ) // 2

    def split(self, nodes: np.ndarray, cells: np.ndarray) -> Trees:
        """Return the trees with the given leaves split and their children appended in pairs."""
        children = Trees.unsplit(2 * len(nodes))
        cell = np.concatenate([self.cell, children.cell])
        left = np.concatenate([self.left, children.left])
        cell[nodes], left[nodes] = cells, len(self.left) + children.roots[::2]
        return Trees(self.roots, cell, left)

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the internal nodes at each depth, with their left children."""
        level = self.roots
        while len(level := level[self.left[level] != LEAF]):
            left = self.left[level].astype(np.intp)
            yield level, left
            level = np.concatenate([left, left + 1])

    def positions(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree index and depth of every node. Unreachable nodes have tree index -1."""
        tree = np.full(len(self.left), -1)
        depth = np.zeros(len(self.left), int)
        tree[self.roots] = np.arange(len(self.roots))
        for child_depth, (level, left) in enumerate(self.levels(), start=1):
            tree[left] = tree[left + 1] = tree[level]
            depth[left] = depth[left + 1] = child_depth
        return tree, depth

    def pruned(self, keep_split: np.ndarray | bool = True) -> tuple[Trees, np.ndarray]:
        """Prune splits not in `keep_split`. Return the trees, each contiguous, and the original node indices."""
        left = np.where(keep_split, self.left, LEAF)
        tree, _ = replace(self, left=left).positions()
        old_ids = np.argsort(tree, kind="stable")[np.count_nonzero(tree < 0) :]
        new_ids = np.full(len(left) + 1, LEAF, np.int32)
        new_ids[old_ids] = np.arange(len(old_ids))
        return (
            Trees(new_ids[self.roots], self.cell[old_ids], new_ids[left[old_ids]]),
            old_ids,
        )

    def top_of(self, tree: int, depth: int) -> tuple[Trees, np.ndarray]:
        """Return one tree truncated at `depth`, and the original indices of its nodes."""
        return replace(self, roots=self.roots[[tree]]).pruned(
            self.positions()[1] < depth
        )

    def descend(
        self,
        nodes: np.ndarray,
        layout: Layout,
        cells: np.ndarray,
        rows: np.ndarray,
        as_bins: bool = False,
    ) -> bool:
        """Advance `rows` one level, updating `nodes` in place. Return False if all are already at leaves."""
        children = self.left.take(nodes)
        if children.max(initial=LEAF) == LEAF:
            return False
        children += layout.goes_right(self.cell.take(nodes), cells, rows, as_bins)
        # Children have higher indices than their parents, so only rows at leaves are unchanged.
        np.maximum(nodes, children, out=nodes)
        return True

    def leaves(
        self, tree: int, layout: Layout, cells: np.ndarray, as_bins: bool = False
    ) -> np.ndarray:
        """Return the leaf that each row reaches in the given tree."""
        rows = np.arange(len(cells))
        nodes = np.full(len(cells), self.roots[tree], np.intp)
        while self.descend(nodes, layout, cells, rows, as_bins):
            pass
        return nodes

    def leaves_in_turn(self, layout: Layout, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield `leaves` for each grown tree, given bin indices of ordered features as returned by `to_row_major`.

        Each node is bit-packed into one integer: its feature, its left child, and low bits that carry into the child
        index when a bin above the threshold is added. A leaf points to itself and never carries.
        """
        bin_bits = int(layout.sizes.max()).bit_length()
        node_bits = len(self.left).bit_length()
        thresholds = np.arange(layout.n_cells) - layout.starts[layout.input_of]
        feature_shift = bin_bits + node_bits
        packed_cells = (layout.input_of << feature_shift) + (
            (1 << bin_bits) - 1 - thresholds
        )
        for part, root in zip(
            self.in_parts(TRAVERSAL_BATCH_TREES), self.roots[::TRAVERSAL_BATCH_TREES]
        ):
            left = part.left.astype(np.int64)
            leaf_ids = np.empty((len(part.roots), len(codes)), np.int64)
            packed_nodes = (left << bin_bits) + packed_cells.take(part.cell)
            leaves = np.flatnonzero(left == LEAF)
            packed_nodes[leaves] = leaves << bin_bits
            depth = sum(1 for _ in part.levels())
            for start in range(0, len(codes), TRAVERSAL_BATCH_ROWS):
                batch = codes[start : start + TRAVERSAL_BATCH_ROWS]
                nodes = part.roots[:, None].repeat(len(batch), axis=1)
                row_starts = np.arange(len(batch)) * batch.shape[1]
                for _ in range(depth):
                    nodes = packed_nodes.take(nodes, mode="wrap")
                    offsets = nodes >> feature_shift
                    offsets += row_starts
                    nodes += batch.take(offsets, mode="wrap")
                    nodes >>= bin_bits
                    nodes &= (1 << node_bits) - 1
                np.add(
                    nodes, root, out=leaf_ids[:, start : start + TRAVERSAL_BATCH_ROWS]
                )
            yield from leaf_ids


@dataclass(frozen=True)
class GrowthLimits:
    """Tree growth limits. `max_depth` may be set per tree; `max_leaves` keeps the best splits at any depth."""

    max_depth: int | np.ndarray
    max_leaves: int | None = None
    min_leaf: int = 1

    def may_split(self, sums: np.ndarray) -> np.ndarray:
        """Return a mask of the nodes that have enough rows to split and are not pure."""
        return (sums[0] >= 2 * self.min_leaf) & (sums[1:] != sums[0]).all(axis=0)


class Splits(NamedTuple):
    """The best split of each node, with the sums of its left child and of the whole node."""

    gain: np.ndarray
    cell: np.ndarray
    left: np.ndarray
    total: np.ndarray

    @classmethod
    def best(cls, left: np.ndarray, total: np.ndarray, min_leaf: int) -> Splits:
        """Select each node's highest-gain candidate along the last axis of `left`, taking the first on ties."""
        nodes = np.arange(left.shape[1])
        batch_size = max(SPLITS_PER_BATCH // left.shape[2], 1)
        gain = np.empty(len(nodes))
        best = np.empty_like(nodes)
        for start in nodes[::batch_size]:
            batch = slice(start, start + batch_size)
            batch_gains = gains(left[:, batch], total[:, batch, None], min_leaf)
            gain[batch], best[batch] = batch_gains.max(axis=1), batch_gains.argmax(
                axis=1
            )
        return cls(gain, best, left[:, nodes, best], total)

    @classmethod
    def joined(cls, parts: Iterable[Splits]) -> Splits:
        return cls(*(np.concatenate(field, axis=-1) for field in zip(*parts)))


def gains(left: np.ndarray, total: np.ndarray, min_leaf: int = 1) -> np.ndarray:
    """Return the squared error reduction from splitting `left` off `total`, or 0 if either side has too few rows."""
    n = np.maximum(total[0], 1)
    deviation = left[0] * (total[1:] / n)
    deviation -= left[1:]
    size_product = (n - left[0]) * left[0]
    gain = np.square(deviation, out=deviation).sum(axis=0)
    gain *= size_product >= min_leaf * np.maximum(n - min_leaf, min_leaf)
    gain /= np.maximum(size_product, 1, out=size_product)
    return np.multiply(gain, n, out=gain)


def _select_within_leaf_budget(
    nodes: np.ndarray, tree: np.ndarray, priority: np.ndarray, max_leaves: int | None
) -> np.ndarray:
    """Select each tree's top `max_leaves` - 1 of the sorted `nodes` by priority, preferring earlier nodes on ties."""
    if max_leaves is None or len(nodes) < max_leaves:
        return nodes
    ranked = nodes[np.lexsort((-priority[nodes], tree[nodes]))]
    rank = np.arange(len(ranked)) - np.searchsorted(tree[ranked], tree[ranked])
    return np.sort(ranked[rank < max_leaves - 1])


def grow(
    n_trees: int,
    limits: GrowthLimits,
    find_splits: Callable[[Trees, np.ndarray], Splits],
) -> tuple[Trees, np.ndarray]:
    """Grow several trees simultaneously and return them with their per-node sums.

    A split's priority is the minimum gain on its path. Keeping the highest priorities matches best-first growth,
    except that ties go to the earlier node, and needs one `find_splits` call per level instead of one per leaf.
    """
    trees = Trees.unsplit(n_trees)
    max_depths = np.broadcast_to(limits.max_depth, n_trees)
    tree = open_nodes = np.arange(n_trees)
    priority = np.full(n_trees, np.inf)
    selected = np.empty(0, int)
    sums = []
    for depth in count(1):
        splits = find_splits(trees, open_nodes)
        priority[open_nodes] = np.minimum(priority[open_nodes], splits.gain)
        selected = _select_within_leaf_budget(
            np.concatenate([selected, open_nodes[splits.gain > 0]]),
            tree,
            priority,
            limits.max_leaves,
        )
        parents = selected[selected >= open_nodes[0]]
        parent_slots = np.searchsorted(open_nodes, parents)

        child_sums = splits.left[:, parent_slots].repeat(2, axis=1)
        child_sums[:, 1::2] = splits.total[:, parent_slots] - child_sums[:, ::2]
        sums += [child_sums] if sums else [splits.total, child_sums]
        child_to_parent = parents.repeat(2)
        open_nodes = len(tree) + np.flatnonzero(
            limits.may_split(child_sums) & (depth < max_depths[tree[child_to_parent]])
        )
        trees = trees.split(parents, splits.cell[parent_slots])
        tree = np.concatenate([tree, tree[child_to_parent]])
        priority = np.concatenate([priority, priority[child_to_parent]])
        if not len(open_nodes):
            break
    trees, old_ids = trees.pruned(np.bincount(selected, minlength=len(tree)) > 0)
    # Unlike indexing, `take` keeps the rows contiguous; scoring would otherwise copy all sums for every tree.
    return trees, np.hstack(sums).take(old_ids, axis=1)


def find_node_slots(
    row_nodes: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows whose node is in the sorted `nodes`, and each row's slot (its node's index in `nodes`)."""
    node_to_slot = np.full(nodes[-1] - nodes[0] + 3, -1)
    node_to_slot[nodes - nodes[0] + 1] = np.arange(len(nodes))
    slots = node_to_slot.take(row_nodes - nodes[0] + 1, mode="clip")
    rows = np.flatnonzero(slots >= 0)
    return rows, slots.take(rows)


def _smaller_siblings(sizes: np.ndarray) -> np.ndarray:
    return np.arange(0, len(sizes), 2) + (sizes[1::2] < sizes[::2])


class LocalSplitFinder:
    """Finds splits for `grow` over the bounded set of rows in one task. Each row belongs to one tree.

    `sum_rows(rows, slots, n_slots)` returns their left sums. Uses histogram subtraction: only the smaller sibling
    is aggregated, and the other's sums are derived from the parent's.
    """

    def __init__(
        self, layout: Layout, cells: np.ndarray, tree: np.ndarray, sum_rows: Callable
    ):
        self.layout = layout
        self.cells = cells
        self.sum_rows = sum_rows
        self.rows, self.slots = np.arange(len(tree)), tree
        self.nodes = self.sums = None

    def grow(self, n_trees: int, limits: GrowthLimits) -> tuple[Trees, np.ndarray]:
        def find_splits(trees: Trees, nodes: np.ndarray) -> Splits:
            at_roots = self.nodes is None
            self.sums = (
                self.sum_rows(self.rows, self.slots, n_trees)
                if at_roots
                else self._descend(trees, nodes)
            )
            self.nodes = nodes
            return Splits.best(
                self.sums, self.layout.totals(self.sums), limits.min_leaf
            )

        return grow(n_trees, limits, find_splits)

    def _divide(
        self, splits: np.ndarray, parents: np.ndarray, open_children: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split the `parents` slots into pairs of children, keeping only the rows in `open_children`.

        Returns the smaller child of each pair, the rows in those children, and each row's pair index.
        """
        n_pairs = len(parents)
        # Rows in nodes that were not split are assigned to a dummy pair of children.
        left = np.full(len(splits), 2 * n_pairs)
        left[parents] = 2 * np.arange(n_pairs)
        child = left.take(self.slots)
        child += self.layout.goes_right(splits.take(self.slots), self.cells, self.rows)

        def select_rows(children: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            child_to_slot = np.full(2 * n_pairs + 2, -1)
            child_to_slot[children] = np.arange(len(children))
            slots = child_to_slot.take(child)
            (selected,) = (slots >= 0).nonzero()
            return self.rows.take(selected), slots.take(selected)

        smaller = _smaller_siblings(np.bincount(child, minlength=2 * n_pairs + 2)[:-2])
        rows_and_slots = select_rows(smaller)
        self.rows, self.slots = select_rows(open_children)
        return smaller, *rows_and_slots

    def _descend(self, trees: Trees, open_nodes: np.ndarray) -> np.ndarray:
        """Assign the rows to `open_nodes` and return the left sums of those nodes."""
        left = trees.left[self.nodes]
        parents = np.flatnonzero(left != LEAF)
        open_children = open_nodes - left[parents[0]]
        smaller, rows, slots = self._divide(
            trees.cell[self.nodes], parents, open_children
        )
        sums = self.sum_rows(rows, slots, len(parents)).take(
            pairs := open_children // 2, axis=1
        )
        for slot in np.flatnonzero(open_children != smaller[pairs]):
            np.subtract(
                self.sums[:, parents[pairs[slot]]], sums[:, slot], out=sums[:, slot]
            )
        return sums


class LocalBinnedSplitFinder(LocalSplitFinder):
    """A split finder for many rows of ordered features. Takes bin indices shaped (features, rows) instead of cells.

    Each open node tracks its row indices, so a split reads only one feature, and only for that node's rows.
    """

    def grow(self, n_trees: int, limits: GrowthLimits) -> tuple[Trees, np.ndarray]:
        self.members = [np.flatnonzero(self.slots == tree) for tree in range(n_trees)]
        return super().grow(n_trees, limits)

    def _divide(
        self, splits: np.ndarray, parents: np.ndarray, open_children: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        features, children = self.layout.input_of[splits], []
        thresholds = (splits - self.layout.starts[features]).tolist()
        for parent in parents:
            rows = self.members[parent]
            goes_right = self.cells[features[parent]].take(rows) > thresholds[parent]
            children += [rows.compress(~goes_right), rows.compress(goes_right)]
        smaller = _smaller_siblings(sizes := np.array([len(rows) for rows in children]))
        self.members = [children[child] for child in open_children]
        rows = np.concatenate([children[child] for child in smaller])
        return smaller, rows, np.arange(len(parents)).repeat(sizes[smaller])


def grow_local_trees(
    layout: Layout,
    cells: np.ndarray,
    row_stats: np.ndarray,
    tree: np.ndarray,
    n_trees: int,
    limits: GrowthLimits,
) -> tuple[Trees, np.ndarray]:
    """Grow trees within one task. Row i of `cells` belongs to tree[i] and adds row_stats[:, i] to its sums."""

    def sum_rows(rows: np.ndarray, slots: np.ndarray, n_slots: int) -> np.ndarray:
        return layout.left_sums(
            cells.take(rows, axis=0), row_stats.take(rows, axis=1), slots, n_slots
        )

    return LocalSplitFinder(layout, cells, tree, sum_rows).grow(n_trees, limits)


def prepend_row_total(class_counts: np.ndarray) -> np.ndarray:
    """Convert class counts to a sums array by prepending the total row count."""
    return np.concatenate([class_counts.sum(axis=0, keepdims=True), class_counts])


class TunedTree(NamedTuple):
    """A tree with its per-node class counts and selected hyperparameters."""

    tree: Trees
    counts: np.ndarray
    depth: int
    min_leaf: int


def tune_on_counts(
    layout: Layout,
    cells: np.ndarray,
    counts: np.ndarray,
    depths: Sequence[int],
    min_leaves: Sequence[int],
    score: Callable[[np.ndarray], float],
) -> TunedTree:
    """Tune a Gini tree's depth and minimum leaf size by cross-validation, preferring smaller values on ties.

    `counts` has shape (classes, folds, rows of `cells`), and `score` evaluates the confusion matrix of a fold.
    A shallow tree is a truncated deep one, so one tree per fold covers all depths.
    """
    n_classes, n_folds, n = counts.shape
    total_counts = counts.sum(axis=1, keepdims=True)
    row_stats = prepend_row_total(
        np.hstack([total_counts - counts, total_counts])
    ).reshape(n_classes + 1, -1)
    tree, rows = np.divmod(np.arange((n_folds + 1) * n), n)
    fitted, cv_results = {}, []
    for min_leaf in min_leaves:
        limits = GrowthLimits(max(depths), min_leaf=min_leaf)
        trees, sums = fitted[min_leaf] = grow_local_trees(
            layout, cells[rows], row_stats, tree, n_folds + 1, limits
        )
        nodes = trees.roots[tree[:-n]]
        predictions = np.eye(n_classes)[sums[1:].argmax(axis=0)]
        for depth in range(1, max(depths) + 1):
            trees.descend(nodes, layout, cells, rows[:-n])
            if depth in depths:
                confusion_matrices = (
                    counts.swapaxes(0, 1) @ predictions[nodes.reshape(n_folds, n)]
                )
                cv_results.append(
                    (-round(sum(map(score, confusion_matrices)), 12), depth, min_leaf)
                )
    _, depth, min_leaf = min(cv_results)
    trees, sums = fitted[min_leaf]
    best_tree, old_ids = trees.top_of(n_folds, depth)
    return TunedTree(best_tree, sums[1:, old_ids], depth, min_leaf)
