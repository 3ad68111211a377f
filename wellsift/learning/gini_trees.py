"""Classification trees grown level by level from class counts that Spark aggregates across blocks.

Only a node's candidate features are counted, and rows are never moved. A task that holds all of a tree's rows instead
counts every split at once, and only for the smaller of two sibling nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import ClassVar, NamedTuple

import numpy as np

from wellsift.distributed.arrays import groups
from wellsift.distributed.blocks import Block, BlockDataset
from wellsift.learning.bins import Bins, Layout, bin_blocks, to_row_major
from wellsift.learning.bitmaps import RowBitmaps
from wellsift.learning.split_sets import SplitBitmaps
from wellsift.learning.training import (
    Learner,
    MatrixPredictor,
    Predictor,
    TrainingTask,
    TrainingSet,
)
from wellsift.learning.trees import (
    LEAF,
    GrowthLimits,
    Splits,
    Trees,
    gains,
    grow,
    find_node_slots,
    prepend_row_total,
)

TREE_BINS = 64

# Maximum histogram cells per pass. Levels up to 1/16 of this size are collected and searched on the driver.
CELLS_PER_PASS = 8_000_000
NODES_PER_GROUP = 512
VALUES_PER_BATCH = 32_768

# A task caches a level's counts for the next level only if they have at most this many cells.
MAX_KEPT_CELLS = 64_000_000

# Trees with up to this many nodes are faster to evaluate with bitmaps than row by row.
MAX_NODES_FOR_BITMAPS = 1000


@dataclass(frozen=True)
class TreeEnsemble(MatrixPredictor):
    """Ensemble that averages leaf class probabilities. `sums` holds each node's row count and class counts."""

    bins: Bins
    trees: Trees
    sums: np.ndarray

    def _leaves(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        """Return the leaf node index of every row, one array per tree."""
        trees, layout = self.trees, self.bins.layout
        if self.bins.n_categories:
            cells = layout.cells(codes)
            return (
                trees.leaves(tree, layout, cells) for tree in range(len(trees.roots))
            )
        if len(trees.left) > MAX_NODES_FOR_BITMAPS * len(trees.roots):
            return trees.leaves_in_turn(layout, to_row_major(codes))
        leaves = np.split(np.flatnonzero(trees.left == LEAF), trees.leaf_starts[1:-1])
        return map(np.take, leaves, RowBitmaps(layout, codes).leaf_numbers(trees))

    def scores(self, x: np.ndarray) -> np.ndarray:
        leaf_sums = (
            self.sums.take(leaves, axis=1)
            for leaves in self._leaves(self.bins.codes(x))
        )
        return sum(sums[1:] / np.maximum(sums[0], 1) for sums in leaf_sums)

    def importances(self) -> np.ndarray:
        is_internal = self.trees.left != LEAF
        layout = self.bins.layout
        impurity_decrease = gains(
            self.sums[:, self.trees.left[is_internal]].astype(float),
            self.sums[:, is_internal],
        )
        return np.bincount(
            layout.feature_of[self.trees.cell[is_internal]],
            impurity_decrease,
            layout.n_features,
        )


class SplitCandidates:
    """Candidate splits for a group of nodes, with the bins of each node's `features` flattened into one histogram."""

    def __init__(self, layout: Layout, features: np.ndarray):
        self.first_cells = layout.feature_cells[features]
        self.inputs = layout.input_of[self.first_cells]
        self.indicators = self.inputs >= layout.n_ordered
        self.sizes = np.where(self.indicators, 2, layout.sizes[self.inputs])
        self.starts = self.sizes.cumsum().reshape(features.shape) - self.sizes
        self.n_places = int(self.sizes.sum())
        self.first_bins = self.first_cells - layout.starts[self.inputs]
        self.same_as_layout = (
            features.shape[1]
            == layout.n_features
            == layout.n_ordered
            == len(layout.sizes)
        )

    def class_counts(
        self,
        codes: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        y: np.ndarray,
        weights: np.ndarray,
        n_classes: int,
    ) -> np.ndarray:
        """Build weighted per-class histograms of each node's candidate features from the given `rows` of `codes`.

        Rows are sorted by node and processed in small batches to keep them and their counts in the CPU cache.
        """
        (n_slots, n_features), counts = self.starts.shape, np.zeros(
            n_classes * self.n_places
        )
        offsets = (
            self.starts + self.n_places * np.arange(n_classes)[:, None, None]
        ).reshape(-1, n_features)
        order = slots.astype(np.min_scalar_type(n_slots)).argsort(kind="stable")
        rows = rows.take(order)
        slots = slots.take(order)
        weights = weights.take(order).astype(float)
        class_slots = y.take(order).astype(np.intp) * n_slots + slots
        has_indicators = self.indicators.any()
        for start in range(
            0, len(rows), batch_size := max(VALUES_PER_BATCH // n_features, 1)
        ):
            batch_rows, batch_slots = (
                rows[batch := slice(start, start + batch_size)],
                slots[batch],
            )
            if self.same_as_layout:
                bins = codes.take(batch_rows, axis=0)
            else:
                flat_indices = self.inputs.take(batch_slots, axis=0)
                flat_indices += (batch_rows * codes.shape[1])[:, None]
                bins = codes.take(flat_indices, mode="clip")
            if has_indicators:
                is_other_category = bins != self.first_bins.take(batch_slots, axis=0)
                bins = np.where(
                    self.indicators.take(batch_slots, axis=0), is_other_category, bins
                )
            histogram_indices = offsets.take(class_slots[batch], axis=0)
            histogram_indices += bins
            np.add.at(
                counts, histogram_indices.ravel(), weights[batch].repeat(n_features)
            )
        return counts.reshape(n_classes, -1)

    def best(self, class_counts: np.ndarray, min_leaf: int) -> Splits:
        """Return each node's best split, taking the first on ties. Only non-empty bins are evaluated."""
        counts = prepend_row_total(class_counts)
        n_features = self.starts.shape[1]
        totals = np.add.reduceat(counts, self.starts[:, 0], axis=1) / n_features
        nonempty = np.flatnonzero(counts[0] > 0)
        feature = np.arange(self.sizes.size).repeat(self.sizes.ravel()).take(nonempty)
        node = feature // n_features
        feature_totals = totals.repeat(n_features, axis=1)
        left = counts.take(nonempty, axis=1).cumsum(axis=1) - (
            feature_totals.cumsum(axis=1) - feature_totals
        ).take(feature, 1)
        split_gains = gains(left, totals.take(node, axis=1), min_leaf)
        nodes = np.arange(len(self.starts))
        max_indices = np.flatnonzero(
            split_gains
            == np.maximum.reduceat(split_gains, node.searchsorted(nodes)).take(node)
        )
        best = max_indices[node[max_indices].searchsorted(nodes)]
        cells = nonempty[best] + (self.first_cells - self.starts).take(feature[best])
        return Splits(split_gains[best], cells, left[:, best], totals)


class NodeGroup(NamedTuple):
    """A batch of open nodes from one level of a tree. `first` is its offset within that level's open nodes."""

    tree: int
    depth: int
    first: int
    nodes: np.ndarray

    @classmethod
    def covering(cls, tree: int, depth: int, nodes: np.ndarray) -> list[NodeGroup]:
        offsets = range(0, len(nodes), NODES_PER_GROUP)
        return [
            cls(tree, depth, offset, nodes[offset : offset + NODES_PER_GROUP])
            for offset in offsets
        ]


class WeightedSample(NamedTuple):
    """Indices, labels and sample weights (`times`) of the rows in a block that are used to train a tree."""

    rows: np.ndarray
    y: np.ndarray
    times: np.ndarray

    def take(self, indices: np.ndarray) -> WeightedSample:
        return WeightedSample(*(column.take(indices) for column in self))


@dataclass(frozen=True)
class GiniTreeBuilder:
    """Builds trees using Gini impurity. `times(block, tree)` returns each row's sample weight for that tree."""

    layout: Layout
    n_classes: int
    times: Callable[[Block, int], np.ndarray]
    max_features: int | None = None
    seed: int = 0

    def _features(self, group: NodeGroup) -> np.ndarray:
        rng = np.random.default_rng([self.seed, group.tree, group.depth, group.first])
        return self.layout.draw(len(group.nodes), self.max_features, rng)

    def _candidates(self, group: NodeGroup) -> SplitCandidates:
        return SplitCandidates(self.layout, self._features(group))

    def _split_groups(
        self,
        blocks: BlockDataset,
        trees: Trees,
        node_groups: Sequence[NodeGroup],
        limits: GrowthLimits,
        small: bool,
    ) -> list:
        def compute_partials(block: Block):
            codes, tree = to_row_major(block.x), None
            for group_idx, group in enumerate(node_groups):
                if group.tree != tree:
                    tree = group.tree
                    row_nodes = trees.leaves(tree, self.layout, codes, as_bins=True)
                    weights = self.times(block, tree)
                candidates, (rows, slots) = self._candidates(group), find_node_slots(
                    row_nodes, group.nodes
                )
                yield group_idx, candidates.class_counts(
                    codes, rows, slots, block.y[rows], weights[rows], self.n_classes
                )

        def select_best_splits(group_idx: int, class_counts: np.ndarray) -> Splits:
            return self._candidates(node_groups[group_idx]).best(
                class_counts, limits.min_leaf
            )

        if small:
            return [
                select_best_splits(*entry)
                for entry in blocks.aggregate(compute_partials).items()
            ]
        return list(
            blocks.aggregate(compute_partials, finish=select_best_splits).values()
        )

    def grow_by_level(
        self, blocks: BlockDataset, n_trees: int, limits: GrowthLimits
    ) -> tuple[Trees, np.ndarray]:
        """Grow trees from histograms aggregated across blocks, and return them with their node sums."""
        feature_fraction = min(
            (self.max_features or np.inf) / self.layout.n_features, 1
        )
        cells_per_node = feature_fraction * (
            self.layout.n_cells + self.layout.unordered.sum()
        )
        depths = count()

        def find_splits(trees: Trees, open_nodes: np.ndarray) -> Splits:
            depth = next(depths)
            by_tree = groups(trees.positions()[0][open_nodes])
            splits = []
            node_groups = [
                group
                for tree, indices in by_tree
                for group in NodeGroup.covering(tree, depth, open_nodes[indices])
            ]
            cumulative_cells = np.cumsum(
                [len(group.nodes) * cells_per_node for group in node_groups]
            )
            for _, group_indices in groups(cumulative_cells // CELLS_PER_PASS):
                batch = [node_groups[group_idx] for group_idx in group_indices]
                splits += self._split_groups(
                    blocks,
                    trees,
                    batch,
                    limits,
                    small=16 * cumulative_cells[-1] <= CELLS_PER_PASS,
                )
            return Splits.joined(splits)

        return grow(n_trees, limits, find_splits)

    def _grow_on_codes(
        self, codes: np.ndarray, tree: int, sample: WeightedSample, limits: GrowthLimits
    ) -> tuple[Trees, np.ndarray]:
        row_nodes = np.zeros(len(sample.rows), np.intp)
        depths = count()

        def split_group(group: NodeGroup) -> Splits:
            candidates, (sample_indices, slots) = self._candidates(
                group
            ), find_node_slots(row_nodes, group.nodes)
            rows, y, weights = sample.take(sample_indices)
            return candidates.best(
                candidates.class_counts(codes, rows, slots, y, weights, self.n_classes),
                limits.min_leaf,
            )

        def find_splits(trees: Trees, open_nodes: np.ndarray) -> Splits:
            trees.descend(row_nodes, self.layout, codes, sample.rows, as_bins=True)
            return Splits.joined(
                map(split_group, NodeGroup.covering(tree, next(depths), open_nodes))
            )

        return grow(1, limits, find_splits)

    def _grow_on_sets(
        self,
        bitmaps: SplitBitmaps,
        tree: int,
        sample: WeightedSample,
        limits: GrowthLimits,
    ) -> tuple[Trees, np.ndarray]:
        """Grow a tree by histogram subtraction: count the smaller sibling and derive the larger from the parent."""
        row_nodes = np.zeros(len(sample.rows), np.intp)
        depths = count()
        # Maps each node of the previous level to its counts and whether its right child is the smaller one.
        parents: dict[int, tuple[np.ndarray, bool]] = {}

        def compute_counts(nodes: np.ndarray) -> list[np.ndarray]:
            (sample_indices, slots), n_keys = (
                find_node_slots(row_nodes, nodes),
                len(nodes) * self.n_classes,
            )
            rows, y, weights = sample.take(sample_indices)
            node_class_keys = slots * self.n_classes + y
            order = node_class_keys.astype(np.min_scalar_type(n_keys)).argsort(
                kind="stable"
            )
            sizes = (
                np.bincount(node_class_keys, weights, n_keys)
                .astype(np.intp)
                .reshape(len(nodes), -1)
            )
            return bitmaps.counts(rows.take(order).repeat(weights.take(order)), sizes)

        def derive_counts_from_parents(
            trees: Trees, nodes: list[int]
        ) -> list[np.ndarray]:
            counts, parent_splits = dict.fromkeys(nodes), []
            for parent, left in zip(parents, trees.left[list(parents)].tolist()):
                if left != LEAF and (left in counts or left + 1 in counts):
                    parent_splits.append(
                        (parent, left + 1, left)
                        if parents[parent][1]
                        else (parent, left, left + 1)
                    )
            for (parent, smaller, larger), smaller_counts in zip(
                parent_splits, compute_counts(np.array(parent_splits)[:, 1])
            ):
                counts[smaller], counts[larger] = (
                    smaller_counts,
                    parents.pop(parent)[0] - smaller_counts,
                )
            return [counts[node] for node in nodes]

        def find_splits(trees: Trees, open_nodes: np.ndarray) -> Splits:
            row_nodes[:], cached_counts, splits = (
                bitmaps.descend(trees, row_nodes, sample.rows),
                [],
                [],
            )
            if len(open_nodes) * self.n_classes * len(bitmaps.cells) <= MAX_KEPT_CELLS:
                cached_counts = (
                    derive_counts_from_parents(trees, open_nodes.tolist())
                    if parents
                    else compute_counts(open_nodes)
                )
            parents.clear()
            for group in NodeGroup.covering(tree, next(depths), open_nodes):
                counts = cached_counts[
                    group.first : group.first + len(group.nodes)
                ] or compute_counts(group.nodes)
                splits.append(
                    bitmaps.best(counts, self._features(group), limits.min_leaf)
                )
            best = Splits.joined(splits)
            parents.update(
                zip(
                    open_nodes.tolist(),
                    zip(cached_counts, (2 * best.left[0] > best.total[0]).tolist()),
                )
            )
            return best

        return grow(1, limits, find_splits)

    def grow_in_task(
        self, block: Block, tree_ids: Iterable[int], limits: GrowthLimits
    ) -> tuple[Trees, np.ndarray]:
        """Grow the given trees from a single block holding all rows. The result matches `grow_by_level`."""
        if SplitBitmaps.suit(self.layout, len(block.y), self.max_features):
            grow_on_sample = partial(
                self._grow_on_sets, SplitBitmaps(self.layout, block.x)
            )
        else:
            grow_on_sample = partial(self._grow_on_codes, to_row_major(block.x))

        def grow_tree(tree: int) -> tuple[Trees, np.ndarray]:
            rows = np.flatnonzero(weights := self.times(block, tree))
            if not len(rows):
                return Trees.unsplit(1), np.zeros((self.n_classes + 1, 1))
            return grow_on_sample(
                tree,
                WeightedSample(rows, block.y[rows], weights[rows].astype(np.intp)),
                limits,
            )

        trees, sums = zip(*map(grow_tree, tree_ids))
        return Trees.joined(trees), np.hstack(sums, dtype=np.float32)


@dataclass(frozen=True)
class DecisionTree(Learner):
    """Gini decision tree. Settings that differ in `max_depth` share one tree, truncated to each depth."""

    max_depth: int = 7

    settings_share_work: ClassVar[bool] = True
    works_on_bins: ClassVar[bool] = True

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        bins, blocks = bin_blocks(data.blocks, tasks[0].design, TREE_BINS)
        folds = list(dict.fromkeys(task.held_out for task in tasks))
        builder = GiniTreeBuilder(
            bins.layout,
            data.roles.n_classes,
            lambda block, tree: block.outside(folds[tree]),
        )
        trees, sums = builder.grow_by_level(
            blocks,
            len(folds),
            GrowthLimits(max(task.learner.max_depth for task in tasks)),
        )
        truncated_trees = (
            trees.top_of(folds.index(task.held_out), task.learner.max_depth)
            for task in tasks
        )
        return [
            TreeEnsemble(bins, tree, sums[:, node_ids])
            for tree, node_ids in truncated_trees
        ]
