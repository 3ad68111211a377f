"""Extremely randomised trees (Geurts et al., 2006). One aggregation over all rows grows every tree by one level."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

import numpy as np

from wellsift.distributed.blocks import Block, BlockDataset
from wellsift.distributed.parallel import map_concurrently
from wellsift.learning.bins import Bins, Layout, bin_blocks
from wellsift.learning.bitmaps import RowBitmaps, packed, bitmap_cardinalities
from wellsift.learning.gini_trees import TreeEnsemble
from wellsift.learning.training import Learner, Predictor, TrainingTask, TrainingSet
from wellsift.learning.trees import GrowthLimits, Splits, Trees, grow, prepend_row_total

BINS = 64


@dataclass(frozen=True)
class ExtraTrees(Learner):
    """Extra-trees classifier fitted on all rows. Each node tries one random threshold on sqrt(inputs) random inputs."""

    n_trees: int = 300
    max_depth: int = 20
    max_leaves: int = 100
    min_leaf: int = 25

    models_per_batch: ClassVar[int] = 10
    works_on_bins: ClassVar[bool] = True

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        bins, blocks = bin_blocks(data.blocks, tasks[0].design, BINS)
        grow_forest = partial(_grow, blocks, bins, data.roles.n_classes, data.seed)
        return map_concurrently(data.rows.sparkSession, grow_forest, tasks)


def _random_cuts(
    trees: Trees, nodes: np.ndarray, layout: Layout, rng: np.random.Generator
) -> np.ndarray:
    """Sample split cells of shape (nodes, candidates) from the bin ranges allowed by each node's ancestor splits."""
    max_bin = np.tile((layout.sizes - 1).astype(np.uint8), (len(trees.left), 1))
    min_bin = np.zeros_like(max_bin)
    for parents, left in trees.levels():
        split_input = layout.input_of[trees.cell[parents]]
        threshold = trees.cell[parents] - layout.starts[split_input]
        min_bin[left] = min_bin[left + 1] = min_bin[parents]
        max_bin[left] = max_bin[left + 1] = max_bin[parents]
        max_bin[left, split_input], min_bin[left + 1, split_input] = (
            threshold,
            threshold + 1,
        )
    min_bin, max_bin, n_candidates = (
        min_bin[nodes],
        max_bin[nodes],
        math.isqrt(len(layout.sizes)),
    )
    inputs = np.argpartition(
        rng.random(min_bin.shape, np.float32) + (min_bin == max_bin),
        n_candidates - 1,
        axis=1,
    )[:, :n_candidates]
    low, high = (
        np.take_along_axis(bounds, inputs, axis=1) for bounds in (min_bin, max_bin)
    )
    return layout.starts[inputs] + rng.integers(low, np.maximum(high, low + 1))


def _grow(
    blocks: BlockDataset, bins: Bins, n_classes: int, seed: int, task: TrainingTask
) -> TreeEnsemble:
    """Grow one forest. Thresholds are sampled before each pass, so only left-side class counts are aggregated."""
    learner = task.learner
    layout = bins.layout
    rng = np.random.default_rng(seed)

    def find_splits(current_trees: Trees, open_nodes: np.ndarray) -> Splits:
        # The last cell sends every row left, so adding it as a candidate gives the node's total counts.
        candidates = np.pad(
            _random_cuts(current_trees, open_nodes, layout, rng),
            ((0, 0), (0, 1)),
            constant_values=-1,
        )
        trees, original_node_ids = current_trees.pruned()
        is_open = np.isin(original_node_ids, open_nodes)

        def compute_partials(block: Block):
            train_rows = block.rows(task.held_out)
            bitmaps = RowBitmaps(layout, block.x.take(train_rows, axis=1))
            class_bitmaps = packed(block.y[train_rows] == np.arange(n_classes)[:, None])
            counts = np.empty((n_classes, *candidates.shape))
            node_offset = 0
            slot_offset = 0
            for batch in trees.in_parts(bitmaps.trees_at_once):
                nodes = np.flatnonzero(
                    is_open[node_offset : node_offset + len(batch.left)]
                )
                slots = slice(slot_offset, slot_offset + len(nodes))
                membership = class_bitmaps[:, None] & bitmaps.members(batch)[nodes]
                for candidate_idx, cells in enumerate(candidates[slots].T):
                    counts[:, slots, candidate_idx] = bitmap_cardinalities(
                        membership & bitmaps.going_left[cells]
                    )
                node_offset = node_offset + len(batch.left)
                slot_offset = slots.stop
            yield 0, counts

        left_counts = prepend_row_total(blocks.aggregate(compute_partials)[0])
        best = Splits.best(left_counts, left_counts[:, :, -1], learner.min_leaf)
        return best._replace(cell=candidates[np.arange(len(candidates)), best.cell])

    limits = GrowthLimits(learner.max_depth, learner.max_leaves, learner.min_leaf)
    return TreeEnsemble(bins, *grow(learner.n_trees, limits, find_splits))
