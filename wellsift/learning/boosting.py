"""Multi-class gradient-boosted trees with leaf limits, L1/L2 regularisation and dropout, none of which MLlib supports.

Splits are chosen from histograms of the current model's gradients over all training rows and all inputs. Spark
aggregates the histograms across blocks, one tree level at a time. If the training rows fit in a single task, the
models in a hyperparameter search are instead trained locally in parallel. Gradients are quantised so that their sums
are exact in any order, which makes both execution strategies produce the same model.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import chain
from typing import ClassVar, NamedTuple

import numpy as np

from wellsift.distributed.blocks import Block, BlockDataset
from wellsift.distributed.parallel import map_concurrently
from wellsift.learning.bins import Bins, BundledInputs, bin_blocks
from wellsift.learning.bitmaps import RowBitmaps, assign_leaves
from wellsift.learning.training import (
    Learner,
    MatrixPredictor,
    Predictor,
    TrainingTask,
    TrainingSet,
)
from wellsift.learning.trees import (
    LEAF,
    LocalBinnedSplitFinder,
    GrowthLimits,
    Splits,
    Trees,
    gains,
    grow,
    find_node_slots,
)

BINS = 32
GRADIENT_QUANTISATION_LEVELS = 1 << 16

# Rows per chunk when updating scores and gradients, chosen to fit in the CPU cache.
ROWS_AT_ONCE = 8192

# Limits that keep the Newton step of an almost pure leaf finite.
MAX_LEAF_VALUE = 8.0
MIN_HESSIAN = 1e-3

# DART dropout (Rashmi and Gilad-Bachrach, 2015): the fraction of previous trees to drop, the maximum
# number dropped per step, and the probability of skipping dropout in a step.
DROP_RATE, MOST_DROPPED, SKIP_RATE = 0.1, 50, 0.5


class BoostingStep(NamedTuple):
    """One boosting iteration: the tree, its per-class leaf values and its total split gain per input."""

    tree: Trees
    values: np.ndarray
    gains: np.ndarray


@dataclass(frozen=True)
class BoostedTrees(MatrixPredictor):
    """An ensemble of one tree per step with per-class leaf values. Scores are `prior` plus the weighted values."""

    bins: Bins
    prior: np.ndarray
    trees: Trees
    values: np.ndarray
    weights: np.ndarray
    gains: np.ndarray

    @classmethod
    def of_steps(
        cls,
        bins: Bins,
        prior: np.ndarray,
        steps: Sequence[BoostingStep],
        weights: np.ndarray,
    ) -> BoostedTrees:
        empty_step = BoostingStep(
            Trees.unsplit(0),
            np.empty((len(prior), 0), np.float32),
            np.zeros(len(bins.edges)),
        )
        trees, values, step_gains = zip(empty_step, *steps)
        return cls(
            bins,
            prior,
            Trees.joined(trees),
            np.hstack(values),
            weights[: len(steps)],
            sum(step_gains),
        )

    def margins(self, codes: np.ndarray) -> np.ndarray:
        """Return the raw class scores for binned rows."""
        margins = np.tile(self.prior[:, None], codes.shape[1])
        values_by_tree = np.split(self.values, self.trees.leaf_starts[1:-1], axis=1)
        leaves_by_tree = RowBitmaps(self.bins.layout, codes).leaf_numbers(self.trees)
        for weight, values, leaves in zip(self.weights, values_by_tree, leaves_by_tree):
            margins += (weight * values).take(leaves, axis=1)
        return margins

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.margins(self.bins.codes(x))

    def importances(self) -> np.ndarray:
        return self.gains


def step_weights(
    n_steps: int, learning_rate: float, dropout: bool, seed: int
) -> np.ndarray:
    """Return the weight schedule: row t holds the previous trees' weights at step t, the last row the final weights."""
    rng = np.random.default_rng(seed)
    weights, schedule = np.zeros(n_steps), []
    for step in range(n_steps):
        dropped = np.empty(0, int)
        if dropout and step and rng.random() >= SKIP_RATE:
            drop_probs = DROP_RATE * weights[:step] / weights[:step].mean()
            dropped = np.flatnonzero(rng.random(step) < drop_probs)[:MOST_DROPPED]
        schedule.append(weights.copy())
        schedule[-1][dropped] = 0
        weights[dropped] *= len(dropped) / (len(dropped) + 1)
        weights[step] = learning_rate / (len(dropped) + 1)
    return np.array([*schedule, weights])


@lru_cache
def _zero_sum_basis(n: int) -> np.ndarray:
    """Return an orthonormal basis for the vectors of length `n` that sum to zero."""
    return np.linalg.svd(np.ones((1, n))).Vh[1:]


def _derivatives(margins: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute quantised per-row statistics for split finding and for leaf values.

    Split statistics are a count of 1 and the gradients, which sum to zero across classes and so need one less
    dimension. Leaf statistics are the per-class gradients followed by the per-class Hessians.
    """
    n_classes = len(margins)
    probs = np.exp(margins - margins.max(axis=0))
    probs /= probs.sum(axis=0)
    gradients = probs - (y == np.arange(n_classes)[:, None])
    split_stats = np.vstack([np.ones(len(y)), _zero_sum_basis(n_classes) @ gradients])
    leaf_stats = np.vstack(
        [gradients, probs * (1 - probs) * (n_classes / (n_classes - 1))]
    )
    for stats in (split_stats, leaf_stats):
        stats *= GRADIENT_QUANTISATION_LEVELS
        np.rint(stats, out=stats)
        stats /= GRADIENT_QUANTISATION_LEVELS
    return split_stats, leaf_stats


def _leaf_sums(tree: Trees, leaves: np.ndarray, stats: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(leaves, stat, tree.leaf_starts[-1]) for stat in stats])


# Takes the previous steps and their weights; returns the next tree and its summed split (per node) and leaf statistics.
type NextTree = Callable[
    [Sequence[BoostingStep], np.ndarray], tuple[Trees, np.ndarray, np.ndarray]
]


def _make_distributed_tree_builder(
    blocks: BlockDataset,
    bins: Bins,
    held_out: int | None,
    prior: np.ndarray,
    rules: GrowthLimits,
) -> NextTree:
    def build_tree(
        steps: Sequence[BoostingStep], weights: np.ndarray
    ) -> tuple[Trees, np.ndarray, np.ndarray]:
        model = BoostedTrees.of_steps(bins, prior, steps, weights)
        layout = bins.layout

        def compute_row_stats(block: Block) -> tuple[np.ndarray, ...]:
            codes = block.x.take(rows := block.rows(held_out), axis=1)
            return codes, *_derivatives(model.margins(codes), block.y[rows])

        def find_splits(partial_tree: Trees, open_nodes: np.ndarray) -> Splits:
            def compute_histograms(block: Block):
                codes, stats, _ = compute_row_stats(block)
                cells = layout.cells(codes)
                rows, slots = find_node_slots(
                    partial_tree.leaves(0, layout, cells), open_nodes
                )
                yield 0, (
                    layout.left_sums(
                        cells[rows], stats[:, rows], slots, len(open_nodes)
                    )
                    if len(rows)
                    else 0
                )

            left_sums = blocks.aggregate(compute_histograms)[0]
            return Splits.best(left_sums, layout.totals(left_sums), rules.min_leaf)

        def compute_leaf_sums(block: Block):
            codes, _, stats = compute_row_stats(block)
            yield 0, _leaf_sums(
                tree, *RowBitmaps(layout, codes).leaf_numbers(tree), stats
            )

        tree, node_sums = grow(1, rules, find_splits)
        return tree, node_sums, blocks.aggregate(compute_leaf_sums)[0]

    return build_tree


def _make_gradient_aggregator(bundled: BundledInputs, stats: np.ndarray) -> Callable:
    """Build a left-sum aggregator for row counts and quantised gradients.

    The count is packed into the high bits of the first gradient when this loses no precision.
    """
    n_rows, first_gradient = stats.shape[1], stats[1]
    count_scale = 2.0 ** np.ceil(
        np.log2(np.abs(first_gradient).sum() + abs(first_gradient.sum()) + 1)
    )
    if count_scale * (n_rows + 1) * GRADIENT_QUANTISATION_LEVELS > 2**53:
        return partial(bundled.left_sums, stats)
    packed_stats = stats[1:].copy()
    packed_stats[0] += count_scale

    def sum_rows(rows: np.ndarray, slots: np.ndarray, n_slots: int) -> np.ndarray:
        sums = np.empty((len(stats), n_slots, bundled.n_cells))
        bundled.left_sums(packed_stats, rows, slots, n_slots, out=sums[1:])
        counts = np.rint(
            np.multiply(sums[1], 1 / count_scale, out=sums[0]), out=sums[0]
        )
        sums[1] -= counts * count_scale
        return sums

    return sum_rows


def _to_padded_row_major(values: np.ndarray) -> np.ndarray:
    """Transpose (classes, n) to (n, classes), padding the classes to a multiple of four.

    NumPy fetches four adjacent values about as fast as one.
    """
    transposed = np.zeros((values.shape[1], len(values) + -len(values) % 4))
    transposed[:, : len(values)] = values.T
    return transposed


def _make_local_tree_builder(
    block: Block,
    bins: Bins,
    held_out: int | None,
    prior: np.ndarray,
    rules: GrowthLimits,
) -> NextTree:
    layout, codes = bins.layout, block.x.take(
        train_rows := block.rows(held_out), axis=1
    )
    y, bundled = block.y[train_rows], BundledInputs(layout, codes)
    margins, leaves_by_tree, applied_weights = (
        np.tile(_to_padded_row_major(prior[:, None]), (len(y), 1)),
        [],
        0,
    )
    split_stats, leaf_stats = np.empty((len(prior), len(y))), np.empty(
        (2 * len(prior), len(y))
    )

    def build_tree(
        steps: Sequence[BoostingStep], weights: np.ndarray
    ) -> tuple[Trees, np.ndarray, np.ndarray]:
        nonlocal applied_weights
        deltas, applied_weights = weights - applied_weights, weights
        updates = [
            (
                _to_padded_row_major(deltas[step] * steps[step].values),
                leaves_by_tree[step],
            )
            for step in np.flatnonzero(deltas)
        ]
        for start in range(0, len(y), ROWS_AT_ONCE):
            chunk_margins = margins[chunk := slice(start, start + ROWS_AT_ONCE)]
            for values, leaves in updates:
                chunk_margins += values.take(leaves[chunk], axis=0)
            split_stats[:, chunk], leaf_stats[:, chunk] = _derivatives(
                chunk_margins.T[: len(prior)].copy(), y[chunk]
            )
        finder = LocalBinnedSplitFinder(
            layout,
            codes,
            np.zeros(len(y), int),
            _make_gradient_aggregator(bundled, split_stats),
        )
        tree, node_sums = finder.grow(1, rules)
        leaves = assign_leaves(tree, layout, codes)
        leaves_by_tree.append(leaves.astype(np.min_scalar_type(tree.leaf_starts[-1])))
        return tree, node_sums, _leaf_sums(tree, leaves, leaf_stats)

    return build_tree


@dataclass(frozen=True)
class Boosting(Learner):
    """Gradient boosting on the softmax loss for `n_estimators` steps, with at least `min_leaf` training rows per leaf."""

    n_estimators: int = 100
    learning_rate: float = 0.1
    max_depth: int = 6
    max_leaves: int | None = None
    min_leaf: int = 1
    l1: float = 0.0
    l2: float = 0.0
    dropout: bool = False

    models_per_batch: ClassVar[int] = 100
    works_on_bins: ClassVar[bool] = True

    def _leaf_values(self, leaf_sums: np.ndarray) -> np.ndarray:
        """Compute the regularised Newton step for each leaf."""
        gradient, hessian = np.split(leaf_sums, 2)
        values = (gradient.clip(-self.l1, self.l1) - gradient) / (
            hessian + max(self.l2, MIN_HESSIAN)
        )
        return values.clip(-MAX_LEAF_VALUE, MAX_LEAF_VALUE).astype(np.float32)

    def _boost(
        self,
        make_builder: Callable,
        bins: Bins,
        held_out: int | None,
        prior: np.ndarray,
        seed: int,
    ) -> BoostedTrees:
        build_tree = make_builder(
            bins,
            held_out,
            prior,
            GrowthLimits(self.max_depth, self.max_leaves, self.min_leaf),
        )
        steps = []
        weights = step_weights(
            self.n_estimators, self.learning_rate, self.dropout, seed
        )
        for current_weights in weights[:-1]:
            tree, node_sums, leaf_sums = build_tree(steps, current_weights)
            is_internal = tree.left != LEAF
            split_gains = gains(
                node_sums[:, tree.left[is_internal]], node_sums[:, is_internal]
            )
            input_gains = np.bincount(
                bins.layout.input_of[tree.cell[is_internal]],
                split_gains,
                len(bins.edges),
            )
            steps.append(BoostingStep(tree, self._leaf_values(leaf_sums), input_gains))
        return BoostedTrees.of_steps(bins, prior, steps, weights[-1])

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        """Return a trained model for each task.

        Tasks that differ only in `max_depth` run deepest first, so a model can be reused for any lower limit it satisfies.
        """
        (bins, blocks), seed = (
            bin_blocks(data.fitting_blocks, tasks[0].design, BINS),
            data.seed,
        )
        class_counts = {
            task.held_out: data.class_sizes(task.held_out) for task in tasks
        }
        task_groups = defaultdict(list)
        for task in sorted(tasks, key=lambda task: -task.learner.max_depth):
            task_groups[replace(task.learner, max_depth=0), task.held_out].append(task)

        def fit_group(
            make_builder: Callable, group: Sequence[TrainingTask]
        ) -> list[BoostedTrees]:
            models = []
            for learner, _, held_out in group:
                prior = np.log(
                    np.maximum(
                        class_counts[held_out] / class_counts[held_out].sum(), 1e-15
                    )
                )
                can_reuse = (
                    models
                    and models[-1].trees.positions()[1].max() <= learner.max_depth
                )
                models.append(
                    models[-1]
                    if can_reuse
                    else learner._boost(make_builder, bins, held_out, prior, seed)
                )
            return models

        jobs = list(task_groups.values())
        if blocks.fit_one_task:
            group_models = blocks.side_by_side(
                jobs,
                lambda block, group: fit_group(
                    partial(_make_local_tree_builder, block), group
                ),
            )
        else:
            group_models = map_concurrently(
                data.rows.sparkSession,
                partial(fit_group, partial(_make_distributed_tree_builder, blocks)),
                jobs,
            )
        return list(map(dict(zip(chain(*jobs), chain(*group_models))).get, tasks))
