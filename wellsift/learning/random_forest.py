"""Random forests (Breiman, 2001)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched
from typing import ClassVar

import numpy as np

from wellsift.distributed.blocks import Block
from wellsift.distributed.parallel import cores
from wellsift.learning.gini_trees import GiniTreeBuilder, TreeEnsemble
from wellsift.learning.training import Learner, Predictor, TrainingTask, TrainingSet
from wellsift.learning.trees import GrowthLimits, Trees

BINS = 32

# A task prepares the rows once for all its trees, so use one task per core unless that would exceed this limit.
MAX_TREES_PER_TASK = 40

# Poisson(1) CDF: the probability that a row appears at most 0, 1, 2, ... times in a bootstrap sample.
POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)])


@dataclass(frozen=True)
class RandomForest(Learner):
    """Gini trees fitted on bootstrap samples, considering up to `max_features` features per split.

    Bootstrap samples are represented as weights derived from the row key, so rows are never copied or shuffled
    per tree.

    If `category_sizes` is set, the trailing inputs are category codes from 0 (no category) to the given sizes. Each
    nonzero code acts as a separate one-hot feature, without materialising the one-hot columns.
    """

    n_trees: int = 300
    max_depth: int = 15
    max_features: int = 70
    category_sizes: tuple[int, ...] = ()

    models_per_batch: ClassVar[int] = 1
    works_on_bins: ClassVar[bool] = True

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        return [task.learner._grow(data, task) for task in tasks]

    def _grow(self, data: TrainingSet, task: TrainingTask) -> TreeEnsemble:
        """Fit the forest, parallelising over trees if the data fits in one task and over row partitions otherwise."""
        bins, blocks = data.binned_for_fitting(task.design, BINS, self.category_sizes)
        seed = data.seed
        held_out = task.held_out
        limits = GrowthLimits(self.max_depth)

        def bootstrap_weights(block: Block, tree_id: int) -> np.ndarray:
            return POISSON_CDF.searchsorted(block.draws(seed, tree_id)) * block.outside(
                held_out
            )

        builder = GiniTreeBuilder(
            bins.layout,
            data.roles.n_classes,
            bootstrap_weights,
            self.max_features,
            seed,
        )
        if not blocks.fit_one_task:
            return TreeEnsemble(
                bins, *builder.grow_by_level(blocks, self.n_trees, limits)
            )
        trees_per_core = math.ceil(self.n_trees / cores(blocks.frame))
        batches = list(
            batched(
                range(self.n_trees),
                math.ceil(
                    trees_per_core / math.ceil(trees_per_core / MAX_TREES_PER_TASK)
                ),
            )
        )
        trees, sums = zip(
            *blocks.side_by_side(
                batches,
                lambda rows, tree_ids: builder.grow_in_task(rows, tree_ids, limits),
            )
        )
        return TreeEnsemble(bins, Trees.joined(trees), np.hstack(sums))
