"""Block-based implementation of MLlib's Gaussian naive Bayes model that fits all folds in a single pass."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np

from wellsift.distributed.arrays import groups
from wellsift.distributed.blocks import Block
from wellsift.learning.bayes import VARIANCE_SMOOTHING
from wellsift.learning.design import Moments
from wellsift.learning.training import (
    Learner,
    MatrixPredictor,
    Predictor,
    TrainingTask,
    TrainingSet,
    iter_shared_inputs,
)


@dataclass(frozen=True)
class GaussianNaiveBayesModel(MatrixPredictor):
    """Holds the row count and per-input means and variances for each of the `classes` seen during training."""

    n_classes: int
    classes: tuple[int, ...]
    sizes: np.ndarray
    means: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(
        cls, n_classes: int, moments: Mapping[int, Moments]
    ) -> GaussianNaiveBayesModel:
        overall = reduce(Moments.merged, moments.values())
        max_variance = (overall.squares / overall.n).max(
            where=overall.low < overall.high, initial=0
        )
        n, means, sum_squares, _, _ = map(np.array, zip(*moments.values()))
        return cls(
            n_classes,
            tuple(moments),
            n[:, 0],
            means,
            sum_squares / n + (VARIANCE_SMOOTHING * max_variance or 1.0),
        )

    def scores(self, x: np.ndarray) -> np.ndarray:
        scores = np.full((self.n_classes, x.shape[1]), -np.inf)
        for label, size, means, variances in zip(
            self.classes, self.sizes, self.means, self.variances
        ):
            distances = (np.square(x - means[:, None]) / variances[:, None]).sum(axis=0)
            scores[label] = np.log(size) - (distances + np.log(variances).sum()) / 2
        return scores


@dataclass(frozen=True)
class GaussianNaiveBayes(Learner):
    """Naive Bayes classifier that fits a normal distribution per class and input."""

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        n_classes = data.roles.n_classes

        def compute_partials(block: Block):
            for x, y, task_ids in iter_shared_inputs(
                block, dict(enumerate(tasks)), in_runs=True
            ):
                for label, rows in groups(y):
                    moments = Moments.of(x.take(rows, axis=1))
                    yield from (
                        (task_id * n_classes + label, moments) for task_id in task_ids
                    )

        moments_by_task = [{} for _ in tasks]
        for key, moments in data.blocks.aggregate(
            compute_partials, Moments.merged
        ).items():
            moments_by_task[key // n_classes][key % n_classes] = moments
        return [
            GaussianNaiveBayesModel.of(n_classes, moments)
            for moments in moments_by_task
        ]
