"""K-nearest neighbours classification by majority vote."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from wellsift.distributed.kdtree import DistanceMetric
from wellsift.distributed.neighbours import nearest_neighbours
from wellsift.distributed.scratch import materialise
from wellsift.functions.numbers import argmax
from wellsift.functions.sql import select
from wellsift.learning.design import DesignTransform
from wellsift.learning.training import Learner, Predictor, TrainingTask, TrainingSet


@dataclass(frozen=True)
class KnnReferenceSet(Predictor):
    """The labelled reference `points` (id, label, point) and the distance scale of each dimension.

    Rows to classify must be distinct. Streaming DataFrames are not supported.
    """

    points: DataFrame
    scales: tuple[float, ...]
    n_classes: int
    k: int = 5

    def vote(self, queries: DataFrame) -> DataFrame:
        """Replace `point` with `predicted` (the lowest class on ties) and `neighbour_ids` (nearest first)."""
        references = self.points.withColumnRenamed("label", "payload")
        neighbours = nearest_neighbours(
            queries, references, DistanceMetric(np.array(self.scales)), self.k
        )
        votes = [
            f"size(neighbours) - size(array_remove(neighbours.payload, {c}))"
            for c in range(self.n_classes)
        ]
        output_exprs = {"predicted": argmax(votes), "neighbour_ids": "neighbours.id"}
        return select(neighbours, queries.drop("point").columns, output_exprs)

    def label(self, df: DataFrame, design: DesignTransform) -> DataFrame:
        return self.vote(materialise(design.with_points(df))).drop("neighbour_ids")


@dataclass(frozen=True)
class NearestNeighbours(Learner):
    """Predicts the most frequent class among the `k` nearest training rows by Euclidean distance."""

    k: int = 5

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        materialised = (materialise(data.input_frame(task)) for task in tasks)
        return [
            KnnReferenceSet(
                points, (1.0,) * task.design.width, data.roles.n_classes, task.learner.k
            )
            for task, points in zip(tasks, materialised)
        ]
