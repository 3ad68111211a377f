"""Learner adapters for MLlib classifiers, so they can be tuned and persisted like any other learner."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from pkgutil import resolve_name
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellsift.distributed.parallel import map_concurrently
from wellsift.distributed.scratch import materialise
from wellsift.functions.numbers import argmax
from wellsift.functions.sql import array, select
from wellsift.learning.design import DesignTransform
from wellsift.learning.training import Learner, Predictor, TrainingTask, TrainingSet

VECTOR_COLUMN = "_vector"

# Boosting launches a job per tree level, so tasks must be large enough to justify the scheduling overhead.
VALUES_PER_BOOSTING_TASK = 1_000_000
# Each level does an all-to-all shuffle of histograms. Beyond this many tasks, increase partition size before
# partition count, up to a size that an executor can comfortably cache.
BOOSTING_TASKS = 16
MAX_VALUES_PER_BOOSTING_TASK = 16_000_000


def boosting_tasks(n_values: int) -> int:
    """Return the partition count for boosting. It does not depend on the cluster, so neither does the model."""
    target_partitions = min(
        math.ceil(n_values / VALUES_PER_BOOSTING_TASK), BOOSTING_TASKS
    )
    return max(target_partitions, math.ceil(n_values / MAX_VALUES_PER_BOOSTING_TASK))


def _import_from_mllib(name: str) -> Any:
    """Import from MLlib lazily. Every Python worker loads this module, and an eager import would cost each a second."""
    return resolve_name(f"pyspark.ml.{name}")


def _with_vectors(points_df: DataFrame, convert: str | None) -> DataFrame:
    point_col = F.expr(
        f"transform(point, x -> double({convert}))" if convert else "point"
    )
    return points_df.withColumn(
        VECTOR_COLUMN, _import_from_mllib("functions:array_to_vector")(point_col)
    ).drop("point")


@dataclass(frozen=True)
class MllibModel(Predictor):
    """Fitted MLlib model whose labels are indices into the `classes` seen during training."""

    model: Any
    classes: tuple[int, ...]
    convert: str | None

    def label(self, df: DataFrame, design: DesignTransform) -> DataFrame:
        scored_df = self.model.transform(
            _with_vectors(design.with_points(df), self.convert)
        )
        return select(
            scored_df,
            df.columns,
            {"predicted": f"{array(map(str, self.classes))}[int(prediction)]"},
        )

    def importances(self) -> np.ndarray | None:
        return (
            self.model.featureImportances.toArray()
            if hasattr(self.model, "featureImportances")
            else None
        )


@dataclass(frozen=True)
class Mllib(Learner):
    """Wraps the `pyspark.ml.classification` class named by `estimator`, configured with (name, value) `parameters`.

    `convert` is a SQL expression in `x` applied to every input, for estimators that accept only certain values.
    """

    estimator: str
    parameters: tuple[tuple[str, str | float], ...] = ()
    convert: str | None = None

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        return map_concurrently(
            data.rows.sparkSession, lambda task: task.learner.fit(data, task), tasks
        )

    def fit(self, data: TrainingSet, task: TrainingTask) -> MllibModel:
        """Fit the estimator on the task's inputs and training rows."""
        classes = tuple(np.flatnonzero(data.class_sizes(task.held_out)).tolist())
        label_index = F.expr(
            f"double(array_position({array(map(str, classes))}, label) - 1)"
        )
        train_df = _with_vectors(data.input_frame(task), self.convert).withColumn(
            "label", label_index
        )
        estimator = _import_from_mllib(f"classification:{self.estimator}")(
            featuresCol=VECTOR_COLUMN, **dict(self.parameters)
        )
        return MllibModel(estimator.fit(train_df), classes, self.convert)


@dataclass(frozen=True)
class OneVsRestModel(Predictor):
    """Holds a binary model for each of the `classes` and predicts the class with the largest margin.

    Used instead of PySpark's implementation, which scores row by row.
    """

    models: tuple
    classes: tuple[int, ...]

    def label(self, df: DataFrame, design: DesignTransform) -> DataFrame:
        scored_df = _with_vectors(design.with_points(df), None)
        margin_cols = [f"_margin_{c}" for c in self.classes]
        margin = _import_from_mllib("functions:vector_to_array")(
            F.col("rawPrediction")
        )[1]
        for name, model in zip(margin_cols, self.models):
            scored_df = select(
                model.transform(scored_df).withColumn(name, margin),
                [*scored_df.columns, name],
                {},
            )
        prediction_expr = f"{array(map(str, self.classes))}[{argmax(margin_cols)}]"
        return select(scored_df, df.columns, {"predicted": prediction_expr})

    def importances(self) -> np.ndarray:
        return sum(model.featureImportances.toArray() for model in self.models)


@dataclass(frozen=True)
class GradientBoosting(Learner):
    """One-vs-rest MLlib gradient-boosted trees, fitted on all rows."""

    n_estimators: int = 100
    max_depth: int = 8
    learning_rate: float = 0.2

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        return map_concurrently(
            data.rows.sparkSession, lambda task: task.learner.fit(data, task), tasks
        )

    def fit(self, data: TrainingSet, task: TrainingTask) -> OneVsRestModel:
        class_sizes = data.class_sizes(task.held_out)
        n_partitions = boosting_tasks(class_sizes.sum() * task.design.width)
        partitioned_df = (
            data.input_frame(task)
            .repartition(n_partitions, "id")
            .sortWithinPartitions("id")
        )
        train_df = materialise(_with_vectors(partitioned_df, None))
        classes = tuple(np.flatnonzero(class_sizes).tolist())
        params = {
            "maxIter": self.n_estimators,
            "maxDepth": self.max_depth,
            "stepSize": self.learning_rate,
        }

        def fit_binary_model(positive_class: int) -> Any:
            estimator = _import_from_mllib("classification:GBTClassifier")(
                featuresCol=VECTOR_COLUMN, seed=data.seed, **params
            )
            return estimator.fit(
                train_df.withColumn(
                    "label", F.expr(f"double(label = {positive_class})")
                )
            )

        return OneVsRestModel(
            tuple(map_concurrently(train_df.sparkSession, fit_binary_model, classes)),
            classes,
        )
