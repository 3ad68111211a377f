"""What all learners share: settings, the packed training set, and the fitted classifier."""

from __future__ import annotations

import pickle
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cache, cached_property, partial, reduce
from itertools import chain, combinations
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from wellsift.distributed.arrays import feature_vector, with_numpy_column
from wellsift.distributed.blocks import Block, BlockDataset
from wellsift.distributed.parallel import map_concurrently, run_concurrently
from wellsift.functions.sql import quote_identifier, select
from wellsift.learning.bins import Bins, bin_blocks
from wellsift.learning.design import PREPROCESSING, DesignTransform, Moments
from wellsift.operators.sampling import FOLDS, fit_folds, stratified_sample
from wellsift.roles import ColumnRoles, out_of_fold_column

MAX_FIT_ROWS = 250_000

# Inputs that are only summed are made in runs of about this many values, which stay in the processor's cache.
VALUES_PER_BATCH = 1 << 18
MIN_BATCH_ROWS = 2048

# Adds to the rows, for the given folds of each fold expression, the columns that `without_fold` names.
type Relearn = Callable[[DataFrame, Mapping[str, Sequence[int]]], DataFrame]


@dataclass(frozen=True)
class Learner(ABC):
    """The parameters of one kind of model, and how a batch of such models is trained."""

    # How many models a search holds at once.
    models_per_batch: ClassVar[int] = 32
    # Whether further settings on the same rows cost next to nothing.
    settings_share_work: ClassVar[bool] = False
    # Whether only the order of input values matters. Folds with the same inputs then share one binning.
    works_on_bins: ClassVar[bool] = False

    @classmethod
    @abstractmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        """One predictor per task; all tasks have training rows and the same, positive number of inputs."""


class TrainingTask(NamedTuple):
    """One model to be trained on the rows outside the fold `held_out`."""

    learner: Learner
    design: DesignTransform
    held_out: int | None


def iter_shared_inputs(
    block: Block,
    tasks: Mapping[int, TrainingTask],
    held_out: bool = False,
    in_runs: bool = False,
) -> Iterator[tuple]:
    """(inputs, classes, task numbers): the tasks' training or held-out rows, prepared once for all that share them.

    Callers that only add up over the rows should take them `in_runs`.
    """
    numbers = defaultdict(list)
    rows_of = cache(partial(block.rows, inside=held_out))
    for number, task in tasks.items():
        numbers[task.design, task.held_out].append(number)
    for (design, fold), sharing in numbers.items():
        if in_runs:
            yield from (
                (x, y, sharing)
                for x, y in iter_input_batches(block, design, rows_of(fold))
            )
        elif len(rows := rows_of(fold)):
            yield design.inputs(block.x, rows), block.y[rows], sharing


def iter_input_batches(
    block: Block, design: DesignTransform, rows: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(inputs, classes) of ascending `rows`, a run at a time; pair products can be many times the size of the block."""
    length = max(VALUES_PER_BATCH // max(design.width, 1), MIN_BATCH_ROWS)
    for first in range(0, len(rows), length):
        run = rows[first : first + length]
        yield design.inputs(
            block.x[:, run[0] : run[-1] + 1], run - run[0]
        ), block.y.take(run)


@dataclass(frozen=True)
class ModelConfig:
    """A learner behind a preprocessing step, on all features or on the named ones.

    If `scaled` is given, only those features are standardised or normalised, and the others pass through.
    """

    learner: Learner
    preprocess: str = "none"
    features: tuple[str, ...] | None = None
    scaled: tuple[str, ...] | None = None

    def __post_init__(self):
        if self.preprocess not in PREPROCESSING:
            raise ValueError(
                f"unknown preprocessing {self.preprocess!r}; choose from {', '.join(PREPROCESSING)}"
            )


class Predictor(ABC):
    """A trained model."""

    @abstractmethod
    def label(self, df: DataFrame, design: DesignTransform) -> DataFrame:
        """Add the column `predicted`."""

    def importances(self) -> np.ndarray | None:
        """How much the model relies on each input, if it can tell."""
        return None


class MatrixPredictor(Predictor):
    """A model whose size is bounded by its parameters; it travels with tasks and scores matrices."""

    @abstractmethod
    def scores(self, x: np.ndarray) -> np.ndarray:
        """Scores shaped (classes, rows); the highest wins, and the lowest class on ties."""

    def label(self, df: DataFrame, design: DesignTransform) -> DataFrame:
        def predict(features: np.ndarray) -> np.ndarray:
            return self.scores(design.inputs(features)).argmax(axis=0).astype(np.int32)

        return with_numpy_column(df, "predicted", "int", predict, design.source)


@dataclass(frozen=True)
class MajorityClassPredictor(MatrixPredictor):
    """What is left to predict when there are no features or no rows to learn from."""

    class_sizes: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.tile(self.class_sizes[:, None], x.shape[1])


@dataclass(frozen=True)
class Classifier:
    """A trained model with all that is needed to use it on new rows."""

    setting: ModelConfig
    features: tuple[str, ...]
    design: DesignTransform
    predictor: Predictor

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the column `predicted`; it is never null."""
        return self.predictor.label(df, self.design)

    @property
    def input_names(self) -> list[str]:
        pairs = combinations(self.features, 2) if self.design.products else ()
        return [*self.features, *(f"{a}_x_{b}" for a, b in pairs)]


class TrainingStats(NamedTuple):
    """The class sizes and feature moments of some rows."""

    class_sizes: np.ndarray
    moments: Moments

    def merged(self, other: TrainingStats) -> TrainingStats:
        return TrainingStats(
            self.class_sizes + other.class_sizes, self.moments.merged(other.moments)
        )


def _compute_training_stats(
    blocks: BlockDataset, roles: ColumnRoles, repeats: int
) -> dict[int | None, TrainingStats]:
    """Of the rows outside each fold, and under None of all rows. A row is read once per repetition."""

    def of_folds(block: Block):
        for fold in range(repeats * FOLDS) or [0]:
            rows = block.rows(fold, inside=True) if repeats else block.rows(None)
            yield fold, TrainingStats(
                np.bincount(block.y[rows], minlength=roles.n_classes),
                Moments.of(block.x.take(rows, 1)),
            )

    inside = blocks.aggregate(of_folds, TrainingStats.merged)
    nobody = TrainingStats(
        np.zeros(roles.n_classes, int), Moments.of(np.empty((len(roles.numeric), 0)))
    )

    def without(fold: int | None) -> TrainingStats:
        others = (
            part
            for other, part in inside.items()
            if other // FOLDS == (fold or 0) // FOLDS and other != fold
        )
        return reduce(TrainingStats.merged, others, nobody)

    return {fold: without(fold) for fold in (None, *range(repeats * FOLDS))}


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows with numeric features, packed once and shared by all models trained on them.

    Folds are numbered through all repetitions. `census` describes the rows outside each fold. `stored` lists what the
    blocks hold: the features, followed by their versions for single folds.
    """

    rows: DataFrame
    roles: ColumnRoles
    stored: ColumnRoles
    seed: int
    fold_expressions: tuple[str, ...]
    blocks: BlockDataset
    census: dict[int | None, TrainingStats]
    max_fit_rows: int | None
    _last_binned: dict[bytes, tuple[Bins, BlockDataset]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def pack(
        cls,
        rows: DataFrame,
        roles: ColumnRoles,
        seed: int,
        repeats: int = 0,
        max_fit_rows: int | None = MAX_FIT_ROWS,
        relearn: Relearn | None = None,
    ) -> TrainingSet:
        """`repeats` is the number of independent five-fold divisions. `rows` is read several times.

        Boosted trees and random forests, which take thousands of passes, are fitted on a seeded, stratified sample of
        `max_fit_rows` rows; None or 0 fits them on all. Other models use all rows, and every row is always scored.

        Where `relearn` gives a feature a version for a fold, the models of that fold are fitted and scored on it.
        """
        dividing = (
            partial(fit_folds, rows, roles, seed, repeat) for repeat in range(repeats)
        )
        n_rows, *divisions = run_concurrently(rows.sparkSession, rows.count, *dividing)
        folds = tuple(
            f"{division.expression} + {repeat * FOLDS}"
            for repeat, division in enumerate(divisions)
        )
        stored = roles
        if relearn:
            rows = relearn(
                rows,
                {
                    sql: range(repeat * FOLDS, (repeat + 1) * FOLDS)
                    for repeat, sql in enumerate(folds)
                },
            )
            versions = {
                out_of_fold_column(name, fold)
                for fold in range(repeats * FOLDS)
                for name in roles.numeric
            }
            stored = replace(
                roles,
                numeric=(
                    *roles.numeric,
                    *(name for name in rows.columns if name in versions),
                ),
            )
        blocks = BlockDataset.pack(rows, stored, n_rows, folds)
        return cls(
            rows,
            roles,
            stored,
            seed,
            folds,
            blocks,
            _compute_training_stats(blocks, stored, repeats),
            max_fit_rows,
        )

    @cached_property
    def fitting_blocks(self) -> BlockDataset:
        """The blocks of at most `max_fit_rows` rows."""
        if not self.max_fit_rows or self.blocks.n_rows <= self.max_fit_rows:
            return self.blocks
        sample = stratified_sample(self.rows, self.roles, self.seed, self.max_fit_rows)
        return BlockDataset.pack(
            sample, self.stored, self.max_fit_rows, self.fold_expressions
        )

    def binned_for_fitting(
        self, design: DesignTransform, max_bins: int, category_sizes: Sequence[int]
    ) -> tuple[Bins, BlockDataset]:
        """`bin_blocks` of the fitting blocks. Folds that are fitted in turn on equal inputs share the result."""
        key = pickle.dumps((design, max_bins, category_sizes))
        if (binned := self._last_binned.get(key)) is None:
            self._last_binned.clear()
            binned = self._last_binned[key] = bin_blocks(
                self.fitting_blocks, design, max_bins, category_sizes
            )
        return binned

    @property
    def folds(self) -> range:
        return range(len(self.fold_expressions) * FOLDS)

    def class_sizes(self, held_out: int | None = None) -> np.ndarray:
        return self.census[held_out].class_sizes

    def frame(self, fold: int | None, inside: bool = False) -> DataFrame:
        """The rows outside a fold, or inside it."""
        in_fold = (
            "false"
            if fold is None
            else f"{self.fold_expressions[fold // FOLDS]} = {fold}"
        )
        return self.rows.filter(in_fold if inside else f"NOT ({in_fold})")

    def input_frame(self, task: TrainingTask) -> DataFrame:
        """(id, label, point) of the task's training rows, for learners that work on DataFrames."""
        points = task.design.with_points(self.frame(task.held_out))
        return select(
            points,
            [],
            {
                "id": quote_identifier(self.roles.key),
                "label": quote_identifier(self.roles.label),
                "point": "point",
            },
        )

    def _designs(self, keys: Sequence[tuple]) -> dict[tuple, DesignTransform]:
        """A design per (fold left out, preprocessing, features, scaled ones). Only pair products need another pass."""
        plain = []
        moments = {}
        place_of = {name: place for place, name in enumerate(self.stored.numeric)}
        for number, (fold, preprocess, features, _) in enumerate(keys):
            columns = np.array(
                [
                    place_of.get(out_of_fold_column(name, fold), place_of[name])
                    for name in features
                ],
                np.intp,
            )
            moments[number] = Moments(
                *(part[columns] for part in self.census[fold].moments)
            )
            source = feature_vector(self.roles if fold is None else self.stored)
            plain.append(
                DesignTransform(
                    source, columns, moments[number].mean, preprocess == "poly"
                )
            )

        def of_products(block: Block):
            for number, design in enumerate(plain):
                if design.products:
                    runs = (
                        Moments.of(x)
                        for x, _ in iter_input_batches(
                            block, design, block.rows(keys[number][0])
                        )
                    )
                    yield number, reduce(
                        Moments.merged, runs, Moments.of(np.empty((design.width, 0)))
                    )

        if any(design.products for design in plain):
            moments |= self.blocks.aggregate(of_products, Moments.merged)
        designs = {}
        for number, (fold, preprocess, features, scaled) in enumerate(keys):
            chosen = [scaled is None or name in scaled for name in features]
            n_rows = self.class_sizes(fold).sum()
            designs[keys[number]] = plain[number].scaled(
                preprocess, moments[number], n_rows, chosen
            )
        return designs

    def fit_many(
        self, requests: Sequence[tuple[ModelConfig, int | None]]
    ) -> list[Classifier]:
        """Train a classifier for every (setting, held-out fold), those of one kind in the same passes."""
        keys = []
        for setting, fold in requests:
            features = (
                self.roles.numeric if setting.features is None else setting.features
            )
            shares_design = setting.learner.works_on_bins and self.stored == self.roles
            keys.append(
                (
                    None if shares_design else fold,
                    setting.preprocess,
                    features,
                    setting.scaled,
                )
            )
        designs = self._designs(list(dict.fromkeys(keys)))
        tasks = [
            TrainingTask(setting.learner, designs[key], fold)
            for (setting, fold), key in zip(requests, keys)
        ]

        predictors = {
            task: MajorityClassPredictor(self.class_sizes(task.held_out))
            for task in tasks
        }
        alike = defaultdict(list)
        for task in predictors:
            if task.design.width and self.class_sizes(task.held_out).any():
                alike[
                    type(task.learner),
                    task.design if task.learner.works_on_bins else task.design.width,
                ].append(task)
        trained = map_concurrently(
            self.rows.sparkSession,
            lambda kin: kin[0].learner.train(self, kin),
            alike.values(),
        )
        predictors.update(zip(chain(*alike.values()), chain(*trained), strict=True))
        return [
            Classifier(setting, features, task.design, predictors[task])
            for (setting, _), (_, _, features, _), task in zip(requests, keys, tasks)
        ]

    def fit(self, setting: ModelConfig) -> Classifier:
        """Train one classifier on all rows."""
        return self.fit_many([(setting, None)])[0]
