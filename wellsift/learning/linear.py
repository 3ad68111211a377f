"""Logistic regression and support vector classifiers trained with a distributed Newton method.

Each pass aggregates the loss, gradient and Hessian of every model in a search, and convergence takes about five passes.
A grid of a hundred fits therefore scans the data five times, where sequential MLlib fits would need thousands of scans.
"""

from __future__ import annotations

import warnings
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, combinations
from typing import ClassVar

import numpy as np
from pyspark.sql import DataFrame

from wellsift.distributed.blocks import Block
from wellsift.functions.numbers import argmax, total
from wellsift.functions.sql import number, select, with_columns
from wellsift.learning.design import DesignTransform
from wellsift.learning.training import (
    Learner,
    MatrixPredictor,
    Predictor,
    TrainingTask,
    TrainingSet,
    iter_shared_inputs,
)

MAX_PASSES = 50
MAX_LASSO_STEPS = 300
LASSO_TOLERANCE = 1e-4
LASSO_ADMM_PENALTY = 0.03

# Stop once a step's predicted decrease is below this fraction of the objective; the remaining error is about its square.
TOLERANCE = 1e-4

# Hessians are summed in single precision. This fraction of the largest entry is added to the diagonal to dominate
# rounding error in directions where the loss is flat, e.g. with duplicate features. It does not change the optimum.
DAMPING = 3e-6
MIN_CURVATURE = 1e-12

# Axes to reduce over to get one value per model from a batch of Hessian blocks.
PER_MODEL_AXES = (1, 2, 3)

# Number of random frequencies used to approximate the RBF kernel; each gives a sine and a cosine feature.
N_FOURIER_FEATURES = 192

# Maximum total number of Hessian entries for the models batched into one pass.
MAX_HESSIAN_CELLS = 8_000_000

# Beyond this many inputs a single Hessian is too large to collect and solve.
MAX_INPUTS = 4000


@dataclass(frozen=True, eq=False)
class Basis:
    """Feature map of a linear model: standardised inputs or random Fourier features, plus an intercept term."""

    centre: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray | None = None

    def terms(self, x: np.ndarray) -> np.ndarray:
        if self.frequencies is None:
            terms = np.empty((len(x) + 1, x.shape[1]), np.float32)
            np.divide(x - self.centre, self.spread, out=terms[:-1])
            terms[-1] = 1
            return terms
        angles = (self.frequencies @ (x - self.centre)).astype(np.float32)
        return np.vstack(
            [np.cos(angles), np.sin(angles), np.ones(x.shape[1])], dtype=np.float32
        )

    @property
    def weight_units(self) -> np.ndarray:
        """Scale factor of each term's weight in the penalty, which is defined on the original input scale."""
        if self.frequencies is None:
            return np.append(1 / self.spread, 0)
        n_frequencies = len(self.frequencies)
        return np.append(np.full(2 * n_frequencies, np.sqrt(n_frequencies)), 0)


@dataclass(frozen=True)
class LinearModel(MatrixPredictor):
    """Fitted linear classifier with one row of `weights` per class."""

    basis: Basis
    weights: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.weights @ self.basis.terms(x)

    def label(self, df: DataFrame, design: DesignTransform) -> DataFrame:
        """Add predictions. A model linear in the raw features is scored in SQL, skipping features with zero weight."""
        if design.products or self.basis.frequencies is not None:
            return super().label(df, design)
        coefs = self.weights[:, :-1] / np.ravel(self.basis.spread * design.divisor)
        centres = np.ravel(design.offset + self.basis.centre * design.divisor)
        centred_exprs = [
            f"(coalesce(nanvl(_features[{column}], NULL), {number(fill)}) - {number(centre)})"
            for column, fill, centre in zip(design.columns, design.fills, centres)
        ]
        score_exprs = [
            total(
                [
                    number(intercept),
                    *(
                        f"{number(coef)} * {x}"
                        for coef, x in zip(class_coefs, centred_exprs)
                        if coef
                    ),
                ]
            )
            for intercept, class_coefs in zip(self.weights[:, -1], coefs)
        ]
        features_df = with_columns(df, {"_features": design.source})
        return select(features_df, df.columns, {"predicted": argmax(score_exprs)})


@dataclass(frozen=True)
class _LinearLearner(Learner):
    """Minimises `c` times the summed loss plus the weights' L1 norm or half their squared L2 norm."""

    penalty: str = "l2"
    c: float = 1.0

    models_per_batch: ClassVar[int] = 512

    def __post_init__(self):
        if self.penalty not in ("l1", "l2") or self.c <= 0:
            raise ValueError("penalty must be 'l1' or 'l2', and c positive")

    def basis(self, design: DesignTransform, seed: int) -> Basis:
        return Basis(design.centre, design.spread)

    @staticmethod
    @abstractmethod
    def derivatives(
        terms: np.ndarray, y_one_hot: np.ndarray, weights: np.ndarray
    ) -> tuple:
        """Return the summed loss, its gradient and the diagonal blocks of its Hessian, given one-hot labels."""

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        bases = [task.learner.basis(task.design, data.seed) for task in tasks]
        n_terms = len(bases[0].weight_units)
        n_classes = data.roles.n_classes
        if n_terms > MAX_INPUTS:
            raise ValueError(
                f"{n_terms} inputs are too many for Newton steps; select features or use an Mllib learner"
            )
        batch_size = max(MAX_HESSIAN_CELLS // (n_classes * n_terms) ** 2, 1)
        batches = zip(batched(tasks, batch_size), batched(bases, batch_size))
        return [model for batch in batches for model in _minimise(data, *batch)]


@dataclass(frozen=True)
class Logistic(_LinearLearner):
    """Multinomial logistic regression."""

    @staticmethod
    def derivatives(
        terms: np.ndarray, y_one_hot: np.ndarray, weights: np.ndarray
    ) -> tuple:
        n_classes, n_terms = weights.shape
        logits = weights @ terms
        logits -= logits.max(axis=0)
        probs = np.exp(logits)
        normaliser = probs.sum(axis=0)
        probs /= normaliser
        loss = np.log(normaliser).sum() - (logits * y_one_hot).sum()
        gradient = (probs - y_one_hot) @ terms.T
        hessian = np.zeros((n_classes, n_terms, n_classes, n_terms), np.float32)
        for a, b in combinations(range(n_classes), 2):
            weighted = terms * np.sqrt(probs[a] * probs[b] + MIN_CURVATURE)
            hessian_block = weighted @ weighted.T
            hessian[a, :, b] = hessian[b, :, a] = -hessian_block
            hessian[a, :, a] += hessian_block
            hessian[b, :, b] += hessian_block
        return loss, gradient, hessian.reshape(1, weights.size, weights.size)


@dataclass(frozen=True)
class LinearSvc(_LinearLearner):
    """One-vs-rest support vector classifier with squared hinge loss."""

    @staticmethod
    def derivatives(
        terms: np.ndarray, y_one_hot: np.ndarray, weights: np.ndarray
    ) -> tuple:
        signs = 2 * y_one_hot - 1
        slack = np.maximum(1 - signs * (weights @ terms), 0)
        support_vectors = (
            terms.compress(class_slack > 0, axis=1) for class_slack in slack
        )
        hessian = np.stack([2 * (vectors @ vectors.T) for vectors in support_vectors])
        return np.square(slack).sum(), -2 * (signs * slack) @ terms.T, hessian


@dataclass(frozen=True)
class KernelSvm(LinearSvc):
    """SVM with the RBF kernel exp(-gamma * squared distance).

    The kernel is approximated with random Fourier features (Rahimi and Recht, 2007).
    """

    gamma: float = 0.005

    def basis(self, design: DesignTransform, seed: int) -> Basis:
        frequencies = np.random.default_rng(seed).normal(
            0, np.sqrt(2 * self.gamma), (N_FOURIER_FEATURES, design.width)
        )
        return Basis(design.centre, design.spread, frequencies)


def _derivatives(
    data: TrainingSet, tasks: Sequence[TrainingTask], models: dict[int, LinearModel]
) -> dict[int, tuple]:
    classes = np.arange(data.roles.n_classes)[:, None]

    def compute_partials(block: Block):
        for x, y, task_ids in iter_shared_inputs(
            block, {task_id: tasks[task_id] for task_id in models}, in_runs=True
        ):
            design = tasks[task_ids[0]].design
            y_one_hot = (y == classes).astype(np.float32)
            standardised = Basis(design.centre, design.spread).terms(x)
            cache = {}
            for task_id in task_ids:
                basis = models[task_id].basis
                weights = models[task_id].weights.astype(np.float32)
                # Models that differ only in their penalty start from the same weights, so they can share derivatives.
                cache_key = (
                    None if basis.frequencies is None else task_id
                ), weights.tobytes()
                if cache_key not in cache:
                    terms = (
                        standardised if basis.frequencies is None else basis.terms(x)
                    )
                    loss, gradient, hessian = tasks[task_id].learner.derivatives(
                        terms, y_one_hot, weights
                    )
                    cache[cache_key] = float(loss), gradient.astype(float), hessian
                yield task_id, cache[cache_key]

    has_large_hessian = any(
        model.weights.size**2 > MAX_HESSIAN_CELLS for model in models.values()
    )
    return data.blocks.aggregate(
        compute_partials, finish=(lambda _, sums: sums) if has_large_hessian else None
    )


def _invert_symmetric(matrix: np.ndarray) -> np.ndarray:
    """Invert by eigendecomposition, because OpenBLAS's threaded LU can hang after a fork, as happens under PySpark."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    return eigenvectors / np.abs(eigenvalues)[..., None, :] @ eigenvectors.mT


def _lasso_steps(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Return steps from `start` that minimise a batch of L1-regularised quadratics, using ADMM (Boyd et al., 2011)."""

    def max_abs(x: np.ndarray) -> np.ndarray:
        return np.abs(x).max(axis=-2, keepdims=True)

    # A fixed ADMM penalty parameter is sometimes slower than an adaptive one, but it always converges.
    rho = (
        LASSO_ADMM_PENALTY * np.linalg.diagonal(hessian).mean(axis=-1)[..., None, None]
    )
    inverse = _invert_symmetric(hessian + rho * np.eye(hessian.shape[-1]))
    sparse = start
    dual = np.zeros_like(start)
    threshold = l1 / rho
    for _ in range(MAX_LASSO_STEPS):
        smooth = start + inverse @ (rho * (sparse - dual - start) - gradient)
        prox_input, prev_sparse = smooth + dual, sparse
        dual = prox_input.clip(-threshold, threshold)
        sparse = prox_input - dual
        residual = np.maximum(max_abs(smooth - sparse), max_abs(sparse - prev_sparse))
        if (residual <= LASSO_TOLERANCE * (max_abs(sparse - start) + 0.01)).all():
            break
    return sparse - start


def _newton_steps(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    l1: np.ndarray,
    l2: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the proximal Newton step and the predicted objective decrease for each model in a batch."""
    arrays = (weights, gradient + l2 * weights, l1, l2)
    start, smooth_grad, l1, l2 = (
        array.reshape(*hessian.shape[:-1], 1) for array in arrays
    )
    hessian = hessian + np.eye(hessian.shape[-1]) * (
        l2 + DAMPING * (1 + hessian.max(axis=PER_MODEL_AXES, keepdims=True))
    )
    step = np.empty_like(start)
    has_l1 = l1.any(axis=PER_MODEL_AXES)
    step[has_l1] = _lasso_steps(
        hessian[has_l1], smooth_grad[has_l1], start[has_l1], l1[has_l1]
    )
    step[~has_l1] = -_invert_symmetric(hessian[~has_l1]) @ smooth_grad[~has_l1]
    decrease = l1 * (np.abs(start) - np.abs(start + step)) - step * (
        smooth_grad + hessian @ step / 2
    )
    return step.reshape(weights.shape), decrease.sum(axis=PER_MODEL_AXES)


def _minimise(
    data: TrainingSet, tasks: Sequence[TrainingTask], bases: Sequence[Basis]
) -> list[LinearModel]:
    """Fit several models by Newton's method in shared passes, halving any step that fails to lower the objective."""
    scales = np.array(
        [np.tile(basis.weight_units, (data.roles.n_classes, 1)) for basis in bases]
    )
    l1 = scales * np.reshape(
        [(learner.penalty == "l1") / learner.c for learner, *_ in tasks], (-1, 1, 1)
    )
    l2 = scales**2 * np.reshape(
        [(learner.penalty == "l2") / learner.c for learner, *_ in tasks], (-1, 1, 1)
    )
    weights = np.zeros_like(scales)
    trial_weights = np.zeros_like(scales)
    objective, active = np.full(len(tasks), np.inf), np.arange(len(tasks))
    for _ in range(MAX_PASSES):
        totals = _derivatives(
            data,
            tasks,
            {i: LinearModel(bases[i], trial_weights[i]) for i in active.tolist()},
        )
        loss, gradient, hessian = map(np.array, zip(*totals.values()))
        trial_objective = (
            loss
            + (l1 * np.abs(trial_weights) + l2 * trial_weights**2 / 2).sum(
                axis=(1, 2)
            )[active]
        )
        improved = trial_objective <= objective[active] * (1 + 1e-12)
        accepted = active[improved]
        rejected = active[~improved]
        trial_weights[rejected] = (weights[rejected] + trial_weights[rejected]) / 2
        weights[accepted], objective[accepted] = (
            trial_weights[accepted],
            trial_objective[improved],
        )

        step, decrease = _newton_steps(
            hessian[improved],
            gradient[improved],
            weights[accepted],
            l1[accepted],
            l2[accepted],
        )
        trial_weights[accepted] += step * (decrease > 0)[:, None, None]
        converged = accepted[decrease <= TOLERANCE * (objective[accepted] + 1)]
        # No further pass verifies the final step, so apply it only if it is small enough to trust.
        small_step_ids = np.intersect1d(
            converged, accepted[np.abs(step).max(axis=(1, 2)) < 1]
        )
        weights[small_step_ids] = trial_weights[small_step_ids]
        if not len(active := np.setdiff1d(active, converged)):
            break
    else:
        warnings.warn(
            f"{len(active)} linear fits did not converge in {MAX_PASSES} passes",
            RuntimeWarning,
            2,
        )
    return [
        LinearModel(basis, fitted_weights)
        for basis, fitted_weights in zip(bases, weights)
    ]
