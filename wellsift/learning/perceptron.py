"""Multi-layer perceptron with ReLU activations, which MLlib's sigmoid network does not support.

In each pass, every block runs mini-batch Adam from the shared weights, and the results are
averaged (iterative parameter mixing; McDonald et al., 2010).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from wellsift.distributed.blocks import Block
from wellsift.learning.training import (
    Learner,
    MatrixPredictor,
    Predictor,
    TrainingTask,
    TrainingSet,
    iter_shared_inputs,
)

BATCH_ROWS = 200
MIN_STEPS_PER_PASS = 100
TOLERANCE = 1e-3
MOMENTUM_DECAY, VARIANCE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class Network(MatrixPredictor):
    """Feed-forward network with the given layer `sizes`. `parameters` holds each layer's weights, then its biases."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def initial(cls, sizes: tuple[int, ...], seed: int) -> Network:
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) * math.sqrt(6 / (n_in + n_out))
            for n_in, n_out in pairwise(sizes)
        ]
        return cls(sizes, np.concatenate(layers).astype(np.float32))

    def _layers(self) -> list[np.ndarray]:
        ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(self.sizes)])
        return [
            layer.reshape(-1, n_out)
            for layer, n_out in zip(
                np.split(self.parameters, ends[:-1]), self.sizes[1:]
            )
        ]

    def _activations(self, x: np.ndarray) -> list[np.ndarray]:
        *hidden_layers, output_layer = self._layers()
        activations = [x]
        for layer in hidden_layers:
            activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self._activations(x.T.astype(np.float32))[-1].T

    def loss(self, x: np.ndarray, y: np.ndarray, alpha: float) -> float:
        """Return the mean log loss plus an L2 penalty of alpha / 2 times the squared weights per full batch.

        `x` has one row per sample.
        """
        logits = self._activations(x)[-1].astype(float)
        penalty = (
            alpha
            / 2
            / BATCH_ROWS
            * sum(float(np.square(layer[:-1]).sum()) for layer in self._layers())
        )
        return (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(y)), y]
        ).mean() + penalty

    def gradient(self, x: np.ndarray, y: np.ndarray, alpha: float) -> np.ndarray:
        """Compute the gradient of `loss` by backpropagation."""
        *inputs, logits = self._activations(x)
        error = np.exp(logits - logits.max(axis=1, keepdims=True))
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(y)), y] -= 1
        error /= len(y)
        gradients = []
        for layer, layer_input in zip(self._layers()[::-1], inputs[::-1]):
            gradients += [
                error.sum(axis=0),
                (layer_input.T @ error + alpha / BATCH_ROWS * layer[:-1]).ravel(),
            ]
            if layer_input is not x:
                error = error @ layer[:-1].T * (layer_input > 0)
        return np.concatenate(gradients[::-1])


@dataclass(frozen=True)
class Perceptron(Learner):
    """Multi-layer perceptron with L2 penalty `alpha`. Training stops when a pass no longer reduces the loss."""

    hidden_layers: tuple[int, ...] = (256,)
    alpha: float = 0.1
    learning_rate: float = 0.001
    max_passes: int = 200

    def descend(
        self, network: Network, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Run mini-batch Adam for at least one epoch and return the updated parameters."""
        local_network = Network(network.sizes, network.parameters.copy())
        steps_per_epoch = math.ceil(len(y) / BATCH_ROWS)
        epochs = range(math.ceil(MIN_STEPS_PER_PASS / steps_per_epoch))
        batches = [
            rows
            for _ in epochs
            for rows in np.array_split(rng.permutation(len(y)), steps_per_epoch)
        ]
        momentum = variance = 0.0
        for step, rows in enumerate(batches, start=1):
            gradient = local_network.gradient(x[rows], y[rows], self.alpha)
            momentum = MOMENTUM_DECAY * momentum + (1 - MOMENTUM_DECAY) * gradient
            variance = (
                VARIANCE_DECAY * variance
                + (1 - VARIANCE_DECAY) * (np.abs(gradient) + 1e-8) ** 2
            )
            step_size = (
                self.learning_rate
                * math.sqrt(1 - VARIANCE_DECAY**step)
                / (1 - MOMENTUM_DECAY**step)
            )
            local_network.parameters[:] -= step_size * momentum / np.sqrt(variance)
        return local_network.parameters

    @classmethod
    def train(cls, data: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Predictor]:
        networks = [
            Network.initial(
                (design.width, *learner.hidden_layers, data.roles.n_classes), data.seed
            )
            for learner, design, _ in tasks
        ]
        candidates = dict(enumerate(networks))
        best_losses = [math.inf] * len(tasks)
        pass_number = 0
        while candidates:
            pass_number += 1
            for task_id, (loss, parameters) in _train_and_average_parameters(
                data, tasks, candidates, pass_number
            ).items():
                candidate = candidates.pop(task_id)
                if (
                    loss < best_losses[task_id] - TOLERANCE
                    and pass_number <= tasks[task_id].learner.max_passes
                ):
                    candidates[task_id] = Network(candidate.sizes, parameters)
                if loss < best_losses[task_id]:
                    networks[task_id], best_losses[task_id] = candidate, loss
        return networks


def _train_and_average_parameters(
    data: TrainingSet,
    tasks: Sequence[TrainingTask],
    networks: dict[int, Network],
    pass_number: int,
) -> dict[int, tuple]:
    """Return each network's current loss on all rows and the row-weighted mean of its per-block updated parameters."""
    seed = data.seed

    def compute_partials(block: Block):
        for inputs, y, task_ids in iter_shared_inputs(
            block, {task_id: tasks[task_id] for task_id in networks}
        ):
            x = np.ascontiguousarray(inputs.T, dtype=np.float32)
            for task_id in task_ids:
                learner = tasks[task_id].learner
                network = networks[task_id]
                rng = np.random.default_rng(
                    [seed, pass_number, block.shard, block.part]
                )
                updated_params = learner.descend(network, x, y, rng).astype(float)
                yield task_id, (
                    len(y),
                    len(y) * network.loss(x, y, learner.alpha),
                    len(y) * updated_params,
                )

    totals = data.blocks.aggregate(compute_partials)
    return {
        task_id: (loss_sum / n, (param_sum / n).astype(np.float32))
        for task_id, (n, loss_sum, param_sum) in totals.items()
    }
