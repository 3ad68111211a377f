"""A bidirectional GRU with attention pooling, implemented in NumPy.

Inputs have shape (steps, features, windows), so every operation is vectorised along the contiguous window axis.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

DIRECTIONS = {"forward": slice(None), "backward": slice(None, None, -1)}

type Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass(frozen=True)
class AttentiveGru:
    """A bidirectional GRU that pools its hidden states with learned attention and outputs one logit per window."""

    weights: Weights

    @classmethod
    def random(
        cls, n_inputs: int, n_hidden: int, rng: np.random.Generator
    ) -> AttentiveGru:
        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

        weights = {
            "attention": init_weights(2 * n_hidden),
            "output": init_weights(2 * n_hidden),
            "bias": np.zeros(1, np.float32),
        }
        for direction in DIRECTIONS:
            weights[f"{direction}_input"] = init_weights(3 * n_hidden, n_inputs)
            weights[f"{direction}_state"] = init_weights(3 * n_hidden, n_hidden)
            weights[f"{direction}_bias"] = np.zeros((3 * n_hidden, 1), np.float32)
        return cls(weights)

    def _cell(
        self, direction: str, x: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the reset gate, the update gate, the candidate's recurrent term and the candidate state."""
        n = len(state)
        input_proj = (
            self.weights[f"{direction}_input"] @ x + self.weights[f"{direction}_bias"]
        )
        state_proj = self.weights[f"{direction}_state"] @ state
        gates = sigmoid(input_proj[: 2 * n] + state_proj[: 2 * n])
        recurrent_term = state_proj[2 * n :]
        return (
            gates[:n],
            gates[n:],
            recurrent_term,
            np.tanh(input_proj[2 * n :] + gates[:n] * recurrent_term),
        )

    def _read(self, direction: str, inputs: np.ndarray) -> np.ndarray:
        """Run one direction and return the initial state and the state after each step, in processing order."""
        n_hidden = self.weights[f"{direction}_state"].shape[1]
        states = np.zeros((len(inputs) + 1, n_hidden, inputs.shape[2]), inputs.dtype)
        for step, x in enumerate(inputs[DIRECTIONS[direction]]):
            _, update, _, candidate = self._cell(direction, x, states[step])
            states[step + 1] = candidate + update * (states[step] - candidate)
        return states

    def _pool(
        self, hidden_states: dict[str, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated states of both directions, the attention weights and the per-step logits."""
        states = np.concatenate(
            [
                hidden_states[direction][1:][order]
                for direction, order in DIRECTIONS.items()
            ],
            axis=1,
        )
        scores = self.weights["attention"] @ states
        attention = np.exp(scores - scores.max(axis=0))
        return (
            states,
            attention / attention.sum(axis=0),
            self.weights["output"] @ states,
        )

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        _, attention, step_logits = self._pool(
            {direction: self._read(direction, inputs) for direction in DIRECTIONS}
        )
        return (attention * step_logits).sum(axis=0) + self.weights["bias"]

    def _back_through_time(
        self,
        direction: str,
        inputs: np.ndarray,
        states: np.ndarray,
        grad_states: np.ndarray,
        gradients: Weights,
    ) -> np.ndarray:
        """Backpropagate one direction, accumulate into `gradients` and return the input gradient.

        All sequences are in that direction's processing order.
        """
        grad_inputs, grad_carry = np.zeros_like(inputs), 0
        for step in reversed(range(len(inputs))):
            x = inputs[step]
            state = states[step]
            grad_state = grad_states[step] + grad_carry
            reset, update, recurrent_term, candidate = self._cell(direction, x, state)
            grad_candidate = grad_state * (1 - update) * (1 - candidate**2)
            grad_reset = grad_candidate * recurrent_term * reset * (1 - reset)
            grad_update = grad_state * (state - candidate) * update * (1 - update)
            grad_input_proj = np.concatenate([grad_reset, grad_update, grad_candidate])
            grad_state_proj = np.concatenate(
                [grad_reset, grad_update, grad_candidate * reset]
            )
            gradients[f"{direction}_input"] += grad_input_proj @ x.T
            gradients[f"{direction}_state"] += grad_state_proj @ state.T
            gradients[f"{direction}_bias"] += grad_input_proj.sum(axis=1, keepdims=True)
            grad_inputs[step] = self.weights[f"{direction}_input"].T @ grad_input_proj
            grad_carry = (
                grad_state * update
                + self.weights[f"{direction}_state"].T @ grad_state_proj
            )
        return grad_inputs

    def gradients(
        self, inputs: np.ndarray, labels: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy over windows with respect to the weights and the inputs."""
        hidden_states = {
            direction: self._read(direction, inputs) for direction in DIRECTIONS
        }
        states, attention, step_logits = self._pool(hidden_states)
        pooled = (attention * step_logits).sum(axis=0)
        grad_logits = (
            (sigmoid(pooled + self.weights["bias"]) - labels) / len(labels)
        ).astype(inputs.dtype)
        grad_heads = {
            "output": attention * grad_logits,
            "attention": attention * grad_logits * (step_logits - pooled),
        }

        gradients = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        gradients["bias"] += grad_logits.sum()
        gradients |= {
            name: np.einsum("sw,shw->h", grad_head, states)
            for name, grad_head in grad_heads.items()
        }
        grad_states = sum(
            grad_head[:, None] * self.weights[name][:, None]
            for name, grad_head in grad_heads.items()
        )
        grad_inputs = np.zeros_like(inputs)
        for (direction, order), grad_hidden in zip(
            DIRECTIONS.items(), np.split(grad_states, 2, axis=1)
        ):
            grad_x = self._back_through_time(
                direction,
                inputs[order],
                hidden_states[direction],
                grad_hidden[order],
                gradients,
            )
            grad_inputs += grad_x[order]
        return gradients, grad_inputs


class Adam:
    """An Adam optimiser that updates weights in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
