"""A bidirectional GRU with attention pooling, and its backward pass.

Inputs have shape (steps, windows, features). Internally, windows are the last axis so that each
gate is contiguous in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]

_DIRECTIONS = (slice(None), slice(None, None, -1))


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(0.5 * values)
    result *= 0.5
    result += 0.5
    return result


def initial_weights(n_inputs: int, n_units: int, rng: np.random.Generator) -> Weights:
    """Initialize weights for ``n_units`` per direction. Gate order is update, reset, candidate."""

    def random_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-1] ** -0.5, shape).astype(np.float32)

    return {
        "input": random_normal(2, 3 * n_units, n_inputs),
        "recurrent": random_normal(2, 3 * n_units, n_units) / 2,
        "gate_bias": np.zeros((2, 3 * n_units, 1), np.float32),
        "attention": np.zeros(2 * n_units, np.float32),
        "output": random_normal(2 * n_units),
        "output_bias": np.zeros(1, np.float32),
    }


def _forward_steps(
    weights: Weights, direction: int, inputs: np.ndarray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each step's state and activations for backprop. Padding leaves the state unchanged."""
    recurrent = weights["recurrent"][direction]
    n = recurrent.shape[1]
    state = np.zeros((n, inputs.shape[1]), inputs.dtype)
    for step_input, step_mask in zip(inputs, mask.astype(inputs.dtype)):
        input_proj = weights["input"][direction] @ step_input.T
        input_proj += weights["gate_bias"][direction]
        hidden_proj = recurrent @ state
        gates = sigmoid(input_proj[: 2 * n] + hidden_proj[: 2 * n])
        update, reset = gates[:n] * step_mask, gates[n:]
        candidate = np.tanh(input_proj[2 * n :] + reset * hidden_proj[2 * n :])
        prev_state = state
        state = state + update * (candidate - state)
        yield state, prev_state, update, reset, candidate, hidden_proj[2 * n :]


def _attention_pool(
    weights: Weights, states: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return logits, pooled states and attention weights. A fully padded window pools to zero."""
    scores = weights["attention"] @ states
    attention = np.exp(scores - scores.max(axis=0)) * mask
    attention /= np.maximum(attention.sum(axis=0), np.finfo(states.dtype).tiny)
    pooled = np.einsum("sw,suw->uw", attention, states)
    return weights["output"] @ pooled + weights["output_bias"], pooled, attention


def _run_bidirectional(
    weights: Weights,
    inputs: np.ndarray,
    mask: np.ndarray,
    record_step: Callable[[tuple], None],
) -> np.ndarray:
    """Return the hidden states of both directions, with shape (steps, units, windows)."""
    n_steps, n_windows = mask.shape
    states = np.empty(
        (n_steps, 2, weights["recurrent"].shape[2], n_windows), inputs.dtype
    )
    for direction, order in enumerate(_DIRECTIONS):
        steps = _forward_steps(weights, direction, inputs[order], mask[order])
        for state_out, step in zip(states[order, direction], steps):
            state_out[:] = step[0]
            record_step(step[1:])
    return states.reshape(n_steps, -1, n_windows)


def compute_logits(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return one logit per window. ``mask`` has shape (steps, windows) and is false for padding."""
    return _attention_pool(
        weights, _run_bidirectional(weights, inputs, mask, lambda step: None), mask
    )[0]


def compute_gradients(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray, labels: np.ndarray
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the mean log loss with respect to the weights and the inputs."""
    tape: list[tuple] = []
    states = _run_bidirectional(weights, inputs, mask, tape.append)
    logits, pooled, attention = _attention_pool(weights, states, mask)
    grads = {name: np.zeros_like(values) for name, values in weights.items()}

    d_logits = ((sigmoid(logits) - labels) / len(labels)).astype(inputs.dtype)
    d_pooled = np.outer(weights["output"], d_logits)
    d_scores = attention * np.einsum("uw,suw->sw", d_pooled, states - pooled)
    grads["output"][:], grads["output_bias"][:] = pooled @ d_logits, d_logits.sum()
    grads["attention"][:] = np.einsum("sw,suw->u", d_scores, states)
    d_states = (
        attention[:, None] * d_pooled
        + d_scores[:, None] * weights["attention"][:, None]
    )
    d_states = d_states.reshape(len(inputs), 2, -1, len(labels))

    d_inputs = np.zeros_like(inputs)
    for direction, order in reversed(list(enumerate(_DIRECTIONS))):
        d_state = 0
        for step in reversed(range(len(inputs))[order]):
            prev_state, update, reset, candidate, hidden_proj = tape.pop()
            d_state = d_state + d_states[step, direction]
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj = np.concatenate([d_update, d_reset, d_candidate])
            d_hidden_proj = np.concatenate([d_update, d_reset, d_candidate * reset])
            grads["input"][direction] += d_input_proj @ inputs[step]
            grads["gate_bias"][direction] += d_input_proj.sum(axis=1, keepdims=True)
            grads["recurrent"][direction] += d_hidden_proj @ prev_state.T
            d_inputs[step] += d_input_proj.T @ weights["input"][direction]
            d_state = (
                d_state * (1 - update)
                + weights["recurrent"][direction].T @ d_hidden_proj
            )
    return grads, d_inputs


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: Weights) -> None:
        self._weights, self._n_steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape)) for name, values in weights.items()
        }

    def step(self, grads: Weights, learning_rate: float) -> None:
        """Apply one optimization step using the gradients in ``grads``."""
        self._n_steps += 1
        learning_rate *= (1 - 0.999**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        for name, gradient in grads.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
