"""A bidirectional GRU (Cho et al., 2014) that classifies every byte of a window.

Both directions are computed together: arrays have a direction axis, whose second entry processes
the window in reverse. The gate axis, of size three, holds the reset gate, update gate and candidate.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8. It closes the update gate, leaving the hidden state unchanged.
PADDING = 0xFF
_CLOSED_GATE_LOGIT = -100.0


class Network(NamedTuple):
    """The model weights, or the gradients of the loss with respect to them."""

    inputs: np.ndarray  # gate, direction, byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class, 1


class _StepState(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def init_network(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Network:
    """Initialize random weights, biasing the update gates to cover short and long timescales."""
    input_weights = rng.normal(0, 0.3, (3, 2, 256, hidden_size))
    input_weights[1] += np.linspace(-1.5, 0.5, hidden_size)
    input_weights[1, :, PADDING] = _CLOSED_GATE_LOGIT
    recurrent_weights = rng.normal(
        0, 0.5 / hidden_size**0.5, (3, 2, hidden_size, hidden_size)
    )
    output_weights = rng.normal(
        0, 0.5 / hidden_size**0.5, (2, num_classes, hidden_size)
    )
    params = (
        input_weights,
        recurrent_weights,
        output_weights,
        np.zeros((num_classes, 1)),
    )
    return Network(*(param.astype(np.float32) for param in params))


def predict_position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (position, class, window), given one row of bytes per window.

    Probabilities are 0 at padded positions.
    """
    return _compute_probabilities(
        network, windows, _forward_steps(network, _input_weight_indices(windows))
    )


def compute_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> Network:
    """Backpropagate the cross-entropy loss through time, averaging over positions, then windows."""
    input_indices = _input_weight_indices(windows)
    steps = list(_forward_steps(network, input_indices))
    is_valid = (windows != PADDING).T
    grad_logits = _compute_probabilities(network, windows, steps)
    grad_logits[:, labels, np.arange(len(windows))] -= is_valid
    grad_logits /= is_valid.sum(axis=0) * len(windows)
    grad_by_direction = np.stack([grad_logits, grad_logits[::-1]], axis=1)

    grad_embeddings = np.empty(
        (*input_indices.shape, network.inputs.shape[-1]), grad_logits.dtype
    )
    grad_recurrent = np.zeros_like(network.recurrent)
    grad_outputs = np.zeros_like(network.outputs)
    grad_state = np.zeros_like(steps[0].after)
    for step, grad_step_logits, grad_gates in zip(
        steps[::-1], grad_by_direction[::-1], grad_embeddings[::-1]
    ):
        reset, update = step.gates
        grad_outputs += grad_step_logits @ step.after
        grad_state += grad_step_logits.mT @ network.outputs
        grad_gates[2] = grad_state * update * (1 - step.candidate**2)
        grad_gates[1] = grad_state * (step.candidate - step.before)
        grad_gates[0] = grad_gates[2] * step.recalled
        grad_gates[:2] *= 2 * step.gates * (1 - step.gates)
        grad_hidden_proj = grad_gates.copy()
        grad_hidden_proj[2] *= reset
        grad_recurrent += step.before.mT @ grad_hidden_proj
        grad_state = grad_state * (1 - update) + (
            grad_hidden_proj @ network.recurrent.mT
        ).sum(axis=0)

    hidden_size = grad_embeddings.shape[-1]
    flat_indices = (
        input_indices[..., None] * hidden_size + np.arange(hidden_size)
    ).ravel()
    grad_inputs = np.bincount(
        flat_indices, grad_embeddings.ravel(), network.inputs.size
    )
    grad_bias = grad_logits.sum(axis=(0, 2))[:, None]
    return Network(
        grad_inputs.reshape(network.inputs.shape),
        grad_recurrent,
        grad_outputs,
        grad_bias,
    )


def train(
    network: Network,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float,
) -> None:
    """Update the weights in place using Adam, with a learning rate that decays linearly to zero."""
    first_moments = [np.zeros_like(weights) for weights in network]
    second_moments = [np.zeros_like(weights) for weights in network]
    for step in range(num_steps):
        bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        grads = compute_gradient(network, *next(batches))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= (
                learning_rate
                * (1 - step / num_steps)
                * bias_correction
                * m
                / (np.sqrt(v) + 1e-8)
            )


def _input_weight_indices(windows: np.ndarray) -> np.ndarray:
    """Return row indices into the input weights, with shape (step, gate, direction, window)."""
    bidirectional_bytes = np.stack([windows.T, windows.T[::-1]], axis=1)
    return np.ascontiguousarray(bidirectional_bytes)[:, None] + 256 * np.arange(
        6
    ).reshape(3, 2, 1)


def _forward_steps(network: Network, input_indices: np.ndarray) -> Iterator[_StepState]:
    embedding_table = network.inputs.reshape(-1, network.inputs.shape[-1])
    state = np.zeros(
        (2, input_indices.shape[-1], embedding_table.shape[-1]), embedding_table.dtype
    )
    for step_indices in input_indices:
        preactivations = embedding_table.take(step_indices, axis=0)
        hidden_proj = state @ network.recurrent
        gates = preactivations[:2]
        candidate = preactivations[2]
        gates += hidden_proj[:2]
        # (1 + tanh(x)) / 2 equals sigmoid(2x) and is several times faster in NumPy.
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[0] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        next_state = candidate - state
        next_state *= gates[1]
        next_state += state
        yield _StepState(state, gates, hidden_proj[2], candidate, next_state)
        state = next_state


def _compute_probabilities(
    network: Network, windows: np.ndarray, steps: Iterable[_StepState]
) -> np.ndarray:
    direction_logits = np.stack([network.outputs @ step.after.mT for step in steps])
    scores = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= (windows != PADDING).T[:, None] / scores.sum(axis=1, keepdims=True)
    return scores
