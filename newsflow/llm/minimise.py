"""Limited-memory BFGS (Nocedal, 1980) with a backtracking line search."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 6
_MIN_STEP_SIZE = 1e-8

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimise(objective: Objective, point: np.ndarray, max_steps: int) -> np.ndarray:
    """Find a local minimum starting from `point`. `objective` returns (value, gradient)."""
    value, gradient = objective(point)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        while not (trial := objective(point + step))[0] <= value + 1e-4 * (
            gradient @ step
        ):
            step /= 2
            if not np.abs(step).max() > _MIN_STEP_SIZE:
                return point
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        point, improvement, (value, gradient) = point + step, value - trial[0], trial
        if improvement <= 1e-6 * value:
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for step, gradient_delta in history:
        direction += (
            alphas.pop() - gradient_delta @ direction / (step @ gradient_delta)
        ) * step
    return direction
