"""Minimal numerical optimization helpers for fitting models to datasets of bounded size."""

from collections import deque
from collections.abc import Callable

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 8


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow for inputs of any magnitude."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize(
    objective: Objective, initial_params: np.ndarray, tolerance: float = 1e-5
) -> tuple[np.ndarray, float]:
    """Minimize a smooth function with L-BFGS and return the final parameters and loss.

    ``objective`` returns the loss and its gradient. Stops when a step's relative improvement is at most ``tolerance``.
    """
    params, (loss, gradient) = initial_params, objective(initial_params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        improvement = loss - trial[0]
        grad_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if not improvement > tolerance * max(abs(loss), 1e-9):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return params, loss


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.linalg.norm(gradient)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
