"""Orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007) where the caller evaluates the loss.

This lets any number of optimizers have their points evaluated in one pass over the data.
"""

from collections import deque
from collections.abc import Generator

import numpy as np

_HISTORY_SIZE = 8

# Stop once a step's expected decrease falls below this fraction of the loss.
_TOLERANCE = 1e-12

_SUFFICIENT_DECREASE = 1e-4

# Backtracking below this step size indicates that the curvature history is unreliable.
_MIN_TRUSTED_STEP = 0.1


def minimize(
    initial_point: np.ndarray,
    hessian_diag: np.ndarray,
    l1: float,
    l2: float,
    max_iterations: int,
) -> Generator[np.ndarray, tuple[float, np.ndarray], tuple[float, np.ndarray]]:
    """Minimize a penalised convex loss, yielding points and receiving their ``(loss, gradient)``.

    The caller's loss must include the L2 penalty; L1 is added here. The last row of a point holds
    the intercepts, which are not penalised. ``hessian_diag`` estimates the second derivative of the
    unpenalised loss for each entry. Returns ``(loss, point)`` at the minimum.
    """
    penalty_mask = np.append(np.ones(len(initial_point) - 1), 0)[:, None]
    l1, l2 = l1 * penalty_mask, l2 * penalty_mask
    preconditioner = 1 / (hessian_diag + l2)
    history = deque(maxlen=_HISTORY_SIZE)

    def add_l1_penalty(x: np.ndarray, loss: float, gradient: np.ndarray) -> tuple:
        return float(loss + (l1 * np.abs(x)).sum()), gradient

    point = initial_point
    value, gradient = add_l1_penalty(point, *(yield point))
    for _ in range(max_iterations):
        pseudo_grad = gradient + np.where(
            point == 0, np.clip(-gradient, -l1, l1), l1 * np.sign(point)
        )
        orthant = np.sign(np.where(point == 0, -pseudo_grad, point))
        direction = -_apply_inverse_hessian(
            pseudo_grad, preconditioner, history, (orthant != 0) | (l1 == 0)
        )
        expected_decrease = -(pseudo_grad * direction).sum()
        step = 1.0
        while step * expected_decrease > _TOLERANCE * value:
            trial = point + step * direction
            trial[(l1 > 0) & (np.sign(trial) != orthant)] = 0
            new_value, new_gradient = add_l1_penalty(trial, *(yield trial))
            if new_value < value + _SUFFICIENT_DECREASE * min(
                (pseudo_grad * (trial - point)).sum(), 0
            ):
                history.append(
                    np.array([trial - point, new_gradient - gradient], np.float32)
                )
                point, value, gradient = trial, new_value, new_gradient
                break
            step /= 3
        else:
            if step == 1 or not history:
                break
            history.clear()
        if step < _MIN_TRUSTED_STEP and len(history) > 1:
            history.clear()
    return value, point


def _apply_inverse_hessian(
    pseudo_grad: np.ndarray,
    preconditioner: np.ndarray,
    history: deque,
    free_mask: np.ndarray,
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the free variables selected by ``free_mask``."""
    free_idx = np.s_[:] if free_mask.all() else np.flatnonzero(free_mask)
    q = pseudo_grad.ravel()[free_idx].copy()
    preconditioner = preconditioner.ravel()[free_idx]
    corrections = []
    for pair in reversed(history):
        s, y = pair.reshape(2, -1)[:, free_idx].astype(np.float64)
        if (s_dot_y := (s * y).sum()) > 0:
            alpha = (s * q).sum() / s_dot_y
            q -= alpha * y
            corrections.append((s, y, s_dot_y, alpha))
    q *= preconditioner
    if corrections:
        _, y, s_dot_y, _ = corrections[0]
        q *= s_dot_y / (y**2 * preconditioner).sum()
    for s, y, s_dot_y, alpha in reversed(corrections):
        q += (alpha - (y * q).sum() / s_dot_y) * s
    result = np.zeros(pseudo_grad.size)
    result[free_idx] = q
    return result.reshape(pseudo_grad.shape)
