"""Numerical solvers for the fixed-size summary statistics aggregated by Spark."""

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps coefficients (models x terms) to each model's loss, gradient and Hessian.
Objective = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

_MAX_NEWTON_STEPS = 200


def minimise_ridge_newton(
    objective: Objective, shape: tuple[int, int], penalty: float, tolerance: float
) -> np.ndarray:
    """Minimise a batch of convex losses plus `penalty` / 2 times the squared coefficients.

    Uses Newton's method with step halving: a model whose loss increased backtracks halfway instead
    of taking a new step.
    """
    trial = accepted = np.zeros(shape)
    best_loss = np.full(shape[0], np.inf)
    for _ in range(_MAX_NEWTON_STEPS):
        loss, gradient, hessian = objective(trial)
        loss = loss + penalty / 2 * (trial**2).sum(axis=1)
        penalised_gradient = (gradient + penalty * trial)[..., None]
        step = np.linalg.solve(
            hessian + penalty * np.eye(shape[1]), penalised_gradient
        )[..., 0]
        improved = loss <= best_loss * (1 + 1e-12)
        if improved.all() and np.abs(step).max(initial=0) < tolerance:
            return trial - step
        best_loss = np.where(improved, loss, best_loss)
        accepted = np.where(improved[:, None], trial, accepted)
        trial = np.where(improved[:, None], trial - step, (trial + accepted) / 2)
    raise ArithmeticError("Newton's method did not converge")


def fit_logistic_correction(
    log_odds: np.ndarray, n: np.ndarray, n_yes: np.ndarray
) -> np.ndarray:
    """Fit the intercept and slope that map `log_odds` to outcomes, regularised towards 0 and 1."""
    design_matrix = np.column_stack([np.ones_like(log_odds), log_odds])

    def objective(deltas: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        corrected_log_odds = log_odds + design_matrix @ deltas[0]
        loss_if_yes = np.logaddexp(0, -corrected_log_odds)
        loss_if_no = np.logaddexp(0, corrected_log_odds)
        p_yes = np.exp(-loss_if_yes)
        loss = n_yes @ loss_if_yes + (n - n_yes) @ loss_if_no
        hessian = (design_matrix.T * (n * p_yes * (1 - p_yes))) @ design_matrix
        return (
            np.array([loss]),
            ((n * p_yes - n_yes) @ design_matrix)[None],
            hessian[None],
        )

    return minimise_ridge_newton(objective, (1, 2), penalty=1.0, tolerance=1e-9)[0] + (
        0,
        1,
    )


def pool_adjacent_violators(n: np.ndarray, n_yes: np.ndarray) -> np.ndarray:
    """Return the non-decreasing least-squares fit to the rates n_yes / n, weighted by n."""
    blocks: list[tuple[int, int, int]] = []
    for total, positives in zip(n.tolist(), n_yes.tolist(), strict=True):
        width = 1
        while blocks and blocks[-1][1] * total > positives * blocks[-1][0]:
            prev_total, prev_positives, prev_width = blocks.pop()
            total = total + prev_total
            positives = positives + prev_positives
            width = width + prev_width
        blocks.append((total, positives, width))
    totals, positives, widths = np.array(blocks).T
    return np.repeat(positives / totals, widths)


def fit_horizon_effects(n: np.ndarray, error_sums: np.ndarray) -> np.ndarray:
    """Fit the horizon effects a in error = a + b, with an L2 penalty on each market effect b.

    Both arguments have one row per set of horizons that markets were scored at and one column per
    horizon. `n` holds the market counts and `error_sums` their summed errors. For fixed a, a
    market's optimal b is its summed residual divided by (its number of horizons + 1). Substituting
    this for b leaves a linear system in a.
    """
    is_scored = (n > 0).astype(float)
    shrinkage_weights = is_scored / (is_scored.sum(axis=1, keepdims=True) + 1)
    system_matrix = np.diag(n.sum(axis=0)) - shrinkage_weights.T @ n
    return np.linalg.solve(
        system_matrix,
        error_sums.sum(axis=0) - shrinkage_weights.T @ error_sums.sum(axis=1),
    )
