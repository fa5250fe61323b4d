"""Solve for linear weights from the feature covariance matrix and feature-label covariances."""

import numpy as np

# Eigenvalues of the correlation matrix below this threshold are treated as exact collinearity.
COLLINEARITY_TOLERANCE = 1e-11
MAX_LASSO_STEPS = 100_000


def ridge_weights(
    covariance: np.ndarray, with_label: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean squared error plus ``penalty`` times the sum of squared weights.

    A full set of one-hot indicators sums to 1, so the solution may not be unique. In that case,
    return the minimum-norm solution, which is also the limit as the penalty approaches zero.
    """
    scale = np.sqrt(covariance.diagonal())
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    null_basis, _ = np.linalg.qr(
        eigenvectors[:, eigenvalues < COLLINEARITY_TOLERANCE] / scale[:, None]
    )
    # Null-space components do not affect the error, so penalising them only forces them to zero.
    system = covariance + null_basis @ null_basis.T + penalty * np.eye(len(scale))
    return np.linalg.solve(system, with_label)


def lasso_weights(
    covariance: np.ndarray, with_label: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise half the mean squared error plus ``penalty`` times the sum of absolute weights.

    This is an active-set method. For fixed signs the problem is a linear system. A weight leaves
    the set when its sign would flip, and enters when its absolute gradient exceeds the penalty.
    """
    system = covariance + np.diag(covariance.diagonal() * 1e-13)
    weights = np.zeros(len(with_label))
    signs = np.zeros(len(with_label))
    for _ in range(MAX_LASSO_STEPS):
        active = signs != 0
        target = np.zeros_like(weights)
        target[active] = np.linalg.solve(
            system[np.ix_(active, active)], (with_label - penalty * signs)[active]
        )
        sign_flips = np.flatnonzero(target * signs < 0)
        if len(sign_flips):
            step_sizes = weights[sign_flips] / (weights - target)[sign_flips]
            weights += step_sizes.min() * (target - weights)
            leaving_idx = sign_flips[step_sizes.argmin()]
            weights[leaving_idx] = signs[leaving_idx] = 0
            continue
        weights = target
        neg_gradient = np.where(active, 0, with_label - system @ weights)
        # Complementary indicators tie on absolute gradient. Pick the first despite rounding error.
        entering_idx = (
            np.abs(neg_gradient) >= np.abs(neg_gradient).max() - 1e-12
        ).argmax()
        if abs(neg_gradient[entering_idx]) <= penalty + 1e-11:
            return weights
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    raise ArithmeticError("the lasso did not converge")
