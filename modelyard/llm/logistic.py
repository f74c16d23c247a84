"""Logistic regression on a bounded sample, used to train the text-scoring classifiers."""

import numpy as np

BLOCK_ROWS = 1024


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _compute_hessian(features: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Compute the Hessian (intercept last) in row blocks to avoid copying the feature matrix."""
    hessian = np.zeros((features.shape[1] + 1,) * 2, features.dtype)
    for block_start in range(0, len(features), BLOCK_ROWS):
        rows = slice(block_start, block_start + BLOCK_ROWS)
        sqrt_curvature = np.sqrt(curvature[rows, None]).astype(features.dtype)
        scaled = np.hstack([features[rows] * sqrt_curvature, sqrt_curvature])
        hessian += scaled.T @ scaled
    return hessian


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    penalty: float,
    weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit ``targets`` in [0, 1] with damped Newton steps and return (coefficients, intercept).

    The ridge ``penalty`` keeps the fit finite when the classes are separable or one is missing.
    """
    ridge = np.append(np.full(features.shape[1], penalty), penalty / 100)

    def compute_margins(params: np.ndarray) -> np.ndarray:
        return (features @ params[:-1].astype(features.dtype)).astype(
            np.float64
        ) + params[-1]

    def compute_loss(params: np.ndarray) -> float:
        margin = compute_margins(params)
        cross_entropy = np.logaddexp(0, margin) - targets * margin
        return np.sum(weights * cross_entropy) + ridge @ params**2 / 2

    params = np.zeros(len(ridge))
    for _ in range(30):
        probs = sigmoid(compute_margins(params))
        errors = weights * (probs - targets)
        gradient = np.append(errors.astype(features.dtype) @ features, errors.sum())
        gradient += ridge * params
        hessian = _compute_hessian(features, weights * probs * (1 - probs)) + np.diag(
            ridge
        )
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-3:
            break
        current_loss = compute_loss(params)
        while compute_loss(params - step) > current_loss and np.abs(step).max() > 1e-9:
            step /= 2
        params -= step
    return params[:-1], float(params[-1])
