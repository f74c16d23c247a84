"""Least squares regression from sums of products aggregated by Spark."""

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors need NumPy but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Relative magnitudes below this are rounding noise and indicate constant or collinear columns.
NOISE_TOLERANCE = 1e-12

# Sums of products square the condition number. Above this, fewer than eight digits are accurate.
MAX_CONDITION_NUMBER = 1e8


def _compute_covariance(
    sums: Sequence[float], n_cols: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return count, mean and covariance from the upper triangle of the Gram matrix of (1, z...)."""
    upper = np.zeros((n_cols + 1, n_cols + 1))
    upper[np.triu_indices(n_cols + 1)] = sums
    n = int(upper[0, 0])
    raw_moments = (upper + np.triu(upper, 1).T) / max(n, 1)
    mean = raw_moments[0, 1:]
    covariance = raw_moments[1:, 1:] - np.outer(mean, mean)
    has_variance = np.diag(covariance) > NOISE_TOLERANCE * np.diag(raw_moments)[1:]
    return n, mean, covariance * np.outer(has_variance, has_variance)


def _compute_principal_axes(
    covariance: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the standard deviations and the correlation matrix's eigenvalues and eigenvectors."""
    stddevs = np.sqrt(np.diag(covariance))
    scale = np.where(stddevs > 0, stddevs, 1.0)
    return stddevs, *np.linalg.eigh(covariance / np.outer(scale, scale))


def find_preconditioning_axes(sums: Sequence[float], n_cols: int) -> np.ndarray | None:
    """Return the axes along which to re-aggregate the rows, or None if already well-conditioned.

    One extreme outlier makes its columns look collinear, and the contribution of the other rows is
    lost to rounding. Projected onto the principal axes, the outlier is large in only one column, so
    the other columns keep their precision.
    """
    stddevs, eigenvalues, eigenvectors = _compute_principal_axes(
        _compute_covariance(sums, n_cols)[2]
    )
    nonconstant_eigenvalues = eigenvalues[np.count_nonzero(stddevs == 0) :]
    if (
        not len(nonconstant_eigenvalues)
        or nonconstant_eigenvalues[0] * MAX_CONDITION_NUMBER
        > nonconstant_eigenvalues[-1]
    ):
        return None
    return eigenvectors.T / np.where(stddevs > 0, stddevs, 1.0)


class Moments:
    """Sufficient statistics for fitting a linear model to any number of rows.

    The columns are the features followed by the label. Their covariance is ``factor.T @ factor``;
    storing the factor instead of the product preserves twice as many significant digits.
    """

    def __init__(
        self, n: int, mean: Sequence[float], factor: Sequence[float] | np.ndarray
    ):
        self.n = n
        self.mean = np.asarray(mean, dtype=np.float64)
        self.factor = np.asarray(factor, dtype=np.float64).reshape(-1, len(self.mean))

    @classmethod
    def from_sums(
        cls,
        sums: Sequence[float],
        origin: Sequence[float],
        axes: np.ndarray | None = None,
    ) -> "Moments":
        """Build moments from the sums of products of (1, z...).

        Here z is a row minus ``origin``, projected onto ``axes`` if given.
        """
        n, offset, covariance = _compute_covariance(sums, len(origin))
        stddevs, eigenvalues, eigenvectors = _compute_principal_axes(covariance)
        factor = (
            np.sqrt(np.where(eigenvalues > NOISE_TOLERANCE, eigenvalues, 0))[:, None]
            * eigenvectors.T
            * stddevs
        )
        if axes is not None:
            inverse_axes = np.linalg.inv(axes)
            offset = inverse_axes @ offset
            factor = factor @ inverse_axes.T
            # The inverse transform leaves rounding error in constant columns, so zero them out.
            scale = np.linalg.norm(inverse_axes, axis=1)
            factor[:, np.linalg.norm(factor, axis=0) < NOISE_TOLERANCE * scale] = 0
        return cls(n, origin + offset, factor)

    @classmethod
    def unpacked(cls, values: Sequence[float], n_cols: int) -> "Moments":
        return cls(int(values[0]), values[1 : n_cols + 1], values[n_cols + 1 :])

    def packed(self) -> np.ndarray:
        """Serialize the moments to a flat array that can be stored in a column."""
        return np.concatenate([[self.n], self.mean, self.factor.ravel()])

    def __add__(self, other: "Moments") -> "Moments":
        n = self.n + other.n
        self_weight = self.n / n
        other_weight = other.n / n
        delta = other.mean - self.mean
        blocks = [
            self.factor * self_weight**0.5,
            other.factor * other_weight**0.5,
            delta * (self_weight * other_weight) ** 0.5,
        ]
        return Moments(
            n,
            self.mean + other_weight * delta,
            np.linalg.qr(np.vstack(blocks), mode="r"),
        )

    def solve(self, k: int | None = None, l2: float = 0.0) -> tuple[float, np.ndarray]:
        """Fit on the first ``k`` features (default: all) and return the intercept and coefficients.

        Features are standardized first, so collinear features share their weight regardless of
        their units. ``l2`` is the ridge penalty on the standardized weights.
        """
        k = len(self.mean) - 1 if k is None else k
        stddevs = np.linalg.norm(self.factor[:, :k], axis=0)
        scale = np.where(stddevs > 0, stddevs, 1.0)
        design_matrix = np.vstack([self.factor[:, :k] / scale, l2**0.5 * np.eye(k)])
        targets = np.append(self.factor[:, -1], np.zeros(k))
        coefficients = (
            np.linalg.lstsq(design_matrix, targets, rcond=10 * NOISE_TOLERANCE)[0]
            / scale
        )
        return float(self.mean[-1] - self.mean[:k] @ coefficients), coefficients

    def mse(self, intercept: float, coefficients: Sequence[float]) -> float:
        """Return the mean squared error on these rows of a linear model that uses all features."""
        weights = np.append(coefficients, -1.0)
        bias = intercept + self.mean @ weights
        return float(np.sum((self.factor @ weights) ** 2) + bias * bias)

    def r2(self, intercept: float, coefficients: Sequence[float]) -> float | None:
        """Return the model's R-squared on these rows, or None if the label is constant."""
        variance = float(np.sum(self.factor[:, -1] ** 2))
        return 1 - self.mse(intercept, coefficients) / variance if variance else None
