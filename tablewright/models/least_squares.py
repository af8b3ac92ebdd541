"""Closed-form linear regression from the moments of the features and label.

The label is the last column of the moments. The fit minimises

    mean squared error + (penalty / s_y) * sum((s_j * b_j) ** 2)

over the slopes b_j and an unpenalised intercept, where s_j and s_y are the population standard
deviations of feature j and the label. This matches MLlib's standardised L2 penalty, so the fit is
invariant to feature scale. A penalty of zero gives ordinary least squares.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

from tablewright.operators.moments import Moments

# Directions in which standardised features have less variance than this are treated as collinear.
_RANK_TOLERANCE = 1e-12

# Moments are sums of squares, so directions with less variance than this lose much precision.
_PRECISION_THRESHOLD = 1e-6

# A projection is treated as rounding noise if its spread is this small relative to its terms.
_NOISE_FLOOR = 1e-14


@dataclass(frozen=True)
class ErrorStats:
    """Row count, sum of squared errors (SSE) and total sum of squares of the label (SST)."""

    n: int
    sse: float | None
    sst: float

    @property
    def mse(self) -> float | None:
        return self.sse / self.n if self.n and self.sse is not None else None

    @property
    def r2(self) -> float | None:
        return 1 - self.sse / self.sst if self.sst and self.sse is not None else None


@dataclass(frozen=True)
class Solution:
    """The result of a least-squares fit.

    ``estimates`` holds the slopes followed by the intercept, all NaN for an empty training set.
    Their covariance is ``covariance`` times the error variance. If ``unique`` is false, constant
    features get slope 0 and collinear features share a slope between them. If ``precise`` is false,
    the system is ill-conditioned and should be corrected with ``refine_solution`` along ``axes``,
    which has one column of feature weights per principal direction.
    """

    estimates: np.ndarray
    covariance: np.ndarray
    unique: bool
    precise: bool = True
    axes: np.ndarray | None = None

    def errors_on(self, moments: Moments) -> ErrorStats:
        """Compute prediction error statistics for a dataset from its moments alone.

        The SSE is accurate to about 1e-15 of ``sst``. That is sufficient for R2, but use
        ``linear.sum_errors`` to report the squared errors themselves.
        """
        if not moments.n:
            return ErrorStats(0, 0.0, 0.0)
        weights = np.append(self.estimates[:-1], -1)
        bias = weights @ moments.mean + self.estimates[-1]
        sse = float(
            np.maximum(weights @ moments.scatter @ weights, 0) + moments.n * bias**2
        )
        sst = float(moments.scatter[-1, -1]) if moments.varies[-1] else 0.0
        return ErrorStats(moments.n, None if math.isnan(sse) else sse, sst)


def solve(moments: Moments, penalty: float = 0.0) -> Solution:
    """Regress the last column of ``moments`` on the other columns."""
    if penalty < 0:
        raise ValueError(f"the penalty cannot be negative, got {penalty}")
    n_terms = len(moments.mean)
    if not moments.n or not np.isfinite(moments.scatter).all():
        return Solution(
            np.full(n_terms, np.nan), np.full((n_terms, n_terms), np.nan), unique=False
        )

    spread = np.sqrt(np.diag(moments.scatter)) * moments.varies
    active = np.flatnonzero(spread[:-1])
    scale = np.outer(spread[active], spread[active])
    ridge = penalty * math.sqrt(moments.n) / spread[-1] if spread[-1] else 0.0
    system = moments.scatter[np.ix_(active, active)] / scale + ridge * np.eye(
        len(active)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(system)
    rank_mask = eigenvalues > _RANK_TOLERANCE * len(active)
    pseudoinverse = (
        (eigenvectors[:, rank_mask] / eigenvalues[rank_mask])
        @ eigenvectors[:, rank_mask].T
        / scale
    )

    means = moments.mean[active]
    estimates = np.zeros(n_terms)
    if spread[-1]:
        estimates[active] = pseudoinverse @ moments.scatter[active, -1]
        estimates[-1] = moments.mean[-1] - means @ estimates[active]
    else:
        estimates[-1] = moments.low[-1]
    to_terms = np.vstack([np.eye(n_terms - 1)[:, active], -means])
    covariance = to_terms @ pseudoinverse @ to_terms.T
    covariance[-1, -1] += 1 / moments.n
    return Solution(
        estimates,
        covariance,
        unique=bool(penalty > 0 or rank_mask.sum() == n_terms - 1),
        precise=bool(
            penalty > 0 or not spread[-1] or (eigenvalues > _PRECISION_THRESHOLD).all()
        ),
        axes=to_terms[:-1] @ (eigenvectors / spread[active, None]),
    )


def refine_solution(
    initial: Solution, moments: Moments, projected: Moments
) -> Solution:
    """Apply one step of iterative refinement to an unpenalised fit by regressing its residuals.

    ``projected`` holds the moments of the centred features projected onto ``initial.axes``, and of
    the residual. Each low-variance direction then has its own column, which preserves precision.
    """
    magnitudes = np.sqrt(np.diag(moments.scatter) + moments.n * moments.mean**2)[:-1]
    noise = np.append(_NOISE_FLOOR * magnitudes @ np.abs(initial.axes), 0)
    exceeds_noise = np.sqrt(np.diag(projected.scatter)) > noise
    correction = solve(
        replace(projected, high=np.where(exceeds_noise, projected.high, projected.low))
    )

    to_terms = np.zeros((len(initial.estimates), len(correction.estimates)))
    to_terms[:-1, :-1], to_terms[-1] = initial.axes, [
        *(-moments.mean[:-1] @ initial.axes),
        1,
    ]
    return Solution(
        initial.estimates + to_terms @ correction.estimates,
        to_terms @ correction.covariance @ to_terms.T,
        unique=bool(correction.unique and moments.varies[:-1].all()),
    )


def two_sided_p_value(t: float, degrees_of_freedom: int) -> float:
    """Return the two-sided p-value of ``t`` under Student's t-distribution.

    With t = sqrt(d) * tan(a), the density of the angle a is proportional to cos(a) ** (d - 1).
    This is smooth and negligible beyond 12 / sqrt(d), so quadrature is accurate for any d.
    """
    sqrt_dof = math.sqrt(degrees_of_freedom)
    end = min(math.pi / 2, 12 / sqrt_dof)
    nodes, weights = np.polynomial.legendre.leggauss(64)

    def integrate_tail(start: float) -> float:
        angles = start + (end - start) * (nodes + 1) / 2
        density = np.exp((1 - degrees_of_freedom) / 2 * np.log1p(np.tan(angles) ** 2))
        return float((end - start) * (weights @ density))

    return integrate_tail(min(math.atan(abs(t) / sqrt_dof), end)) / integrate_tail(0)
