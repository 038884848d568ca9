"""Elastic-net linear regression solved exactly from sufficient statistics.

Objective, for n fitting rows, label deviation sy and feature deviations sj
(population deviations over the fitting rows)::

    (1/2n) sum(((y - b - w.x) / sy)^2) + (lam/sy) (alpha |v|_1 + (1 - alpha)/2 |v|^2),
    v_j = w_j sj / sy

which is the standardised-feature, standardised-label form used by Spark
MLlib's ``LinearRegression``.  With z and t the standardised features and
label it becomes a plain elastic net on the correlation matrix R and the
feature-label correlations r, solved here by cyclic coordinate descent
(Friedman, Hastie and Tibshirani 2010), or in closed form when alpha is 0.
The intercept is not penalised.  A constant feature gets weight 0; a constant
label gives all weights 0 and the label mean as intercept.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np

from torbido.models.moments import Moments

# The tuning grid of the training job, in the order candidates are tried.
MAX_ITER_GRID = (10, 100, 1000)
REG_PARAM_GRID = (0.01, 0.1, 0.5, 1.0)
ELASTIC_NET_GRID = (0.0, 0.5, 1.0)

_TOL = 1e-13
_MAX_SWEEPS = 1_000_000


@dataclass(frozen=True)
class LinearFit:
    coefficients: np.ndarray
    intercept: float


@dataclass(frozen=True)
class Candidate:
    max_iter: int
    reg_param: float
    elastic_net_param: float


def default_grid() -> list[Candidate]:
    return [Candidate(m, r, a) for m, r, a in product(MAX_ITER_GRID, REG_PARAM_GRID, ELASTIC_NET_GRID)]


def _soft(x: float, t: float) -> float:
    if x > t:
        return x - t
    if x < -t:
        return x + t
    return 0.0


def fit(m: Moments, reg_param: float, elastic_net_param: float) -> LinearFit:
    """Exact minimiser of the objective above for the rows summarised by ``m``."""
    if m.n <= 0:
        raise ValueError("cannot fit a linear model on no rows")
    d = m.d
    cov = m.comoment / m.n
    mean_x, mean_y = m.mean[:d], m.mean[d]
    var = np.clip(np.diag(cov), 0.0, None)
    sd_x, sd_y = np.sqrt(var[:d]), float(np.sqrt(var[d]))
    w = np.zeros(d)
    if sd_y == 0.0:
        return LinearFit(w, float(mean_y))
    active = np.where(sd_x > 0.0)[0]
    if len(active) == 0:
        return LinearFit(w, float(mean_y))
    sx = sd_x[active]
    R = cov[np.ix_(active, active)] / np.outer(sx, sx)
    r = cov[active, d] / (sx * sd_y)
    lam = reg_param / sd_y
    l1, l2 = lam * elastic_net_param, lam * (1.0 - elastic_net_param)
    if l1 == 0.0:
        v = np.linalg.solve(R + l2 * np.eye(len(active)), r)
    else:
        v = np.zeros(len(active))
        diag = np.diag(R) + l2
        for _ in range(_MAX_SWEEPS):
            biggest = 0.0
            for j in range(len(active)):
                rho = r[j] - R[j] @ v + R[j, j] * v[j]
                new = _soft(rho, l1) / diag[j]
                biggest = max(biggest, abs(new - v[j]))
                v[j] = new
            if biggest <= _TOL * max(1.0, float(np.max(np.abs(v)))):
                break
    w[active] = v * sd_y / sx
    return LinearFit(w, float(mean_y - w @ mean_x))


def sse(m: Moments, model: LinearFit) -> float:
    """Sum of squared errors of ``model`` over the rows summarised by ``m``."""
    if m.n <= 0:
        return 0.0
    d = m.d
    w = model.coefficients
    mean_err = m.mean[d] - model.intercept - w @ m.mean[:d]
    mxx, mxy, myy = m.comoment[:d, :d], m.comoment[:d, d], m.comoment[d, d]
    spread = myy - 2.0 * (w @ mxy) + w @ mxx @ w
    return float(max(m.n * mean_err * mean_err + spread, 0.0))


def cross_validate(folds: list[Moments], grid: list[Candidate]) -> list[float]:
    """Mean validation RMSE of each candidate over the folds.

    Each fold is held out in turn; the model is fitted on the combined moments
    of the other folds.  The exact minimiser does not depend on an iteration
    cap, so candidates differing only in ``max_iter`` score the same and ties
    go to the earlier candidate.

    A fold with no rows, or whose complement has none, is left out of the
    average; a candidate with no usable fold scores NaN.
    """
    scores = []
    for c in grid:
        rmses = []
        for i, held in enumerate(folds):
            rest = None
            for j, f in enumerate(folds):
                if j != i:
                    rest = f if rest is None else rest + f
            if held.n == 0 or rest is None or rest.n == 0:
                continue
            model = fit(rest, c.reg_param, c.elastic_net_param)
            rmses.append(np.sqrt(sse(held, model) / held.n))
        scores.append(float(np.mean(rmses)) if rmses else float("nan"))
    return scores


def best_index(scores: list[float]) -> int:
    """Lowest score, ties to the first; NaN scores lose to any number."""
    best = 0
    for i, s in enumerate(scores):
        if s == s and (scores[best] != scores[best] or s < scores[best]):
            best = i
    return best
