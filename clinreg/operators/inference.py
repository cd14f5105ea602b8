"""What a linear fit can tell beyond its coefficients, from the same triangular factor.

The factor R of [1, features, label] holds all sums of squares and products of the rows, so
standard errors, variance inflation and penalised fits need no further pass over them.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

from clinreg.operators import lsq


def student_quantile(p: float, freedom: int) -> float:
    """Quantile of Student's t distribution for 0.5 <= p < 1 and whole degrees of freedom.

    Up to 200 degrees the distribution function is a finite sum, inverted by bisection; above,
    an expansion around the normal quantile is exact to 1e-11.
    """
    z = NormalDist().inv_cdf(p)
    if freedom > 200:
        terms = (
            (z**3 + z) / 4,
            (5 * z**5 + 16 * z**3 + 3 * z) / 96,
            (3 * z**7 + 19 * z**5 + 17 * z**3 - 15 * z) / 384,
            (79 * z**9 + 776 * z**7 + 1482 * z**5 - 1920 * z**3 - 945 * z) / 92160,
        )
        return z + sum(t / freedom ** (k + 1) for k, t in enumerate(terms))

    def central(angle: float) -> float:
        """Probability between -t and t, with t = tan(angle) times the root of the freedom."""
        odd, total, term = freedom % 2, 0.0, math.cos(angle) if freedom % 2 else 1.0
        for k in range(1 + odd, freedom, 2):
            total += term
            term *= math.cos(angle) ** 2 * k / (k + 1)
        return 2 / math.pi * (angle + math.sin(angle) * total) if odd else math.sin(angle) * total

    low, high = 0.0, math.pi / 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if central(middle) < 2 * p - 1 else (low, middle)
    return math.tan((low + high) / 2) * math.sqrt(freedom)


def coefficient_intervals(r: np.ndarray, n: int, confidence: float = 0.95, cutoff: float = 1e-10) -> list[tuple]:
    """(coef, std_error, low, high, significant, vif) of the intercept and of each feature.

    All but coef are None without residual degrees of freedom or with collinear features.
    """
    k = r.shape[1] - 2
    fit = lsq.solve(r, k, n, cutoff)
    coefs = [fit.intercept, *fit.coef.tolist()]
    if n <= k + 1 or fit.rank < k:
        return [(c, None, None, None, None, None) for c in coefs]
    x = r[: k + 1, : k + 1]
    spread = (np.linalg.inv(x) ** 2).sum(axis=1)
    error = np.sqrt(lsq.sse(r, fit) / (n - k - 1) * spread)
    about_mean = (x[1:] ** 2).sum(axis=0)
    q = student_quantile((1 + confidence) / 2, n - k - 1)
    rows = []
    for j, (c, e) in enumerate(zip(coefs, error.tolist())):
        low, high = c - q * e, c + q * e
        rows.append((c, e, low, high, not low <= 0 <= high, max(1.0, float(spread[j] * about_mean[j])) if j else None))
    return rows


def lasso_path(train: np.ndarray, n: int, test: np.ndarray, n_test: int, steps: int = 31, per_decade: int = 10) -> list[tuple]:
    """(step, penalty, coefs, features, r2_train, r2_test) for falling penalties on absolute weights.

    Weights belong to features in standard units; the first penalty is the smallest that keeps
    all of them 0. Each step starts from the last one's weights and cycles through the features
    until none moves. Features that are constant never enter. No rows if nothing can enter.
    """
    k = train.shape[1] - 2
    means = train[0] / train[0, 0]
    centred = train[1:, 1:]
    products = centred.T @ centred / n
    scale = np.sqrt(np.diag(products)[:k])
    scale[scale <= 1e-12 * np.abs(train[:, 1 : k + 1]).max(axis=0, initial=0)] = 0
    varies = scale > 0
    safe = np.where(varies, scale, 1.0)
    inner = products[:k, :k] / np.outer(safe, safe)
    pull = np.where(varies, products[:k, k] / safe, 0.0)
    top = int(np.abs(pull).argmax())
    first = abs(float(pull[top]))
    if lsq.sst(train) == 0 or first <= 1e-13 * math.sqrt(float(products[k, k])):
        return []
    weights, rows = np.zeros(k), []
    total, total_test = lsq.sst(train), lsq.sst(test)
    for step in range(steps):
        penalty = first * 10 ** (-step / per_decade)
        for _ in range(100_000 if step else 0):
            moved = 0.0
            for j in np.flatnonzero(varies):
                rest = pull[j] - inner[j] @ weights + inner[j, j] * weights[j]
                new = math.copysign(max(abs(rest) - penalty, 0.0), rest) / inner[j, j]
                moved, weights[j] = max(moved, abs(new - weights[j])), new
            if moved <= 1e-13 * first:
                break
        coefs = np.where(weights != 0, weights / safe, 0.0)
        fit = lsq.Fit(float(means[-1] - means[1 : k + 1] @ coefs), coefs, int((coefs != 0).sum()), n)
        scores = [None if m < 2 else lsq.r2_score(lsq.sse(r, fit), t, m) for r, t, m in ((train, total, n), (test, total_test, n_test))]
        rows.append((step, penalty, coefs.tolist(), fit.rank, *scores))
    return rows
