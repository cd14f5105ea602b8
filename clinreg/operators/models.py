"""Model suites: fit several polynomial degrees on a split, with cross-validation and
learning curves, from a single TSQR pass over the rows.

Row intervals are cut at every fold bound and every learning-curve prefix end, so each fit
and each score is a union of intervals. Lower degrees use the leading columns of the same
factors (terms are ordered by degree).
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinreg.functions.poly import n_terms, polynomial_column, term_name, term_powers
from clinreg.operators import lsq
from clinreg.operators.splitting import SplitPlan

TEST_INTERVAL = -1


@dataclass(frozen=True)
class ModelSpec:
    name: str
    degree: int


def curve_sizes(plan: SplitPlan, steps: int = 10) -> list[int]:
    """Distinct floor(i * m1 / steps), i = 1..steps, with m1 the pool size of fold 1."""
    lo, hi = plan.fold_rows(1)
    m1 = plan.m - (hi - lo)
    return sorted({(i * m1) // steps for i in range(1, steps + 1)} - {0})


def pool_prefix(plan: SplitPlan, f: int, s: int) -> list[tuple[int, int]]:
    """Train positions of the first s rows of fold f's pool (train rows outside fold f)."""
    lo, hi = plan.fold_rows(f)
    if s <= lo:
        return [(0, s)]
    return [(0, lo), (hi, hi + s - lo)]


def cv_ranges(plan: SplitPlan, f: int) -> list[tuple[int, int]]:
    lo, hi = plan.fold_rows(f)
    return [r for r in [(0, lo), (hi, plan.m)] if r[1] > r[0]]


@dataclass
class Breaks:
    points: list[int]

    def ids(self, ranges: Sequence[tuple[int, int]]) -> list[int]:
        out = []
        for a, b in ranges:
            if b <= a:
                continue
            i, j = self.points.index(a), self.points.index(b)
            out.extend(range(i, j))
        return out

    def interval_expr(self, pos: Column) -> Column:
        """Elementary interval id of a train position (binary search as nested CASE)."""
        pts = self.points

        def build(lo: int, hi: int) -> Column:
            if hi - lo == 1:
                return F.lit(lo)
            mid = (lo + hi) // 2
            return F.when(pos < F.lit(pts[mid]), build(lo, mid)).otherwise(build(mid, hi))

        return build(0, len(pts) - 1)


def breakpoints(plan: SplitPlan, curves: bool, steps: int) -> Breaks:
    pts = {0, plan.m, *plan.fold_bounds}
    if curves:
        for f in range(1, len(plan.fold_bounds)):
            for s in curve_sizes(plan, steps):
                for a, b in pool_prefix(plan, f, s):
                    pts.update((a, b))
    return Breaks(sorted(p for p in pts if 0 <= p <= plan.m))


@dataclass
class Suite:
    """Results of a suite fit; everything here is bounded by models x terms x folds x sizes."""

    plan: SplitPlan
    features: tuple[str, ...]
    models: tuple[ModelSpec, ...]
    fits: dict[str, lsq.Fit] = field(default_factory=dict)
    cv: dict[str, list[float | None]] = field(default_factory=dict)
    curve: list[tuple[str, int, int, float | None, float | None]] = field(default_factory=list)
    test_sse: dict[str, float] = field(default_factory=dict)

    def terms(self, name: str) -> list[tuple[tuple[int, ...], float]]:
        """(powers, coef) of a fitted model, intercept first (all powers zero)."""
        spec = next(m for m in self.models if m.name == name)
        fit = self.fits[name]
        zero = tuple([0] * len(self.features))
        return [(zero, fit.intercept)] + list(zip(term_powers(len(self.features), spec.degree), fit.coef.tolist()))

    def prediction(self, name: str) -> Column:
        return polynomial_column(self.terms(name), self.features)

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = []
        for order, spec in enumerate(self.models):
            fit = self.fits[spec.name]
            for i, (p, c) in enumerate(self.terms(spec.name)):
                rows.append((spec.name, order, spec.degree, i, term_name(p, self.features), list(p), float(c), fit.rank, fit.n))
        return spark.createDataFrame(
            rows,
            "model string, model_order int, degree int, term_index int, term string, powers array<int>, "
            "coef double, rank int, n_train long",
        )


def fit_suite(
    split: DataFrame,
    plan: SplitPlan,
    features: Sequence[str],
    label: str,
    models: Sequence[ModelSpec],
    cross_validate: bool = True,
    curves: bool = False,
    steps: int = 10,
    cutoff: float = 1e-10,
    max_terms: int = 5000,
) -> Suite:
    """Fit every model on the train split; optionally cross-validate and trace learning curves."""
    if plan.m < 1:
        raise ValueError("the train split is empty")
    brk = breakpoints(plan, curves, steps)
    max_degree = max(m.degree for m in models)
    interval = F.when(F.col("split") == "test", F.lit(TEST_INTERVAL)).otherwise(brk.interval_expr(F.col("pos")))
    factors = lsq.interval_factors(split, interval, features, label, max_degree, max_terms)
    width = n_terms(len(features), max_degree) + 2

    def stacked(ids: Sequence[int], base: np.ndarray | None = None) -> np.ndarray:
        parts = ([base] if base is not None and base.size else []) + [factors[i][1] for i in ids if i in factors]
        return lsq.stack(parts) if parts else np.zeros((0, width))

    def cols(r: np.ndarray, k: int) -> np.ndarray:
        return r[:, [*range(0, 1 + k), r.shape[1] - 1]] if r.size else np.zeros((0, k + 2))

    suite = Suite(plan, tuple(features), tuple(models))
    ks = {m.name: n_terms(len(features), m.degree) for m in models}
    folds = list(range(1, len(plan.fold_bounds)))
    pool = ThreadPoolExecutor(max_workers=os.cpu_count() or 4, initializer=lsq.single_threaded_blas)
    # One factor per fold; the train split and every cross-validation set stack a few of them.
    fold_ids = {f: brk.ids([plan.fold_rows(f)]) for f in folds}
    fold_r = dict(zip(folds, pool.map(lambda f: stacked(fold_ids[f]), folds)))
    r_train = stacked([], lsq.stack([fold_r[f] for f in folds if fold_r[f].size]))
    r_test = stacked([TEST_INTERVAL])

    def full(m: ModelSpec):
        fit = lsq.solve(r_train, ks[m.name], plan.m, cutoff)
        return m.name, fit, (lsq.sse(cols(r_test, ks[m.name]), fit) if r_test.size else 0.0)

    for name, fit, err in pool.map(full, models):
        suite.fits[name] = fit
        suite.test_sse[name] = err

    if cross_validate:
        cv_r = dict(zip(folds, pool.map(lambda f: lsq.stack([fold_r[g] for g in folds if g != f and fold_r[g].size]), folds)))

        def cv_one(args):
            m, f = args
            n_fit = plan.m - (plan.fold_rows(f)[1] - plan.fold_rows(f)[0])
            n_val = plan.fold_rows(f)[1] - plan.fold_rows(f)[0]
            if n_fit < 1 or n_val < 1:
                return None
            fit = lsq.solve(cv_r[f], ks[m.name], n_fit, cutoff)
            return lsq.r2_score(lsq.sse(cols(fold_r[f], ks[m.name]), fit), lsq.sst(fold_r[f]), n_val)

        jobs = [(m, f) for m in models for f in folds]
        for (m, f), score in zip(jobs, pool.map(cv_one, jobs)):
            suite.cv.setdefault(m.name, []).append(score)

    if curves:
        sizes = curve_sizes(plan, steps)

        def prefixes(f: int):
            out, r_prefix, done = [], None, set()
            for s in sizes:
                new = [i for i in brk.ids(pool_prefix(plan, f, s)) if i not in done]
                done.update(new)
                r_prefix = stacked(new, r_prefix)
                out.append((f, s, r_prefix))
            return out

        steps_r = [item for chunk in pool.map(prefixes, folds) for item in chunk]
        sst_val = {f: lsq.sst(fold_r[f]) for f in folds}

        def curve_one(args):
            m, (f, s, r_prefix) = args
            n_val = plan.fold_rows(f)[1] - plan.fold_rows(f)[0]
            fit = lsq.solve(r_prefix, ks[m.name], s, cutoff)
            train_r2 = lsq.r2_score(lsq.sse(cols(r_prefix, ks[m.name]), fit), lsq.sst(r_prefix), s)
            val_r2 = lsq.r2_score(lsq.sse(cols(fold_r[f], ks[m.name]), fit), sst_val[f], n_val)
            return (m.name, s, f, train_r2, val_r2)

        jobs = [(m, st) for st in steps_r for m in models]
        suite.curve.extend(pool.map(curve_one, jobs))
    pool.shutdown()
    return suite
