import hashlib

import numpy as np
import pytest

from clinreg import presets
from clinreg.functions.poly import term_powers
from clinreg.operators.models import ModelSpec, curve_sizes, fit_suite, pool_prefix
from clinreg.operators.splitting import train_test_split
from clinreg.sources.tables import load_labelled_table

MODELS = [ModelSpec("linear", 1), ModelSpec("poly2", 2), ModelSpec("poly3", 3)]
FEATS = list(presets.FEATURES)


def _expand(x, degree):
    return np.column_stack([np.prod(x ** np.array(p), axis=1) for p in term_powers(x.shape[1], degree)])


def _min_norm(x, y, degree):
    z = _expand(x, degree)
    zm, ym = z.mean(0), y.mean()
    zc = z - zm
    u, s, vt = np.linalg.svd(zc, full_matrices=False)
    r = int(np.sum(s > 1e-10 * s[0]))
    b = vt[:r].T @ ((u[:, :r].T @ (y - ym)) / s[:r])
    return ym - zm @ b, b, r


def _r2(y, pred):
    sst = ((y - y.mean()) ** 2).sum()
    return 1 - ((y - pred) ** 2).sum() / sst


@pytest.fixture(scope="module")
def fitted(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    split, plan = train_test_split(df, "row_id", presets.FEATURES, "target")
    suite = fit_suite(split, plan, presets.FEATURES, "target", MODELS, True, True)
    pdf = df.toPandas().dropna()
    pdf["k"] = [hashlib.md5(f"42:{r}".encode()).hexdigest() for r in pdf.row_id]
    pdf = pdf.sort_values(["k", "row_id"]).reset_index(drop=True)
    return suite, plan, pdf


def test_fits_match_minimum_norm_lstsq(fitted):
    suite, plan, pdf = fitted
    train = pdf.iloc[plan.n_test:]
    test = pdf.iloc[: plan.n_test]
    for m in MODELS:
        icpt, b, rank = _min_norm(train[FEATS].to_numpy(), train.target.to_numpy(), m.degree)
        fit = suite.fits[m.name]
        assert fit.rank == rank
        xt = _expand(test[FEATS].to_numpy(), m.degree)
        assert np.allclose(fit.intercept + xt @ fit.coef, icpt + xt @ b, rtol=1e-6, atol=1e-6)
    assert suite.fits["poly2"].rank < 65


def test_cross_validation_matches_direct_fits(fitted):
    suite, plan, pdf = fitted
    train = pdf.iloc[plan.n_test:].reset_index(drop=True)
    for m in MODELS:
        for f in range(1, 6):
            lo, hi = plan.fold_rows(f)
            fit_rows = train.drop(index=range(lo, hi))
            val = train.iloc[lo:hi]
            icpt, b, _ = _min_norm(fit_rows[FEATS].to_numpy(), fit_rows.target.to_numpy(), m.degree)
            pred = icpt + _expand(val[FEATS].to_numpy(), m.degree) @ b
            assert suite.cv[m.name][f - 1] == pytest.approx(_r2(val.target.to_numpy(), pred), rel=1e-6, abs=1e-6)


def test_learning_curve_matches_direct_fits(fitted):
    suite, plan, pdf = fitted
    train = pdf.iloc[plan.n_test:].reset_index(drop=True)
    sizes = curve_sizes(plan)
    assert len(sizes) == 10
    got = {(n, s, f): (tr, va) for n, s, f, tr, va in suite.curve}
    for m in MODELS[:2]:
        for f in (1, 4):
            lo, hi = plan.fold_rows(f)
            for s in (sizes[0], sizes[-1]):
                idx = [i for a, b in pool_prefix(plan, f, s) for i in range(a, b)]
                rows = train.iloc[idx]
                icpt, b, _ = _min_norm(rows[FEATS].to_numpy(), rows.target.to_numpy(), m.degree)
                tr = _r2(rows.target.to_numpy(), icpt + _expand(rows[FEATS].to_numpy(), m.degree) @ b)
                val = train.iloc[lo:hi]
                va = _r2(val.target.to_numpy(), icpt + _expand(val[FEATS].to_numpy(), m.degree) @ b)
                assert got[(m.name, s, f)][0] == pytest.approx(tr, rel=1e-6, abs=1e-6)
                assert got[(m.name, s, f)][1] == pytest.approx(va, rel=1e-6, abs=1e-5)


def test_training_residuals_sum_to_zero(spark, fitted):
    suite, plan, pdf = fitted
    train = pdf.iloc[plan.n_test:]
    for m in MODELS[:2]:
        pred = suite.fits[m.name].intercept + _expand(train[FEATS].to_numpy(), m.degree) @ suite.fits[m.name].coef
        assert abs((train.target - pred).sum()) < 1e-6 * len(train)


def test_interval_factors_reproduce_gram_matrices(spark, monkeypatch):
    from pyspark.sql import functions as F

    from clinreg.operators import lsq

    monkeypatch.setattr(lsq, "_FLUSH_ROWS", 7)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 3))
    y = x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=600)
    rows = [(int(i % 9), *map(float, xi), float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "iv int, a double, b double, c double, y double").repartition(5)
    factors = lsq.interval_factors(df, F.col("iv"), ["a", "b", "c"], "y", 2)
    assert sorted(factors) == list(range(9))
    for iv, (n, r) in factors.items():
        sel = np.array([i % 9 == iv for i in range(600)])
        design = np.column_stack([np.ones(sel.sum()), _expand(x[sel], 2), y[sel]])
        assert n == sel.sum()
        assert np.allclose(r.T @ r, design.T @ design, rtol=1e-9, atol=1e-8)
