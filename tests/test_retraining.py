"""Standard errors, penalised paths and retraining jobs against NumPy."""

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.operators import inference
from clinreg.plans import modelling, retraining
from clinreg.sources.model_store import ModelStore
from clinreg.sources.tables import read_table


def test_student_quantiles_of_published_tables():
    known = {1: 12.706205, 2: 4.302653, 3: 3.182446, 10: 2.228139, 11: 2.200985, 30: 2.042272, 200: 1.971896, 1000: 1.962339}
    for freedom, q in known.items():
        assert inference.student_quantile(0.975, freedom) == pytest.approx(q, abs=1e-6)
    # Both ways to compute it agree where they meet.
    assert abs(inference.student_quantile(0.975, 200) - inference.student_quantile(0.975, 201)) < 1e-4


def factor(x, y):
    return np.linalg.qr(np.column_stack([np.ones(len(y)), x, y]), mode="r")


def test_intervals_equal_the_textbook_formulas():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(40, 3)) @ np.array([[1, 0.9, 0], [0, 0.3, 0], [0, 0, 5.0]]) + 7
    y = x @ [1.0, 0, 2] + rng.normal(size=40)
    full = np.column_stack([np.ones(40), x])
    inverse, coef = np.linalg.inv(full.T @ full), np.linalg.lstsq(full, y, rcond=None)[0]
    error = np.sqrt(((y - full @ coef) ** 2).sum() / 36 * np.diag(inverse))
    for j, row in enumerate(inference.coefficient_intervals(factor(x, y), 40)):
        assert row[:2] == pytest.approx((coef[j], error[j]))
        assert row[3] - row[2] == pytest.approx(2 * 2.028094 * error[j], rel=1e-6) and row[4] == (abs(coef[j]) > 2.028094 * error[j])
        if j:
            others = np.delete(full, j, axis=1)
            rest = full[:, j] - others @ np.linalg.lstsq(others, full[:, j], rcond=None)[0]
            assert row[5] == pytest.approx(((full[:, j] - full[:, j].mean()) ** 2).sum() / (rest**2).sum())
    assert all(r[1:] == (None,) * 5 for r in inference.coefficient_intervals(factor(x[:, [0, 0]], y), 40))
    assert all(r[1:] == (None,) * 5 for r in inference.coefficient_intervals(factor(x[:4], y[:4]), 4))


def test_penalised_path_meets_the_conditions_of_a_minimum():
    rng = np.random.default_rng(1)
    x = np.column_stack([rng.normal(size=(60, 4)) @ rng.normal(size=(4, 4)), np.full(60, 3.0)])
    y = x[:, 0] - 2 * x[:, 2] + rng.normal(size=60)
    steps = inference.lasso_path(factor(x, y), 60, factor(x[:20], y[:20]), 20)
    assert len(steps) == 31 and steps[0][3] == 0 and steps[0][4] == pytest.approx(0, abs=1e-12)
    s = x.std(axis=0)
    z, centred = (x[:, :4] - x[:, :4].mean(axis=0)) / s[:4], y - y.mean()
    for _, penalty, coefs, features, r2_train, r2_test in steps:
        b = np.array(coefs[:4]) * s[:4]
        gradient = z.T @ (centred - z @ b) / 60
        assert coefs[4] == 0 and features == np.count_nonzero(coefs)
        assert all(abs(g - math.copysign(penalty, w)) < 1e-9 if w else abs(g) <= penalty * (1 + 1e-9) for g, w in zip(gradient, b))
        predicted = y.mean() + (x - x.mean(axis=0)) @ coefs
        assert r2_train == pytest.approx(1 - ((y - predicted) ** 2).sum() / (centred**2).sum())
        assert r2_test == pytest.approx(1 - ((y - predicted)[:20] ** 2).sum() / ((y[:20] - y[:20].mean()) ** 2).sum())
    assert inference.lasso_path(factor(x, np.full(60, 2.0)), 60, factor(x, y), 60) == []


def test_jobs_explain_the_fitted_model(spark, small_dir):
    fitted = [r.coef for r in modelling.fit_linear(spark, small_dir).collect()]
    rows = retraining.coefficient_confidence(spark, small_dir).collect()
    assert [r.coef for r in rows] == pytest.approx(fitted, rel=1e-7) and rows[0].vif is None
    assert all(r.vif >= 1 for r in rows[1:]) and any(r.significant for r in rows[1:])
    path = retraining.lasso_path(spark, small_dir).collect()
    assert len(path) == 31 and all(a.r2_train <= b.r2_train + 1e-12 for a, b in zip(path, path[1:]))


def test_retraining_saves_only_a_better_model(spark, small_dir):
    rows = {r.contender: r for r in retraining.retrain_on_outcomes(spark, small_dir).collect()}
    assert list(rows) == ["deployed", "linear", "poly2", "poly3"] and len({r.n_test for r in rows.values()}) == 1
    best = max(rows.values(), key=lambda r: r.r2_test)
    assert [r.contender for r in rows.values() if r.selected] == [best.contender]
    store = modelling.store_for(spark, small_dir, "retrain_on_outcomes")
    newest = read_table(spark, small_dir, "saved_models").where(F.col("model_name") == best.contender).agg(F.max("version")).first()[0]
    assert best.contender == "deployed" or store.latest_version(best.contender) == newest + 1


def test_requests_are_scored_with_the_model_just_saved(spark, small_dir):
    rows = retraining.train_and_score_requests(spark, small_dir)
    again = retraining.train_and_score_requests(spark, small_dir)
    assert rows.count() == read_table(spark, small_dir, "score_requests").count()
    assert rows.exceptAll(again).count() == 0 and rows.where("accepted and prediction is null or not accepted and level is not null").count() == 0
    assert rows.select("model").distinct().count() == 1


def test_runs_at_the_same_time_get_different_versions(spark, tmp_path):
    rows = spark.createDataFrame([(1, 5, 0, "(intercept)", [0], 1.0)], "degree int, n_train long, term_index int, term string, powers array<int>, coef double")
    store = ModelStore(spark, str(tmp_path / "models"))
    with ThreadPoolExecutor(4) as pool:
        versions = list(pool.map(lambda _: store.publish(rows, "m"), range(4)))
    assert sorted(versions) == [1, 2, 3, 4] and store.latest_version("m") == 4


def test_predictions_are_made_once(spark, small_dir):
    for job in (modelling.residual_density, modelling.actual_vs_predicted, modelling.best_model):
        plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert "study_rows" not in plan and "Scan parquet" in plan or "FileScan" in plan
