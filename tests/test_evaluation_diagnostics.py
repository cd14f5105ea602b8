import math
import random

import numpy as np
import pytest
from clinreg.operators import evaluation as E


def _preds(spark, rows):
    return spark.createDataFrame(rows, "model string, model_order int, row_id long, split string, pos long, y double, prediction double")


def test_metrics_example(spark):
    preds = _preds(spark, [("m", 0, i, "test", i, float(y), float(y + 10)) for i, y in enumerate([1, 2, 3])])
    r = E.regression_metrics(preds).first()
    assert (r.n, r.r2, r.rmse, r.mae) == (3, -149.0, 10.0, 10.0)


def test_metrics_constant_label_and_single_row(spark):
    preds = _preds(spark, [("a", 0, 1, "test", 0, 5.0, 5.0), ("a", 0, 2, "test", 1, 5.0, 5.0), ("b", 1, 3, "test", 0, 5.0, 6.0), ("b", 1, 4, "test", 1, 5.0, 4.0), ("c", 2, 5, "test", 0, 1.0, 2.0)])
    got = {r.model: r.r2 for r in E.regression_metrics(preds).collect()}
    assert got == {"a": 1.0, "b": 0.0, "c": None}


def test_gap_verdicts(spark):
    rows = []
    for name, (tr, te) in {"linear": (0.5, 0.5), "poly2": (0.6, 0.49), "poly3": (0.9, 0.6)}.items():
        rows += [(name, "train", 2, tr, 0.0, 0.0, 0.0), (name, "test", 2, te, 0.0, 0.0, 0.0)]
    metrics = spark.createDataFrame(rows, "model string, split string, n long, r2 double, mse double, rmse double, mae double")
    got = {r.model: (r.overfit, r.gap_label, r.gap_grade) for r in E.overfit_gap(metrics, ["linear", "poly2", "poly3"]).collect()}
    assert got == {"linear": (False, "low", "excellent"), "poly2": (True, "moderate", "mild"), "poly3": (True, "moderate", "severe")}


def test_best_model_ties_to_earlier(spark):
    cmp = spark.createDataFrame([("linear", 0.5, 10.0), ("poly2", 0.5, 9.0), ("poly3", 0.4, 9.0)], "model string, r2_test double, rmse_test double")
    got = {r.criterion: r.model for r in E.best_model(cmp, ["linear", "poly2", "poly3"]).collect()}
    assert got == {"r2_test": "linear", "rmse_test": "poly2"}


def _res(spark, per_model):
    rows = []
    for order, (name, values) in enumerate(per_model.items()):
        rows += [(name, order, i, i, 0.0, float(v), 0.0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "model string, model_order int, row_id long, pos long, predicted double, residual double, actual double")
