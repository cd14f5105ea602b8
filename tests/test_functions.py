import math

import numpy as np
import pytest

from clinreg.functions.columns import round_half_even
from clinreg.functions.poly import n_terms, polynomial_column, term_name, term_powers


def test_round_half_even_is_multiply_rint_divide(spark):
    xs = [2.675, 0.5, 1.5, -2.5, 0.125, 0.135, 1.0000049999, 12345.678915]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    for digits in (0, 2, 5):
        got = [r[0] for r in df.select(round_half_even("x", digits)).collect()]
        assert got[:-1] == [float(np.rint(x * 10.0**digits) / 10.0**digits) for x in xs]
        assert got[-1] is None
    ties = [r[0] for r in df.select(round_half_even("x", 0)).collect()]
    assert ties[1:4] == [0.0, 2.0, -2.0]


def test_term_order_and_counts():
    assert n_terms(10, 2) == 65 and len(term_powers(10, 2)) == 65
    assert n_terms(10, 3) == 285 and len(term_powers(10, 3)) == 285
    values = np.array([2.0, 3.0, 5.0])
    expanded = [float(np.prod(values ** np.array(p))) for p in term_powers(3, 2)]
    assert expanded == [2, 3, 5, 4, 6, 10, 9, 15, 25]
    names = ["age", "sex", "bmi"]
    assert [term_name(p, names) for p in term_powers(3, 2)][3:6] == ["age^2", "age*sex", "age*bmi"]
    assert term_name((2, 1, 0), names) == "age^2*sex"
    assert term_name((0, 0, 0), names) == "(intercept)"


def test_polynomial_column_matches_numpy(spark):
    rng = np.random.default_rng(7)
    names = ["a", "b", "c"]
    terms = [((0, 0, 0), 1.5)] + [(p, float(rng.normal())) for p in term_powers(3, 3)]
    rows = [tuple(float(v) for v in rng.normal(size=3)) for _ in range(20)] + [(None, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = [r[0] for r in df.select(polynomial_column(terms, names)).collect()]
    for row, g in zip(rows[:-1], got[:-1]):
        exp = sum(c * np.prod(np.array(row) ** np.array(p)) for p, c in terms)
        assert g == pytest.approx(exp, rel=1e-12, abs=1e-12)
    assert got[-1] is None


def test_zero_term_model_is_constant(spark):
    df = spark.createDataFrame([(1.0,)], "a double")
    assert df.select(polynomial_column([((0,), 4.0)], ["a"])).first()[0] == 4.0
