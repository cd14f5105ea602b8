import numpy as np

from clinreg.operators import lsq
from clinreg.operators.comoments import comoments
from clinreg.operators.profiling import corr_matrix


def test_no_correlation_where_a_column_is_constant_on_the_shared_rows(spark):
    rng = np.random.default_rng(1)
    for constant in rng.normal(size=5):
        shared = [(float(constant), float(y)) for y in rng.normal(size=50)]
        rows = [*shared, (5.0, None), (7.0, None)]
        found = comoments(spark.createDataFrame(rows, "a double, b double"), ["a", "b"])
        assert found.corr(0, 1) is None and found.line(0, 1) == (None, None)
        assert found.corr(0, 0) == 1.0


def test_a_constant_label_is_fitted_perfectly():
    rng = np.random.default_rng(2)
    for rows in (1, 40):
        r = lsq.stack([np.column_stack([np.ones(rows), rng.normal(size=(rows, 3)), np.full(rows, 151.3)])])
        fit = lsq.solve(r, 3, rows)
        assert lsq.r2_score(lsq.sse(r, fit), lsq.sst(r), rows) == 1.0


def test_lower_triangle_has_each_pair_once(spark):
    data = spark.createDataFrame([(1.0, 2.0, 1.0), (2.0, 4.0, 0.0), (3.0, 6.0, 5.0)], "a double, b double, c double")
    found = corr_matrix(data, ["a", "b", "c"], lower_only=True).collect()
    assert [(r.col_a, r.col_b) for r in found] == [("b", "a"), ("c", "a"), ("c", "b")] and abs(found[0].r - 1) < 1e-12
