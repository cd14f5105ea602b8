import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clinreg.operators import profiling as P

values = st.lists(
    st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=1,
    max_size=60,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.integers(1, 12))
def test_quartiles_and_histograms_match_numpy(spark, xs, bins):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "k long, v double")
    q = P.exact_quartiles(df, "k", ["v"], max_bracket=4, bins=3).first()
    exp = np.quantile(np.array(xs), [0.25, 0.5, 0.75])
    assert np.allclose([q.q_0, q.q_1, q.q_2], exp, rtol=1e-12, atol=1e-9)
    hist = P.histograms(df, ["v"], bins).collect()
    assert sum(r["count"] for r in hist) == len(xs)
    lo, hi = min(xs), max(xs)
    if lo < hi:
        counts, _ = np.histogram(xs, bins=bins, range=(lo, hi))
        assert [r["count"] for r in hist] == counts.tolist()
