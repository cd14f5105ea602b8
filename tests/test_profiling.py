import numpy as np
import pandas as pd
import pytest

from clinreg import presets
from clinreg.operators import profiling as P
from clinreg.sources.tables import load_labelled_table

COLS = [*presets.FEATURES, presets.LABEL]


def _values(spark, xs, name="v"):
    return spark.createDataFrame([(i, x) for i, x in enumerate(xs)], f"k long, {name} double")


def test_quartiles_interpolate_linearly(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 10.0, None, float("nan")])
    d = P.describe_columns(df, "k", ["v"]).first()
    assert (d["count"], d.q1, d.median, d.q3, d["min"], d["max"]) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    assert d.std == pytest.approx(np.std([1, 2, 3, 10], ddof=1))


def test_describe_empty_and_single_columns(spark):
    df = spark.createDataFrame([(1, None, 5.0), (2, None, None)], "k long, e double, one double")
    rows = {r.column_name: r for r in P.describe_columns(df, "k", ["e", "one"]).collect()}
    assert rows["e"]["count"] == 0 and rows["e"].mean is None and rows["e"].q1 is None
    assert rows["one"]["count"] == 1 and rows["one"].std is None and rows["one"].median == 5.0


def test_box_stats_whiskers_and_fliers(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 10.0])
    b = P.box_stats(df, "k", ["v"]).first()
    assert b.upper_fence == 9.25 and b.upper_whisker == 4.75 and b.fliers == 1
    assert b.lower_whisker == 1.0


def test_box_stats_approx_counts_from_reported_fences(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    pdf = df.toPandas()
    for r in P.box_stats(df, "row_id", COLS, approximate=True).collect():
        v = pdf[r.column_name].dropna()
        assert r.fliers == int(((v < r.lower_fence) | (v > r.upper_fence)).sum())
        assert r.lower_fence == pytest.approx(r.q1 - 1.5 * (r.q3 - r.q1))


def test_histogram_edges_and_empty_bins(spark):
    df = _values(spark, [0.0, 10.0])
    rows = P.histograms(df, ["v"], 5).collect()
    assert [r["count"] for r in rows] == [1, 0, 0, 0, 1]
    assert rows[-1].hi == 10.0 and rows[0].lo == 0.0
    const = P.histograms(_values(spark, [3.0, 3.0]), ["v"], 2).collect()
    assert [(r.lo, r.hi, r["count"]) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_histograms_match_numpy(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    pdf = df.toPandas()
    bins = {c: (30 if c == "target" else 25) for c in COLS}
    got = P.histograms(df, COLS, bins).toPandas()
    for c in COLS:
        v = pdf[c].dropna().to_numpy()
        counts, _ = np.histogram(v, bins=bins[c], range=(v.min(), v.max()))
        assert got[got.column_name == c]["count"].tolist() == counts.tolist(), c


def test_describe_matches_pandas(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    pdf = df.toPandas()
    got = P.describe_columns(df, "row_id", COLS).toPandas().set_index("column_name")
    for c in COLS:
        v = pdf[c].dropna()
        assert got.loc[c, "count"] == len(v)
        assert got.loc[c, "mean"] == pytest.approx(v.mean(), rel=1e-12, abs=1e-15)
        assert got.loc[c, "std"] == pytest.approx(v.std(), rel=1e-10)
        for col, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            assert got.loc[c, col] == pytest.approx(v.quantile(q), rel=1e-12, abs=1e-15)


def test_approx_quartiles_within_rank_bound(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    pdf = df.toPandas()
    got = P.describe_columns(df, "row_id", COLS, approximate=True).toPandas().set_index("column_name")
    for c in COLS:
        v = pdf[c].dropna().to_numpy()
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            x = got.loc[c, col]
            assert x in set(v)
            assert (v < x).mean() <= p + 0.01 and (v <= x).mean() >= p - 0.01


def test_null_counts_count_nan(spark):
    df = spark.createDataFrame([(1, None, 1.0), (2, float("nan"), None), (3, 1.0, 2.0)], "k long, a double, b double")
    got = {r.column_name: r.missing for r in P.null_counts(df, ["k", "a", "b"]).collect()}
    assert got == {"k": 0, "a": 2, "b": 1, "*": 3}


def test_corr_matrix_laws_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0), (None, 1.0, 5.0)], "a double, b double, c double")
    got = {(r.col_a, r.col_b): r.r for r in P.corr_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9
    assert got[("a", "a")] == 1.0 and got[("a", "b")] == got[("b", "a")]
    assert got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1])


def test_corr_matches_pandas_pairwise(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    exp = df.toPandas()[COLS].corr()
    for r in P.corr_matrix(df, COLS).collect():
        assert r.r == pytest.approx(exp.loc[r.col_a, r.col_b], abs=1e-12)


def test_rankings_and_trend_lines(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    pdf = df.toPandas()
    corrs = P.label_correlations(df, presets.FEATURES, "target")
    r = {f: pdf[[f, "target"]].dropna().corr().iloc[0, 1] for f in presets.FEATURES}
    ranked = P.target_correlations(corrs).collect()
    assert [x.feature for x in ranked] == sorted(presets.FEATURES, key=lambda f: (-r[f], presets.FEATURES.index(f)))
    top = P.top_correlated(corrs).collect()
    assert [x.feature for x in top if x.list == "top_abs"] == sorted(presets.FEATURES, key=lambda f: (-abs(r[f]), presets.FEATURES.index(f)))[:6]
    neg = P.negative_correlations(corrs).collect()
    assert [x.feature for x in neg] == sorted([f for f in presets.FEATURES if r[f] < 0], key=lambda f: r[f])
    for t in P.trend_lines(corrs).collect():
        sub = pdf[[t.feature, "target"]].dropna()
        slope, icpt = np.polyfit(sub[t.feature], sub["target"], 1)
        assert t.slope == pytest.approx(slope, rel=1e-9) and t.intercept == pytest.approx(icpt, rel=1e-9)
        assert t.x_min == sub[t.feature].min() and t.x_max == sub[t.feature].max()


def test_collinear_pairs_threshold_inclusive(spark):
    df = spark.createDataFrame([(float(i), float(i) * 2 + (i % 2), float(-i)) for i in range(10)], "a double, b double, c double")
    corr = P.corr_matrix(df, ["a", "b", "c"])
    got = {(r.feature_a, r.feature_b) for r in P.collinear_pairs(corr, ["a", "b", "c"], 0.7).collect()}
    assert got == {("a", "b"), ("a", "c"), ("b", "c")}
    exact = P.collinear_pairs(corr, ["a", "b", "c"], 1.0).collect()
    assert {(r.feature_a, r.feature_b) for r in exact} == {("a", "c")}


def test_iqr_outliers_strict(spark):
    df = _values(spark, [1.0, 2.0, 3.0, 10.0, 9.25])
    out = P.iqr_outliers(df, "k", ["v"]).collect()
    q1, q3 = np.percentile([1, 2, 3, 10, 9.25], [25, 75])
    fence = q3 + 1.5 * (q3 - q1)
    assert all(r.value > fence or r.value < q1 - 1.5 * (q3 - q1) for r in out)
    counts = P.iqr_outlier_counts(P.iqr_outliers(df, "k", ["v"]), ["v"]).collect()
    assert counts[0].outliers == len(out)


def test_table_shape_counts_all_rows(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k long, a double")
    assert P.table_shape(df, ["a"]).first().asDict() == {"rows": 2, "features": 1}


def test_exact_quartiles_refine_fallback_and_hot_value(spark):
    rng = np.random.default_rng(11)
    hot = [0.25] * 700 + list(rng.normal(size=1400))
    wide = [(i, float(v), float(rng.normal()), None) for i, v in enumerate(hot)]
    df = spark.createDataFrame(wide, "k long, hot double, plain double, empty double")
    pdf = pd.DataFrame(wide, columns=["k", "hot", "plain", "empty"])
    for kwargs in ({}, {"max_bracket": 1}, {"max_bracket": 3, "bins": 4}, {"accuracy": 20}, {"accuracy": 2, "max_bracket": 5, "bins": 2}):
        got = P.exact_quartiles(df, "k", ["hot", "plain", "empty"], **kwargs).toPandas().set_index("column_name")
        assert "empty" not in got.index
        for c in ("hot", "plain"):
            exp = pdf[c].quantile([0.25, 0.5, 0.75]).to_numpy()
            assert np.allclose(got.loc[c, ["q_0", "q_1", "q_2"]].to_numpy(dtype=float), exp, rtol=0, atol=1e-12), (c, kwargs)


def test_histogram_values_on_edges_match_numpy(spark):
    for values, bins in (([float(i) for i in range(11)], 5), ([0.0, 0.1, 0.2, 0.3], 3), ([-1.0, -0.5, 0.0, 0.5, 1.0], 4), ([0.3, 0.7, 0.7, 1.1, 1.9], 7)):
        rows = P.histograms(_values(spark, values), ["v"], bins).collect()
        counts, edges = np.histogram(values, bins=bins, range=(min(values), max(values)))
        assert [r["count"] for r in rows] == counts.tolist(), values
        assert sum(r["count"] for r in rows) == len(values)
        assert rows[-1].hi == max(values)
