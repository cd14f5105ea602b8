import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clinreg import presets
from clinreg.operators.splitting import fold_bounds, plan_split, train_test_split
from clinreg.sources.tables import load_labelled_table


def test_plan_sizes():
    plan = plan_split(442, 0.2, 5)
    assert (plan.n_test, plan.m) == (89, 353)
    assert [plan.fold_rows(f)[1] - plan.fold_rows(f)[0] for f in range(1, 6)] == [71, 71, 71, 70, 70]
    assert plan_split(15, 0.2, 5).n_test == 3


@settings(max_examples=50, deadline=None)
@given(st.integers(min_value=0, max_value=500), st.integers(min_value=1, max_value=10))
def test_folds_partition_rows(m, k):
    b = fold_bounds(m, k)
    sizes = [b[i + 1] - b[i] for i in range(k)]
    assert sum(sizes) == m and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_split_matches_brute_force(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    split, plan = train_test_split(df, "row_id", presets.FEATURES, "target")
    got = split.toPandas().set_index("row_id")
    pdf = df.toPandas().dropna()
    pdf["k"] = [hashlib.md5(f"42:{r}".encode()).hexdigest() for r in pdf.row_id]
    pdf = pdf.sort_values(["k", "row_id"]).reset_index(drop=True)
    n_test = -(-len(pdf) // 5)
    assert plan.n == len(pdf) and plan.n_test == n_test
    g = got.loc[pdf.row_id]
    assert (g.split.to_numpy() == np.where(np.arange(len(pdf)) < n_test, "test", "train")).all()
    assert (g.pos.to_numpy() == np.r_[np.arange(n_test), np.arange(len(pdf) - n_test)]).all()
    train = g[g.split == "train"]
    assert train.fold.tolist() == sorted(train.fold.tolist())
    assert g[g.split == "test"].fold.isna().all()


def test_split_is_independent_of_partitioning(spark, small_dir):
    df = load_labelled_table(spark, small_dir)
    a, _ = train_test_split(df, "row_id", presets.FEATURES, "target")
    b, _ = train_test_split(df.repartition(7), "row_id", presets.FEATURES, "target")
    key = ["row_id", "split", "pos", "fold"]
    assert sorted(a.select(*key).collect()) == sorted(b.select(*key).collect())
