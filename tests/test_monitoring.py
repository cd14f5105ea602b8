"""Monitoring jobs and their operators against plain Python."""


import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.operators import group_quantiles as Q
from clinreg.plans import monitoring, requests, visits
from clinreg.sources.tables import read_table

LEVELS = presets.RISK_LEVELS


@pytest.fixture(scope="module")
def odd_dir():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("per_octave", [256, 1])
def test_group_quantiles_equal_numpy(spark, monkeypatch, per_octave):
    monkeypatch.setattr(Q, "PER_OCTAVE", per_octave)
    rng = np.random.default_rng(3)
    rows = [("hot", float(x)) for x in rng.lognormal(0, 4, 3000)] + [("hot", 1.5)] * 2000 + [(None, float(x)) for x in rng.normal(0, 9, 101)]
    rows += [("one", -2.0), ("two", -0.0), ("two", 7.0), ("none", None), ("none", math.nan)]
    groups = defaultdict(list)
    for g, x in rows:
        groups[g].append(x)
    found = {r[0]: r[1:] for r in Q.group_quantiles(spark.createDataFrame(rows, "g string, x double"), "g", "x", (0.0, 0.05, 0.5, 0.95, 1.0)).collect()}
    assert set(found) == {"hot", None, "one", "two"}
    for g, qs in found.items():
        assert np.allclose(qs, np.quantile(groups[g], (0.0, 0.05, 0.5, 0.95, 1.0)), rtol=1e-12)


def test_latency_report_equals_plain_python(spark, odd_dir):
    delays = defaultdict(list)
    for r in read_table(spark, odd_dir, "score_requests").select("client_id", (F.unix_micros("received_at") - F.unix_micros("sent_at")).alias("d")).collect():
        delays[r.client_id].append(r.d)
    found = {r.client_id: r for r in monitoring.request_latency_report(spark, odd_dir).collect()}
    assert set(found) == set(delays)
    for client, d in delays.items():
        r, on_time = found[client], [x / 1e6 for x in d if x >= 0]
        assert (r.deliveries, r.late, r.skewed) == (len(d), sum(x > 10_000_000 for x in d), sum(x < 0 for x in d))
        expected = [np.mean(on_time), *np.quantile(on_time, (0.5, 0.95)), max(on_time)] if on_time else [None] * 4
        assert (r.mean_delay, r.median_delay, r.p95_delay, r.max_delay) == pytest.approx(tuple(expected), rel=1e-9) if on_time else r.max_delay is None


def test_feature_drift_equals_plain_python(spark, odd_dir):
    study = read_table(spark, odd_dir, "study_rows").toPandas()
    sent = requests.parse_score_requests(spark, odd_dir).toPandas()
    for r in monitoring.request_feature_drift(spark, odd_dir).collect():
        a, b = study[r.feature].dropna(), sent[r.feature].dropna()
        a = a[a.abs() <= 0.2]
        ka, kb = np.rint(a * 1000), np.rint(b * 1000)
        ks = max(abs((ka <= x).mean() - (kb <= x).mean()) for x in {*ka, *kb})
        assert (r.n_study, r.n_request) == (len(a), len(b))
        assert (r.study_mean, r.request_mean, r.ks) == pytest.approx((a.mean(), b.mean(), ks), abs=1e-12)


def test_drift_without_values_on_one_side(spark):
    some = spark.createDataFrame([(1.0, None), (2.0, math.nan), (3.0, 1.0), (4.0, None)], "a double, b double")
    other = spark.createDataFrame([(3.0, None), (4.0, None)], "a double, b double")
    a, b = monitoring.column_drift(some, other, ["a", "b"], 1).collect()
    assert a.ks == 0.5 and (b.n_before, b.n_after, b.mean_before, b.mean_after, b.ks) == (1, 0, 1.0, None, None)


def raw_scores(spark, folder):
    """Each valid visit once with its raw columns, and its prediction and level by the form's job."""
    scored = {r.visit_id: r for r in visits.score_visits_raw(spark, folder).collect()}
    table = {r.visit_id: r for r in read_table(spark, folder, "patient_visits").collect()}
    return {v: (r, scored[v]) for v, r in table.items() if not scored[v].errors}


def outcomes(spark, folder):
    return {r.visit_id: r.progression for r in visits.L.current_labels(visits.L.usable_followups(read_table(spark, folder, "followups"), visits.visits(spark, folder))).collect() if not math.isnan(r.progression)}


def test_risk_changes_equal_plain_python(spark, small_dir):
    patients = defaultdict(list)
    for r, s in raw_scores(spark, small_dir).values():
        patients[r.patient_id].append((r.visit_ts, r.visit_id, s.prediction, s.level))
    found = {r.patient_id: r for r in monitoring.patient_risk_changes(spark, small_dir).collect()}
    assert set(found) == set(patients) and any(r.worsened for r in found.values())
    for p, own in patients.items():
        r, (last, *before) = found[p], sorted(own, reverse=True)
        assert (r.visits, r.visit_ts, r.visit_id, r.level) == (len(own), last[0], last[1], last[3]) and r.prediction == pytest.approx(last[2])
        if before:
            assert r.change == pytest.approx(last[2] - before[0][2]) and r.previous_level == before[0][3]
            assert r.worsened == (LEVELS.index(last[3]) > LEVELS.index(before[0][3]))
        else:
            assert r.change is r.worsened is r.previous_level is None


def test_accuracy_jobs_equal_plain_python(spark, small_dir):
    known, months, sites = outcomes(spark, small_dir), defaultdict(list), defaultdict(list)
    errors = defaultdict(list)
    scored = raw_scores(spark, small_dir)
    for v, (r, s) in scored.items():
        months[r.visit_ts.date().replace(day=1)].append((s.prediction, known.get(v)))
        if v in known:
            sites[r.site_code].append((r.patient_id, s.prediction, known[v]))
            errors[s.level].append(known[v] - s.prediction)
    found = {r.month: r for r in monitoring.deployed_model_accuracy(spark, small_dir).collect()}
    assert set(found) == set(months)
    for month, own in months.items():
        r, y = found[month], [(p, o) for p, o in own if o is not None]
        assert (r.scored, r.labelled) == (len(own), len(y))
        if len(y) > 1:
            p, o = np.array(y).T
            assert (r.bias, r.mae, r.rmse) == pytest.approx(((o - p).mean(), abs(o - p).mean(), ((o - p) ** 2).mean() ** 0.5))
            assert r.r2 == pytest.approx(1 - ((o - p) ** 2).sum() / ((o - o.mean()) ** 2).sum())
    groups = {(r.grouping, r.group): r for r in monitoring.accuracy_by_patient_group(spark, small_dir).collect()}
    level = lambda x: sum(x >= c for c in presets.RISK_CUTS)
    for site, own in sites.items():
        r, (_, p, o) = groups["site", site], np.array(own).T
        assert (r.visits, r.patients) == (len(own), len({x[0] for x in own})) and r.mae == pytest.approx(abs(o - p).mean())
        assert (r.right_level, r.too_low) == pytest.approx((np.mean([level(a) == level(b) for a, b in zip(p, o)]), np.mean([level(a) < level(b) for a, b in zip(p, o)])))
    for name in ("sex", "site", "bmi", "bp", "glucose"):
        assert sum(r.visits for (g, _), r in groups.items() if g == name) == groups["all", "all"].visits
    ranges = {r.visit_id: r for r in monitoring.pending_outcome_ranges(spark, small_dir).collect()}
    assert set(ranges) == set(scored) - set(known)
    for v, r in ranges.items():
        e = errors[r.level]
        assert r.calibrated_on == len(e)
        if e:
            assert (r.low, r.high) == pytest.approx(tuple(r.prediction + np.quantile(e, (0.05, 0.95))))


def test_requests_use_the_version_in_force(spark, odd_dir):
    models = read_table(spark, odd_dir, "saved_models").where("model_name = 'linear'").toPandas()
    saved = models.groupby("version").saved_at.min().to_dict()
    current = {(r.request_id, r.received_at): r for r in requests.score_requests_batch(spark, odd_dir).collect()}
    rows = requests.score_by_version_in_force(spark, odd_dir).collect()
    assert len(rows) == read_table(spark, odd_dir, "score_requests").count()
    for r in rows:
        now = current[r.request_id, r.received_at]
        before = [(t, v) for v, t in saved.items() if t <= r.received_at]
        assert r.version == (max(before)[1] if before else None)
        assert (r.accepted, r.current_prediction, r.current_level) == (now.accepted, now.prediction, now.level)
        if r.accepted and r.version:
            own = models[models.version == r.version]
            raw = sum(c * math.prod(now.input[f] ** p for f, p in zip(presets.FEATURES, powers)) for c, powers in zip(own.coef, own.powers))
            assert r.prediction == pytest.approx(raw, abs=0.0051) and r.level_changed == (r.level != now.level)
        else:
            assert r.prediction is r.level is r.level_changed is None
