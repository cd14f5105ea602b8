"""Scoring with a model that was just trained, and small jobs against plain Python."""

import json
import math
from itertools import combinations_with_replacement

import pytest

from clinreg import presets
from clinreg.plans import deployed, modelling, requests, study, visits

FEATURES = list(presets.FEATURES)


def complete_rows(spark, folder, columns):
    rows = spark.read.parquet(f"{folder}/study_rows.parquet").collect()
    return {r.row_id: r for r in rows if all(r[c] is not None and not math.isnan(r[c]) for c in columns)}


def test_scoring_with_the_winner_of_a_training_job(spark, small_dir):
    winner = modelling.train_compare_select(spark, small_dir).where("selected").first().model
    store = modelling.store_for(spark, small_dir, "train_compare_select").store_dir
    fitted = {r.row_id: r.predicted for r in modelling.residuals(spark, small_dir).where(f"model = '{winner}'").collect()}
    found = {r.row_id: r.prediction for r in deployed.predict_saved_model(spark, small_dir, winner, store).collect()}
    assert fitted and all(found[k] == pytest.approx(v, abs=1e-6) for k, v in fitted.items())
    scored = {r.row_id: r for r in deployed.score_records(spark, small_dir, winner, store).collect()}
    assert all(scored[k].prediction == pytest.approx(v, abs=0.0051) for k, v in fitted.items() if not scored[k].errors)
    assert requests.score_requests_batch(spark, small_dir, winner, store).where("accepted").count() > 0


def test_terms_are_all_products_by_degree(spark, small_dir):
    rows = complete_rows(spark, small_dir, FEATURES)
    found = modelling.poly_features(spark, small_dir).collect()
    powers = [c for d in (1, 2) for c in combinations_with_replacement(FEATURES, d)]
    assert {r.row_id for r in found} == set(rows)
    for r in found[:50]:
        assert r.terms == pytest.approx([math.prod(rows[r.row_id][f] for f in p) for p in powers], rel=1e-12)


def test_example_is_the_first_complete_row(spark, small_dir):
    rows = complete_rows(spark, small_dir, [*FEATURES, "target"])
    (found,) = study.example_record(spark, small_dir).collect()
    first = rows[min(rows)]
    assert (found.row_id, found.target) == (first.row_id, first.target)
    payload = json.loads(found.payload)
    assert list(payload) == FEATURES and payload == pytest.approx({f: first[f] for f in FEATURES}, abs=5.1e-5)


def test_coefficients_are_ranked_by_size(spark, small_dir):
    fitted = {r.term: r.coef for r in modelling.fit_linear(spark, small_dir).collect()}
    found = {r.term: r for r in modelling.rank_coefficients(spark, small_dir).collect()}
    assert {t: r.coef for t, r in found.items()} == fitted and found["(intercept)"].abs_rank is None
    by_size = sorted(FEATURES, key=lambda f: -abs(fitted[f]))
    assert [found[f].abs_rank for f in by_size] == list(range(1, 11))
    assert all(found[f].direction == ("up" if fitted[f] > 0 else "down") for f in FEATURES)


def test_vectors_hold_the_features_in_order(spark, small_dir):
    rows = {r.row_id: r for r in spark.read.parquet(f"{small_dir}/study_rows.parquet").collect()}
    found = study.feature_vectors(spark, small_dir).collect()
    whole = complete_rows(spark, small_dir, FEATURES)
    plain = [r for r in found if r.row_id in whole][:50]
    assert plain
    for r in plain:
        assert list(r[1]) == [rows[r.row_id][f] for f in FEATURES]


def test_summary_shows_raw_and_normalised_values(spark, small_dir):
    raw = {r.visit_id: r for r in spark.read.parquet(f"{small_dir}/patient_visits.parquet").collect()}
    found = visits.record_summary(spark, small_dir).collect()
    assert found and {r.position: r.variable for r in found} == dict(enumerate(FEATURES, 1))
    for r in found[:200]:
        value = raw[r.visit_id][r.variable]
        assert r.raw_text == value if r.variable == "sex" else r.raw_text.replace(",", "").startswith(f"{value:.2f}"[:-1])
        if r.variable == "sex":
            assert r.normalised in (0.051, -0.044)
