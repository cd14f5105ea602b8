from pyspark.sql import functions as F

from clinreg.plans import deployed, modelling, requests, study, visits


def test_profile_reports_are_replaced_on_rerun(spark, small_dir):
    first = {r.report: r.rows for r in study.profile_study_table(spark, small_dir).collect()}
    second = {r.report: r.rows for r in study.profile_study_table(spark, small_dir).collect()}
    assert len(first) == 13 and first == second
    assert first["corr_matrix"] == 121 and first["table_shape"] == 1


def test_save_load_round_trip_is_exact(spark, small_dir):
    a = modelling.save_load_model(spark, small_dir).collect()
    b = modelling.save_load_model(spark, small_dir).collect()
    fitted = modelling.fit_linear(spark, small_dir).collect()
    assert len(a) == len(b) == 11
    assert [r.coef for r in a] == [r.coef for r in fitted]
    assert a[0].powers == [0] * 10 and a[3].term == "bmi" and a[3].powers[2] == 1


def test_load_or_train_uses_saved_then_trains_fallback(spark, small_dir):
    saved = modelling.load_or_train_model(spark, small_dir).collect()
    assert {r.source for r in saved} == {"saved"} and len(saved) == 11
    name = "fallback_test"
    trained = modelling.load_or_train_model(spark, small_dir, name).collect()
    again = modelling.load_or_train_model(spark, small_dir, name).collect()
    assert {r.source for r in trained} == {"trained"} and {r.source for r in again} == {"saved"}
    assert [r.coef for r in trained] == [r.coef for r in again]


def test_train_compare_select_marks_one_winner(spark, small_dir):
    rows = modelling.train_compare_select(spark, small_dir).collect()
    assert [r.model for r in rows] == ["linear", "poly2", "poly3"]
    assert sum(r.selected for r in rows) == 1
    best = max(rows, key=lambda r: (r.r2_test, -["linear", "poly2", "poly3"].index(r.model)))
    assert best.selected


def test_client_summary_laws(spark, small_dir):
    rows = requests.client_scoring_summary(spark, small_dir).collect()
    assert all(r.accepted + r.rejected == r.requests for r in rows)
    levels = requests.risk_level_counts(spark, small_dir).collect()
    assert [r.level for r in levels] == ["Bajo", "Moderado", "Alto", "Muy Alto"]
    assert abs(sum(r.share for r in levels) - 1.0) < 1e-12


def test_batch_scores_every_delivery(spark, small_dir):
    scored = requests.score_requests_batch(spark, small_dir)
    n = spark.read.parquet(f"{small_dir}/score_requests.parquet").count()
    assert scored.count() == n
    bad = scored.where(~F.col("accepted"))
    assert bad.where(F.col("prediction").isNotNull() | (F.size("errors") == 0)).count() == 0


def test_visit_jobs(spark, small_dir):
    prep = visits.prepare_training_table(spark, small_dir)
    assert prep.select("row_id").distinct().count() == prep.count()
    raw = visits.score_visits_raw(spark, small_dir).where("prediction IS NOT NULL")
    assert raw.where((F.col("prediction") < 25) | (F.col("prediction") > 346)).count() == 0
    api = visits.score_visits_via_api(spark, small_dir)
    assert api.where((F.size("errors") > 0) & F.col("prediction").isNotNull()).count() == 0
    merged = visits.merge_late_outcomes(spark, small_dir)
    assert merged.select("visit_id").distinct().count() == merged.count()
    scaler = visits.fit_scaler(spark, small_dir).collect()
    assert len({r.n for r in scaler}) == 1 and len(scaler) == 9


def test_deployed_model_jobs(spark, small_dir):
    info = {(r.model_name, r.version): r for r in deployed.saved_model_info(spark, small_dir).collect()}
    assert info[("linear", 2)].latest and not info[("linear", 1)].latest
    assert info[("poly3", 1)].n_terms == 286
    clamp = deployed.clamp_prediction(spark, small_dir)
    assert clamp.where(F.col("prediction").isNull() & F.col("clamped").isNotNull()).count() == 0


def test_job_parameters(spark, small_dir):
    curve = modelling.response_curve(spark, small_dir, feature="s5", points=5).collect()
    assert [r.point for r in curve if r.model == "linear"] == [0, 1, 2, 3, 4]
    split = modelling.train_test_split(spark, small_dir, test_share=0.5, seed=7).toPandas()
    assert (split.split == "test").sum() == -(-len(split) // 2)
    unsaved = modelling.load_or_train_model(spark, small_dir, "never_saved", save=False).collect()
    again = modelling.load_or_train_model(spark, small_dir, "never_saved", save=False).collect()
    assert {r.source for r in unsaved} == {r.source for r in again} == {"trained"}
    by_cv = modelling.train_compare_select(spark, small_dir, by="cv_mean").collect()
    best = max(by_cv, key=lambda r: (r.cv_mean, -["linear", "poly2", "poly3"].index(r.model)))
    assert best.selected and sum(r.selected for r in by_cv) == 1
