"""Jobs over deployed models: model information, batch prediction, clamping and banding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.operators import scoring as S
from clinreg.operators import transforms as T
from clinreg.sources.model_store import available_models
from clinreg.sources.tables import load_labelled_table, read_table

FEATURES = presets.FEATURES
KEY = presets.KEY


def saved_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (model, version): degree, time, training rows, term count (copied term
    rows count once), inputs, latest flag."""
    m = read_table(spark, data_dir, "saved_models")
    used = [F.max(F.col("powers")[i]).alias(f"_u{i}") for i in range(len(FEATURES))]
    per = m.groupBy("model_name", "version").agg(
        F.first("degree").alias("degree"),
        F.first("saved_at").alias("saved_at"),
        F.first("n_train").alias("n_train"),
        F.count_distinct("term_index").alias("n_terms"),
        *used,
    )
    feats = F.filter(
        F.array(*[F.when(F.col(f"_u{i}") > 0, F.lit(f)) for i, f in enumerate(FEATURES)]), lambda x: x.isNotNull()
    )
    # One row per model version: the window over model names is small.
    latest = F.max("version").over(Window.partitionBy("model_name"))
    return per.select(
        "model_name", "version", "degree", "saved_at", "n_train", F.col("n_terms").cast("long"),
        feats.alias("features"), F.lit(presets.LABEL).alias("label"), (F.col("version") == latest).alias("latest"),
    ).orderBy("model_name", "version")


def predict_with_saved(spark: SparkSession, data_dir: str, model_name: str, store_dir: str | None = None) -> DataFrame:
    """Every study row scored by the highest version of a deployed or stored model."""
    _, terms = S.latest_model_terms(available_models(spark, data_dir, store_dir), model_name)
    df = load_labelled_table(spark, data_dir)
    return df.select(F.col(KEY).alias("row_id"), S.model_prediction(terms, FEATURES).alias("prediction"))


def predict_saved_model(spark: SparkSession, data_dir: str, model_name: str = "poly2", store_dir: str | None = None) -> DataFrame:
    """Predictions of a deployed model (poly2 by default) for every study row; NULL where a used feature is missing.

    `store_dir` adds the models of a store, such as the winner of a training job.
    """
    return predict_with_saved(spark, data_dir, model_name, store_dir)


def clamp_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed linear model's predictions limited to the label's known range, missing kept missing."""
    lo, hi = presets.LABEL_RANGE
    p = predict_with_saved(spark, data_dir, "linear")
    return p.select("row_id", "prediction", T.clamp("prediction", lo, hi).alias("clamped"))


def risk_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed linear model's predictions with their progression level and advice text."""
    p = predict_with_saved(spark, data_dir, "linear")
    level, desc = S.banded(F.col("prediction"), presets.RISK_CUTS, presets.RISK_LEVELS, presets.RISK_ADVICE)
    return p.select("row_id", "prediction", level.alias("level"), desc.alias("description"))


def score_records(spark: SparkSession, data_dir: str, model_name: str = "linear", store_dir: str | None = None) -> DataFrame:
    """Service scoring of typed normalised records: validate, predict, round, band, describe.

    `store_dir` adds the models of a store, such as the winner of a training job.
    """
    _, terms = S.latest_model_terms(available_models(spark, data_dir, store_dir), model_name)
    df = load_labelled_table(spark, data_dir)
    lo, hi = presets.NORMALISED_BOUNDS
    errors = T.range_errors(FEATURES, lo, hi)
    s = S.service_scores(errors, S.model_prediction(terms, FEATURES), presets.RISK_CUTS, presets.RISK_LEVELS, presets.RISK_ADVICE)
    out = df.select(F.col(KEY).alias("row_id"), errors.alias("errors"), s.alias("_s"))
    return out.select("row_id", "errors", "_s.prediction", "_s.level", "_s.description")


# Reference SQL (DuckDB) of the deployed linear model's prediction, clamping and banding.
_LINEAR_PREDICTION = """
WITH m AS (SELECT term_index, coef FROM saved_models WHERE model_name = 'linear' AND version = (SELECT max(version) FROM saved_models WHERE model_name = 'linear')),
c AS (SELECT max(coef) FILTER (WHERE term_index = 0) AS c0, max(coef) FILTER (WHERE term_index = 1) AS c1, max(coef) FILTER (WHERE term_index = 2) AS c2, max(coef) FILTER (WHERE term_index = 3) AS c3, max(coef) FILTER (WHERE term_index = 4) AS c4, max(coef) FILTER (WHERE term_index = 5) AS c5, max(coef) FILTER (WHERE term_index = 6) AS c6, max(coef) FILTER (WHERE term_index = 7) AS c7, max(coef) FILTER (WHERE term_index = 8) AS c8, max(coef) FILTER (WHERE term_index = 9) AS c9, max(coef) FILTER (WHERE term_index = 10) AS c10 FROM m),
p AS (SELECT row_id, c0 + (CASE WHEN isnan(age) THEN NULL ELSE age END) * c1 + (CASE WHEN isnan(sex) THEN NULL ELSE sex END) * c2 + (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) * c3 + (CASE WHEN isnan(bp) THEN NULL ELSE bp END) * c4 + (CASE WHEN isnan(s1) THEN NULL ELSE s1 END) * c5 + (CASE WHEN isnan(s2) THEN NULL ELSE s2 END) * c6 + (CASE WHEN isnan(s3) THEN NULL ELSE s3 END) * c7 + (CASE WHEN isnan(s4) THEN NULL ELSE s4 END) * c8 + (CASE WHEN isnan(s5) THEN NULL ELSE s5 END) * c9 + (CASE WHEN isnan(s6) THEN NULL ELSE s6 END) * c10 AS prediction FROM study_rows, c)
"""

CLAMPED_PREDICTION_SQL = _LINEAR_PREDICTION + """
SELECT row_id, prediction,
       CASE WHEN prediction IS NULL THEN NULL WHEN prediction < 25 THEN 25.0 WHEN prediction > 346 THEN 346.0 ELSE prediction END AS clamped
FROM p
"""

_LEVEL = "CASE WHEN {x} IS NULL THEN NULL WHEN {x} < 100 THEN 'Bajo' WHEN {x} < 175 THEN 'Moderado' WHEN {x} < 250 THEN 'Alto' ELSE 'Muy Alto' END"
_ADVICE = "CASE {x} " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in presets.RISK_ADVICE.items()) + " END"

PROGRESSION_LEVEL_SQL = _LINEAR_PREDICTION + f"""
SELECT row_id, prediction, {_LEVEL.format(x='prediction')} AS level,
       {_ADVICE.format(x=_LEVEL.format(x='prediction'))} AS description
FROM p
"""

MODEL_VERSIONS_SQL = """
SELECT model_name, version, any_value(degree) AS degree, any_value(saved_at) AS saved_at, any_value(n_train) AS n_train,
       CAST(count(DISTINCT term_index) AS BIGINT) AS n_terms,
       list_filter([CASE WHEN max(powers[1]) > 0 THEN 'age' END, CASE WHEN max(powers[2]) > 0 THEN 'sex' END, CASE WHEN max(powers[3]) > 0 THEN 'bmi' END, CASE WHEN max(powers[4]) > 0 THEN 'bp' END, CASE WHEN max(powers[5]) > 0 THEN 's1' END, CASE WHEN max(powers[6]) > 0 THEN 's2' END, CASE WHEN max(powers[7]) > 0 THEN 's3' END, CASE WHEN max(powers[8]) > 0 THEN 's4' END, CASE WHEN max(powers[9]) > 0 THEN 's5' END, CASE WHEN max(powers[10]) > 0 THEN 's6' END], lambda x: x IS NOT NULL) AS features,
       'target' AS label,
       version = max(version) OVER (PARTITION BY model_name) AS latest
FROM saved_models GROUP BY model_name, version
"""
