"""Jobs over raw-unit visits and their follow-up outcomes: validation, encoding,
normalisation, scaling, bands, label merging, training-table preparation and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.operators import labels as L
from clinreg.operators import scoring as S
from clinreg.operators import transforms as T
from clinreg.session import job_dir
from clinreg.sources.reports import write_table
from clinreg.sources.tables import read_table

FEATURES = presets.FEATURES
NUMERIC = tuple(f for f in FEATURES if f != "sex")


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw visits table with its declared schema."""
    return read_table(spark, data_dir, "patient_visits")


def domain_errors() -> Column:
    """The list of raw-domain violations of a visit row, in feature order."""
    return T.raw_domain_errors(presets.RAW_DOMAINS, FEATURES, "sex", presets.SEX_ALLOWED)


def sex_code(c: str = "sex") -> Column:
    """The sex category encoded to the model's two values (NULL kept)."""
    return T.encode_binary(c, presets.SEX_POSITIVE, presets.SEX_ON, presets.SEX_OFF)


def normalised(c: str) -> Column:
    """A raw column on the model's normalised scale with the fixed preset, rounded."""
    mean, std = presets.SCALING[c]
    return T.normalize_column(c, mean, std, presets.SCALE_FACTOR, presets.NORMALISED_DIGITS)


def model_inputs() -> list[Column]:
    """The ten model features of a raw visit, in feature order."""
    return [sex_code().alias("sex") if f == "sex" else normalised(f).alias(f) for f in FEATURES]


def validate_raw_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw-domain and category violations of every visit row."""
    return T.validate_raw_domain(visits(spark, data_dir), "visit_id", presets.RAW_DOMAINS, FEATURES, "sex", presets.SEX_ALLOWED)


def encode_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed sex text of every visit row and its numeric encoding."""
    return visits(spark, data_dir).select("visit_id", F.col("sex").alias("sex_raw"), sex_code().alias("sex"))


def normalize_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine numeric measurements of every visit row on the normalised scale."""
    return T.normalize_fixed(visits(spark, data_dir), "visit_id", presets.SCALING, presets.SCALE_FACTOR, presets.NORMALISED_DIGITS)


def valid_distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits passing the domain check, each visit_id once."""
    v = T.distinct_by_key(visits(spark, data_dir), "visit_id")
    return v.where(F.size(domain_errors()) == 0)


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, population std and 1/sqrt(n) factor of each numeric column over valid, distinct visits."""
    return T.fit_scaler(valid_distinct_visits(spark, data_dir), NUMERIC)


def scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaler fitted on valid visits beside the preset, to see when the preset is stale."""
    column = F.col("column_name")
    mean, std = (F.create_map(*(F.lit(x) for c in NUMERIC for x in (c, presets.SCALING[c][k])))[column] for k in (0, 1))
    beside = fit_scaler(spark, data_dir).withColumns({"preset_mean": mean, "preset_std": std, "preset_factor": F.lit(presets.SCALE_FACTOR)})
    shift = (F.col("mean") - F.col("preset_mean")) / F.col("preset_std")
    return beside.withColumns({"mean_shift": shift, "std_ratio": F.col("std") / F.col("preset_std")})


def clinical_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body-mass, blood-pressure and glucose bands of every visit row."""
    return visits(spark, data_dir).select(
        "visit_id",
        T.closed_bands("bmi", presets.BMI_BANDS).alias("bmi_band"),
        T.closed_bands("bp", presets.BP_BANDS).alias("bp_band"),
        T.closed_bands("s6", presets.GLUCOSE_BANDS).alias("glucose_band"),
    )


def record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid visit's ten inputs as raw text with unit beside the normalised value."""
    v = valid_distinct_visits(spark, data_dir)
    raw_text = {}
    for f in FEATURES:
        if f == "sex":
            raw_text[f] = F.col("sex")
        else:
            raw_text[f] = F.concat_ws(" ", F.format_number(F.col(f), 2), F.lit(presets.RAW_UNITS[f]))
    norm = {f: (sex_code() if f == "sex" else normalised(f)) for f in FEATURES}
    return T.record_summary(v, "visit_id", FEATURES, raw_text, norm)


def visit_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: distinct visits, missing and out-of-domain counts, observed range."""
    v = T.distinct_by_key(visits(spark, data_dir), "visit_id")
    return T.quality_report(v, FEATURES, presets.RAW_DOMAINS, "sex", presets.SEX_ALLOWED)


def site_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visit quality report per clinic site, with each site's share of all entry errors."""
    v = T.distinct_by_key(visits(spark, data_dir), "visit_id")
    return T.quality_report(v, FEATURES, presets.RAW_DOMAINS, "sex", presets.SEX_ALLOWED, by="site_code")


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits left-joined to their follow-up outcomes by visit identity."""
    return L.join_labels(visits(spark, data_dir), read_table(spark, data_dir, "followups"))


def merge_late_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the follow-ups into the label table that earlier runs have left, and return it."""
    usable = L.usable_followups(read_table(spark, data_dir, "followups"), visits(spark, data_dir))
    return L.load_labels(spark, job_dir(spark, data_dir, "merge_late_outcomes") + "/labels", usable)


def prepare_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw visits plus their current labels into a normalised labelled table.

    Visits failing the domain check go to a quarantine table with their errors; visits
    without a label are left out. Reruns replace both tables.
    """
    out = job_dir(spark, data_dir, "prepare_training_table")
    v = T.distinct_by_key(visits(spark, data_dir), "visit_id").withColumn("errors", domain_errors())
    write_table(v.where(F.size("errors") > 0).select("visit_id", "errors"), f"{out}/quarantine")
    labels = L.current_labels(L.usable_followups(read_table(spark, data_dir, "followups"), visits(spark, data_dir)))
    kept = v.where(F.size("errors") == 0).join(labels.select("visit_id", "progression"), "visit_id")
    table = kept.select(F.col("visit_id").alias("row_id"), *model_inputs(), F.col("progression").alias("target"))
    return write_table(table, f"{out}/training_table")


def _linear_terms(spark: SparkSession, data_dir: str):
    _, terms = S.latest_model_terms(read_table(spark, data_dir, "saved_models"), "linear")
    return terms


def score_visits_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form local mode: domain check, encode, normalise, predict, clamp to the label range, band."""
    terms = _linear_terms(spark, data_dir)
    lo, hi = presets.LABEL_RANGE
    v = visits(spark, data_dir).select("visit_id", domain_errors().alias("errors"), *model_inputs())
    pred = F.when(F.size("errors") == 0, T.clamp(S.model_prediction(terms, FEATURES), lo, hi))
    level = T.band(pred, presets.RISK_CUTS, presets.RISK_LEVELS)
    return v.select("visit_id", "errors", pred.alias("prediction"), level.alias("level"))


def score_visits_via_api(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form service mode: domain check, encode, normalise, then the service's range check,
    half-even rounding to 2 decimals and banding (no clamping)."""
    terms = _linear_terms(spark, data_dir)
    lo, hi = presets.NORMALISED_BOUNDS
    v = visits(spark, data_dir).select("visit_id", domain_errors().alias("_raw_errors"), *model_inputs())
    service = F.when(F.size("_raw_errors") == 0, T.range_errors(FEATURES, lo, hi)).otherwise(F.array().cast("array<string>"))
    v = v.withColumn("errors", F.concat("_raw_errors", service))
    s = S.service_scores(F.col("errors"), S.model_prediction(terms, FEATURES), presets.RISK_CUTS, presets.RISK_LEVELS, presets.RISK_ADVICE)
    return v.select("visit_id", "errors", s.alias("_s")).select("visit_id", "errors", "_s.prediction", "_s.level")


# Reference SQL (DuckDB) of the raw-visit jobs.
SEX_ENCODING_SQL = "SELECT visit_id, sex AS sex_raw, CAST(CASE WHEN sex IS NULL THEN NULL WHEN sex = 'Hombre' THEN 0.051 ELSE -0.044 END AS DOUBLE) AS sex FROM patient_visits"

FIXED_NORMALISATION_SQL = """
SELECT visit_id, round_even(((CASE WHEN isnan(age) THEN NULL ELSE age END) - CAST(48.5 AS DOUBLE)) / CAST(13.1 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS age, round_even(((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) - CAST(26.4 AS DOUBLE)) / CAST(4.4 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS bmi, round_even(((CASE WHEN isnan(bp) THEN NULL ELSE bp END) - CAST(94.6 AS DOUBLE)) / CAST(13.8 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS bp, round_even(((CASE WHEN isnan(s1) THEN NULL ELSE s1 END) - CAST(189.1 AS DOUBLE)) / CAST(34.6 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s1, round_even(((CASE WHEN isnan(s2) THEN NULL ELSE s2 END) - CAST(115.4 AS DOUBLE)) / CAST(30.4 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s2, round_even(((CASE WHEN isnan(s3) THEN NULL ELSE s3 END) - CAST(49.8 AS DOUBLE)) / CAST(12.9 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s3, round_even(((CASE WHEN isnan(s4) THEN NULL ELSE s4 END) - CAST(4.07 AS DOUBLE)) / CAST(1.29 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s4, round_even(((CASE WHEN isnan(s5) THEN NULL ELSE s5 END) - CAST(4.64 AS DOUBLE)) / CAST(0.52 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s5, round_even(((CASE WHEN isnan(s6) THEN NULL ELSE s6 END) - CAST(91.3 AS DOUBLE)) / CAST(11.5 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s6
FROM patient_visits
"""

CLINICAL_BANDS_SQL = """
SELECT visit_id,
  CASE WHEN bmi IS NULL OR isnan(bmi) THEN NULL WHEN bmi < 18.5 THEN 'underweight' WHEN bmi < 25 THEN 'normal' WHEN bmi < 30 THEN 'overweight' ELSE 'obese' END AS bmi_band,
  CASE WHEN bp IS NULL OR isnan(bp) THEN NULL WHEN bp < 70 THEN 'low' WHEN bp <= 100 THEN 'normal' WHEN bp <= 120 THEN 'elevated' ELSE 'high' END AS bp_band,
  CASE WHEN s6 IS NULL OR isnan(s6) THEN NULL WHEN s6 < 100 THEN 'normal' WHEN s6 < 126 THEN 'prediabetes' ELSE 'diabetic range' END AS glucose_band
FROM patient_visits
"""

RAW_DOMAIN_CHECK_SQL = """
SELECT visit_id, errors, len(errors) = 0 AS valid
FROM (SELECT visit_id, list_filter([CASE WHEN age IS NULL OR isnan(age) THEN 'age:missing' WHEN age < 18 OR age > 80 THEN 'age:out_of_range' END, CASE WHEN sex IS NULL THEN 'sex:missing' WHEN sex NOT IN ('Hombre', 'Mujer') THEN 'sex:not_allowed' END, CASE WHEN bmi IS NULL OR isnan(bmi) THEN 'bmi:missing' WHEN bmi < 15 OR bmi > 50 THEN 'bmi:out_of_range' END, CASE WHEN bp IS NULL OR isnan(bp) THEN 'bp:missing' WHEN bp < 60 OR bp > 140 THEN 'bp:out_of_range' END, CASE WHEN s1 IS NULL OR isnan(s1) THEN 's1:missing' WHEN s1 < 100 OR s1 > 300 THEN 's1:out_of_range' END, CASE WHEN s2 IS NULL OR isnan(s2) THEN 's2:missing' WHEN s2 < 50 OR s2 > 250 THEN 's2:out_of_range' END, CASE WHEN s3 IS NULL OR isnan(s3) THEN 's3:missing' WHEN s3 < 20 OR s3 > 100 THEN 's3:out_of_range' END, CASE WHEN s4 IS NULL OR isnan(s4) THEN 's4:missing' WHEN s4 < 1 OR s4 > 10 THEN 's4:out_of_range' END, CASE WHEN s5 IS NULL OR isnan(s5) THEN 's5:missing' WHEN s5 < 3.5 OR s5 > 6.5 THEN 's5:out_of_range' END, CASE WHEN s6 IS NULL OR isnan(s6) THEN 's6:missing' WHEN s6 < 60 OR s6 > 200 THEN 's6:out_of_range' END], lambda e: e IS NOT NULL) AS errors FROM patient_visits)
"""

VISIT_QUALITY_SQL = """
WITH v AS (SELECT DISTINCT * FROM patient_visits)
SELECT 'age' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(age) AND (age < 18 OR age > 80)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(age) THEN NULL ELSE age END)) AS min_value, max((CASE WHEN isnan(age) THEN NULL ELSE age END)) AS max_value FROM v
UNION ALL SELECT 'sex' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE sex IS NULL) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE sex IS NOT NULL AND sex NOT IN ('Hombre', 'Mujer')) AS BIGINT) AS out_of_domain, CAST(NULL AS DOUBLE) AS min_value, CAST(NULL AS DOUBLE) AS max_value FROM v
UNION ALL SELECT 'bmi' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(bmi) AND (bmi < 15 OR bmi > 50)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) AS min_value, max((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) AS max_value FROM v
UNION ALL SELECT 'bp' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE bp IS NULL OR isnan(bp)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(bp) AND (bp < 60 OR bp > 140)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(bp) THEN NULL ELSE bp END)) AS min_value, max((CASE WHEN isnan(bp) THEN NULL ELSE bp END)) AS max_value FROM v
UNION ALL SELECT 's1' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s1 IS NULL OR isnan(s1)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(s1) AND (s1 < 100 OR s1 > 300)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) AS min_value, max((CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) AS max_value FROM v
UNION ALL SELECT 's2' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s2 IS NULL OR isnan(s2)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(s2) AND (s2 < 50 OR s2 > 250)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) AS min_value, max((CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) AS max_value FROM v
UNION ALL SELECT 's3' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s3 IS NULL OR isnan(s3)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(s3) AND (s3 < 20 OR s3 > 100)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) AS min_value, max((CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) AS max_value FROM v
UNION ALL SELECT 's4' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s4 IS NULL OR isnan(s4)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(s4) AND (s4 < 1 OR s4 > 10)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) AS min_value, max((CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) AS max_value FROM v
UNION ALL SELECT 's5' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s5 IS NULL OR isnan(s5)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(s5) AND (s5 < 3.5 OR s5 > 6.5)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) AS min_value, max((CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) AS max_value FROM v
UNION ALL SELECT 's6' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE s6 IS NULL OR isnan(s6)) AS BIGINT) AS missing, CAST(count(*) FILTER (WHERE NOT isnan(s6) AND (s6 < 60 OR s6 > 200)) AS BIGINT) AS out_of_domain, min((CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) AS min_value, max((CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) AS max_value FROM v
"""

SCALER_FIT_SQL = """
WITH v AS (SELECT * FROM (SELECT DISTINCT * FROM patient_visits) WHERE len(list_filter([CASE WHEN age IS NULL OR isnan(age) THEN 'age:missing' WHEN age < 18 OR age > 80 THEN 'age:out_of_range' END, CASE WHEN sex IS NULL THEN 'sex:missing' WHEN sex NOT IN ('Hombre', 'Mujer') THEN 'sex:not_allowed' END, CASE WHEN bmi IS NULL OR isnan(bmi) THEN 'bmi:missing' WHEN bmi < 15 OR bmi > 50 THEN 'bmi:out_of_range' END, CASE WHEN bp IS NULL OR isnan(bp) THEN 'bp:missing' WHEN bp < 60 OR bp > 140 THEN 'bp:out_of_range' END, CASE WHEN s1 IS NULL OR isnan(s1) THEN 's1:missing' WHEN s1 < 100 OR s1 > 300 THEN 's1:out_of_range' END, CASE WHEN s2 IS NULL OR isnan(s2) THEN 's2:missing' WHEN s2 < 50 OR s2 > 250 THEN 's2:out_of_range' END, CASE WHEN s3 IS NULL OR isnan(s3) THEN 's3:missing' WHEN s3 < 20 OR s3 > 100 THEN 's3:out_of_range' END, CASE WHEN s4 IS NULL OR isnan(s4) THEN 's4:missing' WHEN s4 < 1 OR s4 > 10 THEN 's4:out_of_range' END, CASE WHEN s5 IS NULL OR isnan(s5) THEN 's5:missing' WHEN s5 < 3.5 OR s5 > 6.5 THEN 's5:out_of_range' END, CASE WHEN s6 IS NULL OR isnan(s6) THEN 's6:missing' WHEN s6 < 60 OR s6 > 200 THEN 's6:out_of_range' END], lambda e: e IS NOT NULL)) = 0)
SELECT 'age' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(age) AS mean, stddev_pop(age) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 'bmi' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(bmi) AS mean, stddev_pop(bmi) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 'bp' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(bp) AS mean, stddev_pop(bp) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 's1' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(s1) AS mean, stddev_pop(s1) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 's2' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(s2) AS mean, stddev_pop(s2) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 's3' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(s3) AS mean, stddev_pop(s3) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 's4' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(s4) AS mean, stddev_pop(s4) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 's5' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(s5) AS mean, stddev_pop(s5) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
UNION ALL SELECT 's6' AS column_name, CAST(count(*) AS BIGINT) AS n, avg(s6) AS mean, stddev_pop(s6) AS std, CASE WHEN count(*) > 0 THEN 1 / sqrt(count(*)) END AS factor FROM v
"""

VISIT_LABEL_JOIN_SQL = """
SELECT v.visit_id, f.followup_id, f.recorded_at, f.progression
FROM patient_visits v LEFT JOIN followups f ON v.visit_id = f.visit_id
"""

CURRENT_LABELS_SQL = """
WITH usable AS (
  SELECT f.* FROM followups f WHERE progression IS NOT NULL AND visit_id IN (SELECT visit_id FROM patient_visits)
),
latest AS (
  SELECT visit_id, followup_id, recorded_at, progression FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY recorded_at DESC, followup_id DESC) AS rn FROM usable
  ) WHERE rn = 1
)
SELECT visit_id, followup_id, recorded_at, progression FROM latest
"""

TRAINING_TABLE_SQL = """
WITH usable AS (
  SELECT f.* FROM followups f WHERE progression IS NOT NULL AND visit_id IN (SELECT visit_id FROM patient_visits)
),
latest AS (
  SELECT visit_id, followup_id, recorded_at, progression FROM (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY recorded_at DESC, followup_id DESC) AS rn FROM usable
  ) WHERE rn = 1
),
v AS (SELECT * FROM (SELECT DISTINCT * FROM patient_visits) WHERE len(list_filter([CASE WHEN age IS NULL OR isnan(age) THEN 'age:missing' WHEN age < 18 OR age > 80 THEN 'age:out_of_range' END, CASE WHEN sex IS NULL THEN 'sex:missing' WHEN sex NOT IN ('Hombre', 'Mujer') THEN 'sex:not_allowed' END, CASE WHEN bmi IS NULL OR isnan(bmi) THEN 'bmi:missing' WHEN bmi < 15 OR bmi > 50 THEN 'bmi:out_of_range' END, CASE WHEN bp IS NULL OR isnan(bp) THEN 'bp:missing' WHEN bp < 60 OR bp > 140 THEN 'bp:out_of_range' END, CASE WHEN s1 IS NULL OR isnan(s1) THEN 's1:missing' WHEN s1 < 100 OR s1 > 300 THEN 's1:out_of_range' END, CASE WHEN s2 IS NULL OR isnan(s2) THEN 's2:missing' WHEN s2 < 50 OR s2 > 250 THEN 's2:out_of_range' END, CASE WHEN s3 IS NULL OR isnan(s3) THEN 's3:missing' WHEN s3 < 20 OR s3 > 100 THEN 's3:out_of_range' END, CASE WHEN s4 IS NULL OR isnan(s4) THEN 's4:missing' WHEN s4 < 1 OR s4 > 10 THEN 's4:out_of_range' END, CASE WHEN s5 IS NULL OR isnan(s5) THEN 's5:missing' WHEN s5 < 3.5 OR s5 > 6.5 THEN 's5:out_of_range' END, CASE WHEN s6 IS NULL OR isnan(s6) THEN 's6:missing' WHEN s6 < 60 OR s6 > 200 THEN 's6:out_of_range' END], lambda e: e IS NOT NULL)) = 0)
SELECT v.visit_id AS row_id, round_even(((CASE WHEN isnan(age) THEN NULL ELSE age END) - CAST(48.5 AS DOUBLE)) / CAST(13.1 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS age, CAST(CASE WHEN sex IS NULL THEN NULL WHEN sex = 'Hombre' THEN 0.051 ELSE -0.044 END AS DOUBLE) AS sex, round_even(((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END) - CAST(26.4 AS DOUBLE)) / CAST(4.4 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS bmi, round_even(((CASE WHEN isnan(bp) THEN NULL ELSE bp END) - CAST(94.6 AS DOUBLE)) / CAST(13.8 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS bp, round_even(((CASE WHEN isnan(s1) THEN NULL ELSE s1 END) - CAST(189.1 AS DOUBLE)) / CAST(34.6 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s1, round_even(((CASE WHEN isnan(s2) THEN NULL ELSE s2 END) - CAST(115.4 AS DOUBLE)) / CAST(30.4 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s2, round_even(((CASE WHEN isnan(s3) THEN NULL ELSE s3 END) - CAST(49.8 AS DOUBLE)) / CAST(12.9 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s3, round_even(((CASE WHEN isnan(s4) THEN NULL ELSE s4 END) - CAST(4.07 AS DOUBLE)) / CAST(1.29 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s4, round_even(((CASE WHEN isnan(s5) THEN NULL ELSE s5 END) - CAST(4.64 AS DOUBLE)) / CAST(0.52 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s5, round_even(((CASE WHEN isnan(s6) THEN NULL ELSE s6 END) - CAST(91.3 AS DOUBLE)) / CAST(11.5 AS DOUBLE) * CAST(0.0476 AS DOUBLE) * 1e5, 0) / 1e5 AS s6,
       latest.progression AS target
FROM v JOIN latest ON v.visit_id = latest.visit_id
"""
