"""Profiling jobs over the labelled study table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.functions.columns import present, round_half_even
from clinreg.operators import profiling as P
from clinreg.operators import transforms as T
from clinreg.session import job_dir
from clinreg.sources.reports import write_reports
from clinreg.sources.tables import load_labelled_table

FEATURES = presets.FEATURES
COLUMNS = (*presets.FEATURES, presets.LABEL)
KEY = presets.KEY
BINS = {c: (30 if c == presets.LABEL else 25) for c in COLUMNS}


def study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study table: declared schema, NaN as NULL, columns described in their metadata."""
    return load_labelled_table(spark, data_dir)


def load_labelled_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study table with a declared schema, NaN as NULL and described columns."""
    return study(spark, data_dir)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and feature count of the study table."""
    return P.table_shape(study(spark, data_dir), FEATURES)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells (NULL or NaN) per column and in total."""
    return P.null_counts(study(spark, data_dir), (KEY, *COLUMNS))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per column."""
    return P.describe_columns(study(spark, data_dir), KEY, COLUMNS)


def describe_columns_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """describe_columns with sketch quartiles (1/10000 rank error) for very large tables."""
    return P.describe_columns(study(spark, data_dir), KEY, COLUMNS, approximate=True)


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms: 30 bins for the label, 25 per feature, empty bins kept."""
    return P.histograms(study(spark, data_dir), COLUMNS, BINS)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, fences, whisker ends and flier counts per column."""
    return P.box_stats(study(spark, data_dir), KEY, COLUMNS)


def box_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences and flier counts from sketch quartiles."""
    return P.box_stats(study(spark, data_dir), KEY, COLUMNS, approximate=True)


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value strictly outside its column's interquartile fences."""
    return P.iqr_outliers(study(spark, data_dir), KEY, COLUMNS)


def iqr_outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile outliers per column, zeros included."""
    return P.iqr_outlier_counts(P.iqr_outliers(study(spark, data_dir), KEY, COLUMNS), COLUMNS)


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered column pair on pairwise-complete rows."""
    return P.corr_matrix(study(spark, data_dir), COLUMNS)


def _label_corrs(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.label_correlations(study(spark, data_dir), FEATURES, presets.LABEL)


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by signed correlation with the label."""
    return P.target_correlations(_label_corrs(spark, data_dir))


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three features by signed and top six by absolute correlation with the label."""
    return P.top_correlated(_label_corrs(spark, data_dir))


def negative_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features moving against the label, most negative first."""
    return P.negative_correlations(_label_corrs(spark, data_dir))


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line fit of the label on each of the six most correlated features."""
    return P.trend_lines(_label_corrs(spark, data_dir))


def collinear_pairs(spark: SparkSession, data_dir: str, threshold: float = 0.70) -> DataFrame:
    """Feature pairs whose absolute correlation reaches the threshold."""
    df = study(spark, data_dir)
    return P.collinear_pairs(P.corr_matrix(df, FEATURES), FEATURES, threshold)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features packed into one vector in the fixed order, beside the label."""
    return T.feature_vectors(study(spark, data_dir), KEY, FEATURES, presets.LABEL)


def validate_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and inclusive-bound violations of every normalised feature per study row."""
    lo, hi = presets.NORMALISED_BOUNDS
    return T.validate_ranges(study(spark, data_dir), KEY, FEATURES, lo, hi)


def example_record(spark: SparkSession, data_dir: str, digits: int = 4) -> DataFrame:
    """The first complete row as a ready-to-send JSON payload (features rounded half-even)."""
    df = study(spark, data_dir)
    cond = F.lit(True)
    for c in COLUMNS:
        cond = cond & present(c)
    first = df.where(cond).orderBy(KEY).limit(1)
    payload = F.to_json(F.struct(*[round_half_even(c, digits).alias(c) for c in FEATURES]))
    return first.select(F.col(KEY).alias("row_id"), payload.alias("payload"), F.col(presets.LABEL).alias("target"))


def profile_study_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profiling reports, write each (replacing earlier runs), return their row counts.

    Quartiles and correlations are computed once and shared by the reports that need them.
    """
    df = study(spark, data_dir)
    quartiles = P.exact_quartiles(df, KEY, COLUMNS)
    corr = P.corr_matrix(df, COLUMNS)
    corrs = P.label_correlations(df, FEATURES, presets.LABEL)
    outliers = P.iqr_outliers(df, KEY, COLUMNS, quartiles=quartiles)
    moments = P.moments(df, COLUMNS)
    describe = (
        moments.join(F.broadcast(quartiles), "column_name", "left")
        .orderBy("_order")
        .select(
            "column_name", F.col("count").cast("long"), "mean", "std", "min",
            F.col("q_0").alias("q1"), F.col("q_1").alias("median"), F.col("q_2").alias("q3"), "max",
        )
    )
    tables = {
        "table_shape": P.table_shape(df, FEATURES),
        "describe_columns": describe,
        "null_counts": P.null_counts(df, (KEY, *COLUMNS)),
        "histograms": P.histograms(df, COLUMNS, BINS),
        "box_stats": P.box_stats(df, KEY, COLUMNS, quartiles=quartiles),
        "iqr_outliers": outliers,
        "iqr_outlier_counts": P.iqr_outlier_counts(outliers, COLUMNS),
        "corr_matrix": corr,
        "target_correlations": P.target_correlations(corrs),
        "top_correlated": P.top_correlated(corrs),
        "negative_correlations": P.negative_correlations(corrs),
        "trend_lines": P.trend_lines(corrs),
        "collinear_pairs": P.collinear_pairs(corr, FEATURES),
    }
    counts = write_reports(tables, job_dir(spark, data_dir, "profile_study_table"))
    return spark.createDataFrame(list(counts.items()), "report string, rows long")


# Reference SQL (DuckDB, over the tables registered as views under their own names).

STUDY_SHAPE_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows, CAST(10 AS INTEGER) AS features FROM study_rows"

MISSING_CELLS_SQL = """
WITH c AS (
  SELECT
    count(*) FILTER (WHERE row_id IS NULL) AS row_id,
    count(*) FILTER (WHERE age IS NULL OR isnan(age)) AS age,
    count(*) FILTER (WHERE sex IS NULL OR isnan(sex)) AS sex,
    count(*) FILTER (WHERE bmi IS NULL OR isnan(bmi)) AS bmi,
    count(*) FILTER (WHERE bp IS NULL OR isnan(bp)) AS bp,
    count(*) FILTER (WHERE s1 IS NULL OR isnan(s1)) AS s1,
    count(*) FILTER (WHERE s2 IS NULL OR isnan(s2)) AS s2,
    count(*) FILTER (WHERE s3 IS NULL OR isnan(s3)) AS s3,
    count(*) FILTER (WHERE s4 IS NULL OR isnan(s4)) AS s4,
    count(*) FILTER (WHERE s5 IS NULL OR isnan(s5)) AS s5,
    count(*) FILTER (WHERE s6 IS NULL OR isnan(s6)) AS s6,
    count(*) FILTER (WHERE target IS NULL OR isnan(target)) AS target
  FROM study_rows
)
SELECT 'row_id' AS column_name, CAST(row_id AS BIGINT) AS missing FROM c
UNION ALL
SELECT 'age' AS column_name, CAST(age AS BIGINT) AS missing FROM c
UNION ALL
SELECT 'sex' AS column_name, CAST(sex AS BIGINT) AS missing FROM c
UNION ALL
SELECT 'bmi' AS column_name, CAST(bmi AS BIGINT) AS missing FROM c
UNION ALL
SELECT 'bp' AS column_name, CAST(bp AS BIGINT) AS missing FROM c
UNION ALL
SELECT 's1' AS column_name, CAST(s1 AS BIGINT) AS missing FROM c
UNION ALL
SELECT 's2' AS column_name, CAST(s2 AS BIGINT) AS missing FROM c
UNION ALL
SELECT 's3' AS column_name, CAST(s3 AS BIGINT) AS missing FROM c
UNION ALL
SELECT 's4' AS column_name, CAST(s4 AS BIGINT) AS missing FROM c
UNION ALL
SELECT 's5' AS column_name, CAST(s5 AS BIGINT) AS missing FROM c
UNION ALL
SELECT 's6' AS column_name, CAST(s6 AS BIGINT) AS missing FROM c
UNION ALL
SELECT 'target' AS column_name, CAST(target AS BIGINT) AS missing FROM c
UNION ALL
SELECT '*', CAST(row_id + age + sex + bmi + bp + s1 + s2 + s3 + s4 + s5 + s6 + target AS BIGINT) FROM c
"""

COLUMN_SUMMARY_SQL = """
SELECT 'age' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(age) THEN NULL ELSE age END AS v FROM study_rows)
UNION ALL
SELECT 'sex' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(sex) THEN NULL ELSE sex END AS v FROM study_rows)
UNION ALL
SELECT 'bmi' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(bmi) THEN NULL ELSE bmi END AS v FROM study_rows)
UNION ALL
SELECT 'bp' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(bp) THEN NULL ELSE bp END AS v FROM study_rows)
UNION ALL
SELECT 's1' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(s1) THEN NULL ELSE s1 END AS v FROM study_rows)
UNION ALL
SELECT 's2' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(s2) THEN NULL ELSE s2 END AS v FROM study_rows)
UNION ALL
SELECT 's3' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(s3) THEN NULL ELSE s3 END AS v FROM study_rows)
UNION ALL
SELECT 's4' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(s4) THEN NULL ELSE s4 END AS v FROM study_rows)
UNION ALL
SELECT 's5' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(s5) THEN NULL ELSE s5 END AS v FROM study_rows)
UNION ALL
SELECT 's6' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(s6) THEN NULL ELSE s6 END AS v FROM study_rows)
UNION ALL
SELECT 'target' AS column_name, CAST(count(v) AS BIGINT) AS count, avg(v) AS mean, CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT CASE WHEN isnan(target) THEN NULL ELSE target END AS v FROM study_rows)
"""
PAIRWISE_CORRELATION_SQL = """
SELECT 'age' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'age' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(age) THEN NULL ELSE age END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(age) THEN NULL ELSE age END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'sex' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(sex) THEN NULL ELSE sex END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bmi' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bmi) THEN NULL ELSE bmi END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'bp' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(bp) THEN NULL ELSE bp END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's1' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s1) THEN NULL ELSE s1 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's2' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s2) THEN NULL ELSE s2 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's3' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s3) THEN NULL ELSE s3 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's4' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s4) THEN NULL ELSE s4 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's5' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s5) THEN NULL ELSE s5 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 's6' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 AND regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) / sqrt(regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END)) * regr_syy((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(s6) THEN NULL ELSE s6 END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 'age' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(age) THEN NULL ELSE age END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 'sex' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(sex) THEN NULL ELSE sex END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 'bmi' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(bmi) THEN NULL ELSE bmi END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 'bp' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(bp) THEN NULL ELSE bp END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 's1' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(s1) THEN NULL ELSE s1 END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 's2' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(s2) THEN NULL ELSE s2 END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 's3' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(s3) THEN NULL ELSE s3 END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 's4' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(s4) THEN NULL ELSE s4 END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 's5' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(s5) THEN NULL ELSE s5 END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 's6' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 AND regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN greatest(-1.0, least(1.0, regr_sxy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) / sqrt(regr_sxx((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) * regr_syy((CASE WHEN isnan(s6) THEN NULL ELSE s6 END), (CASE WHEN isnan(target) THEN NULL ELSE target END))))) END AS DOUBLE) AS r FROM study_rows
UNION ALL
SELECT 'target' AS col_a, 'target' AS col_b, CAST(CASE WHEN regr_count((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) >= 2 AND regr_sxx((CASE WHEN isnan(target) THEN NULL ELSE target END), (CASE WHEN isnan(target) THEN NULL ELSE target END)) > 0 THEN 1.0 END AS DOUBLE) AS r FROM study_rows
"""

RANGE_CHECK_SQL = """
SELECT row_id, errors, len(errors) = 0 AS valid
FROM (SELECT row_id, list_filter([CASE WHEN age IS NULL OR isnan(age) THEN 'age:missing' WHEN age < -0.2 OR age > 0.2 THEN 'age:out_of_range' END, CASE WHEN sex IS NULL OR isnan(sex) THEN 'sex:missing' WHEN sex < -0.2 OR sex > 0.2 THEN 'sex:out_of_range' END, CASE WHEN bmi IS NULL OR isnan(bmi) THEN 'bmi:missing' WHEN bmi < -0.2 OR bmi > 0.2 THEN 'bmi:out_of_range' END, CASE WHEN bp IS NULL OR isnan(bp) THEN 'bp:missing' WHEN bp < -0.2 OR bp > 0.2 THEN 'bp:out_of_range' END, CASE WHEN s1 IS NULL OR isnan(s1) THEN 's1:missing' WHEN s1 < -0.2 OR s1 > 0.2 THEN 's1:out_of_range' END, CASE WHEN s2 IS NULL OR isnan(s2) THEN 's2:missing' WHEN s2 < -0.2 OR s2 > 0.2 THEN 's2:out_of_range' END, CASE WHEN s3 IS NULL OR isnan(s3) THEN 's3:missing' WHEN s3 < -0.2 OR s3 > 0.2 THEN 's3:out_of_range' END, CASE WHEN s4 IS NULL OR isnan(s4) THEN 's4:missing' WHEN s4 < -0.2 OR s4 > 0.2 THEN 's4:out_of_range' END, CASE WHEN s5 IS NULL OR isnan(s5) THEN 's5:missing' WHEN s5 < -0.2 OR s5 > 0.2 THEN 's5:out_of_range' END, CASE WHEN s6 IS NULL OR isnan(s6) THEN 's6:missing' WHEN s6 < -0.2 OR s6 > 0.2 THEN 's6:out_of_range' END], lambda e: e IS NOT NULL) AS errors FROM study_rows)
"""
