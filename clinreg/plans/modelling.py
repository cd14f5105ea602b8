"""Modelling jobs: split, fit, validate, compare, select, diagnose and persist models."""

from __future__ import annotations

import statistics
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.functions.columns import present
from clinreg.functions.poly import monomial_columns
from clinreg.operators import diagnostics as D
from clinreg.operators import evaluation as E
from clinreg.operators.models import ModelSpec, Suite, fit_suite
from clinreg.operators.splitting import SplitPlan, train_test_split as split_rows
from clinreg.session import job_dir
from clinreg.sources.model_store import ModelStore
from clinreg.sources.reports import write_table
from clinreg.sources.tables import load_labelled_table, table_path

FEATURES = presets.FEATURES
LABEL = presets.LABEL
KEY = presets.KEY
MODELS = tuple(ModelSpec(n, d) for n, d in presets.MODELS)
ORDER = tuple(m.name for m in MODELS)


@dataclass
class Run:
    split: DataFrame
    plan: SplitPlan
    suite: Suite


def split_study(
    spark: SparkSession, data_dir: str, test_share: float = presets.TEST_SHARE, seed: int = presets.SPLIT_SEED
) -> tuple[DataFrame, SplitPlan]:
    """The complete study rows split into train and test, with positions and folds."""
    df = load_labelled_table(spark, data_dir)
    return split_rows(df, KEY, FEATURES, LABEL, test_share, seed, presets.N_FOLDS)


def run_models(spark: SparkSession, data_dir: str, models=MODELS, cross_validate: bool = True, curves: bool = False) -> Run:
    """Split the study table and fit the models (with optional cross-validation and curves) in one factor pass."""
    split, plan = split_study(spark, data_dir)
    suite = fit_suite(split, plan, FEATURES, LABEL, models, cross_validate, curves, presets.CURVE_STEPS, presets.RANK_CUTOFF)
    return Run(split, plan, suite)


def train_test_split(
    spark: SparkSession, data_dir: str, test_share: float = presets.TEST_SHARE, seed: int = presets.SPLIT_SEED
) -> DataFrame:
    """Complete rows with their split, position within the split and fold (train rows)."""
    split, _ = split_study(spark, data_dir, test_share, seed)
    return split.select(F.col(KEY).alias("row_id"), "split", "pos", "fold")


def poly_features(spark: SparkSession, data_dir: str, degree: int = 2) -> DataFrame:
    """All monomials of degree 1..degree of each complete row's features, in term order."""
    df = load_labelled_table(spark, data_dir)
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & present(c)
    return df.where(complete).select(F.col(KEY).alias("row_id"), F.array(*monomial_columns(FEATURES, degree)).alias("terms"))


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares coefficients of the linear model on the train split, with its rank and row count."""
    run = run_models(spark, data_dir, (MODELS[0],), cross_validate=False)
    return run.suite.coefficients(spark).select("term_index", "term", "coef", "rank", "n_train")


def fit_polynomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least-squares coefficients of the degree-2 and degree-3 models on the train split."""
    run = run_models(spark, data_dir, MODELS[1:], cross_validate=False)
    return run.suite.coefficients(spark).select("model", "term_index", "term", "coef", "rank")


def rank_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear coefficients by absolute size (ties to feature order), with direction."""
    run = run_models(spark, data_dir, (MODELS[0],), cross_validate=False)
    fit = run.suite.fits["linear"]
    feats = sorted(range(len(FEATURES)), key=lambda i: (-abs(fit.coef[i]), i))
    rank_of = {i: r + 1 for r, i in enumerate(feats)}
    rows = [("(intercept)", float(fit.intercept), None, None)]
    rows += [(FEATURES[i], float(fit.coef[i]), rank_of[i], "up" if fit.coef[i] > 0 else "down") for i in range(len(FEATURES))]
    return spark.createDataFrame(rows, "term string, coef double, abs_rank int, direction string")


def _cv_table(spark: SparkSession, suite: Suite) -> DataFrame:
    rows = []
    for m in suite.models:
        scores = suite.cv.get(m.name, [])
        ok = [s for s in scores if s is not None]
        mean = statistics.fmean(ok) if ok else None
        std = statistics.pstdev(ok) if ok else None
        rows.append((m.name, scores, mean, std))
    return spark.createDataFrame(rows, "model string, cv_r2 array<double>, cv_mean double, cv_std double")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated R-squared per model on the train split: fold scores, mean, population spread."""
    run = run_models(spark, data_dir)
    return _cv_table(spark, run.suite)


def _curve_table(spark: SparkSession, suite: Suite) -> DataFrame:
    groups: dict[tuple[str, int], list] = {}
    for name, size, _fold, tr, va in suite.curve:
        groups.setdefault((name, size), []).append((tr, va))
    order = {m.name: i for i, m in enumerate(suite.models)}
    rows = []
    for (name, size), vals in sorted(groups.items(), key=lambda kv: (order[kv[0][0]], kv[0][1])):
        tr = [v[0] for v in vals if v[0] is not None]
        va = [v[1] for v in vals if v[1] is not None]
        rows.append((
            name, size,
            statistics.fmean(tr) if tr else None, statistics.pstdev(tr) if tr else None,
            statistics.fmean(va) if va else None, statistics.pstdev(va) if va else None,
        ))
    return spark.createDataFrame(rows, "model string, train_size long, train_mean double, train_std double, val_mean double, val_std double")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation R-squared per model at ten training sizes, averaged over the folds."""
    run = run_models(spark, data_dir, cross_validate=False, curves=True)
    return _curve_table(spark, run.suite)


def _response_curve(run: Run, points: int = 200, feature: str = "bmi") -> DataFrame:
    if feature not in FEATURES or points < 2:
        raise ValueError("feature must be a model input and points at least 2")
    """Predictions along an even grid of one feature, the others at their means (all complete rows)."""
    spark = run.split.sparkSession
    # One aggregate row: the grid ends and the other features' means.
    stats = run.split.agg(
        F.min(feature).alias("_lo"), F.max(feature).alias("_hi"), *[F.avg(c).alias(f"_m_{c}") for c in FEATURES if c != feature]
    ).collect()[0]
    lo, hi = F.lit(stats["_lo"]).cast("double"), F.lit(stats["_hi"]).cast("double")
    grid = spark.range(points).select(F.col("id").cast("int").alias("point"))
    step = (hi - lo) / F.lit(points - 1)
    x = F.when(F.col("point") == points - 1, hi).otherwise(lo + F.col("point").cast("double") * step)
    grid = grid.select("point", *[(x if c == feature else F.lit(stats[f"_m_{c}"]).cast("double")).alias(c) for c in FEATURES])
    structs = [F.struct(F.lit(m.name).alias("model"), F.lit(i).alias("_o"), run.suite.prediction(m.name).alias("prediction")) for i, m in enumerate(run.suite.models)]
    return (
        grid.select("point", F.col(feature).alias(feature), F.inline(F.array(*structs)))
        .orderBy("_o", "point")
        .select("model", "point", feature, "prediction")
    )


def response_curve(spark: SparkSession, data_dir: str, feature: str = "bmi", points: int = 200) -> DataFrame:
    """Each model's prediction along an even grid of one feature, the others at their means."""
    return _response_curve(run_models(spark, data_dir, cross_validate=False), points, feature)


def _preds(run: Run) -> DataFrame:
    return E.prediction_table(run.split, run.suite, KEY, LABEL)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R-squared, MSE, RMSE and MAE per model on the train and test splits."""
    return E.regression_metrics(_preds(run_models(spark, data_dir, cross_validate=False)))


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train minus test R-squared per model with the overfitting flag, label and grade."""
    return E.overfit_gap(E.regression_metrics(_preds(run_models(spark, data_dir, cross_validate=False))), ORDER)


def _compare(spark: SparkSession, run: Run) -> DataFrame:
    return E.compare_models(E.regression_metrics(_preds(run)), _cv_table(spark, run.suite), ORDER)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comparison row per model: split metrics, cross-validation mean and spread, and the gap."""
    return _compare(spark, run_models(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model with the highest test R-squared and the one with the lowest test RMSE."""
    compare = write_table(_compare(spark, run_models(spark, data_dir)), job_dir(spark, data_dir, "best_model") + "/comparison")
    return E.best_model(compare, ORDER)


def _residuals(run: Run) -> DataFrame:
    return D.residuals(_preds(run))


def _stored_residuals(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Test residuals for jobs that read them more than once: predicted once, written, read back."""
    return write_table(_residuals(run_models(spark, data_dir, cross_validate=False)), job_dir(spark, data_dir, job) + "/residuals")


def residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test residuals (actual minus predicted) of each model, beside the prediction."""
    res = _residuals(run_models(spark, data_dir, cross_validate=False))
    return res.select("model", "row_id", "pos", "predicted", "residual")


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test actual/predicted pairs per model with the ends of the identity line."""
    return D.actual_vs_predicted(_stored_residuals(spark, data_dir, "actual_vs_predicted"))


def residual_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's test residuals numbered in test order."""
    return D.residual_sequence(_residuals(run_models(spark, data_dir, cross_validate=False)))


def residual_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's test residuals follow a pattern along the test order."""
    return D.residual_autocorrelation(_residuals(run_models(spark, data_dir, cross_validate=False)))


def residual_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histogram of each model's test residuals with the normal curve's mean and spread."""
    return D.residual_density(_stored_residuals(spark, data_dir, "residual_density"))


def qq_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal probability plot points of each model's test residuals with the fitted line."""
    return D.qq_points(_residuals(run_models(spark, data_dir, cross_validate=False)))


def shapiro_wilk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shapiro-Wilk normality test of each model's test residuals."""
    return D.shapiro_wilk(_residuals(run_models(spark, data_dir, cross_validate=False)))


def store_for(spark: SparkSession, data_dir: str, job: str, with_deployed: bool = True) -> ModelStore:
    """The model store of one job over one source folder, optionally over the deployed models."""
    base = table_path(data_dir, "saved_models") if with_deployed else None
    return ModelStore(spark, job_dir(spark, data_dir, job) + "/models", base)


def _model_rows(run: Run, name: str) -> DataFrame:
    return run.suite.coefficients(run.split.sparkSession).where(F.col("model") == name)


def train_and_save(spark: SparkSession, data_dir: str, job: str, by: str = "r2_test") -> tuple[str, int, ModelStore]:
    """Split, fit and cross-validate the models, write their comparison and response curves under
    `job`, and save the best by `by`; return its name, new version and store."""
    out = job_dir(spark, data_dir, job)
    run = run_models(spark, data_dir)
    preds = write_table(_preds(run), f"{out}/predictions")
    compare = write_table(E.with_selection(_compare_from(spark, run, preds), ORDER, by), f"{out}/comparison")
    winner = compare.where("selected").select("model").collect()[0]["model"]
    store = store_for(spark, data_dir, job)
    version = store.publish(_model_rows(run, winner), winner)
    write_table(_response_curve(run), f"{out}/response_curve")
    return winner, version, store


def train_compare_select(spark: SparkSession, data_dir: str, by: str = "r2_test") -> DataFrame:
    """Split, fit the three models, cross-validate, compare; write the comparison and the
    response curves, and save the winner (train-split fit) under the next version.

    The winner has the highest `by` ('r2_test' by default, or 'cv_mean' to select on the
    training folds only), ties to the earlier declared model.
    """
    if by not in ("r2_test", "cv_mean"):
        raise ValueError("select by 'r2_test' or 'cv_mean'")
    train_and_save(spark, data_dir, "train_compare_select", by)
    return spark.read.parquet(job_dir(spark, data_dir, "train_compare_select") + "/comparison")


def _compare_from(spark: SparkSession, run: Run, preds: DataFrame) -> DataFrame:
    return E.compare_models(E.regression_metrics(preds), _cv_table(spark, run.suite), ORDER)


def evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on the train split; report test metrics, gap verdicts, residual normality and the
    winner; write residuals, Q-Q points, residual density, residual sequence and learning curves."""
    out = job_dir(spark, data_dir, "evaluate_models")
    run = run_models(spark, data_dir, cross_validate=False, curves=True)
    preds = write_table(_preds(run), f"{out}/predictions")
    metrics = E.regression_metrics(preds)
    gap = E.overfit_gap(metrics, ORDER)
    res = D.residuals(preds)
    write_table(res.select("model", "row_id", "pos", "predicted", "residual"), f"{out}/residuals")
    ranked = D.rank_residuals(res)
    write_table(D.qq_points(res, ranked), f"{out}/qq_points")
    write_table(D.residual_density(res), f"{out}/residual_density")
    write_table(D.residual_sequence(res), f"{out}/residual_sequence")
    write_table(_curve_table(spark, run.suite), f"{out}/learning_curve")
    sw = D.shapiro_wilk(res, ranked_residuals=ranked)
    test = metrics.where(F.col("split") == "test").select("model", F.col("r2").alias("r2_test"), F.col("rmse").alias("rmse_test"), F.col("mae").alias("mae_test"))
    joined = test.join(F.broadcast(gap.select("model", "gap", "gap_label")), "model").join(
        F.broadcast(sw.select("model", F.col("w").alias("shapiro_w"), F.col("p").alias("shapiro_p"), "normal")), "model", "left"
    )
    return E.mark_best(joined, ORDER, "r2_test", "best").select(
        "model", "r2_test", "rmse_test", "mae_test", "gap", "gap_label", "shapiro_w", "shapiro_p", "normal", "best"
    )


def save_load_model(spark: SparkSession, data_dir: str, model_name: str = "linear_refit", version: int = 1) -> DataFrame:
    """Fit the linear model, save it as (model_name, version), and return the rows read back."""
    run = run_models(spark, data_dir, (MODELS[0],), cross_validate=False)
    store = store_for(spark, data_dir, "save_load_model", with_deployed=False)
    store.save(_model_rows(run, "linear"), model_name, version)
    back = store.read().where((F.col("model_name") == model_name) & (F.col("version") == version))
    return back.select("model_name", "version", "degree", "term_index", "term", "powers", "coef").orderBy("term_index")


def load_or_train_model(spark: SparkSession, data_dir: str, model_name: str = "linear", save: bool = True) -> DataFrame:
    """The highest saved version of `model_name`, or a linear fit on the train split, saved
    as version 1 unless `save` is false."""
    store = store_for(spark, data_dir, "load_or_train_model")
    saved = store.latest(model_name).select("term_index", "term", "coef").orderBy("term_index").collect()
    if saved:
        return spark.createDataFrame([(r["term_index"], r["term"], r["coef"], "saved") for r in saved], "term_index int, term string, coef double, source string")
    run = run_models(spark, data_dir, (MODELS[0],), cross_validate=False)
    rows = _model_rows(run, "linear")
    if save:
        store.save(rows, model_name, 1)
    return rows.select(F.col("term_index").cast("int"), "term", "coef", F.lit("trained").alias("source")).orderBy("term_index")


# Reference SQL (DuckDB): positions in md5 order, the first ceil(n/5) rows as the test set,
# then five contiguous folds over the train rows, the first m mod 5 folds one row larger.
SPLIT_ASSIGNMENT_SQL = """
WITH c AS (SELECT row_id FROM study_rows WHERE age IS NOT NULL AND NOT isnan(age) AND sex IS NOT NULL AND NOT isnan(sex) AND bmi IS NOT NULL AND NOT isnan(bmi) AND bp IS NOT NULL AND NOT isnan(bp) AND s1 IS NOT NULL AND NOT isnan(s1) AND s2 IS NOT NULL AND NOT isnan(s2) AND s3 IS NOT NULL AND NOT isnan(s3) AND s4 IS NOT NULL AND NOT isnan(s4) AND s5 IS NOT NULL AND NOT isnan(s5) AND s6 IS NOT NULL AND NOT isnan(s6) AND target IS NOT NULL AND NOT isnan(target)),
o AS (
  SELECT row_id, row_number() OVER (ORDER BY md5('42:' || CAST(row_id AS VARCHAR)), row_id) - 1 AS g, count(*) OVER () AS n FROM c
),
s AS (SELECT row_id, g, n, CAST(ceil(n / 5.0) AS BIGINT) AS nt FROM o),
t AS (
  SELECT row_id, CASE WHEN g < nt THEN 'test' ELSE 'train' END AS split,
         CASE WHEN g < nt THEN g ELSE g - nt END AS pos, (n - nt) // 5 AS base, (n - nt) % 5 AS extra
  FROM s
)
SELECT row_id, split, CAST(pos AS BIGINT) AS pos,
       CAST(CASE WHEN split = 'test' THEN NULL
                 WHEN pos < extra * (base + 1) THEN pos // (base + 1) + 1
                 ELSE extra + (pos - extra * (base + 1)) // base + 1 END AS INTEGER) AS fold
FROM t
"""
