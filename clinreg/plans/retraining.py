"""Jobs that refit the models, explain the linear one, and put a better one to use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.functions.poly import polynomial_column, term_name, term_powers
from clinreg.operators import evaluation as E
from clinreg.operators import lsq
from clinreg.operators import scoring as S
from clinreg.operators.inference import coefficient_intervals, lasso_path as penalised_path
from clinreg.operators.models import fit_suite
from clinreg.operators.splitting import train_test_split
from clinreg.plans import modelling
from clinreg.plans.requests import score_request_rows
from clinreg.plans.visits import prepare_training_table
from clinreg.session import job_dir
from clinreg.sources.reports import write_table
from clinreg.sources.tables import read_table

FEATURES, LABEL = presets.FEATURES, presets.LABEL


def _split_factors(spark: SparkSession, data_dir: str):
    """The split's sizes and one factor of [1, features, label] for the train and the test rows."""
    split, plan = modelling.split_study(spark, data_dir)
    factors = lsq.interval_factors(split, (F.col("split") == "test").cast("int"), FEATURES, LABEL, 1)
    return plan, factors


def coefficient_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard error, 95 % interval and variance inflation of each coefficient of the linear model."""
    plan, factors = _split_factors(spark, data_dir)
    names = ["(intercept)", *(term_name(p, FEATURES) for p in term_powers(len(FEATURES), 1))]
    found = coefficient_intervals(factors[0][1], plan.m, cutoff=presets.RANK_CUTOFF) if plan.m else []
    rows = [(i, name, *values) for i, (name, values) in enumerate(zip(names, found))]
    return spark.createDataFrame(rows, "term_index int, term string, coef double, std_error double, ci_low double, ci_high double, significant boolean, vif double")


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the linear model as a penalty on their size falls, with R-squared of each step."""
    plan, factors = _split_factors(spark, data_dir)
    test = factors[1][1] if 1 in factors else factors[0][1][:0] if factors else None
    rows = penalised_path(factors[0][1], plan.m, test, plan.n_test) if plan.m else []
    return spark.createDataFrame(rows, "step int, penalty double, coefs array<double>, features int, r2_train double, r2_test double")


def train_and_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and compare the models, save the best, and score every request with the saved one."""
    winner, version, store = modelling.train_and_save(spark, data_dir, "train_and_score_requests")
    terms = S.model_terms(store.read(), winner, version)
    scored = score_request_rows(read_table(spark, data_dir, "score_requests"), terms)
    return scored.select("request_id", "received_at", "accepted", "errors", F.lit(winner).alias("model"), "prediction", "level")


def retrain_on_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the models on visits with known outcomes and compare them with the deployed one.

    All are tested on the same held-out visits. If a refitted model is best, it is saved as the
    next version of its name; the deployed one stays if it is at least as good.
    """
    table = prepare_training_table(spark, data_dir)
    split, plan = train_test_split(table, "row_id", FEATURES, LABEL, presets.TEST_SHARE, presets.SPLIT_SEED, presets.N_FOLDS)
    _, deployed = S.latest_model_terms(read_table(spark, data_dir, "saved_models"), "linear")
    contenders = {"deployed": polynomial_column(deployed, FEATURES)}
    suite = None
    if plan.m:
        suite = fit_suite(split, plan, FEATURES, LABEL, modelling.MODELS, cross_validate=False, cutoff=presets.RANK_CUTOFF)
        contenders |= {m.name: suite.prediction(m.name) for m in modelling.MODELS}
    order = tuple(contenders)
    each = F.array(*(F.struct(F.lit(name).alias("model"), F.lit(i).alias("model_order"), p.alias("prediction")) for i, (name, p) in enumerate(contenders.items())))
    tested = split.where(F.col("split") == "test").select("split", F.col(LABEL).alias("y"), F.inline(each))
    scores = E.regression_metrics(tested).select("model", F.col("n").alias("n_test"), F.col("r2").alias("r2_test"), F.col("rmse").alias("rmse_test"), F.col("mae").alias("mae_test"))
    result = write_table(E.mark_best(scores, order, "r2_test", "selected"), job_dir(spark, data_dir, "retrain_on_outcomes") + "/comparison")
    best = result.where("selected").first()
    if suite and best and best.model != "deployed":
        store = modelling.store_for(spark, data_dir, "retrain_on_outcomes")
        store.publish(suite.coefficients(spark).where(F.col("model") == best.model), best.model)
    return result.withColumnRenamed("model", "contender")
