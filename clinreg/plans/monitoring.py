"""Jobs that watch a deployed model: its callers, its inputs, its patients and its accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.functions.columns import present
from clinreg.functions.poly import polynomial_of
from clinreg.operators import labels as L
from clinreg.operators import scoring as S
from clinreg.operators import transforms as T
from clinreg.operators.drift import column_drift
from clinreg.operators.evaluation import r2_expr
from clinreg.operators.group_quantiles import group_quantiles
from clinreg.plans.requests import parse_score_requests
from clinreg.plans.visits import model_inputs, valid_distinct_visits, visits
from clinreg.sources.tables import load_labelled_table, read_table

FEATURES = presets.FEATURES
#: Seconds after which a caller gives up waiting for an answer.
PATIENCE = 10


def request_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client, how long requests take to arrive; late ones and those of fast clocks are counted.

    Every delivery counts. Deliveries that arrive before they were sent (skewed clocks) take no
    part in the mean, median, 95th percentile and maximum. A null client is one of its own.
    """
    late_by = F.unix_micros("received_at") - F.unix_micros("sent_at")
    rows = read_table(spark, data_dir, "score_requests").select("client_id", late_by.alias("micros"))
    rows = rows.withColumn("delay", F.when(F.col("micros") >= 0, F.col("micros") / 1e6))
    counts = rows.groupBy("client_id").agg(
        F.count("*").alias("deliveries"), F.count_if(F.col("micros") > PATIENCE * 1_000_000).alias("late"), F.count_if(F.col("micros") < 0).alias("skewed"),
        F.avg("delay").alias("mean_delay"), F.max("delay").alias("max_delay"),
    )
    quantiles = group_quantiles(rows, "client_id", "delay", (0.5, 0.95)).withColumnRenamed("client_id", "client")
    joined = counts.join(quantiles, F.col("client_id").eqNullSafe(F.col("client")), "left")
    return joined.select("client_id", "deliveries", "late", "skewed", "mean_delay", F.col("q0").alias("median_delay"), F.col("q1").alias("p95_delay"), "max_delay")


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature, how far callers' values have moved from the study table that models learn from."""
    lo, hi = presets.NORMALISED_BOUNDS
    study = load_labelled_table(spark, data_dir).select(*(F.when(F.col(f).between(lo, hi), F.col(f)).alias(f) for f in FEATURES))
    names = {"column_name": "feature", "n_before": "n_study", "n_after": "n_request", "mean_before": "study_mean", "mean_after": "request_mean"}
    return column_drift(study, parse_score_requests(spark, data_dir), FEATURES).withColumnsRenamed(names)


def scored_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid visits, each once, with their raw columns, the deployed model's `prediction` and its `level`."""
    _, terms = S.latest_model_terms(read_table(spark, data_dir, "saved_models"), "linear")
    valid = valid_distinct_visits(spark, data_dir).withColumn("_x", F.struct(*model_inputs()))
    prediction = T.clamp(polynomial_of(terms, [F.col(f"_x.{f}") for f in FEATURES]), *presets.LABEL_RANGE)
    scored = valid.withColumn("prediction", prediction).drop("_x")
    return scored.withColumn("level", T.band("prediction", presets.RISK_CUTS, presets.RISK_LEVELS))


def with_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored visits with their current `outcome`, null where none is known yet."""
    known = L.current_labels(L.usable_followups(read_table(spark, data_dir, "followups"), visits(spark, data_dir)))
    outcome = F.when(present("progression"), F.col("progression")).alias("outcome")
    return scored_visits(spark, data_dir).join(known.select("visit_id", outcome), "visit_id", "left")


def patient_risk_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's latest prediction and level beside those of the visit before.

    Each task passes on at most two visits of a patient, so patients with very many visits
    don't gather in one.
    """
    scored = scored_visits(spark, data_dir).select("patient_id", "visit_id", "visit_ts", "prediction", "level")
    place = F.row_number().over(Window.partitionBy("patient_id").orderBy(F.desc("visit_ts"), F.desc("visit_id")))
    latest = scored.withColumn("place", place).where("place <= 2")
    pick = lambda at, c: F.max(F.when(F.col("place") == at, F.col(c)))
    two = latest.groupBy("patient_id").agg(
        *(pick(1, c).alias(c) for c in ("visit_id", "visit_ts", "prediction", "level")), pick(2, "prediction").alias("previous_prediction"), pick(2, "level").alias("previous_level")
    )
    height = lambda c: F.array_position(F.array(*map(F.lit, presets.RISK_LEVELS)), F.col(c))
    counts = scored.groupBy("patient_id").agg(F.count("*").alias("visits"))
    return counts.join(two, "patient_id").select(
        "patient_id", "visits", "visit_id", "visit_ts", "prediction", "level", "previous_prediction", "previous_level",
        (F.col("prediction") - F.col("previous_prediction")).alias("change"), (height("level") > height("previous_level")).alias("worsened"),
    )


def deployed_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the visits, how close the deployed model's predictions came to the outcomes."""
    e = F.col("outcome") - F.col("prediction")
    month = F.trunc(F.col("visit_ts").cast("date"), "month").alias("month")
    sums = with_outcomes(spark, data_dir).groupBy(month).agg(
        F.count("*").alias("scored"), F.count("outcome").alias("labelled"), F.avg(e).alias("bias"), F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"), F.var_pop("outcome").alias("spread"), F.sum(F.col("outcome") * F.col("outcome")).alias("squares"),
    )
    n = F.col("labelled")
    return sums.select("month", "scored", n, "bias", "mae", F.sqrt("mse").alias("rmse"), r2_expr(F.col("mse") * n, F.col("spread") * n, n, F.col("squares")).alias("r2"))


def accuracy_by_patient_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deployed model's errors by sex, site and clinical band, beside those over all visits.

    A patient is counted once per group, by way of one row per group and patient, so that large
    groups are spread over many tasks.
    """
    bands = {"bmi": presets.BMI_BANDS, "bp": presets.BP_BANDS, "glucose": presets.GLUCOSE_BANDS}
    groups = {"all": F.lit("all"), "sex": F.col("sex"), "site": F.col("site_code")}
    groups |= {name: T.closed_bands("s6" if name == "glucose" else name, spec) for name, spec in bands.items()}
    height = lambda c: F.array_position(F.array(*map(F.lit, presets.RISK_LEVELS)), T.band(c, presets.RISK_CUTS, presets.RISK_LEVELS))
    rows = with_outcomes(spark, data_dir).where(F.col("outcome").isNotNull()).withColumns({"e": F.col("outcome") - F.col("prediction"), "up": height("outcome") - height("prediction")})
    named = F.array(*(F.struct(F.lit(name).alias("grouping"), value.alias("group")) for name, value in groups.items()))
    long = rows.select("patient_id", "e", "up", F.inline(named))
    sums = {"visits": F.count("*"), "e": F.sum("e"), "abs": F.sum(F.abs("e")), "sq": F.sum(F.col("e") * F.col("e")), "right": F.count_if(F.col("up") == 0), "low": F.count_if(F.col("up") > 0)}
    each = long.groupBy("grouping", "group", "patient_id").agg(*(s.alias(name) for name, s in sums.items()))
    total = each.groupBy("grouping", "group").agg(F.count("*").alias("patients"), *(F.sum(name).alias(name) for name in sums))
    n = F.col("visits")
    return total.select(
        "grouping", "group", "visits", "patients", (F.col("e") / n).alias("bias"), (F.col("abs") / n).alias("mae"), F.sqrt(F.col("sq") / n).alias("rmse"), (F.col("right") / n).alias("right_level"), (F.col("low") / n).alias("too_low")
    )


def pending_outcome_ranges(spark: SparkSession, data_dir: str, share: float = 0.9) -> DataFrame:
    """A range around each prediction without an outcome that held for `share` of past visits.

    Ranges come from the errors on visits with the same predicted level and a known outcome.
    """
    rows = with_outcomes(spark, data_dir)
    errors = rows.where(F.col("outcome").isNotNull()).select("level", (F.col("outcome") - F.col("prediction")).alias("e"))
    edge = round((1 - share) / 2, 12)
    # One row per level.
    learned = errors.groupBy("level").agg(F.count("*").alias("n")).join(group_quantiles(errors, "level", "e", (edge, 1 - edge)), "level")
    pending = rows.where(F.col("outcome").isNull()).join(F.broadcast(learned), "level", "left")
    low, high = (F.col("prediction") + F.col(q) for q in ("q0", "q1"))
    return pending.select("visit_id", "prediction", "level", low.alias("low"), high.alias("high"), F.coalesce("n", F.lit(0)).cast("long").alias("calibrated_on"))
