"""Batch jobs over JSON scoring requests: decode, validate, score, band and summarise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinreg import presets
from clinreg.functions.poly import polynomial_of
from clinreg.operators import scoring as S
from clinreg.session import job_dir
from clinreg.sources.model_store import available_models
from clinreg.sources.tables import read_table, table_path

FEATURES = presets.FEATURES
INPUT_TYPE = "struct<" + ",".join(f"{f}:double" for f in FEATURES) + ">"


def parse_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request body decoded into the ten typed features with the reasons for every rejected value."""
    req = read_table(spark, data_dir, "score_requests")
    lo, hi = presets.NORMALISED_BOUNDS
    return S.parse_requests(req, "body", FEATURES, ["request_id", "received_at"], lo, hi)


def validation_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per rejection reason (a row with several reasons counts under each)."""
    parsed = parse_score_requests(spark, data_dir)
    return parsed.select(F.explode("errors").alias("error")).groupBy("error").agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "error")


def score_request_rows(requests: DataFrame, terms: Sequence[tuple[Sequence[int], float]]) -> DataFrame:
    """Score decoded requests with a loaded model: one output row per input row.

    Decoding, prediction, rounding and banding form one bound expression, so filters and
    joins downstream never re-run the JSON decoding.
    """
    lo, hi = presets.NORMALISED_BOUNDS
    def score(p):
        raw = polynomial_of(terms, [p[f] for f in FEATURES])
        scored = S.service_scores(p["errors"], raw, presets.RISK_CUTS, presets.RISK_LEVELS, presets.RISK_ADVICE)
        return S.bind_once(
            scored,
            lambda z: F.struct(
                p["errors"].alias("errors"),
                z["accepted"].alias("accepted"),
                z["prediction"].alias("prediction"),
                z["level"].alias("level"),
                z["description"].alias("description"),
                F.when(z["accepted"], F.struct(*[p[f].alias(f) for f in FEATURES])).cast(INPUT_TYPE).alias("input"),
            ),
        )

    row = S.bind_once(S.parse_json_features(F.col("body"), FEATURES, lo, hi), score)
    return requests.select("request_id", "received_at", "client_id", row.alias("_s")).select(
        "request_id", "received_at", "client_id", "_s.accepted", "_s.errors", "_s.prediction", "_s.level", "_s.description", "_s.input"
    )


def score_requests_batch(spark: SparkSession, data_dir: str, model_name: str = "linear", store_dir: str | None = None) -> DataFrame:
    """Score every request with a deployed model, or one of the store in `store_dir` (read once); write one table whose
    partition accepted=false is the quarantine of rejected rows with their reasons; return it."""
    out = job_dir(spark, data_dir, "score_requests_batch")
    _, terms = S.latest_model_terms(available_models(spark, data_dir, store_dir), model_name)
    scored = score_request_rows(read_table(spark, data_dir, "score_requests"), terms)
    scored.write.mode("overwrite").partitionBy("accepted").parquet(out)
    return spark.read.schema(scored.schema).parquet(out).select(*scored.columns)


def score_by_version_in_force(spark: SparkSession, data_dir: str, model_name: str = "linear") -> DataFrame:
    """Each request scored by the version that was newest when it arrived, beside today's newest.

    Of versions saved at the same time the highest counts. Each body is decoded once. Versions
    are few, so their times and coefficients are part of the expression.
    """
    models = read_table(spark, data_dir, "saved_models").where(F.col("model_name") == model_name)
    saved = sorted((r.saved_at, r.version) for r in models.groupBy("version").agg(F.unix_micros(F.min("saved_at")).alias("saved_at")).collect())
    terms = {version: S.model_terms(models, model_name, version) for _, version in saved}
    lo, hi = presets.NORMALISED_BOUNDS
    arrived, version = F.unix_micros("received_at"), F.lit(None).cast("int")
    for since, number in saved:
        version = F.when(arrived >= since, F.lit(number)).otherwise(version)

    def score(p):
        xs = [p[f] for f in FEATURES]
        then = F.lit(None).cast("double")
        for number, own in terms.items():
            then = F.when(version == number, polynomial_of(own, xs)).otherwise(then)
        rules = lambda raw: S.service_scores(p["errors"], raw, presets.RISK_CUTS, presets.RISK_LEVELS, presets.RISK_ADVICE)
        return F.struct(rules(then).alias("then"), rules(polynomial_of(terms[max(terms)], xs)).alias("now"))

    row = S.bind_once(S.parse_json_features(F.col("body"), FEATURES, lo, hi), score)
    scored = read_table(spark, data_dir, "score_requests").select("request_id", "received_at", version.alias("version"), row.alias("_s"))
    return scored.select(
        "request_id", "received_at", "_s.now.accepted", "version", "_s.then.prediction", "_s.then.level",
        F.col("_s.now.prediction").alias("current_prediction"), F.col("_s.now.level").alias("current_level"), (F.col("_s.then.level") != F.col("_s.now.level")).alias("level_changed"),
    )


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    _, terms = S.latest_model_terms(read_table(spark, data_dir, "saved_models"), "linear")
    return score_request_rows(read_table(spark, data_dir, "score_requests"), terms)


def risk_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows per level, all four levels, with each level's share."""
    levels = spark.createDataFrame([(i + 1, lv) for i, lv in enumerate(presets.RISK_LEVELS)], "position int, level string")
    counts = _scored(spark, data_dir).where("accepted").groupBy("level").agg(F.count(F.lit(1)).alias("rows"))
    # Four rows, so the unpartitioned window for the total is bounded.
    total = F.sum("rows").over(Window.partitionBy())
    return (
        F.broadcast(levels)
        .join(counts, "level", "left")
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))
        .select("position", "level", "rows", F.when(total > 0, F.col("rows") / total).alias("share"))
        .orderBy("position")
    )


def client_scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client: rows, distinct request ids, accepted, rejected and the mean accepted prediction.

    Distinct ids are counted by first collapsing (client, request) pairs, which combines
    repeats map-side, so one busy client does not hold all its ids in one task.
    """
    scored = _scored(spark, data_dir)
    per_req = scored.groupBy("client_id", "request_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("accepted").alias("acc"),
        F.sum(F.when(F.col("accepted"), F.col("prediction"))).alias("psum"),
        F.count(F.when(F.col("accepted"), F.col("prediction"))).alias("pn"),
    )
    agg = per_req.groupBy("client_id").agg(
        F.sum("n").alias("requests"),
        F.count(F.lit(1)).alias("distinct_requests"),
        F.sum("acc").alias("accepted"),
        F.sum("psum").alias("psum"),
        F.sum("pn").alias("pn"),
    )
    return agg.select(
        "client_id",
        F.col("requests").cast("long"),
        F.col("distinct_requests").cast("long"),
        F.col("accepted").cast("long"),
        (F.col("requests") - F.col("accepted")).cast("long").alias("rejected"),
        F.when(F.col("pn") > 0, F.col("psum") / F.col("pn")).alias("mean_prediction"),
    ).orderBy(F.asc_nulls_first("client_id"))


def score_requests_stream(spark: SparkSession, data_dir: str, model_name: str = "linear", store_dir: str | None = None) -> DataFrame:
    """Score the request files as a stream until all available input is processed; return all
    committed rows. A rerun resumes from the checkpoint."""
    from clinreg.streaming.score_stream import read_sink, start_scoring

    out = job_dir(spark, data_dir, "score_requests_stream")
    _, terms = S.latest_model_terms(available_models(spark, data_dir, store_dir), model_name)
    # In braces the name is a pattern, so that the table may be one file or a folder of files.
    source = table_path(data_dir, "{score_requests}")
    start_scoring(spark, source, out, terms, score_request_rows).awaitTermination()
    schema = score_request_rows(read_table(spark, data_dir, "score_requests"), terms).schema
    return read_sink(spark, out, schema)
