"""Plan-shape checks: scoring stays a narrow JVM projection; row-level windows are partitioned;
filters and column pruning reach the Parquet scan."""

from clinreg import presets
from clinreg.operators.splitting import train_test_split
from clinreg.plans import deployed, visits
from clinreg.sources.tables import load_labelled_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_has_no_exchange_or_python(spark, small_dir):
    for df in (deployed.score_records(spark, small_dir), visits.score_visits_raw(spark, small_dir), visits.score_visits_via_api(spark, small_dir)):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "Python" not in plan and "ArrowEval" not in plan


def test_split_windows_are_partitioned(spark, small_dir):
    split, _ = train_test_split(load_labelled_table(spark, small_dir), "row_id", presets.FEATURES, "target")
    plan = split._jdf.queryExecution().executedPlan().toString()
    row_windows = [line for line in plan.splitlines() if "row_number()" in line]
    assert row_windows and all("windowspecdefinition(_b" in line for line in row_windows)


def test_prediction_prunes_columns(spark, small_dir):
    spark.conf.set("spark.sql.debug.maxToStringFields", "100")
    plan = _plan(deployed.predict_saved_model(spark, small_dir))
    read = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert read.startswith("struct<row_id:bigint,age:double") and "target" not in read


def test_model_filter_reaches_the_scan(spark, small_dir):
    from clinreg.sources.tables import read_table
    from pyspark.sql import functions as F

    df = read_table(spark, small_dir, "saved_models").where(F.col("model_name") == "linear")
    assert "PushedFilters: [IsNotNull(model_name), EqualTo(model_name,linear)]" in _plan(df)
