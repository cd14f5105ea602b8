from pyspark.sql import functions as F

from clinreg import presets
from clinreg.operators import transforms as T


def _col(spark, values, typ="double"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {typ}")


def test_risk_band_boundaries(spark):
    df = _col(spark, [99.99, 100.0, 175.0, 250.0, None, float("nan")])
    got = [r[0] for r in df.orderBy("i").select(T.band("x", presets.RISK_CUTS, presets.RISK_LEVELS)).collect()]
    assert got == ["Bajo", "Moderado", "Alto", "Muy Alto", None, None]


def test_advice_texts_differ_per_level(spark):
    df = spark.createDataFrame([(lv,) for lv in presets.RISK_LEVELS] + [(None,)], "level string")
    got = [r[0] for r in df.select(T.describe_level(F.col("level"), presets.RISK_ADVICE)).collect()]
    assert len(set(got[:4])) == 4 and all(got[:4]) and got[4] is None


def test_clinical_band_closedness(spark):
    bmi = _col(spark, [18.4, 18.5, 25.0, 30.0, None])
    assert [r[0] for r in bmi.orderBy("i").select(T.closed_bands("x", presets.BMI_BANDS)).collect()] == [
        "underweight", "normal", "overweight", "obese", None]
    bp = _col(spark, [69.0, 70.0, 100.0, 120.0, 121.0])
    assert [r[0] for r in bp.orderBy("i").select(T.closed_bands("x", presets.BP_BANDS)).collect()] == [
        "low", "normal", "normal", "elevated", "high"]
    glu = _col(spark, [99.0, 100.0, 126.0])
    assert [r[0] for r in glu.orderBy("i").select(T.closed_bands("x", presets.GLUCOSE_BANDS)).collect()] == [
        "normal", "prediabetes", "diabetic range"]


def test_clamp_keeps_null(spark):
    df = _col(spark, [10.0, 400.0, None, 100.0])
    assert [r[0] for r in df.orderBy("i").select(T.clamp("x", 25.0, 346.0)).collect()] == [25.0, 346.0, None, 100.0]


def test_encode_binary_exact_match(spark):
    df = _col(spark, ["Hombre", "hombre", " Hombre", "H", "", None, "Mujer"], "string")
    got = [r[0] for r in df.orderBy("i").select(T.encode_binary("x", "Hombre", 0.051, -0.044)).collect()]
    assert got == [0.051, -0.044, -0.044, -0.044, -0.044, None, -0.044]


def test_validate_ranges_lists_all_violations(spark):
    feats = ("a", "b", "c")
    df = spark.createDataFrame([(1, -0.2, 0.2, 0.0), (2, 0.20001, None, float("nan")), (3, -5.0, 0.1, 0.3)], "k int, a double, b double, c double")
    got = {r.k: (list(r.errors), r.valid) for r in T.validate_ranges(df, "k", feats).collect()}
    assert got[1] == ([], True)
    assert got[2] == (["a:out_of_range", "b:missing", "c:missing"], False)
    assert got[3] == (["a:out_of_range", "c:out_of_range"], False)


def test_raw_domain_errors_in_feature_order(spark):
    cols = ", ".join(f"{f} double" if f != "sex" else "sex string" for f in presets.FEATURES)
    ok = [49.0, "Mujer", 26.4, 95.0, 189.0, 115.0, 50.0, 4.1, 4.6, 91.0]
    bad = [120.0, "mujer", None, 95.0, 189.0, 115.0, 50.0, 4.1, 4.6, float("nan")]
    edge = [18.0, "Hombre", 50.0, 140.0, 300.0, 250.0, 100.0, 10.0, 6.5, 200.0]
    df = spark.createDataFrame([(1, *ok), (2, *bad), (3, *edge)], f"k int, {cols}")
    got = {r.k: list(r.errors) for r in T.validate_raw_domain(df, "k", presets.RAW_DOMAINS, presets.FEATURES, "sex", presets.SEX_ALLOWED).collect()}
    assert got[1] == [] and got[3] == []
    assert got[2] == ["age:out_of_range", "sex:not_allowed", "bmi:missing", "s6:missing"]


def test_normalize_column_rounds_half_even_on_five_digits(spark):
    df = spark.createDataFrame([(1, 49.0), (2, None), (3, float("nan"))], "k int, age double")
    got = [r[0] for r in df.orderBy("k").select(T.normalize_column("age", 48.5, 13.1, 0.0476, 5)).collect()]
    assert got == [0.00182, None, None]


def test_form_defaults_normalise_to_fixture_values(spark):
    raw = {"age": 49, "bmi": 26.4, "bp": 95, "s1": 189, "s2": 115, "s3": 50, "s4": 4.1, "s5": 4.6, "s6": 91}
    expected = {"age": 0.00182, "bmi": 0.0, "bp": 0.00138, "s1": -0.00014, "s2": -0.00063, "s3": 0.00074, "s4": 0.00111, "s5": -0.00366, "s6": -0.00124}
    df = spark.createDataFrame([tuple(float(raw[c]) for c in presets.SCALING)], ", ".join(f"{c} double" for c in presets.SCALING)).withColumn("k", F.lit(1))
    got = T.normalize_fixed(df, "k", presets.SCALING, presets.SCALE_FACTOR, 5).first().asDict()
    for c, v in expected.items():
        assert got[c] == v, c
