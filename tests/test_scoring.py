from pyspark.sql import functions as F

from clinreg import presets
from clinreg.operators import scoring as S

FEATS = presets.FEATURES
# Made-up request bodies for the test, including deliberately broken ones.
FULL = '"age": 0.01, "sex": 0.05, "bmi": 0.02, "bp": -0.01, "s1": 0.0, "s2": 0.1, "s3": -0.2, "s4": 0.2, "s5": 1e-2, "s6": -0.03'


def _with(bmi_text: str) -> str:
    return "{" + FULL.replace('"bmi": 0.02', bmi_text) + "}"


CASES = [
    (None, None, ["body:not_an_object"]),
    ("", None, ["body:not_an_object"]),
    ("[1, 2]", None, ["body:not_an_object"]),
    ('"just text"', None, ["body:not_an_object"]),
    ("{" + FULL, None, ["body:not_an_object"]),
    ("{" + FULL + "}", 0.02, []),
    ("  {" + FULL + ', "extra": 5}  ', 0.02, []),
    (_with('"bmi": " 0.02 "'), 0.02, []),
    (_with('"bmi": "2e-2"'), 0.02, []),
    (_with('"BMI": 0.02'), None, ["bmi:missing"]),
    (_with('"bmi": null'), None, ["bmi:missing"]),
    (_with('"bmi": NaN'), None, ["bmi:not_a_number"]),
    (_with('"bmi": Infinity'), None, ["bmi:not_a_number"]),
    (_with('"bmi": Infinity, "m": {"bmi": 1}'), None, ["bmi:not_a_number"]),
    (_with('"bmi": -Infinity, "note": "bmi: 5"'), None, ["bmi:not_a_number"]),
    (_with('"m": {"bmi": Infinity}, "bmi": 1e999'), None, ["bmi:out_of_range"]),
    (_with('"bmi": true'), None, ["bmi:not_a_number"]),
    (_with('"bmi": "n/a"'), None, ["bmi:not_a_number"]),
    (_with('"bmi": [0.1]'), None, ["bmi:not_a_number"]),
    (_with('"bmi": {"v": 0.1}'), None, ["bmi:not_a_number"]),
    (_with('"bmi": 0.20001'), None, ["bmi:out_of_range"]),
    (_with('"bmi": 1e400'), None, ["bmi:out_of_range"]),
    (_with('"bmi": -1E+999'), None, ["bmi:out_of_range"]),
    (_with('"bmi": "Infinity"'), None, ["bmi:not_a_number"]),
    (_with('"bmi": -0.2'), -0.2, []),
    ("\n\t{" + FULL + "}\r\n", 0.02, []),
    ("{" + FULL + "} xyz", None, ["body:not_an_object"]),
    ("{" + FULL + "}{" + FULL + "}", None, ["body:not_an_object"]),
    ("{" + FULL + "},{" + FULL + "}", None, ["body:not_an_object"]),
    ("{" + FULL + "}}", None, ["body:not_an_object"]),
    ("{" + FULL.replace('"', "'") + "}", None, ["body:not_an_object"]),
    ("{}", None, [f"{f}:missing" for f in FEATS]),
]


def test_parse_requests_reasons(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _, _) in enumerate(CASES)], "request_id long, body string")
    got = {r.request_id: r for r in S.parse_requests(df, "body", FEATS, ["request_id"]).collect()}
    for i, (_, bmi, errors) in enumerate(CASES):
        assert list(got[i].errors) == errors, CASES[i][0]
        assert got[i].bmi == bmi, CASES[i][0]
    assert got[5].s5 == 0.01 and got[5].s3 == -0.2


def test_parse_never_fails_on_large_bodies(spark):
    big = "{" + FULL + ', "note": "' + "x" * 40000 + '"}'
    df = spark.createDataFrame([(1, big), (2, big[:20000])], "request_id long, body string")
    got = {r.request_id: list(r.errors) for r in S.parse_requests(df, "body", FEATS, ["request_id"]).collect()}
    assert got == {1: [], 2: ["body:not_an_object"]}


def test_service_rounds_before_banding(spark):
    df = spark.createDataFrame([(99.996, []), (400.0, []), (50.0, ["x:missing"])], "raw double, errors array<string>")
    s = S.service_scores(F.col("errors"), F.col("raw"), presets.RISK_CUTS, presets.RISK_LEVELS, presets.RISK_ADVICE)
    got = [tuple(r) for r in df.select(s["prediction"], s["level"], s["accepted"]).collect()]
    assert got == [(100.0, "Moderado", True), (400.0, "Muy Alto", True), (None, None, False)]


def test_copied_model_rows_count_once(spark):
    import datetime as dt

    rows = [("m", 1, 1, dt.datetime(2025, 1, 1), 10, 0, "(intercept)", [0, 0], 1.0), ("m", 1, 1, dt.datetime(2025, 1, 1), 10, 1, "a", [1, 0], 2.0)]
    schema = "model_name string, version int, degree int, saved_at timestamp, n_train long, term_index int, term string, powers array<int>, coef double"
    models = spark.createDataFrame(rows * 2000, schema)
    version, terms = S.latest_model_terms(models, "m")
    assert version == 1 and terms == [([0, 0], 1.0), ([1, 0], 2.0)]
