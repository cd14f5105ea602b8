"""Scoring: decode JSON requests with per-value reasons, load deployed models, predict,
round, band and describe.

Every step is a narrow projection with JVM-side expressions; a bad body yields errors on
its own row and never fails the job. A model is read once into a literal-coefficient
expression (its size is bounded by its number of terms).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinreg.functions.columns import error_list, round_half_even
from clinreg.functions.poly import polynomial_column
from clinreg.operators.transforms import band, describe_level

# A decimal number with optional sign, fraction and exponent (the whole text).
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def bind_once(value: Column, body) -> Column:
    """Evaluate `value` once and pass it to `body` as a lambda variable.

    The optimizer may copy an expression into every place that references it (for instance
    when it pushes an inferred filter below a projection); a lambda-bound value is computed
    once per evaluation of the enclosing expression whatever the number of references.
    """
    return F.transform(F.array(value), body)[0]


def parse_json_features(body: Column, features: Sequence[str], lo: float, hi: float) -> Column:
    """A struct of the accepted feature values (NULL unless accepted) and `errors`.

    Keys must match exactly. A value is accepted when it is a JSON number, or a string that
    is a decimal number after trimming white space, and is finite and within [lo, hi].
    Reasons: 'body:not_an_object' (NULL, empty, malformed, truncated or non-object body);
    per feature 'F:missing' (absent or null), 'F:not_a_number' (NaN/Infinity tokens,
    booleans, objects, arrays, other strings) and 'F:out_of_range'.
    """
    # Read as an array's only element, a body can't have anything after its object.
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in features]))
    in_list = lambda text: F.from_json(F.concat(F.lit("["), text, F.lit("]")), schema, options)
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}
    trimmed = F.btrim(body, F.lit(" \t\r\n"))

    def test_value(f: str, raw: Column) -> Column:
        # The JSON reader renders a non-finite number token as the quoted text "Infinity" (a
        # JSON string would arrive unquoted), both for the Infinity token and for a number too
        # large for a double. Only then, the body is read again with `true` for the token: the
        # value changes if it was one.
        def verdict(t: Column) -> Column:
            infinite = t.isin('"Infinity"', '"-Infinity"')
            number_token = in_list(F.regexp_replace(body, r"[+-]?\bInf(inity)?\b|[+-]?\bINF\b", "true"))[0][f].isin('"Infinity"', '"-Infinity"')
            num = t.rlike(NUMBER_PATTERN) | F.when(infinite, number_token).otherwise(F.lit(False))
            return F.struct(raw.isNull().alias("null"), num.alias("num"), t.try_cast("double").alias("v"))

        return bind_once(F.btrim(raw, F.lit(" \t\n\x0b\f\r")), verdict)

    def assemble(z: Column) -> Column:
        obj = z["obj"]
        values, checks = [], []
        for f in features:
            v, num = z[f]["v"], z[f]["num"]
            ok = num & v.isNotNull() & ~F.isnan(v) & (v >= lo) & (v <= hi)
            values.append(F.when(obj & ok, v).alias(f))
            checks.append(
                F.when(z[f]["null"], F.lit(f"{f}:missing"))
                .when(~num, F.lit(f"{f}:not_a_number"))
                .when(~ok, F.lit(f"{f}:out_of_range"))
            )
        errors = F.when(~obj, F.array(F.lit("body:not_an_object"))).otherwise(error_list(checks))
        return F.struct(*values, errors.alias("errors"))

    def tested(found: Column) -> Column:
        j = F.get(found, F.lit(0))
        whole = trimmed.startswith("{") & trimmed.endswith("}") & (F.size(found) == 1) & j.isNotNull()
        obj = F.coalesce(whole, F.lit(False))
        return bind_once(F.struct(obj.alias("obj"), *[test_value(f, j[f]).alias(f) for f in features]), assemble)

    return bind_once(in_list(body), tested)


def parse_requests(df: DataFrame, body_col: str, features: Sequence[str], keep: Sequence[str], lo: float = -0.2, hi: float = 0.2) -> DataFrame:
    """`keep` columns, the typed features (NULL unless accepted) and the list of reasons."""
    parsed = df.select(*keep, parse_json_features(F.col(body_col), features, lo, hi).alias("_p"))
    return parsed.select(*keep, *[F.col(f"_p.{f}").alias(f) for f in features], F.col("_p.errors").alias("errors"))


def model_terms(saved_models: DataFrame, model_name: str, version: int) -> list[tuple[list[int], float]]:
    """[(powers, coef), ...] of one saved version of a model, in term order.

    Copied term rows count once, so what is collected is bounded by the model's size.
    """
    named = saved_models.where((F.col("model_name") == model_name) & (F.col("version") == version))
    rows = named.select("term_index", "powers", "coef").dropDuplicates(["term_index"]).collect()
    return [(list(r["powers"]), float(r["coef"])) for r in sorted(rows, key=lambda r: r["term_index"])]


def latest_model_terms(saved_models: DataFrame, model_name: str) -> tuple[int, list[tuple[list[int], float]]]:
    """(version, [(powers, coef), ...]) of the highest saved version of a model.

    Reads only that model's rows (the filter reaches the Parquet scan).
    """
    named = saved_models.where(F.col("model_name") == model_name)
    top = named.agg(F.max("version").alias("v")).collect()[0]["v"]
    if top is None:
        raise LookupError(f"no saved model named {model_name!r}")
    return int(top), model_terms(named, model_name, top)


def model_prediction(terms: Sequence[tuple[Sequence[int], float]], features: Sequence[str]) -> Column:
    """A loaded model's prediction over the feature columns (literal coefficients, no UDF)."""
    return polynomial_column(terms, features)


def banded(prediction: Column, cuts: Sequence[float], levels: Sequence[str], advice: Mapping[str, str]) -> tuple[Column, Column]:
    """The progression level of a prediction and the advice text of that level."""
    level = band(prediction, cuts, levels)
    return level, describe_level(level, advice)


def service_scores(
    errors: Column,
    raw_prediction: Column,
    cuts: Sequence[float],
    levels: Sequence[str],
    advice: Mapping[str, str],
    digits: int = 2,
) -> Column:
    """Scoring-service rules as one bound struct (accepted, prediction, level, description).

    Rows without errors get the prediction rounded half-even to `digits` and banded on the
    rounded value; others get NULLs. Every intermediate value is computed once.
    """

    def with_level(accepted: Column, pred: Column) -> Column:
        return bind_once(
            band(pred, cuts, levels),
            lambda lv: F.struct(accepted.alias("accepted"), pred.alias("prediction"), lv.alias("level"), describe_level(lv, advice).alias("description")),
        )

    def rounded(z: Column) -> Column:
        accepted = F.size(z["e"]) == 0
        return bind_once(F.when(accepted, round_half_even(z["r"], digits)), lambda pred: with_level(accepted, pred))

    return bind_once(F.struct(errors.alias("e"), raw_prediction.alias("r")), rounded)
