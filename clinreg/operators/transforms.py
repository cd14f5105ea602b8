"""Row-level transforms: packing, validation, encoding, normalisation, clamping and banding.

Everything here is a narrow projection (no shuffle) except the operators that count each
visit once, which de-duplicate on the visit key with a map-side combine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinreg.functions.columns import error_list, first_match, present, round_half_even


def clean_double(c: str | Column) -> Column:
    """A double with NaN turned into NULL."""
    x = (F.col(c) if isinstance(c, str) else c).cast("double")
    return F.when(~F.isnan(x), x)


def feature_vectors(df: DataFrame, key: str, features: Sequence[str], label: str) -> DataFrame:
    """(key, features array<double> in fixed order, label); missing values are NULL elements."""
    return df.select(
        F.col(key),
        F.array(*[clean_double(c) for c in features]).alias("features"),
        clean_double(label).alias("label"),
    )


def range_errors(features: Sequence[str], lo: float, hi: float) -> Column:
    """'F:missing' for NULL/NaN and 'F:out_of_range' outside [lo, hi], in feature order."""
    checks = []
    for f in features:
        x = F.col(f).cast("double")
        checks.append(
            F.when(~present(x), F.lit(f"{f}:missing")).when((x < lo) | (x > hi), F.lit(f"{f}:out_of_range"))
        )
    return error_list(checks)


def validate_ranges(df: DataFrame, key: str, features: Sequence[str], lo: float = -0.2, hi: float = 0.2) -> DataFrame:
    """Per row: every violation of presence and inclusive bounds, and whether there are none."""
    return df.select(F.col(key), range_errors(features, lo, hi).alias("errors")).withColumn("valid", F.size("errors") == 0)


def raw_domain_errors(
    domains: Mapping[str, tuple[float, float]],
    order: Sequence[str],
    category_col: str,
    allowed: Sequence[str],
) -> Column:
    """Errors of a raw record: 'F:missing', 'F:out_of_range' and '<category>:not_allowed'.

    Categories are compared exactly: case, blanks and other spellings fail.
    """
    checks = []
    for f in order:
        if f == category_col:
            s = F.col(f)
            checks.append(F.when(s.isNull(), F.lit(f"{f}:missing")).when(~s.isin(*allowed), F.lit(f"{f}:not_allowed")))
        else:
            lo, hi = domains[f]
            x = F.col(f).cast("double")
            checks.append(
                F.when(~present(x), F.lit(f"{f}:missing")).when((x < lo) | (x > hi), F.lit(f"{f}:out_of_range"))
            )
    return error_list(checks)


def validate_raw_domain(
    df: DataFrame,
    key: str,
    domains: Mapping[str, tuple[float, float]],
    order: Sequence[str],
    category_col: str,
    allowed: Sequence[str],
) -> DataFrame:
    """Per raw record: all domain violations in feature order, and whether there are none."""
    return df.select(
        F.col(key), raw_domain_errors(domains, order, category_col, allowed).alias("errors")
    ).withColumn("valid", F.size("errors") == 0)


def encode_binary(c: str | Column, positive: str, on: float, off: float) -> Column:
    """`on` for exactly `positive`, `off` for any other string, NULL for NULL."""
    s = F.col(c) if isinstance(c, str) else c
    return F.when(s.isNull(), F.lit(None).cast("double")).when(s == F.lit(positive), F.lit(on)).otherwise(F.lit(off))


def normalize_column(c: str | Column, mean: float, std: float, factor: float, digits: int | None) -> Column:
    """(x - mean) / std * factor, evaluated in that order, optionally rounded half-even."""
    x = clean_double(c)
    v = (x - F.lit(mean)) / F.lit(std) * F.lit(factor)
    return round_half_even(v, digits) if digits is not None else v


def normalize_fixed(
    df: DataFrame, key: str, scaling: Mapping[str, tuple[float, float]], factor: float, digits: int | None = 5
) -> DataFrame:
    """The scaled columns with a fixed (mean, std) preset; no domain or range check."""
    return df.select(
        F.col(key), *[normalize_column(c, m, s, factor, digits).alias(c) for c, (m, s) in scaling.items()]
    )


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key when rows equal in the key are copies (map-side combined)."""
    return df.dropDuplicates([key])


def fit_scaler(valid_rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, mean, population std and factor 1/sqrt(n) of each column, over the given rows.

    Rows should already be validated and counted once; one aggregation pass.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in cols:
        aggs += [F.avg(clean_double(c)).alias(f"{c}__mean"), F.stddev_pop(clean_double(c)).alias(f"{c}__std")]
    wide = valid_rows.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col("n").cast("long").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.when(F.col("n") > 0, F.lit(1.0) / F.sqrt(F.col("n").cast("double"))).alias("factor"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*structs)))


def clamp(c: str | Column, lo: float, hi: float) -> Column:
    """Limit to [lo, hi]; NULL stays NULL (greatest/least alone would turn NULL into a bound)."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x < lo, F.lit(lo)).when(x > hi, F.lit(hi)).otherwise(x)


def band(c: str | Column, cuts: Sequence[float], levels: Sequence[str]) -> Column:
    """levels[i] for the first cut the value is below; the last level otherwise; NULL for NULL."""
    x = F.col(c) if isinstance(c, str) else c
    cases = [(x.isNull() | F.isnan(x), F.lit(None).cast("string"))]
    cases += [(x < cut, F.lit(level)) for cut, level in zip(cuts, levels)]
    return first_match(cases, F.lit(levels[len(cuts)]))


def describe_level(level: Column, advice: Mapping[str, str]) -> Column:
    """Advice text of a level (a literal map lookup; NULL level gives NULL)."""
    m = F.create_map(*[x for k, v in advice.items() for x in (F.lit(k), F.lit(v))])
    return F.element_at(m, level)


def closed_bands(c: str | Column, spec) -> Column:
    """Bands with per-cut closedness: spec = (((cut, closed_right, label), ...), last_label)."""
    x = F.col(c) if isinstance(c, str) else c
    cuts, last = spec
    cases = [(x.isNull() | F.isnan(x), F.lit(None).cast("string"))]
    for cut, closed, label in cuts:
        cases.append(((x <= cut) if closed else (x < cut), F.lit(label)))
    return first_match(cases, F.lit(last))


def record_summary(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    raw_text: Mapping[str, Column],
    normalised: Mapping[str, Column],
) -> DataFrame:
    """One row per record and variable: position, raw value as text, normalised value."""
    structs = [
        F.struct(
            F.lit(v).alias("variable"),
            F.lit(i + 1).alias("position"),
            raw_text[v].alias("raw_text"),
            normalised[v].cast("double").alias("normalised"),
        )
        for i, v in enumerate(order)
    ]
    return df.select(F.col(key), F.inline(F.array(*structs)))


def quality_report(
    distinct_rows: DataFrame,
    order: Sequence[str],
    domains: Mapping[str, tuple[float, float]],
    category_col: str,
    allowed: Sequence[str],
    by: str | None = None,
) -> DataFrame:
    """Per column: rows, missing, out-of-domain count and observed range, in one aggregation.

    With `by`, per value of that column, and with each value's share of all missing and
    out-of-domain entries as error_share (null if there are none).
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for f in order:
        if f == category_col:
            s = F.col(f)
            aggs += [
                F.count_if(s.isNull()).alias(f"{f}__missing"),
                F.count_if(s.isNotNull() & ~s.isin(*allowed)).alias(f"{f}__ood"),
                F.lit(None).cast("double").alias(f"{f}__min"),
                F.lit(None).cast("double").alias(f"{f}__max"),
            ]
        else:
            lo, hi = domains[f]
            x = clean_double(f)
            aggs += [
                F.count_if(x.isNull()).alias(f"{f}__missing"),
                F.count_if((x < lo) | (x > hi)).alias(f"{f}__ood"),
                F.min(x).alias(f"{f}__min"),
                F.max(x).alias(f"{f}__max"),
            ]
    wide = distinct_rows.groupBy(*([by] if by else [])).agg(*aggs)
    structs = [
        F.struct(
            F.lit(f).alias("column_name"),
            F.col("rows").cast("long").alias("rows"),
            F.col(f"{f}__missing").cast("long").alias("missing"),
            F.col(f"{f}__ood").cast("long").alias("out_of_domain"),
            F.col(f"{f}__min").alias("min_value"),
            F.col(f"{f}__max").alias("max_value"),
        )
        for f in order
    ]
    if by is None:
        return wide.select(F.inline(F.array(*structs)))
    errors = sum(F.col(f"{f}__missing") + F.col(f"{f}__ood") for f in order)
    # One row per value of `by`, so the unpartitioned window for the total is small.
    total = F.sum("errors").over(Window.partitionBy())
    shared = wide.withColumn("errors", errors).withColumn("error_share", F.when(total > 0, F.col("errors") / total))
    return shared.select(by, "error_share", F.inline(F.array(*structs))).select(by, "column_name", "rows", "missing", "out_of_domain", "min_value", "max_value", "error_share")
