"""Profiling of a labelled numeric table: shape, moments, quantiles, histograms, box plots,
outliers and correlations.

All operators take the table and the column names; NaN is treated as missing. Results are
small tables (one row per column, bin or pair); the row-level work is aggregation passes,
including exact quantiles, which are found by distributed selection rather than a sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinreg.functions.columns import present
from clinreg.operators.comoments import comoments


def _position_table(spark, names: Sequence[str], name_col: str = "column_name") -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{name_col} string, _order int")


def cells(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Long form (key, column_name, value) of the present (non-NULL, non-NaN) values."""
    long = df.select(key, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [key], list(cols), "column_name", "value"
    )
    return long.where(present("value"))


def table_shape(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Row count (all rows, whatever their nulls) and feature count."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select("rows", F.lit(len(features)).cast("int").alias("features"))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Missing cells (NULL or NaN) per column, plus a '*' row with the total over all cells."""
    spark = df.sparkSession
    aggs = [
        F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(c) for c in cols
    ]
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    per_col = wide.selectExpr(f"stack({len(cols)}, {stack}) as (column_name, missing)")
    total = wide.select(F.lit("*").alias("column_name"), sum((F.col(c) for c in cols), F.lit(0)).alias("missing"))
    order = _position_table(spark, [*cols, "*"])
    return (
        per_col.unionByName(total)
        .join(F.broadcast(order), "column_name")
        .orderBy("_order")
        .select("column_name", F.col("missing").cast("long"))
    )


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std (NULL below 2 values), min and max of each column's present values."""
    aggs = []
    for c in cols:
        x = F.when(present(c), F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"{c}__count"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i).alias("_order"),
            F.col(f"{c}__count").alias("count"),
            F.col(f"{c}__mean").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__std")).alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__max").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return wide.select(F.inline(F.array(*structs)))


def _interpolate(values_at: dict, name: str, n: int, probs: Sequence[float]) -> list[float]:
    out = []
    for p in probs:
        h = p * (n - 1)
        k = int(h // 1)
        lo, hi = values_at[(name, k)], values_at[(name, min(k + 1, n - 1))]
        out.append(lo + (h - k) * (hi - lo))
    return out


def _refine(long: DataFrame, targets: dict, bins: int) -> None:
    """One counting pass that narrows every open bracket around its target rank.

    targets: id -> dict(column, rank, lo, hi, below, inside). Values of the bracket are cut
    into `bins` equal-width bins; the bin holding the rank becomes the new bracket, bounded by
    that bin's actual smallest and largest values, so `below` and `inside` stay exact.
    """
    spark = long.sparkSession
    open_ = {t: v for t, v in targets.items() if v["lo"] < v["hi"]}
    rows = [(t, v["column"], float(v["lo"]), float(v["hi"]), (float(v["hi"]) - float(v["lo"])) / bins) for t, v in open_.items()]
    brackets = spark.createDataFrame(rows, "tid int, column_name string, lo double, hi double, w double")
    x, lo, w = F.col("value"), F.col("lo"), F.col("w")
    hist = (
        long.join(F.broadcast(brackets), "column_name")
        .where((x >= lo) & (x <= F.col("hi")))
        .withColumn("bin", F.least(F.lit(bins - 1), F.floor((x - lo) / w).cast("int")))
        .groupBy("tid", "bin")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("vmin"), F.max("value").alias("vmax"))
        .collect()
    )
    per: dict[int, list] = {}
    for r in hist:
        per.setdefault(r["tid"], []).append(r)
    for t, v in open_.items():
        seen = v["below"]
        for r in sorted(per.get(t, []), key=lambda r: r["bin"]):
            if seen + r["n"] > v["rank"]:
                v.update(lo=r["vmin"], hi=r["vmax"], below=seen, inside=r["n"])
                break
            seen += r["n"]


def exact_quartiles(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10000,
    max_bracket: int = 100_000,
    bins: int = 256,
) -> DataFrame:
    values, _ = exact_quantile_values(df, key, cols, probs, accuracy, max_bracket, bins)
    schema = "column_name string, " + ", ".join(f"q_{i} double" for i in range(len(probs)))
    return df.sparkSession.createDataFrame([(c, *qs) for c, qs in values.items()], schema)


def exact_quantile_values(
    df: DataFrame,
    key: str,
    cols: Sequence[str],
    probs: Sequence[float] = (0.25, 0.5, 0.75),
    accuracy: int = 10000,
    max_bracket: int = 100_000,
    bins: int = 256,
    extra: Sequence = (),
) -> tuple[dict[str, list[float]], object]:
    """Exact linearly interpolated quantiles per column: (column_name, q_0, q_1, ...).

    With present values sorted v_0..v_(n-1), h = p(n-1), k = floor(h):
    q(p) = v_k + (h - k)(v_(k+1) - v_k).

    `exact_quantile_values` returns the same as a dict, with the first pass's row, which
    also carries any `extra` aggregates.

    Distributed selection without sorting the table. Mergeable quantile sketches give a value
    bracket around each needed rank (k and k+1); a pass counts the values below and inside
    each bracket. Brackets holding more than `max_bracket` values are narrowed by counting
    passes over `bins` equal-width bins (each pass shrinks them about `bins`-fold); a bracket
    of one repeated value is resolved at once. Finally only the bracket values are collected,
    so the driver receives at most `max_bracket` values per needed rank, whatever the size of
    the table, and the shuffles carry only partial counts.
    """
    spark = df.sparkSession
    clean = {c: F.when(present(c), F.col(c).cast("double")) for c in cols}
    delta = 5.0 / accuracy
    points = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-delta, delta)})
    first = df.agg(
        *[F.count(clean[c]).alias(f"n{i}") for i, c in enumerate(cols)],
        *[F.min(clean[c]).alias(f"lo{i}") for i, c in enumerate(cols)],
        *[F.max(clean[c]).alias(f"hi{i}") for i, c in enumerate(cols)],
        *[F.percentile_approx(clean[c], points, accuracy).alias(f"a{i}") for i, c in enumerate(cols)],
        *extra,
    ).collect()[0]
    n_of, targets = {}, {}
    for i, c in enumerate(cols):
        n = int(first[f"n{i}"])
        n_of[c] = n
        if n == 0:
            continue
        approx = dict(zip(points, first[f"a{i}"]))
        for p in probs:
            k = int(p * (n - 1) // 1)
            for rank in {k, min(k + 1, n - 1)}:
                if any(t["column"] == c and t["rank"] == rank for t in targets.values()):
                    continue
                lo = approx[min(1.0, max(0.0, p - delta))]
                hi = approx[min(1.0, max(0.0, p + delta))]
                targets[len(targets)] = {"column": c, "i": i, "rank": rank, "lo": lo, "hi": hi, "min": first[f"lo{i}"], "max": first[f"hi{i}"]}
    if targets:
        ids = sorted(targets)
        counts = df.agg(
            *[F.count_if(clean[targets[t]["column"]] < targets[t]["lo"]).alias(f"b{t}") for t in ids],
            *[F.count_if((clean[targets[t]["column"]] >= targets[t]["lo"]) & (clean[targets[t]["column"]] <= targets[t]["hi"])).alias(f"w{t}") for t in ids],
        ).collect()[0]
        for t in ids:
            v = targets[t]
            v["below"], v["inside"] = counts[f"b{t}"], counts[f"w{t}"]
            if not (v["below"] <= v["rank"] < v["below"] + v["inside"]):
                # The sketch missed the rank: start from the column's full range.
                v.update(lo=v["min"], hi=v["max"], below=0, inside=n_of[v["column"]])
    long = cells(df, key, cols)
    while any(v["lo"] < v["hi"] and v["inside"] > max_bracket for v in targets.values()):
        _refine(long, {t: v for t, v in targets.items() if v["inside"] > max_bracket}, bins)
    values = {}
    to_collect = [t for t, v in targets.items() if v["lo"] < v["hi"]]
    for t, v in targets.items():
        if v["lo"] == v["hi"]:
            values[(v["column"], v["rank"])] = v["lo"]
    if to_collect:
        bags = df.agg(
            *[
                F.sort_array(F.collect_list(F.when((clean[targets[t]["column"]] >= targets[t]["lo"]) & (clean[targets[t]["column"]] <= targets[t]["hi"]), clean[targets[t]["column"]]))).alias(f"v{t}")
                for t in to_collect
            ]
        ).collect()[0]
        for t in to_collect:
            v = targets[t]
            values[(v["column"], v["rank"])] = bags[f"v{t}"][v["rank"] - v["below"]]
    result = {c: _interpolate(values, c, n_of[c], probs) for c in cols if n_of.get(c, 0) > 0}
    return result, first


def approx_quartiles(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per column from mergeable sketches (rank error about 1/accuracy)."""
    aggs = [
        F.percentile_approx(F.when(present(c), F.col(c).cast("double")), [0.25, 0.5, 0.75], accuracy).alias(c)
        for c in cols
    ]
    wide = df.agg(*aggs)
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c)[0].alias("q_0"), F.col(c)[1].alias("q_1"), F.col(c)[2].alias("q_2"))
        for c in cols
    ]
    return wide.select(F.inline(F.array(*structs)))


def describe_columns(df: DataFrame, key: str, cols: Sequence[str], approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles (linear interpolation) and max per column.

    Exact quartiles share their first pass with the moments, so the table is read three
    times: sketches with moments, bracket counts, bracket values.
    """
    if not approximate:
        clean = {c: F.when(present(c), F.col(c).cast("double")) for c in cols}
        extra = [F.avg(clean[c]).alias(f"mean{i}") for i, c in enumerate(cols)]
        extra += [F.stddev_samp(clean[c]).alias(f"std{i}") for i, c in enumerate(cols)]
        qs, first = exact_quantile_values(df, key, cols, extra=extra)
        rows = []
        for i, c in enumerate(cols):
            n = int(first[f"n{i}"])
            q = qs.get(c, [None, None, None])
            rows.append((c, n, first[f"mean{i}"], first[f"std{i}"] if n >= 2 else None, first[f"lo{i}"], *q, first[f"hi{i}"]))
        return df.sparkSession.createDataFrame(
            rows,
            "column_name string, count long, mean double, std double, min double, q1 double, median double, q3 double, max double",
        )
    m = moments(df, cols)
    q = approx_quartiles(df, cols) if approximate else exact_quartiles(df, key, cols)
    return (
        m.join(F.broadcast(q), "column_name", "left")
        .orderBy("_order")
        .select(
            "column_name",
            F.col("count").cast("long"),
            "mean",
            "std",
            "min",
            F.col("q_0").alias("q1"),
            F.col("q_1").alias("median"),
            F.col("q_2").alias("q3"),
            "max",
        )
    )


def fences(quartiles: DataFrame, k: float = 1.5) -> DataFrame:
    """Interquartile fences from a (column_name, q_0, q_1, q_2) quartile table."""
    iqr = F.col("q_2") - F.col("q_0")
    return quartiles.select(
        "column_name",
        F.col("q_0").alias("q1"),
        F.col("q_1").alias("median"),
        F.col("q_2").alias("q3"),
        (F.col("q_0") - F.lit(k) * iqr).alias("lower_fence"),
        (F.col("q_2") + F.lit(k) * iqr).alias("upper_fence"),
    )


def box_stats(df: DataFrame, key: str, cols: Sequence[str], whis: float = 1.5, approximate: bool = False, quartiles: DataFrame | None = None) -> DataFrame:
    """Quartiles, fences, whisker ends and flier counts per column.

    Whiskers end at the most extreme value inside the fences and never inside the box.
    The fence table (one row per column) is broadcast to the value pass.
    """
    spark = df.sparkSession
    if quartiles is None:
        quartiles = approx_quartiles(df, cols) if approximate else exact_quartiles(df, key, cols)
    f = fences(quartiles, whis)
    joined = cells(df, key, cols).join(F.broadcast(f), "column_name")
    v, lf, uf = F.col("value"), F.col("lower_fence"), F.col("upper_fence")
    stats = joined.groupBy("column_name").agg(
        F.max(F.when(v <= uf, v)).alias("_hi_in"),
        F.min(F.when(v >= lf, v)).alias("_lo_in"),
        F.count_if((v < lf) | (v > uf)).alias("fliers"),
    )
    order = _position_table(spark, cols)
    # Both sides hold one row per column.
    out = f.join(F.broadcast(stats), "column_name", "left").join(F.broadcast(order), "column_name").orderBy("_order")
    if approximate:
        return out.select("column_name", "q1", "median", "q3", "lower_fence", "upper_fence", F.coalesce("fliers", F.lit(0)).cast("long").alias("fliers"))
    return out.select(
        "column_name", "q1", "median", "q3", "lower_fence", "upper_fence",
        F.least(F.col("q1"), F.col("_lo_in")).alias("lower_whisker"),
        F.greatest(F.col("q3"), F.col("_hi_in")).alias("upper_whisker"),
        F.coalesce("fliers", F.lit(0)).cast("long").alias("fliers"),
    )


def iqr_outliers(df: DataFrame, key: str, cols: Sequence[str], k: float = 1.5, quartiles: DataFrame | None = None) -> DataFrame:
    """Every present value strictly outside its column's fences; nothing is removed."""
    if quartiles is None:
        quartiles = exact_quartiles(df, key, cols)
    f = fences(quartiles, k).select("column_name", "lower_fence", "upper_fence")
    return (
        cells(df, key, cols)
        .join(F.broadcast(f), "column_name")
        .where((F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence")))
        .select(F.col(key).alias("row_id"), "column_name", "value", "lower_fence", "upper_fence")
    )


def iqr_outlier_counts(outliers: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Outliers per column, columns without any included with 0."""
    spark = outliers.sparkSession
    counts = outliers.groupBy("column_name").agg(F.count(F.lit(1)).alias("outliers"))
    # One row per column on both sides.
    return (
        _position_table(spark, cols)
        .join(F.broadcast(counts), "column_name", "left")
        .orderBy("_order")
        .select("column_name", F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"))
    )


def histograms(df: DataFrame, cols: Sequence[str], bins: dict[str, int] | int) -> DataFrame:
    """Equal-width histograms with empty bins kept.

    With a = min and b = max (a - 0.5, b + 0.5 when equal), edges are a + i*w. A value x is in
    bin i when edge_i <= x < edge_(i+1), and b goes to the last bin; the bin is computed from
    the division and then corrected against the exact edges.
    """
    spark = df.sparkSession
    nb = {c: (bins[c] if isinstance(bins, dict) else bins) for c in cols}
    rng = df.agg(
        *[F.min(F.when(present(c), F.col(c).cast("double"))).alias(f"{c}__a") for c in cols],
        *[F.max(F.when(present(c), F.col(c).cast("double"))).alias(f"{c}__b") for c in cols],
    )
    ranges = rng.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).alias("_order"),
                        F.lit(nb[c]).alias("bins"),
                        F.col(f"{c}__a").alias("a0"),
                        F.col(f"{c}__b").alias("b0"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    ).where(F.col("a0").isNotNull())
    ranges = (
        ranges.withColumn("a", F.when(F.col("a0") == F.col("b0"), F.col("a0") - 0.5).otherwise(F.col("a0")))
        .withColumn("b", F.when(F.col("a0") == F.col("b0"), F.col("b0") + 0.5).otherwise(F.col("b0")))
        .withColumn("w", (F.col("b") - F.col("a")) / F.col("bins"))
        .select("column_name", "_order", "bins", "a", "b", "w")
    )
    x, a, w, nbins = F.col("value"), F.col("a"), F.col("w"), F.col("bins")
    guess = F.least(F.greatest(F.floor((x - a) / w).cast("int"), F.lit(0)), nbins - 1)
    def edge(i: Column) -> Column:
        return a + i.cast("double") * w

    fixed = (
        F.when(x < edge(guess), guess - 1)
        .when((guess + 1 < nbins) & (x >= edge(guess + 1)), guess + 1)
        .otherwise(guess)
    )
    key = "__rowless"
    long = df.select(F.lit(0).alias(key), *cols).unpivot([key], list(cols), "column_name", "value").where(present("value"))
    counted = (
        long.join(F.broadcast(ranges), "column_name")
        .withColumn("bin", F.greatest(F.least(fixed, nbins - 1), F.lit(0)))
        .groupBy("column_name", "bin")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = ranges.select("column_name", "_order", "bins", "a", "b", "w", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    return (
        grid.join(counted, ["column_name", "bin"], "left")
        .select(
            "column_name",
            F.col("bin").cast("int"),
            (F.col("a") + F.col("bin").cast("double") * F.col("w")).alias("lo"),
            F.when(F.col("bin") == F.col("bins") - 1, F.col("b")).otherwise(F.col("a") + (F.col("bin") + 1).cast("double") * F.col("w")).alias("hi"),
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "_order",
        )
        .orderBy("_order", "bin")
        .drop("_order")
    )


def corr_matrix(df: DataFrame, cols: Sequence[str], lower_only: bool = False) -> DataFrame:
    """Pearson r for every ordered pair on pairwise-complete rows, or each unordered pair once.

    NULL (never an error) with fewer than two complete rows or a constant column; the
    diagonal is exactly 1 and r(a, b) = r(b, a). Co-moments come from one pass.
    """
    cm = comoments(df, cols)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if not lower_only or i > j:
                rows.append((a, b, cm.corr(min(i, j), max(i, j))))
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def label_correlations(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """(feature, _order, r, slope, intercept, x_min, x_max) of each feature against the label,
    on the rows where both are present."""
    cm = comoments(df, [*features, label])
    y = len(features)
    rows = []
    for i, f in enumerate(features):
        slope, icpt = cm.line(i, y)
        has = cm.n[i, y] > 0
        rows.append((f, i, cm.corr(i, y), slope, icpt, float(cm.lo[i, y]) if has else None, float(cm.hi[i, y]) if has else None))
    return df.sparkSession.createDataFrame(
        rows, "feature string, _order int, r double, slope double, intercept double, x_min double, x_max double"
    )


def _rank(order: list[Column]) -> Column:
    # The ranked tables have one row per feature, so an unpartitioned window is bounded.
    return F.row_number().over(Window.orderBy(*order)).cast("int")


def target_correlations(corrs: DataFrame) -> DataFrame:
    """Features ranked by signed r with the label, NULL last, ties to declaration order."""
    r = F.col("r")
    return corrs.select(
        "feature",
        "r",
        _rank([r.desc_nulls_last(), F.col("_order")]).alias("rank"),
        F.when(r > 0, "positive").when(r < 0, "negative").otherwise("none").alias("direction"),
    ).orderBy("rank")


def top_correlated(corrs: DataFrame, k_signed: int = 3, k_abs: int = 6) -> DataFrame:
    """Top k by signed r and top k by absolute r (NULL last, ties to declaration order)."""
    signed = corrs.select(F.lit("top_signed").alias("list"), _rank([F.col("r").desc_nulls_last(), F.col("_order")]).alias("rank"), "feature", "r").where(F.col("rank") <= k_signed)
    by_abs = corrs.select(F.lit("top_abs").alias("list"), _rank([F.abs("r").desc_nulls_last(), F.col("_order")]).alias("rank"), "feature", "r").where(F.col("rank") <= k_abs)
    return signed.unionByName(by_abs)


def negative_correlations(corrs: DataFrame) -> DataFrame:
    """Features with r < 0, most negative first."""
    return corrs.where(F.col("r") < 0).select("feature", "r", _rank([F.col("r").asc(), F.col("_order")]).alias("rank")).orderBy("rank")


def collinear_pairs(corr: DataFrame, features: Sequence[str], threshold: float = 0.70) -> DataFrame:
    """Unordered feature pairs (earlier feature first) with |r| >= threshold; may be empty."""
    spark = corr.sparkSession
    pos = {f: i for i, f in enumerate(features)}
    pairs = spark.createDataFrame([(a, b) for a in features for b in features if pos[a] < pos[b]], "col_a string, col_b string")
    return (
        corr.join(F.broadcast(pairs), ["col_a", "col_b"])
        .where(F.abs("r") >= threshold)
        .select(F.col("col_a").alias("feature_a"), F.col("col_b").alias("feature_b"), "r")
    )


def trend_lines(corrs: DataFrame, k: int = 6) -> DataFrame:
    """Least-squares line of the label on each of the k features with the largest |r|."""
    return (
        corrs.select("*", _rank([F.abs("r").desc_nulls_last(), F.col("_order")]).alias("rank"))
        .where(F.col("rank") <= k)
        .select("rank", "feature", "r", "slope", "intercept", "x_min", "x_max")
        .orderBy("rank")
    )
