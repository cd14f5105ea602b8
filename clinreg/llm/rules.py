"""Quality rules: documents whose text statistics are outliers among their like.

Per language and source, a minimum-covariance-determinant estimate finds the mean and
covariance of the most concentrated three quarters of the documents. A document far from it
in Mahalanobis distance is rejected, however common such documents are.
"""

from __future__ import annotations

from itertools import combinations_with_replacement as pairs
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Transformed statistics and the least spread that each is taken to have.
SPREAD = {"log_word_length": 0.12, "symbols": 0.04, "repeated_lines": 0.25, "repeated_words": 0.08, "capitals": 0.06}
AXES = range(len(SPREAD))
#: Documents of a group that estimates are made of, as a share.
CORE = 0.75


def bound_once(value: Column, use) -> Column:
    """`use(value)` with `value` evaluated once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words inside runs of three words that occur twice or more in the same text."""

    def among(runs: Column) -> Column:
        def covered(order: Column) -> Column:
            again = F.filter(order, lambda x, i: (F.get(order, i - 1)["h"] == x["h"]) | (F.get(order, i + 1)["h"] == x["h"]))
            return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        order = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), 0).otherwise(bound_once(order, lambda o: F.coalesce(covered(o), F.lit(0))))

    def runs_of(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 3, 0).otherwise(bound_once(runs, among))

    return runs_of(words)


def statistics(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", to: str = "_stats") -> DataFrame:
    """Add a struct of counts, transformed statistics, base_failed and group to every row.

    Null counts as the empty text. `base_failed` marks texts under 50 words and texts of which
    over half the words lie in repeated runs of three.
    """
    whole = F.coalesce(F.col(text), F.lit(""))

    def counts(t: Column) -> Column:
        def from_words(w: Column) -> Column:
            size = F.length(t)
            lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(WORD))
            return F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                (size - F.length(F.regexp_replace(t, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
                bound_once(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
                repeated_words(w).cast("long").alias("n_repeat_words"),
                (size - F.length(F.regexp_replace(t, r"\p{Lu}+", ""))).cast("long").alias("n_capitals"),
            )

        return bound_once(F.regexp_extract_all(t, F.lit(WORD), F.lit(0)), from_words)

    def described(c: Column) -> Column:
        n = F.greatest(c["n_words"], F.lit(1)).cast("double")
        return F.struct(
            *(c[name].alias(name) for name in BASE),
            F.log((c["word_chars"] + 1) / n).alias("log_word_length"),
            F.log1p(c["n_symbols"] / n).alias("symbols"),
            F.log1p(c["n_dup_lines"].cast("double")).alias("repeated_lines"),
            (c["n_repeat_words"] / n).alias("repeated_words"),
            (c["n_capitals"] / (c["word_chars"] + 1)).alias("capitals"),
            ((c["n_words"] < 50) | (100 * c["n_repeat_words"] > 50 * c["n_words"])).alias("base_failed"),
            F.concat(F.coalesce(F.concat(F.lit("="), F.col(lang).cast("string")), F.lit("")), F.lit("\n")).alias("lang"),
            F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
        )

    return docs.withColumn(to, bound_once(bound_once(whole, counts), described))


def distance(mean: list[Column], factor: dict[tuple[int, int], Column], x: list[Column]) -> Column:
    """Squared Mahalanobis distance by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i in AXES:
        rest = x[i] - mean[i]
        for j in range(i):
            rest = rest - factor[i, j] * solved[j]
        solved.append(rest / factor[i, i])
    return sum(s * s for s in solved)


def moments(rows: DataFrame) -> DataFrame:
    """Per pool: mean (m0, …) and the lower Cholesky factor (l00, l10, …) of the covariance.

    Every axis has its least spread added, so the factor always exists.
    """
    names = list(SPREAD)
    covariances = [F.covar_pop(names[j], names[i]).alias(f"c{i}{j}") for j, i in pairs(AXES, 2)]
    found = rows.groupBy("pool").agg(*(F.avg(c).alias(f"m{i}") for i, c in enumerate(names)), *covariances)
    for i in AXES:
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (SPREAD[names[i]] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l{j}{j}"))
    return found.select("pool", *(f"m{i}" for i in AXES), *(f"l{i}{j}" for i in AXES for j in range(i + 1)))


def apart(rows: DataFrame, shape: DataFrame, values: list[Column]) -> DataFrame:
    """Add each row's squared distance from its pool's estimate, null where there is none."""
    factor = {(i, j): F.col(f"l{i}{j}") for i in AXES for j in range(i + 1)}
    joined = rows.join(shape, "pool", "left")
    return joined.withColumn("apart", distance([F.col(f"m{i}") for i in AXES], factor, values))


def chi_square(share: float, freedom: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's approximation)."""
    step = 2 / (9 * freedom)
    return freedom * (1 - step + NormalDist().inv_cdf(share) * step**0.5) ** 3


def fit(stats: DataFrame, column: str = "_stats", least_rows: int = 100, steps: int = 3) -> DataFrame:
    """Estimates per language and source, from rows with a struct made by `statistics`.

    Texts that fail the base rules take no part. Groups under `least_rows` rows are judged
    together with their language's other small groups. Starting from medians, each
    concentration step keeps the nearest three quarters of a pool and estimates anew. Each
    step's estimates, one row per pool, are checkpointed.
    """
    rows = stats.where(~F.col(f"{column}.base_failed")).select(f"{column}.lang", f"{column}.source", *(f"{column}.{c}" for c in SPREAD))
    sizes = rows.groupBy("lang", "source").count()
    pools = sizes.select("lang", "source", F.when(F.col("count") < least_rows, F.col("lang")).otherwise(F.concat("lang", "source")).alias("pool")).checkpoint()
    rows = rows.join(pools, ["lang", "source"])
    names, values = list(SPREAD), [F.col(c) for c in SPREAD]
    middle = rows.groupBy("pool").agg(*(F.percentile_approx(c, 0.5, 1000).alias(f"m{i}") for i, c in enumerate(names)))
    shape = middle.select("*", *(F.lit(SPREAD[names[i]] if i == j else 0.0).alias(f"l{i}{j}") for i in AXES for j in range(i + 1))).checkpoint()
    for _ in range(steps):
        near = apart(rows, shape, values)
        edge = near.groupBy("pool").agg(F.percentile_approx("apart", CORE, 1000).alias("edge")).checkpoint()
        shape = moments(near.join(edge, "pool").where(F.col("apart") <= F.col("edge")).select("pool", *names)).checkpoint()
    scale = apart(rows, shape, values).groupBy("pool").agg(F.greatest(F.percentile_approx("apart", 0.5, 1000) / chi_square(0.5, len(SPREAD)), F.lit(1.0)).alias("scale"))
    return pools.join(shape.join(scale, "pool"), "pool").checkpoint()


def judge(stats: DataFrame, shapes: DataFrame, column: str = "_stats", to: str = "_kept", beyond: float = 1e-9) -> DataFrame:
    """Add whether each row is kept: false if it fails the base rules or is an outlier.

    An outlier lies further out than all but a share `beyond` of normal data would. Rows
    whose group has no estimate are kept if they pass the base rules.
    """
    edge = chi_square(1 - beyond, len(SPREAD))
    known = shapes.withColumnsRenamed({c: f"_{c}" for c in shapes.columns})
    joined = stats.join(known, (F.col(f"{column}.lang") == F.col("_lang")) & (F.col(f"{column}.source") == F.col("_source")), "left")
    factor = {(i, j): F.col(f"_l{i}{j}") for i in AXES for j in range(i + 1)}
    far = distance([F.col(f"_m{i}") for i in AXES], factor, [F.col(f"{column}.{c}") for c in SPREAD]) / F.col("_scale")
    kept = F.when(F.col(f"{column}.base_failed"), False).otherwise(F.coalesce(far <= edge, F.lit(True)))
    return joined.withColumn(to, kept).drop(*known.columns)
