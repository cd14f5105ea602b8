"""How far the values of a table have moved from those of another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinreg.functions.columns import present


def column_drift(before: DataFrame, after: DataFrame, cols: Sequence[str], scale: float = 1000.0) -> DataFrame:
    """(column_name, n_before, n_after, mean_before, mean_after, ks) for columns of both tables.

    `ks` is the largest difference between the two distribution functions, of values rounded
    half-even to 1/`scale`. Only counts per rounded value are shuffled and put in order, so that
    no task sees a column's rows; null and NaN are left out. A side without values has a null
    mean and makes `ks` null.
    """

    def side(df: DataFrame, is_after: bool) -> DataFrame:
        long = df.select(*(F.col(c).cast("double").alias(c) for c in cols)).unpivot([], list(cols), "column_name", "value")
        return long.where(present("value")).withColumn("is_after", F.lit(is_after))

    both = side(before, False).union(side(after, True))
    of = lambda is_after: F.when(F.col("is_after") == is_after, F.col("value"))
    counts = both.groupBy("column_name", F.rint(F.col("value") * scale).alias("at")).agg(
        *(f(of(s)).alias(f"{name}{int(s)}") for s in (False, True) for name, f in (("n", F.count), ("sum", F.sum)))
    )
    upto = Window.partitionBy("column_name").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("column_name")
    shares = [F.sum(f"n{s}").over(upto) / F.nullif(F.sum(f"n{s}").over(whole), F.lit(0)) for s in (0, 1)]
    gaps = counts.withColumn("gap", F.abs(shares[0] - shares[1]))
    found = gaps.groupBy("column_name").agg(*(F.sum(f"{name}{s}").alias(f"{name}{s}") for name in ("n", "sum") for s in (0, 1)), F.max("gap").alias("ks"))
    # One row per column on both sides.
    names = before.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], "column_name string, position int")
    out = names.join(F.broadcast(found), "column_name", "left").orderBy("position")
    n = [F.coalesce(f"n{s}", F.lit(0)).cast("long") for s in (0, 1)]
    return out.select("column_name", n[0].alias("n_before"), n[1].alias("n_after"), *((F.col(f"sum{s}") / F.nullif(F.col(f"n{s}"), F.lit(0))).alias(a) for s, a in ((0, "mean_before"), (1, "mean_after"))), "ks")
