"""Exact quantiles of every group of a table, whatever the size of a group.

Values are first counted, then dealt over buckets that keep their order. The bucket counts tell
which buckets hold the ranks that the quantiles need; only those are put in order, one task per
group and bucket, so a group with a third of all rows is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets for each doubling of a value's distance from 0, and the distance where they begin.
PER_OCTAVE, SMALLEST = 256, 1e-6


def bucket_of(value: Column) -> Column:
    """A whole number that never falls as the value rises."""
    return (F.signum(value) * F.floor(F.log2(1 + F.abs(value) / SMALLEST) * PER_OCTAVE)).cast("long")


def group_quantiles(rows: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """(group, q0, q1, …): linearly interpolated quantiles of each group's present values.

    With a group's values sorted v_0 … v_(n-1), h = p(n-1) and k = floor(h), q(p) is
    v_k + (h - k)(v_(k+1) - v_k). Null is a group like any other. Groups without a value that is
    neither null nor NaN are left out.
    """
    x = F.col(value).cast("double")
    counted = rows.where(x.isNotNull() & ~F.isnan(x)).groupBy(F.struct(F.col(group).alias("name")).alias("g"), x.alias("x")).agg(F.count("*").alias("n"))
    counted = counted.withColumn("b", bucket_of(F.col("x")))
    earlier = Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    sizes = counted.groupBy("g", "b").agg(F.sum("n").alias("size"))
    sizes = sizes.select("g", "b", "size", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(Window.partitionBy("g")).alias("total"))

    places = [F.lit(p) * (F.col("total") - 1) for p in probs]
    ranks = [(F.floor(h), F.least(F.floor(h) + 1, F.col("total") - 1)) for h in places]
    holds = lambda rank, low, high: (rank >= low) & (rank < high)
    needed = F.lit(False)
    for pair in ranks:
        for rank in pair:
            needed = needed | holds(rank, F.col("before"), F.col("before") + F.col("size"))
    inside = Window.partitionBy("g", "b").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)
    found = counted.join(sizes.where(needed), ["g", "b"]).withColumn("upto", F.col("before") + F.sum("n").over(inside))
    at = lambda rank: F.max(F.when(holds(rank, F.col("upto") - F.col("n"), F.col("upto")), F.col("x")))
    picked = found.groupBy("g", "total").agg(*(at(rank).alias(f"v{i}{j}") for i, pair in enumerate(ranks) for j, rank in enumerate(pair)))
    between = [F.col(f"v{i}0") + (h - F.floor(h)) * (F.col(f"v{i}1") - F.col(f"v{i}0")) for i, h in enumerate(places)]
    return picked.select(F.col("g.name").alias(group), *(q.alias(f"q{i}") for i, q in enumerate(between)))
