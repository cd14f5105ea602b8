"""Repeatable train/test split of exact size, positions and cross-validation folds.

Rows are ordered by (md5(seed ':' key) as lower-case hex text, key). The hex digest is
uniform, so its leading digits bucket the rows evenly: positions are a row number inside
each bucket plus the rows of all earlier buckets. Everything is a deterministic function
of the input rows (no dependence on partitioning), so a recomputed or retried task gets
the same split, and one hot key value cannot exist because the key is unique.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinreg.functions.columns import present


@dataclass(frozen=True)
class SplitPlan:
    """Sizes of a split: n complete rows, n_test test rows, m train rows and fold bounds."""

    n: int
    n_test: int
    fold_bounds: tuple[int, ...]

    @property
    def m(self) -> int:
        return self.n - self.n_test

    def fold_rows(self, f: int) -> tuple[int, int]:
        """Train positions [start, end) of fold f (1-based)."""
        return self.fold_bounds[f - 1], self.fold_bounds[f]


def fold_bounds(m: int, k: int) -> tuple[int, ...]:
    """Contiguous folds; the first m mod k folds get one extra row."""
    base, extra = divmod(m, k)
    bounds = [0]
    for f in range(k):
        bounds.append(bounds[-1] + base + (1 if f < extra else 0))
    return tuple(bounds)


def plan_split(n: int, test_share: float, k: int) -> SplitPlan:
    share = Fraction(str(test_share))
    n_test = -((-n * share.numerator) // share.denominator)
    return SplitPlan(n, n_test, fold_bounds(n - n_test, k))


def complete_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows whose features and label are all present (not NULL, not NaN)."""
    cond = F.lit(True)
    for c in (*features, label):
        cond = cond & present(c)
    return df.where(cond)


def order_key(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _fold_expr(pos: Column, bounds: Sequence[int]) -> Column:
    out = None
    for f in range(1, len(bounds)):
        cond = pos < F.lit(bounds[f])
        out = F.when(cond, F.lit(f)) if out is None else out.when(cond, F.lit(f))
    return out


def train_test_split(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    test_share: float = 0.2,
    seed: int = 42,
    k: int = 5,
) -> tuple[DataFrame, SplitPlan]:
    """Complete rows with `split` ('train'/'test'), `pos` within the split and `fold` (train only).

    The first ceil(test_share * n) rows in hash order are the test set. One count finds n;
    bucket offsets are computed in Spark over at most 16^digits bucket rows and broadcast.
    """
    comp = complete_rows(df, features, label).select(key, *features, label)
    n = comp.count()
    plan = plan_split(n, test_share, k)
    digits = max(1, min(5, math.ceil(math.log(max(n, 1) / 200_000, 16)) if n > 200_000 else 1))
    keyed = comp.withColumn("_k", order_key(key, seed)).withColumn(
        "_b", F.conv(F.substring("_k", 1, digits), 16, 10).cast("int")
    )
    counts = keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket (at most 16^digits), so the unpartitioned window is bounded.
    offsets = counts.select(
        "_b", F.coalesce(F.sum("_n").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
    )
    numbered = keyed.withColumn("_rn", F.row_number().over(Window.partitionBy("_b").orderBy("_k", key)))
    gpos = (F.col("_off") + F.col("_rn") - 1).cast("long")
    out = (
        numbered.join(F.broadcast(offsets), "_b")
        .withColumn("_g", gpos)
        .select(
            key,
            F.when(F.col("_g") < plan.n_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
            F.when(F.col("_g") < plan.n_test, F.col("_g")).otherwise(F.col("_g") - plan.n_test).alias("pos"),
            *features,
            label,
        )
    )
    out = out.withColumn(
        "fold", F.when(F.col("split") == "train", _fold_expr(F.col("pos"), plan.fold_bounds)).cast("int")
    )
    return out, plan
