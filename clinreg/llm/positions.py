"""Exact positions of rows within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, key: str, to: str, pieces: int = 256, piece: Column | None = None) -> DataFrame:
    """Add each row's position within its group, from 0, in an order fixed by a hash of `key`.

    A group is numbered in `pieces` parts; the parts' sizes give where each part begins. For an
    order of its own, the caller names the part of each row in `piece`: parts follow each other
    by its value, and rows within a part by `key`. `group` and `piece` must not be null. Rows
    with equal keys follow each other.
    """
    cut = rows.withColumn("_piece", F.pmod(F.xxhash64(F.lit("piece"), key), F.lit(pieces)) if piece is None else piece)
    sizes = cut.groupBy(group, "_piece").count()
    earlier = Window.partitionBy(group).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(group, "_piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_begin"))
    inside = F.row_number().over(Window.partitionBy(group, "_piece").orderBy(key))
    return cut.withColumn("_at", inside).join(begins, [group, "_piece"]).withColumn(to, F.col("_begin") + F.col("_at") - 1).drop("_piece", "_at", "_begin")
