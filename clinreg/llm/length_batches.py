"""Batches of similar length with the least padding.

A global histogram of lengths is cut into buckets by dynamic programming, so that padding
every sequence to its bucket's length wastes least. Each bucket is filled into batches that
hold a fixed number of tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinreg.llm.positions import numbered


def best_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """Upper bounds of at most `buckets` buckets of lengths, with the least total padding."""
    lengths = sorted(counts)
    if not lengths:
        return []
    n, before = len(lengths), np.concatenate([[0.0], np.cumsum([counts[k] for k in lengths], dtype=float)])
    cost, cuts = np.full((buckets + 1, n + 1), np.inf), np.zeros((buckets + 1, n + 1), int)
    cost[:, 0] = 0
    for b in range(1, buckets + 1):
        for end in range(1, n + 1):
            padded = cost[b - 1, :end] + (before[end] - before[:end]) * lengths[end - 1]
            cuts[b, end] = int(padded.argmin())
            cost[b, end] = padded[cuts[b, end]]
    bounds, end = [], n
    for b in range(buckets, 0, -1):
        if end:
            bounds.append(lengths[end - 1])
            end = cuts[b, end]
    return bounds[::-1]


def pack(docs: DataFrame, key: str = "doc_id", text: str = "text", longest: int = 4096, budget: int = 65536, buckets: int = 8, step: int = 32, order: tuple[Column, Column] | None = None) -> DataFrame:
    """One row per sequence: key, piece, start, length, padded_length, batch and place.

    A token is a byte of UTF-8, as byte-level models read text. Texts over `longest` tokens
    are cut into pieces that follow each other, so nothing is lost; null and empty texts are
    one sequence of length 0. Bucket lengths are multiples of `step`. A batch is named by its
    bucket's length and a number, and holds at most `budget` tokens, padding included. Rows
    with a null key are packed too.

    Batches are filled in an order fixed by a hash of the key or, if `order` names a part of
    the documents and a place in it, neither null, by part and place.
    """
    part, at = order or (F.lit(0), F.lit(0))
    size = docs.select(F.col(key).alias("key"), part.alias("part"), at.alias("at"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("size"))
    last = F.greatest(F.ceil(F.col("size") / longest) - 1, F.lit(0))
    pieces = size.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece")).withColumn("start", F.col("piece") * longest)
    pieces = pieces.withColumn("length", F.least(F.col("size") - F.col("start"), F.lit(longest)))
    cell = F.greatest(F.ceil(F.col("length") / step), F.lit(1)) * step
    bounds = best_bounds(dict(pieces.groupBy(cell).count().collect()), buckets)
    padded = F.lit(max(bounds, default=step))
    for bound in reversed(bounds):
        padded = F.when(F.col("length") <= bound, F.lit(bound)).otherwise(padded)
    rows = pieces.withColumns({"padded_length": padded.cast("long"), "order": F.struct("at", "key", "piece")})
    room = F.greatest(F.floor(F.lit(budget) / F.col("padded_length")), F.lit(1))
    placed = numbered(rows, "padded_length", "order", "position", piece=F.col("part") if order else None).withColumns({"number": F.floor(F.col("position") / room), "place": F.col("position") % room})
    batch = F.concat_ws("-", "padded_length", "number").alias("batch")
    return placed.select(F.col("key").alias(key), "piece", "start", "length", "padded_length", batch, "place")
