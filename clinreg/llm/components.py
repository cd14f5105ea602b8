"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Links per partition between rounds, so that small graphs don't leave many tiny files.
PARTITION = 100_000


def smallest_reachable(links: DataFrame, checked_every: int = 2) -> DataFrame:
    """(node, component) for every node of some links (a, b): the smallest node reachable.

    Alternating star operations shorten all paths at once, so the number of rounds grows with
    the logarithm of a component's size. Rounds are checkpointed. Direction, repeats and
    links of a node with itself don't matter; the ends must not be null.
    """
    small, large = F.least("a", "b"), F.greatest("a", "b")
    edges = links.where("a <> b").select(large.alias("a"), small.alias("b")).distinct().checkpoint()
    mark, before = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first(), None
    while mark != before:
        parts = 1 + mark[0] // PARTITION
        edges = edges.coalesce(parts)
        for _ in range(checked_every):
            both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
            least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
            hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct().coalesce(parts)
            lower = hung.groupBy("a").agg(F.min("b").alias("least"))
            edges = hung.join(lower, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(lower).distinct()
            edges = edges.coalesce(parts).checkpoint()
        before, mark = mark, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def forest(left: list, right: list) -> list[int]:
    """Which of some links (left[i], right[i]) join parts that earlier ones leave apart."""
    parent: dict = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    needed = []
    for i, (x, y) in enumerate(zip(left, right)):
        a, b = root(x), root(y)
        if a != b:
            parent[max(a, b)] = min(a, b)
            needed.append(i)
    return needed
