"""Mixing sources to target weights by exact fair splitting of blocks.

Each source's documents form blocks, and each block gets a slot. A binary tree splits the slots
between sources: of the first m slots of a node, its lighter child has m times its share of the
node's weight, rounded. The sum of roundings never grows with the number of slots: each source
is always less than two blocks away from its target, and less than one with up to three
sources. A block's slot follows from its number and its source's path in the tree alone.
"""

from __future__ import annotations

import heapq
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinreg.llm.positions import numbered

#: Sum of the weights as whole numbers.
WHOLE = 1 << 30


def whole_weights(weights: dict[str, float]) -> dict[str, int]:
    """Weights as whole numbers that sum to about WHOLE; those without a weight share a thousandth."""
    without = [s for s, w in weights.items() if not w > 0]
    total = sum(w for w in weights.values() if w > 0)
    rest = (total or 1.0) / 999 / max(1, len(without))
    exact = {s: w if w > 0 else rest for s, w in weights.items()}
    total = sum(exact.values())
    return {s: max(1, round(w / total * WHOLE)) for s, w in exact.items()}


def paths(weights: dict[str, int]) -> dict[str, list[dict]]:
    """Each source's way from its leaf to the root: weight of the child and of its parent.

    The two lightest nodes are joined first, so a node that holds several sources has two
    thirds of its parent's weight at most, which bounds the sum of all roundings.
    """
    found: dict[str, list[dict]] = {s: [] for s in weights}
    nodes = [(w, s, [s]) for s, w in weights.items()]
    heapq.heapify(nodes)
    while len(nodes) > 1:
        (light, name, some), (heavy, _, others) = heapq.heappop(nodes), heapq.heappop(nodes)
        for own, members, first in ((light, some, 1), (heavy, others, 0)):
            step = {"own": own, "whole": light + heavy, "first": first}
            for s in members:
                found[s].append(step)
        heapq.heappush(nodes, (light + heavy, name, some + others))
    return found


def slot_of(block: Column, path: Column) -> Column:
    """The slot of a source's block: at each step up, the number that the child's slot has in its parent.

    That is (whole * (2 * at + 1) - first) / (2 * own), rounded down, in an order of operations
    in which no product outgrows 64 bits.
    """

    def up(at: Column, step: Column) -> Column:
        turn, own = 2 * at + 1, 2 * step["own"]
        part = turn % own * step["whole"] - step["first"]
        return F.call_function("div", turn, own) * step["whole"] + F.call_function("div", part, own)

    return F.aggregate(path, block.cast("long"), up)


def named(source: str) -> Column:
    """A source's name that is never null: null is a source of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def interleave(docs: DataFrame, key: str = "doc_id", source: str = "source", weights: dict[str | None, float] | None = None, block: int = 50) -> DataFrame:
    """Add _block, _slot and _place to every row: sorted by slot and place, sources mix to target.

    `weights` are the sources' target weights; by default each weighs the square root of its
    number of rows, which lifts small sources. Sources without a weight share a thousandth of
    the slots, and null is a source like any other. No row is dropped or repeated: once a
    source has run out, the others keep their order. Only one row per source reaches the driver.
    """
    rows = docs.withColumn("_source", named(source))
    counts = dict(rows.groupBy("_source").count().collect())
    wanted = {"" if s is None else f"={s}": w for s, w in (weights or {}).items()}
    ways = paths(whole_weights({s: wanted.get(s, 0.0) if weights else n**0.5 for s, n in counts.items()}))
    kind = "array<struct<_source:string,_path:array<struct<own:bigint,whole:bigint,first:bigint>>>>"
    table = json.dumps([{"_source": s, "_path": path} for s, path in ways.items()])
    known = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(table), kind)))
    placed = numbered(rows, "_source", key, "_position").withColumn("_block", F.floor(F.col("_position") / block))
    timed = placed.join(F.broadcast(known), "_source")
    return timed.withColumns({"_slot": slot_of(F.col("_block"), F.col("_path")), "_place": F.col("_position") % block}).drop("_source", "_path", "_position")


def mixed_order(docs: DataFrame, **options) -> DataFrame:
    """The documents themselves, sorted so that reading them in order meets the targets."""
    return interleave(docs, **options).orderBy("_slot", "_place").select(*docs.columns)
