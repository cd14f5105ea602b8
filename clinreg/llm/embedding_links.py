"""Near-duplicate vectors by cosine similarity within a label.

Vectors are turned onto their principal axes, which keeps all cosines. Tiles of vectors are
then compared along the leading axes first: what the other axes can still add is at most the
product of the remaining norms, so pairs that can't reach the threshold are dropped early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinreg.llm.components import forest, smallest_reachable

#: Vectors of a tile.
TILE = 1024
#: Axes taken into account before each check of the bound, as shares of all axes.
STOPS = (0.25, 0.5, 1.0)


def unit(rows: pd.Series) -> np.ndarray:
    """Vectors of length 1; scaled first, so that squares neither overflow nor vanish."""
    x = np.array(rows.tolist(), float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, column: str) -> np.ndarray:
    """Orthogonal axes, by falling variance of the unit vectors (sums made on executors)."""

    def second_moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if not len(batch):
                continue
            x = unit(batch[column])
            part = x.T @ x
            total = part if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    parts = vectors.select(column).mapInPandas(second_moments, "row int, sums array<double>")
    cells = parts.select("row", F.posexplode("sums").alias("col", "value")).groupBy("row", "col").agg(F.sum("value").alias("value"))
    table = {(r.row, r.col): r.value for r in cells.collect()}
    size = int(len(table) ** 0.5)
    return np.linalg.eigh(np.array([[table[i, j] for j in range(size)] for i in range(size)]))[1][:, ::-1] if size else np.zeros((0, 0))


def linked(a: np.ndarray, b: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two tiles of turned unit vectors whose cosine may reach `least`."""
    width, start = a.shape[1], max(1, int(a.shape[1] * STOPS[0]))
    partial = a[:, :start] @ b[:, :start].T
    rest_a, rest_b = (np.sqrt(np.maximum(0, 1 - (x[:, :start] ** 2).sum(axis=1))) for x in (a, b))
    i, j = np.nonzero(partial + rest_a[:, None] * rest_b >= least - 1e-6)
    total = partial[i, j]
    for stop in STOPS[1:]:
        end = int(width * stop)
        total = total + np.einsum("ij,ij->i", a[i, start:end], b[j, start:end])
        rest_a, rest_b = (np.sqrt(np.maximum(0, 1 - (x[:, :end] ** 2).sum(axis=1))) for x in (a, b))
        on = total + (rest_a[i] * rest_b[j] if end < width else 0) >= least - 1e-6
        i, j, total, start = i[on], j[on], total[on], end
    return i, j


def near_duplicates(vectors: DataFrame, key: str = "vec_id", embedding: str = "embedding", label: str = "label", least: float = 0.93) -> DataFrame:
    """One row per vector: key, n_links, component_id and kept.

    Two vectors with the same label are linked if their cosine in double precision is `least`
    or more; vectors of different lengths never are. Vectors that are null, empty or zero, or
    that hold null or non-finite numbers, have no links, and neither have those without a label. `component_id` is the smallest key reachable by links; a vector is kept if that is
    its own. Keys are unique whole numbers.

    Each tile meets each other tile of its label once, in a task of bounded size. Only counts
    and the links that join parts leave it, not all pairs.
    """
    x = F.col("x")
    whole = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(embedding).cast("array<double>").alias("x"))
    broken = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    sound = whole.where(F.col("label").isNotNull() & ~broken & F.exists(x, lambda v: v != 0))
    usual = sound.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if usual is None:
        return vectors.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    # Rarer lengths are compared along their own axes, which costs time but no links.
    axes = principal_axes(sound.where(F.size("x") == usual.width), "x")

    def tile_pairs(group: pd.DataFrame) -> pd.DataFrame:
        here = group["tile"] == group["low"]
        a, b = group[here], group[~here]
        same = group["low"].iloc[0] == group["high"].iloc[0]
        b = a if same else b
        if not len(a) or not len(b):
            return pd.DataFrame({"id": [], "n": [], "to": []}).astype("int64")
        ua, ub = unit(a["x"]), unit(b["x"])
        i, j = linked(ua @ axes, ub @ axes, least) if ua.shape[1] == len(axes) else linked(ua, ub, least)
        sure = np.einsum("ij,ij->i", ua[i], ub[j]) >= least
        i, j = i[sure], j[sure]
        if same:
            i, j = i[i < j], j[i < j]
        ids_a, ids_b = a["id"].to_numpy(), b["id"].to_numpy()
        left, right = ids_a[i], ids_b[j]
        found, counts = np.unique(np.concatenate([left, right]), return_counts=True)
        tree = forest(left.tolist(), right.tolist())
        return pd.DataFrame({"id": np.concatenate([found, left[tree]]), "n": np.concatenate([counts, np.zeros(len(tree), int)]), "to": np.concatenate([found, right[tree]])})

    ready = sound.withColumn("width", F.size("x"))
    tiles = ready.groupBy("label", "width").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    placed = ready.join(tiles, ["label", "width"]).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles"))
    meeting = placed.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other"))
    meeting = meeting.select("label", "width", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "tile", "id", "x")
    found = meeting.groupBy("label", "width", "low", "high").applyInPandas(tile_pairs, "id long, n long, to long").checkpoint()
    counts = found.where("n > 0").groupBy("id").agg(F.sum("n").alias("_n"))
    parts = smallest_reachable(found.where("n = 0").select(F.col("id").alias("a"), F.col("to").alias("b")))
    result = vectors.select(key).join(counts, F.col(key) == F.col("id"), "left").join(parts, F.col(key) == F.col("node"), "left")
    own = F.coalesce("component", F.col(key).cast("long"))
    return result.select(key, F.coalesce("_n", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), F.coalesce(own == F.col(key), F.lit(True)).alias("kept"))
