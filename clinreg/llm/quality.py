"""Text quality classifier: naive Bayes features under a linear support vector machine.

A text is the set of its hashed byte n-grams and of a few marks of repetition. Each
indicator is scaled by its log-count ratio between the classes; a hinge-loss model on top is
fitted by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinreg.llm.sampling import per_class
from clinreg.llm.text_arrays import ngram_slots, shingles, utf8, word_hashes

SLOTS = 1 << 16
SIZES = (1, 2, 3)
#: Slots after the n-grams: a constant, then repeated word pairs and triples by share.
MARKS = 1 + 2 * 12


@dataclass
class QualityModel:
    """Scaled log-count ratios and the fitted weight of each indicator."""

    ratio: np.ndarray
    weights: np.ndarray


def repetition_marks(words: np.ndarray) -> list[int]:
    """Which shares of word pairs and of word triples are repeats, in steps of a twelfth."""
    marks = [0]
    for k, size in enumerate((2, 3)):
        runs = max(1, len(words) - size + 1)
        repeated = 1 - len(shingles(words, size)) / runs if len(words) else 0.0
        marks += [1 + 12 * k + step for step in range(12) if repeated * 12 > step + 0.6]
    return marks


def indicators(texts: pa.Array) -> list[np.ndarray]:
    """Sorted slots of the indicators that each text has; null and empty have the constant."""
    data, starts = utf8(texts)
    rows = []
    for a, b in zip(starts[:-1], starts[1:]):
        seen = np.zeros(SLOTS + MARKS, bool)
        for slots in ngram_slots(data[a:b], SIZES, SLOTS):
            seen[slots] = True
        words, _, _ = word_hashes(data, np.array([a, b]))
        seen[[SLOTS + m for m in repetition_marks(words)]] = True
        rows.append(np.flatnonzero(seen).astype(np.int32))
    return rows


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, size: int, rounds: int = 20) -> np.ndarray:
    """Weights of a linear hinge-loss model; each class has the same total penalty."""
    weights, alpha, order = np.zeros(size), np.zeros(len(y)), np.random.default_rng(3)
    bound = np.where(y > 0, len(y) / max(1, 2 * (y > 0).sum()), len(y) / max(1, 2 * (y < 0).sum()))
    norms = np.array([v @ v for v in values]) + 1e-12
    for _ in range(rounds):
        for i in order.permutation(len(y)):
            slope = y[i] * (weights[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope / norms[i], 0.0), bound[i])
            if new != alpha[i]:
                weights[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                alpha[i] = new
    return weights


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", rows_per_class: int = 1500) -> QualityModel | None:
    """Learn from about `rows_per_class` labelled texts of each class; None unless both exist.

    `labels` has at most one row per key. Null labels teach nothing.
    """
    chosen = per_class(labels, key, label, rows_per_class).select(F.col(key).alias("_key"), F.col(label).alias("_y"))
    slots = F.arrow_udf(lambda t: pa.array(indicators(t), pa.list_(pa.int32())), "array<int>")
    found = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_key")).select("_y", slots(text).alias("x")).collect()
    y = np.where(np.array([r[0] for r in found]) > 0, 1.0, -1.0)
    if len(set(y)) < 2:
        return None
    rows = [np.array(r.x) for r in found]
    size = SLOTS + MARKS
    counts = {side: np.bincount(np.concatenate([r for r, s in zip(rows, y) if s == side]), minlength=size) + 1.0 for side in (1.0, -1.0)}
    ratio = np.log(counts[1.0] / (y > 0).sum()) - np.log(counts[-1.0] / (y < 0).sum())
    ratio[SLOTS] = 1.0
    values = [ratio[r] / np.linalg.norm(ratio[r]) for r in rows]
    return QualityModel(ratio, dual_coordinate_descent(rows, values, y, size))


def score(docs: DataFrame, model: QualityModel | None, text: str = "text", to: str = "score") -> DataFrame:
    """Add the score of every row: 0 to 1, and 0.5 or more where the good class is likelier.

    Null counts as the empty text. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn(to, F.lit(0.5))

    def rate(texts: pa.Array) -> pa.Array:
        margins = [(model.ratio[r] * model.weights[r]).sum() / np.linalg.norm(model.ratio[r]) for r in indicators(texts)]
        return pa.array(1 / (1 + np.exp(-2 * np.clip(margins, -20, 20))), pa.float64())

    return docs.withColumn(to, F.arrow_udf(rate, "double")(text))
