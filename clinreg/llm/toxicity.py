"""Toxicity scores of whole texts: the most toxic window of words decides.

A text is cut into overlapping windows that cover all its words, each is scored by a
bidirectional recurrent network over words and characters, and the text gets the highest.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinreg.llm import gru
from clinreg.llm.sampling import per_class
from clinreg.llm.text_arrays import LOWER, SPACES, chunks, utf8, word_hashes

#: Words of a window, and words from one window's start to the next.
WINDOW, STRIDE = 32, 16


@dataclass
class ToxicityModel:
    """Hashes of the known words in order, network parameters, and the logit that scores 0.5."""

    vocabulary: np.ndarray
    network: dict[str, np.ndarray]
    middle: float


def letters(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The texts' bytes in lower case with all but letters, digits and non-ASCII as blanks.

    Punctuation next to a word so does not change the word.
    """
    text = LOWER[data[starts[0] : starts[-1]]]
    word = (text >= 128) | ((text >= 97) & (text <= 122)) | ((text >= 48) & (text <= 57))
    return np.where(word, text, np.uint8(32))


def encoded(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, first word of each text, first byte of each word, trigram slots per byte.

    Trigrams end at a text's ends, so a word's slots are the same wherever it stands.
    """
    words, first, begins = word_hashes(text, starts)
    wide = text.astype(np.uint32)
    before, after = np.r_[np.uint32(32), wide[:-1]], np.r_[wide[1:], np.uint32(32)]
    cuts = starts[1:-1][(starts[1:-1] > 0) & (starts[1:-1] < len(text))]
    before[cuts] = after[cuts - 1] = 32
    slots = ((before * np.uint32(961) + wide * np.uint32(31) + after) * np.uint32(0x9E3779B1) >> np.uint32(32 - 11)).astype(np.int32)
    return words, begins, first, slots


def known(vocabulary: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Rows of the word table: 1 for words outside the vocabulary, else from 2 on."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    return np.where(vocabulary[at] == words, at + 2, 1)


def window_starts(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text number of each window; texts without words have none."""
    lengths = np.diff(begins)
    count = np.where(lengths > 0, 1 + np.maximum(0, -(-(lengths - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(lengths)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return begins[:-1][owner] + place * STRIDE, owner


def highest_logits(vocabulary: np.ndarray, p: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Highest window logit of each text; -inf for texts without words."""
    top = np.full(len(starts) - 1, -np.inf)
    text = letters(data, starts)
    words, begins, first, slots = encoded(text, starts - starts[0])
    if not len(words):
        return top
    inside = ~SPACES[text]
    chars = p["chars"][slots] * inside[:, None]
    sizes = np.add.reduceat(inside, first, dtype=np.float32)
    x = np.hstack([p["words"][known(vocabulary, words)], np.add.reduceat(chars, first) / sizes[:, None]])
    pad = np.concatenate([p["words"][0], np.zeros(gru.WIDTH, np.float32)])[None]
    x = np.concatenate([x, pad])
    drive_f, drive_b = x @ p["in_f"] + p["bias_f"], x @ p["in_b"] + p["bias_b"]
    at, owner = window_starts(begins)
    for lo in range(0, len(at), 4096):
        places = at[lo : lo + 4096] + np.arange(WINDOW)[:, None]
        there = places < begins[1:][owner[lo : lo + 4096]]
        places = np.where(there, places, len(words))
        np.maximum.at(top, owner[lo : lo + 4096], gru.logits(p, drive_f[places], drive_b[places], there))
    return top


def frequent(words: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """The words found in the most texts, three at least, as sorted hashes."""
    own = np.concatenate([np.unique(words[a:b]) for a, b in zip(begins[:-1], begins[1:])])
    values, texts = np.unique(own, return_counts=True)
    top = np.argsort(-texts, kind="stable")[: gru.WORD_SLOTS - 3]
    return np.sort(np.append(values[top[texts[top] >= 3]], np.uint64(0)))


def sampled(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, gru.Sample]:
    """The vocabulary of some texts, and all their words with all trigrams."""
    hashes, counts, names, sizes, spelled = [], [], [], [], []
    for low, high in chunks(starts):
        text = letters(data, starts[low : high + 1])
        words, begins, first, slots = encoded(text, starts[low : high + 1] - starts[low])
        hashes.append(words)
        counts.append(np.diff(begins))
        new, at = np.unique(words, return_index=True)
        inside = ~SPACES[text]
        length = np.add.reduceat(inside, first, dtype=np.int64)[at] if len(at) else at
        names.append(new)
        sizes.append(length)
        spelled.append(slots[np.repeat(first[at] - np.cumsum(length) + length, length) + np.arange(length.sum())])
    words, begins = np.concatenate(hashes), np.r_[0, np.cumsum(np.concatenate(counts))]
    vocabulary = frequent(words, begins)
    distinct, at = np.unique(np.concatenate(names), return_index=True)
    length = np.concatenate(sizes)
    ends = np.cumsum(length)
    own = length[at]
    chars = np.concatenate(spelled)[np.repeat(ends[at] - own - np.cumsum(own) + own, own) + np.arange(own.sum())]
    spelling = np.r_[0, np.cumsum(own), own.sum()]
    return vocabulary, gru.Sample(np.searchsorted(distinct, words), begins, np.append(known(vocabulary, distinct), 0), chars, spelling)


def whole_logits(vocabulary: np.ndarray, network: dict[str, np.ndarray], data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Highest logit of all windows of each text, for any number of texts."""
    return np.concatenate([np.zeros(0), *(highest_logits(vocabulary, network, data, starts[a : b + 1]) for a, b in chunks(starts))])


def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pickled parts of the model of a whole training sample of (key, _y, x); nothing unless both classes exist."""
    held = list(batches)
    if not held:
        return
    found = pa.Table.from_batches(held).sort_by("key")
    del held
    y = (found["_y"].to_numpy() > 0).astype(np.float32)
    data, starts = utf8(pa.concat_arrays([c.cast(pa.large_string()) for c in found["x"].chunks]))
    del found
    vocabulary, sample = sampled(data, starts)
    at, owner = window_starts(sample.begins)
    if len(set(y[owner])) < 2:
        return
    network = gru.train(sample, at, owner, y[owner], WINDOW)
    del sample
    top = whole_logits(vocabulary, network, data, starts)
    parts = pickle.dumps((vocabulary, network, best_cut(top[top > -np.inf], y[top > -np.inf])))
    yield pa.RecordBatch.from_arrays([pa.array([parts], pa.binary())], ["model"])


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", rows_per_class: int = 1500) -> ToxicityModel | None:
    """Learn from about `rows_per_class` labelled texts of each class; None unless both exist.

    `labels` has at most one row per key. Null labels teach nothing. One task learns from the
    whole texts of the sample, whose number `rows_per_class` bounds; only the model reaches the
    driver.
    """
    chosen = per_class(labels, key, label, rows_per_class).select(F.col(key).alias("_key"), F.col(label).alias("_y"))
    found = docs.select(key, text).join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.col(key).cast("string").alias("key"), "_y", F.col(text).alias("x"))
    model = found.repartition(1).mapInArrow(learned, "model binary").collect()
    return ToxicityModel(*pickle.loads(model[0]["model"])) if model else None


def best_cut(top: np.ndarray, y: np.ndarray) -> float:
    """The logit that separates the classes with the fewest errors, in the middle of its gap."""
    order = np.argsort(top)
    level, mark = top[order], y[order]
    errors = np.r_[0, np.cumsum(mark)] + np.r_[(1 - mark)[::-1].cumsum()[::-1], 0]
    best = np.flatnonzero(errors == errors.min())
    at = int(best[len(best) // 2])
    ends = np.r_[level[0] - 1, level, level[-1] + 1]
    return float((ends[at] + ends[at + 1]) / 2)


def score(docs: DataFrame, model: ToxicityModel | None, text: str = "text", to: str = "score") -> DataFrame:
    """Add the score of every row: 0 to 1, and 0.5 or more where toxic is likelier.

    Null texts and texts without a word score 0, as do all texts when there is no model.
    """
    if model is None:
        return docs.withColumn(to, F.lit(0.0))

    def rate(texts: pa.Array) -> pa.Array:
        data, starts = utf8(texts)
        top = whole_logits(model.vocabulary, model.network, data, starts)
        return pa.array(1 / (1 + np.exp(-np.clip(top - model.middle, -30, 30))), pa.float64())

    return docs.withColumn(to, F.arrow_udf(rate, "double")(text))
