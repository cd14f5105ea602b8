"""Language identification by error-correcting output codes.

Each language has a codeword of bits. One binary classifier per bit looks at hashed byte
n-grams; a text gets the language whose codeword its bits miss least, where each bit counts
by how reliable its classifier is for that language.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinreg.llm.sampling import per_class
from clinreg.llm.text_arrays import LOWER, ngram_slots, utf8

SLOTS = 1 << 12
SIZES = (2, 3, 4)
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Languages, their codewords (-1, +1), bit weights per language, and n-gram weights."""

    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray


def profile(data: np.ndarray) -> np.ndarray:
    """Unit vector of square-rooted n-gram shares of one text."""
    counts = np.zeros(SLOTS, np.float32)
    for slots in ngram_slots(LOWER[data], SIZES, SLOTS):
        counts += np.bincount(slots, minlength=SLOTS)
    total = counts.sum()
    return np.sqrt(counts / total) if total else counts


def profiles(texts: pa.Array) -> np.ndarray:
    data, starts = utf8(texts)
    rows = [profile(data[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return np.array(rows, np.float32).reshape(len(rows), SLOTS)


def codewords(n: int) -> np.ndarray:
    """Codewords of n classes: all distinct splits for up to five, else random ones far apart."""
    if n <= 5:
        bits = max(1, 2 ** (n - 1) - 1)
        table = np.array([[1] * bits] + [[(b >> k) & 1 for b in range(bits)] for k in range(n - 1)])
        return table * 2.0 - 1
    draw, best, apart = np.random.default_rng(7), None, -1
    for _ in range(200):
        table = draw.choice([-1.0, 1.0], (n, 10 * ceil(log2(n))))
        agree = table @ table.T
        np.fill_diagonal(agree, -np.inf)
        if -agree.max() > apart or best is None:
            best, apart = table, -agree.max()
    return best


def fit(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", rows_per_language: int = 400) -> LanguageModel | None:
    """Learn from about `rows_per_language` labelled texts of each language; None without any.

    The sample's n-gram profiles are built on executors; the driver solves one
    regularised least-squares problem over the sample for all bits.
    """
    labelled = docs.select(key, text, lang).where(F.col(text).isNotNull())
    chosen = per_class(labelled, key, lang, rows_per_language).select(F.col(key).alias("_key"))
    as_bytes = F.arrow_udf(lambda t: pa.array([row.tobytes() for row in profiles(t)], pa.binary()), "binary")
    sample = labelled.join(F.broadcast(chosen), F.col(key) == F.col("_key")).select(F.col(lang).alias("lang"), as_bytes(text).alias("x"))
    rows = sample.collect()
    if not rows:
        return None
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows])
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    languages = sorted({r.lang for r in rows})
    y = np.array([languages.index(r.lang) for r in rows])
    codes = codewords(len(languages))
    gram = x @ x.T
    weights = x.T @ np.linalg.solve(gram + 0.05 * np.eye(len(x), dtype=np.float32), codes[y].astype(np.float32))
    right = (np.sign(x @ weights) == codes[y]).astype(float)
    trust = np.array([right[y == k].mean(axis=0) for k in range(len(languages))]) + 1e-6
    return LanguageModel(languages, codes, trust / trust.sum(axis=1, keepdims=True), weights.astype(np.float32))


def decode(model: LanguageModel, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest language, its share of the belief and the lead over the runner-up, per row."""
    loss = np.einsum("kb,nkb->nk", model.trust, np.exp(-np.clip(margins[:, None, :] * model.codes, -3, 3)))
    belief = np.exp(-6 * (loss - loss.min(axis=1, keepdims=True)))
    belief /= belief.sum(axis=1, keepdims=True)
    ranked = np.sort(belief, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if belief.shape[1] > 1 else 0)
    return belief.argmax(axis=1), belief.max(axis=1), lead


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", ambiguous_below: float = 0.2) -> DataFrame:
    """Add lang_pred, score (0 to 1) and ambiguous to every row; other columns stay.

    Columns that have these names are replaced. Null texts and texts without a letter get
    `und` with score 0, as do all texts when there is no model. `ambiguous` marks texts whose
    best two languages lie closer than `ambiguous_below`.
    """
    answer = "struct<lang_pred:string,score:double,ambiguous:boolean>"

    def guess(texts: pa.Array) -> pa.Array:
        best, score, lead = decode(model, profiles(texts) @ model.weights[:-1] + model.weights[-1])
        columns = [pa.array([model.languages[k] for k in best], pa.string()), pa.array(score.astype(float)), pa.array(lead < ambiguous_below)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    none = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous")).cast(answer)
    if model is None:
        found = docs.withColumn("_guess", none)
    else:
        found = docs.withColumn("_guess", F.arrow_udf(guess, answer)(text))
        found = found.withColumn("_guess", F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), F.col("_guess")).otherwise(none))
    return found.withColumns({c: F.col(f"_guess.{c}") for c in ("lang_pred", "score", "ambiguous")}).drop("_guess")
