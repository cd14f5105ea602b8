"""Least-squares fitting with tall-skinny QR (TSQR).

The design [1, terms..., y] of every row is folded into triangular factors R on the
executors: one `mapInPandas` pass emits a factor per (partition, row interval), and a tree
of `groupBy(...).applyInPandas` merges them to one factor per interval. A factor has at most
(terms + 2)^2 entries, so what reaches the driver is bounded by the number of terms and
intervals, never by the number of rows.

Because ||[X y] v|| = ||R v|| for every v, any fit or error sum over a union of intervals,
and over any leading subset of the terms (lower degrees), comes from the factors alone:
cross-validation folds and learning-curve prefixes need no further pass over the rows.

Fits centre terms and label (the intercept is not penalised) and take the minimum-norm
solution by SVD, treating singular values below `cutoff` times the largest as zero, so
rank-deficient designs (a binary feature squared, fewer rows than terms) are well defined.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinreg.functions.poly import term_powers

# The per-partition functions below run in Python workers; ship them by value so that
# executors need not have this package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

FACTOR_SCHEMA = "interval int, rows long, width int, r binary"
_FLUSH_ROWS = 16384
_FAN_IN = 16


def single_threaded_blas() -> None:
    """Limit the calling thread's OpenBLAS to one thread (if the bundled library allows it).

    The factors are small (a few hundred columns); running many of them side by side on one
    BLAS thread each is several times faster than each using all cores.
    """
    try:
        import ctypes
        import glob
        import os

        libdir = os.path.join(os.path.dirname(np.__file__), os.pardir, "numpy.libs")
        for path in glob.glob(os.path.join(libdir, "*openblas*")):
            ctypes.CDLL(path).openblas_set_num_threads_local(1)
            return
    except (OSError, AttributeError):
        return


def _qr_r(a: np.ndarray) -> np.ndarray:
    return np.linalg.qr(a, mode="r")


def _expand(x: np.ndarray, powers: Sequence[Sequence[int]]) -> np.ndarray:
    """Columns [1, monomials..., ] for a block of feature rows (features in column order)."""
    out = np.empty((x.shape[0], len(powers) + 1))
    out[:, 0] = 1.0
    for j, p in enumerate(powers, start=1):
        col = np.ones(x.shape[0])
        for i, e in enumerate(p):
            for _ in range(e):
                col = col * x[:, i]
        out[:, j] = col
    return out


def _pack(interval: int, rows: int, r: np.ndarray) -> dict:
    return {"interval": interval, "rows": rows, "width": r.shape[1], "r": np.ascontiguousarray(r, dtype="<f8").tobytes()}


def _unpack(width: int, blob: bytes) -> np.ndarray:
    return np.frombuffer(blob, dtype="<f8").reshape(-1, width)


def _factor_partition(features: Sequence[str], label: str, powers: Sequence[Sequence[int]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        factor: dict[int, np.ndarray] = {}
        pending: dict[int, list[np.ndarray]] = {}
        waiting: dict[int, int] = {}
        rows: dict[int, int] = {}

        def fold(iv: int) -> None:
            parts = ([factor[iv]] if iv in factor else []) + pending.pop(iv)
            factor[iv] = _qr_r(np.vstack(parts))
            waiting.pop(iv)

        for pdf in batches:
            if pdf.empty:
                continue
            for iv, grp in pdf.groupby("interval", sort=False):
                iv = int(iv)
                x = grp[list(features)].to_numpy(dtype=float)
                block = np.hstack([_expand(x, powers), grp[[label]].to_numpy(dtype=float)])
                pending.setdefault(iv, []).append(block)
                waiting[iv] = waiting.get(iv, 0) + len(block)
                rows[iv] = rows.get(iv, 0) + len(block)
            # Bound the buffered rows of all intervals together, folding the largest first.
            while sum(waiting.values()) > _FLUSH_ROWS:
                fold(max(waiting, key=waiting.get))
        for iv in list(waiting):
            fold(iv)
        if factor:
            yield pd.DataFrame([_pack(iv, rows[iv], r) for iv, r in factor.items()])

    return run


def _merge_group(pdf: pd.DataFrame) -> pd.DataFrame:
    width = int(pdf["width"].iloc[0])
    stacked = np.vstack([_unpack(width, b) for b in pdf["r"]])
    return pd.DataFrame([_pack(int(pdf["interval"].iloc[0]), int(pdf["rows"].sum()), _qr_r(stacked))])


def interval_factors(
    rows: DataFrame, interval: Column, features: Sequence[str], label: str, degree: int, max_terms: int = 5000
) -> dict[int, tuple[int, np.ndarray]]:
    """One R factor of [1, terms up to `degree`, label] per interval id: {id: (rows, R)}.

    Rows must be complete (no NULL or NaN in features or label). A factor has max_terms^2
    numbers at most; raise the bound where executors and the driver have the memory.
    """
    powers = term_powers(len(features), degree)
    if len(powers) > max_terms:
        raise ValueError(f"{len(powers)} terms exceed max_terms={max_terms}")
    src = rows.select(interval.cast("int").alias("interval"), *[F.col(c).cast("double") for c in features], F.col(label).cast("double"))
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    factors = src.mapInPandas(_factor_partition(features, label, powers), FACTOR_SCHEMA)
    # Merge partition factors in a tree of fan-in _FAN_IN, then once per interval.
    levels = max(0, math.ceil(math.log(parts, _FAN_IN)) - 1) if parts > 1 else 0
    if levels:
        factors = factors.withColumn("_src", F.monotonically_increasing_id())
        for _ in range(levels):
            factors = (
                factors.withColumn("_bucket", F.xxhash64("_src") % F.lit(max(1, parts // _FAN_IN)))
                .groupBy("interval", "_bucket")
                .applyInPandas(_merge_group, FACTOR_SCHEMA)
                .withColumn("_src", F.monotonically_increasing_id())
            )
            parts = max(1, parts // _FAN_IN)
        factors = factors.drop("_src")
    merged = factors.groupBy("interval").applyInPandas(_merge_group, FACTOR_SCHEMA)
    return {int(r["interval"]): (int(r["rows"]), _unpack(int(r["width"]), r["r"])) for r in merged.collect()}


@dataclass
class Fit:
    """A least-squares fit: intercept, coefficients of the leading `k` terms, rank, rows."""

    intercept: float
    coef: np.ndarray
    rank: int
    n: int

    def vector(self, width: int) -> np.ndarray:
        """[intercept, coef, 0..., -1] in the factor's column layout (label last)."""
        v = np.zeros(width)
        v[0] = self.intercept
        v[1 : 1 + len(self.coef)] = self.coef
        v[-1] = -1.0
        return v


def stack(factors: Iterable[np.ndarray]) -> np.ndarray:
    """A factor of the union of row sets (QR of the stacked factors)."""
    fs = [f for f in factors if f.size]
    if not fs:
        return np.zeros((0, 0))
    return _qr_r(np.vstack(fs))


def solve(r: np.ndarray, k: int, n: int, cutoff: float = 1e-10) -> Fit:
    """Minimum-norm least squares on the first k terms, from a factor of [1, terms, y]."""
    width = r.shape[1]
    sub = _qr_r(r[:, [0, *range(1, 1 + k), width - 1]])
    if sub.shape[0] == 0 or sub[0, 0] == 0:
        raise ValueError("cannot fit a model on zero rows")
    means = sub[0, :] / sub[0, 0]
    a = sub[1:, 1 : 1 + k]
    c = sub[1:, 1 + k]
    if a.size == 0:
        return Fit(float(means[-1]), np.zeros(k), 0, n)
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    rank = int(np.sum(s > cutoff * s[0])) if s.size and s[0] > 0 else 0
    b = vt[:rank].T @ ((u[:, :rank].T @ c) / s[:rank]) if rank else np.zeros(k)
    intercept = float(means[-1] - means[1 : 1 + k] @ b)
    return Fit(intercept, b, rank, n)


def _beyond_rounding(squares: float, r: np.ndarray) -> float:
    """A sum of squares of the label's scale, or 0 where only rounding is left of it."""
    return squares if squares > 1e-22 * float(np.sum(r[:, -1] ** 2)) else 0.0


def sse(r: np.ndarray, fit: Fit) -> float:
    """Sum of squared errors of `fit` over the rows a factor describes."""
    if r.size == 0:
        return 0.0
    return _beyond_rounding(float(np.sum((r @ fit.vector(r.shape[1])) ** 2)), r)


def sst(r: np.ndarray) -> float:
    """Sum of squares of the label about its mean over the rows a factor describes."""
    if r.shape[0] < 2:
        return 0.0
    sub = _qr_r(r[:, [0, r.shape[1] - 1]])
    return _beyond_rounding(float(sub[1, 1] ** 2), r) if sub.shape[0] > 1 else 0.0


def r2_score(sse_v: float, sst_v: float, n: int) -> float | None:
    """1 - SSE/SST; with SST = 0 (as for one row) it is 1 for a perfect fit and else 0."""
    if n < 1:
        return None
    if sst_v <= 0.0:
        return 1.0 if sse_v == 0.0 else 0.0
    return 1.0 - sse_v / sst_v
