"""Pairwise-complete co-moments of numeric columns in one pass.

For every ordered pair (a, b) over the rows where both are present: the count, the sums of
a, a^2 and a*b, and the minimum and maximum of a. Each partition folds its rows into these
(columns x columns) matrices with NumPy; a small tree of grouped merges sums them. Values
are centred on the column means first (one cheap aggregation), so the variance and
covariance sums do not suffer cancellation. Only (columns x columns) matrices reach the
driver, whatever the number of rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass

_SCHEMA = "k int, n binary, s binary, ss binary, sxy binary, lo binary, hi binary"
_FAN_IN = 16


def _b(a: np.ndarray) -> bytes:
    return np.ascontiguousarray(a, dtype="<f8").tobytes()


def _partials(cols: Sequence[str], means: Sequence[float]):
    p = len(cols)
    mu = np.asarray(means, dtype=float)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros((p, p)); s = np.zeros((p, p)); ss = np.zeros((p, p)); sxy = np.zeros((p, p))
        lo = np.full((p, p), np.inf); hi = np.full((p, p), -np.inf)
        seen = False
        for pdf in batches:
            if pdf.empty:
                continue
            seen = True
            x = pdf[list(cols)].to_numpy(dtype=float)
            m = ~np.isnan(x)
            mf = m.astype(float)
            xc = np.where(m, x - mu, 0.0)
            n += mf.T @ mf
            s += xc.T @ mf
            ss += (xc * xc).T @ mf
            sxy += xc.T @ xc
            raw = np.where(m, x, np.nan)
            for j in range(p):
                rows = m[:, j]
                if rows.any():
                    sub = raw[rows]
                    with np.errstate(all="ignore"):
                        lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        if seen:
            yield pd.DataFrame([{"k": 0, "n": _b(n), "s": _b(s), "ss": _b(ss), "sxy": _b(sxy), "lo": _b(lo), "hi": _b(hi)}])

    return run


def _merge(pdf: pd.DataFrame) -> pd.DataFrame:
    def total(col, how):
        arrs = [np.frombuffer(v, dtype="<f8") for v in pdf[col]]
        return _b(how(np.vstack(arrs), axis=0))

    return pd.DataFrame([{
        "k": int(pdf["k"].iloc[0]),
        "n": total("n", np.sum), "s": total("s", np.sum), "ss": total("ss", np.sum), "sxy": total("sxy", np.sum),
        "lo": total("lo", np.min), "hi": total("hi", np.max),
    }])


@dataclass
class CoMoments:
    """Pairwise sums (row a, column b: over rows where a and b are both present)."""

    cols: tuple[str, ...]
    means: np.ndarray
    n: np.ndarray
    s: np.ndarray
    ss: np.ndarray
    sxy: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    def constant(self, a: int, b: int) -> bool:
        """Whether column a has one value on the rows where a and b are both present."""
        return bool(self.lo[a, b] >= self.hi[a, b])

    def corr(self, a: int, b: int) -> float | None:
        """Pearson r over pairwise-complete rows; None below 2 rows or for a constant column."""
        n = self.n[a, b]
        if n < 2 or self.constant(a, b) or self.constant(b, a):
            return None
        sa, sb = self.s[a, b], self.s[b, a]
        vxx = self.ss[a, b] - sa * sa / n
        vyy = self.ss[b, a] - sb * sb / n
        cxy = self.sxy[a, b] - sa * sb / n
        if vxx <= 0 or vyy <= 0:
            return None
        if a == b:
            return 1.0
        return float(max(-1.0, min(1.0, cxy / math.sqrt(vxx * vyy))))

    def line(self, x: int, y: int) -> tuple[float | None, float | None]:
        """Least-squares slope and intercept of column y on column x (pairwise complete)."""
        n = self.n[x, y]
        if n < 2 or self.constant(x, y):
            return None, None
        sx, sy = self.s[x, y], self.s[y, x]
        vxx = self.ss[x, y] - sx * sx / n
        if vxx <= 0:
            return None, None
        slope = (self.sxy[x, y] - sx * sy / n) / vxx
        mean_x = self.means[x] + sx / n
        mean_y = self.means[y] + sy / n
        return float(slope), float(mean_y - slope * mean_x)


def comoments(df: DataFrame, cols: Sequence[str]) -> CoMoments:
    """Pairwise co-moments of `cols` (NaN counts as missing)."""
    clean = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in cols])
    first = clean.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    means = [float(first[f"m{i}"]) if first[f"m{i}"] is not None else 0.0 for i in range(len(cols))]
    parts = clean.mapInPandas(_partials(list(cols), means), _SCHEMA)
    # One partial result per scan partition: merge about _FAN_IN at a time, in as many levels as needed.
    left = clean.rdd.getNumPartitions()
    while left > _FAN_IN:
        left = -(-left // _FAN_IN)
        parts = parts.withColumn("k", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(left)).cast("int")).groupBy("k").applyInPandas(_merge, _SCHEMA)
    final = parts.withColumn("k", F.lit(0)).groupBy("k").applyInPandas(_merge, _SCHEMA).collect()
    p = len(cols)

    def mat(name: str, fill: float) -> np.ndarray:
        if not final:
            return np.full((p, p), fill)
        return np.frombuffer(final[0][name], dtype="<f8").reshape(p, p).copy()

    return CoMoments(tuple(cols), np.array(means), mat("n", 0.0), mat("s", 0.0), mat("ss", 0.0), mat("sxy", 0.0), mat("lo", np.inf), mat("hi", -np.inf))
