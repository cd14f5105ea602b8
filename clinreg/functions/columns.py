"""Small column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, digits: int) -> Column:
    """Round to `digits` decimals, ties to even, on the binary value: rint(x * 10^d) / 10^d.

    This is NumPy's rule. Spark's `round`/`bround` round the decimal text of the double
    instead, which differs on values such as 2.675.
    """
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def present(c: str | Column) -> Column:
    """True when a double is neither NULL nor NaN."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)


def error_list(checks: Iterable[Column]) -> Column:
    """Array of the non-NULL error strings among `checks`, in their order; empty when none."""
    return F.filter(F.array(*checks), lambda e: e.isNotNull())


def first_match(cases: list[tuple[Column, Column]], default: Column | None = None) -> Column:
    """A `CASE WHEN` chain; NULL when no case matches and no default is given."""
    out = None
    for cond, value in cases:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    if default is not None:
        out = out.otherwise(default)
    return out
