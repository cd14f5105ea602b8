"""Polynomial terms and prediction expressions.

Terms are all monomials of degree 1 to d over the features, ordered by degree and then
lexicographically by feature position: x, y, z, x^2, x*y, x*z, y^2, y*z, z^2. Their
number is C(p + d, d) - 1 (65 for ten features at degree 2, 285 at degree 3).
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from math import comb

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_powers(n_features: int, degree: int) -> list[tuple[int, ...]]:
    """Exponent vectors of all monomials of degree 1..`degree`, in term order."""
    out = []
    for d in range(1, degree + 1):
        for combo in itertools.combinations_with_replacement(range(n_features), d):
            p = [0] * n_features
            for i in combo:
                p[i] += 1
            out.append(tuple(p))
    return out


def n_terms(n_features: int, degree: int) -> int:
    return comb(n_features + degree, degree) - 1


def term_name(powers: Sequence[int], features: Sequence[str]) -> str:
    """'(intercept)' for all-zero powers, else factors joined by '*' with '^p' for p > 1."""
    parts = [f if p == 1 else f"{f}^{p}" for f, p in zip(features, powers) if p > 0]
    return "*".join(parts) if parts else "(intercept)"


def _lit(v: float) -> str:
    return f"{float(v)!r}D"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _horner(terms: list[tuple[tuple[int, ...], float]], names: Sequence[str]) -> str:
    const = sum(c for p, c in terms if not any(p))
    groups: dict[int, list[tuple[tuple[int, ...], float]]] = {}
    for p, c in terms:
        if not any(p):
            continue
        i = next(k for k, e in enumerate(p) if e)
        reduced = list(p)
        reduced[i] -= 1
        groups.setdefault(i, []).append((tuple(reduced), c))
    parts = [_lit(const)] if (const != 0 or not groups) else []
    for i in sorted(groups):
        parts.append(f"{_quote(names[i])} * {_horner(groups[i], names)}")
    return "(" + " + ".join(parts) + ")"


def polynomial_sql(terms: Sequence[tuple[Sequence[int], float]], names: Sequence[str]) -> str:
    """SQL text of sum(coef * prod(x_j ^ p_j)) in nested (Horner-like) form.

    Each term costs one multiplication, coefficients are double literals, and the tree
    depth is the degree, which keeps even 286-term models small for codegen.
    """
    return _horner([(tuple(int(x) for x in p), float(c)) for p, c in terms], names)


def _horner_columns(terms: list[tuple[tuple[int, ...], float]], xs: Sequence[Column]) -> Column:
    const = sum(c for p, c in terms if not any(p))
    groups: dict[int, list[tuple[tuple[int, ...], float]]] = {}
    for p, c in terms:
        if not any(p):
            continue
        i = next(k for k, e in enumerate(p) if e)
        reduced = list(p)
        reduced[i] -= 1
        groups.setdefault(i, []).append((tuple(reduced), c))
    out = F.lit(float(const)) if (const != 0 or not groups) else None
    for i in sorted(groups):
        part = xs[i] * _horner_columns(groups[i], xs)
        out = part if out is None else out + part
    return out


def polynomial_of(terms: Sequence[tuple[Sequence[int], float]], xs: Sequence[Column]) -> Column:
    """The same nested polynomial over arbitrary feature expressions (e.g. struct fields)."""
    return _horner_columns([(tuple(int(x) for x in p), float(c)) for p, c in terms], xs)


def polynomial_column(terms: Sequence[tuple[Sequence[int], float]], names: Sequence[str]) -> Column:
    """The model's prediction as a JVM-side column expression (NULL if a used input is NULL)."""
    return F.expr(polynomial_sql(terms, names))


def monomial_columns(features: Sequence[str], degree: int) -> list[Column]:
    """One column per term, in term order."""
    cols = []
    for p in term_powers(len(features), degree):
        c = None
        for f, e in zip(features, p):
            for _ in range(e):
                c = F.col(f) if c is None else c * F.col(f)
        cols.append(c)
    return cols
