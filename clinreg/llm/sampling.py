"""Bounded, repeatable samples of labelled rows, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket_of(key: str, modulus: int) -> Column:
    """Remainder of the CRC-32 of a key's text, which splits rows into folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus


def per_class(labelled: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """(key, label) of about `rows` rows of each class, chosen by a hash of the key.

    Classes with fewer rows come whole. Only the class counts reach the driver. Rows with a
    null key or label are left out.
    """
    named = labelled.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(key, label)
    counts = named.groupBy(label).count().collect()
    share = F.lit(0.0)
    for value, n in counts:
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, rows / n))).otherwise(share)
    return named.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 20)) < share * (1 << 20))
