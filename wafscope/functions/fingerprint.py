"""Compact row fingerprints for finding identical rows without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def row_fingerprint(df: DataFrame, columns: list[str] | None = None) -> Column:
    """A 128-bit fingerprint of the listed columns (all by default).

    Two 64-bit xxHash chains with different leading salts; each value is
    followed by its NULL flag, so ``(NULL, 'x')`` and ``('x', NULL)`` differ.
    Deduplicating on the fingerprint plus the few columns a query needs moves
    16 bytes per row through the shuffle instead of whole rows (headers and
    bodies can be kilobytes).
    """
    cols = columns or df.columns
    parts: list[Column] = []
    for c in cols:
        parts.extend([F.col(c), F.col(c).isNull()])
    return F.struct(F.xxhash64(F.lit("fp-a"), *parts).alias("h1"),
                    F.xxhash64(F.lit("fp-b"), *parts).alias("h2"))
