"""Fingerprints of tracked order values and of whole lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between tracked values in the stored history's hash format.
HASH_SEPARATOR = "||"


def row_hash(*cols: str | Column) -> Column:
    """Lower-case hex SHA-256 of the non-null values joined with ``||``.

    Dates render as ``yyyy-MM-dd``.  NULLs are skipped with their separator,
    so ``(NULL, 'x')`` and ``('x', NULL)`` hash alike; comparisons that must
    tell them apart use null-safe equality on the columns instead.
    """
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *[p.cast("string") for p in parts]), 256)


def content_digest(*cols: str) -> Column:
    """128 bits that stand for the values of ``cols``, NULL told apart from every text.

    Copies are found by it with a few bytes a row, where grouping by the columns themselves would shuffle them all.
    """
    nulls = [F.isnull(c) for c in cols]
    return F.struct(F.xxhash64(*cols, *nulls).alias("a"), F.xxhash64(F.lit(1), *reversed(cols), *nulls).alias("b"))
