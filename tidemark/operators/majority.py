"""Settling attributes that vary between the rows of one entity, by majority."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tidy_spaces(value: Column | str) -> Column:
    """Leading and trailing spaces removed, inner runs of spaces (U+0020) turned into one."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(F.trim(c), " {2,}", " ")


def settle_attributes(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per non-NULL ``key``: each attribute's majority value, and ``lines``, the rows counted.

    Values are tidied first; NULL and empty ones don't vote.  The vote has two stages: values that differ only in letter
    case vote together, and the winner is written in its most frequent spelling.  Ties go to the value, then the spelling, first
    by code point.  Every stage is an aggregate that combines before it shuffles, so a key that holds a
    large share of the rows costs each task one partial row per spelling.
    """
    own = rows.where(F.col(key).isNotNull()).groupBy(key, *attributes).agg(F.count("*").alias("n"))
    votes = own.select(key, "n", F.posexplode(F.array(*[F.nullif(tidy_spaces(a), F.lit("")) for a in attributes])).alias("attribute", "spelling"))
    spelled = votes.groupBy(key, "attribute", "spelling").agg(F.sum("n").alias("n"))
    values = spelled.groupBy(key, "attribute", F.lower("spelling").alias("value")).agg(
        F.sum("n").alias("n"), F.min(F.struct(-F.col("n"), "spelling"))["spelling"].alias("spelling"))
    won = F.min(F.when(F.col("value").isNotNull(), F.struct(-F.col("n"), "value", "spelling")))["spelling"]
    winners = values.groupBy(key, "attribute").agg(won.alias("winner"), F.sum("n").alias("lines"))
    return winners.groupBy(key).agg(
        *[F.max(F.when(F.col("attribute") == i, F.col("winner"))).alias(a) for i, a in enumerate(attributes)],
        F.max("lines").alias("lines"))
