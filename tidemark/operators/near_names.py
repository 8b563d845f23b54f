"""Pairs of entities whose names differ by one character at most."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_MEMBERS = 200
"""The bearers of a name that more entities share are paired block by block, in several tasks."""


def _shortened(name: str) -> Column:
    """The name, and the name without each of its characters in turn."""
    without = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.concat(F.array(name), F.when(F.char_length(name) > 0, without).otherwise(F.array())))


def near_pairs(rows: DataFrame, key: str, name: str, within: str, block_members: int = BLOCK_MEMBERS,
               carried: str | None = None) -> DataFrame:
    """``(low, high)``: keys with equal ``within`` whose names are equal or one inserted, deleted or replaced character apart.

    ``rows`` has one row per key; rows with a NULL in any of the three columns are left out.  Values are compared as they are, by code point.
    Two names are that close only if they share a form of :func:`_shortened`, so distinct names meet by equal forms and their distance is
    then verified.  Entities come in last, once per pair of names.  The bearers of a common name are dealt to blocks, so its pairs
    spread over many tasks.  A ``carried`` column of ``rows`` comes along as ``low_carried`` and ``high_carried``.
    No join broadcasts a side, as each grows with the entities.
    """
    extra = F.lit(None).cast("string") if carried is None else F.col(carried)
    own = rows.select(F.col(key).alias("key"), F.col(name).alias("name"), F.col(within).alias("within"), extra.alias("carried")).na.drop(
        subset=["key", "name", "within"])
    entity = F.struct("key", "carried")  # ordered by key
    names = own.groupBy("within", "name").agg(F.count("*").alias("members"))
    forms = names.select("within", "name", F.explode(_shortened("name")).alias("form"))
    left, right = forms.withColumnRenamed("name", "a"), forms.withColumnRenamed("name", "b")
    close = left.join(right.hint("merge"), ["within", "form"]).where("a < b").select("within", "a", "b").distinct().where(F.levenshtein("a", "b", 1) >= 0)
    same = names.where("members > 1").select("within", F.col("name").alias("a"), F.col("name").alias("b"))
    blocks = names.select("within", F.col("name").alias("a"), F.ceil(F.col("members") / block_members).cast("int").alias("blocks"))
    met = close.unionByName(same).join(blocks.hint("merge"), ["within", "a"]).select(
        "within", "a", "b", "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    one = own.join(blocks.withColumnRenamed("a", "name").hint("merge"), ["within", "name"]).select(
        "within", F.col("name").alias("a"), F.pmod(F.xxhash64("key"), "blocks").cast("int").alias("block"), entity.alias("x"))
    other = own.select("within", F.col("name").alias("b"), entity.alias("y"))
    pairs = met.join(other.hint("merge"), ["within", "b"]).join(one.hint("merge"), ["within", "a", "block"]).where("a != b or x < y")
    ends = pairs.select(F.least("x", "y").alias("l"), F.greatest("x", "y").alias("h"))
    kept = [] if carried is None else [F.col("l.carried").alias("low_carried"), F.col("h.carried").alias("high_carried")]
    return ends.select(F.col("l.key").alias("low"), F.col("h.key").alias("high"), *kept)
