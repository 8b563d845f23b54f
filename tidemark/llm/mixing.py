"""A corpus mixed from its sources to target weights, by Sainte-Lague apportionment.

Words are handed out in blocks of equal length.  The mix's blocks are seats: they go to
sources, and within a source to its shards, by the highest quotients weight / (2 * seats + 1).
Each shard then lays its documents on a circle in seeded order and takes its first blocks,
going round again when it has more blocks than words.  All of it is plain DataFrame work; the
only tables handled as one window hold a row per source, or per shard of one source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
RESULT = ("size", "source_size", "target", "taken", "copies")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def apportion(parties: DataFrame, within: list[str], order: list[str]) -> DataFrame:
    """Add ``seats``: each party's share of its group's ``house`` by highest quotients.

    ``parties`` has columns votes, house (seats to give in the group) and most (seats a party can
    hold).  All but about one seat per party follow from the rounded quota; only the few
    quotients around it are ranked, ties going to the party first in ``order``.
    """
    group = Window.partitionBy(*within)
    quota = lambda house: F.coalesce(F.try_divide(F.col("votes") * house, F.col("_votes")), F.lit(0.0))
    sure = F.floor(quota(F.greatest(F.col("house") - F.col("_n") / 2, F.lit(0.0))) + 0.499999)
    top = F.floor(quota(F.col("house") + F.col("_n") / 2) + 0.5) + 1
    counted = (
        parties.withColumns({"_votes": F.sum("votes").over(group), "_n": F.count("*").over(group)})
        .withColumn("_sure", F.least(sure, F.col("most")))
        .withColumn("_left", F.col("house") - F.sum("_sure").over(group))
        .withColumn("_top", F.when(F.col("votes") > 0, F.least(top, F.col("most"))).otherwise(F.lit(0)))
    )
    quotients = counted.select(
        *within, *order, "_left", F.explode(F.expr("sequence(_sure, greatest(_top, _sure))")).alias("_seat"), "votes", "_top"
    ).where("_seat < _top").withColumn("_quotient", F.col("votes") / (2 * F.col("_seat") + 1))
    keys = [c for c in dict.fromkeys([*within, *order])]
    won = (
        quotients.withColumn("_rank", F.row_number().over(group.orderBy(F.desc("_quotient"), *order, "_seat")))
        .where("_rank <= _left").groupBy(*[F.col(k).alias(f"_w_{k}") for k in keys]).agg(F.count("*").alias("_won"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_w_{k}")) for k in keys]
    return counted.join(won, same, "left").select(
        *parties.columns, (F.col("_sure") + F.coalesce("_won", F.lit(0))).alias("seats")
    )


def source_targets(sources: DataFrame, weights: Sequence[float] | Mapping[str | None, float], most_repeats: float) -> DataFrame:
    """Add ``target`` to (source, source_size): the words each source should give.

    Sources share the sum of all sizes by weight.  None gives more than ``most_repeats`` times its
    size; what it cannot give is shared among the others by weight.  A sequence of weights repeats
    over the sources in code point order, null last; a mapping names them, and others weigh 0.
    """
    everything = Window.partitionBy()
    if isinstance(weights, Mapping):
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source").eqNullSafe(F.lit(name)), F.lit(float(value))).otherwise(weight)
    else:
        place = F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1
        weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    # From the source soonest full to the last: one is full if its equal share of what is left would exceed it.
    soonest = everything.orderBy(F.try_divide("_most", "_weight").asc_nulls_last(), F.asc_nulls_last("source"))
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    after = soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = F.try_divide(F.col("_all") - F.coalesce(F.sum("_most").over(before), F.lit(0.0)), F.sum("_weight").over(after))
    full = F.coalesce(F.col("_most") <= F.col("_weight") * F.col("_level"), F.lit(False))
    rest = F.try_divide(F.col("_all") - F.coalesce(F.sum(F.when(F.col("_full"), F.col("_most"))).over(everything), F.lit(0.0)),
                        F.sum(F.when(~F.col("_full"), F.col("_weight"))).over(everything))
    return (
        sources.withColumns({"_weight": weight, "_most": F.col("source_size") * float(most_repeats),
                             "_all": F.sum("source_size").over(everything).cast("double")})
        .withColumn("_level", level).withColumn("_full", full).withColumn("_rest", rest)
        .select("source", "source_size",
                F.when(F.col("_full"), F.col("_most")).otherwise(F.coalesce(F.col("_weight") * F.col("_rest"), F.lit(0.0))).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] | Mapping[str | None, float], *, seed: int = 17,
                block_words: int = 32, shard_rows: int = 50_000, most_repeats: int = 3) -> DataFrame:
    """Choose how much of each document (doc_id, text, source) the mix takes.

    Returns the rows of ``docs`` with size (its words), source_size, target (its source's), taken
    (words the mix takes, repeats counted) and copies (how often a mix of whole documents repeats
    it); input columns of these names are replaced.  No document is taken more than
    ``most_repeats`` times.  Empty and null texts take nothing.  The same rows and seed give the same
    mix; rows that repeat a doc_id and size may swap places, which changes no other row.
    """
    docs = docs.drop(*RESULT)
    # Each source is split by its own number of rows: a cell rounds to whole blocks, which a small source could not bear in many cells.
    # Only sources of several shards are listed and broadcast, at most one for every ``shard_rows`` documents.
    cut = docs.groupBy(F.col("source").alias("_cut")).agg(F.ceil(F.count("*") / shard_rows).alias("_shards")).where("_shards > 1")
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = docs.join(F.broadcast(cut), F.col("source").eqNullSafe(F.col("_cut")), "left").withColumns(
        {"size": word_count(F.col("text")), "_place": place, "_shard": F.pmod(F.xxhash64(place), F.coalesce("_shards", F.lit(1)))}).drop("_cut", "_shards")
    cells = sized.groupBy("source", "_shard").agg(F.sum("size").alias("_words"))
    sources = source_targets(cells.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, most_repeats)
    seats = apportion(
        sources.withColumns({"votes": F.col("target"), "most": F.floor(F.col("source_size") * most_repeats / block_words),
                             "house": F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")}), [], ["source"])
    shares = cells.join(seats.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).select(
        "source", "_shard", "_words", "source_size", "target", F.col("seats").alias("house"),
        F.col("_words").cast("double").alias("votes"), F.floor(F.col("_words") * most_repeats / block_words).alias("most"))
    quotas = apportion(shares, ["source"], ["_shard"]).select(
        F.col("source").alias("_source"), F.col("_shard").alias("_cell"), "_words", "source_size", "target",
        (F.col("seats") * block_words).alias("_quota"))
    circle = Window.partitionBy("source", "_shard").orderBy("_place", "doc_id", "size")
    laid = sized.withColumn("_end", F.sum("size").over(circle.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    rounds, rest = F.expr("_quota div greatest(_words, 1)"), F.expr("_quota % greatest(_words, 1)")
    start = F.col("_end") - F.col("size")
    return (
        laid.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_shard") == F.col("_cell")))
        .withColumns({"taken": rounds * F.col("size") + F.least(F.col("_end"), rest) - F.least(start, rest),
                      "copies": F.when(F.col("size") > 0, rounds + (start < rest).cast("long")).otherwise(F.lit(0))})
        .select(*docs.columns, *RESULT)
    )
