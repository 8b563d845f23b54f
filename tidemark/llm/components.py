"""Connected components of a link table, with no step that holds a component in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def _hang(links: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours (the larger ones, or the smaller ones and itself) on its smallest."""
    near = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))) if both_ways else links
    near = near.toDF("node", "other")
    least = near.groupBy(F.col("node").alias("at")).agg(F.min("other").alias("least"))
    least = least.select("at", F.least("at", "least").alias("least"))
    met = near.join(least, F.col("node") == F.col("at"))
    if both_ways:
        hung = met.where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low"))
    else:
        hung = met.select(F.explode(F.array("other", "node")).alias("high"), F.col("least").alias("low"))
    return hung.where("high != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two bigint columns); root is its component's smallest node.

    Alternates two star operations until nothing changes, which takes a number of rounds
    logarithmic in the longest chain.  Each round is written to the shared folder.  A node without
    links has no row, and neither has a root.
    """
    a, b = links.columns
    at = staged(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct(), "links")
    sign = lambda df: df.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    before = sign(at)
    while before[0]:
        at = staged(_hang(_hang(at, both_ways=True), both_ways=False), "links")
        after = sign(at)
        if after == before:
            break
        before = after
    return at.toDF("node", "root")
