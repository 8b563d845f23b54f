"""Items that occur together: pair counts over baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ITEMS = 200
"""A basket with more items than this is compared block by block, in several tasks."""


def pair_counts(baskets: DataFrame, basket: str, item: str, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``(low, high, together)``: in how many baskets two different items stand together.

    ``baskets`` may repeat rows; NULL baskets and items are left out.  Each pair is formed once, with
    ``low < high``.  The items of a large basket are dealt to blocks: a task joins one block's items with all
    items of the basket, so the pairs of one huge basket spread over as many tasks as it has blocks.
    """
    rows = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item")).na.drop().distinct()
    sizes = rows.groupBy("basket").agg(F.count("*").alias("items")).where("items > 1")
    blocks = F.ceil(F.col("items") / block_items).cast("int")
    sized = rows.join(sizes, "basket").select("basket", "item", blocks.alias("blocks"))
    left = sized.select("basket", F.pmod(F.xxhash64("item"), "blocks").cast("int").alias("block"), F.col("item").alias("low"))
    right = sized.select("basket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("item").alias("high"))
    return left.join(right, ["basket", "block"]).where("low < high").groupBy("low", "high").agg(F.count("*").alias("together"))


def top_partners(pairs: DataFrame, most: int) -> DataFrame:
    """Per item, the ``most`` items it shares the most baskets with; ties go to the smaller partner.

    Output: item, rank (from 1), partner, together.
    """
    sides = F.array(F.struct(F.col("low").alias("item"), F.col("high").alias("partner")),
                    F.struct(F.col("high").alias("item"), F.col("low").alias("partner")))
    both = pairs.select(F.inline(sides), "together")
    best_first = Window.partitionBy("item").orderBy(F.desc("together"), "partner")
    return both.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most).select("item", "rank", "partner", "together")
