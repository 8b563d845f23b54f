"""Lines that repeat across a corpus, exactly or within one edit; the earliest line stays.

Two lines are within one edit when some gap in both has equal text to its left and right and
holds at most one character.  So each line emits its variants (one character removed, or none, at
every gap) as hashed keys, and lines that meet at a key are near duplicates; the edit
distance is verified on their texts.  A key can hold only as many different lines as there are
characters, however common a line is, as exact copies have been merged before.

A line emits as many variants as it has characters, so lines without any possible partner are set
aside first.  One edit leaves the first or the second half of a line as it is: a line whose halves
no other line has (for its length and its length less one) has no near duplicate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.staging import staged

FILTER_BUCKETS = 1 << 18
"""Most rows of the broadcast filter that spares unrelated lines a shuffle."""


def _lines(docs: DataFrame, which: Column, *more: Column) -> DataFrame:
    return (
        docs.select("doc_id", F.xxhash64("text").alias("doc"), F.posexplode(F.split("text", "\n")).alias("no", "line"))
        .where(which).select("doc_id", "doc", "no", "line", *more)
    )


def _halves(line: Column) -> Column:
    """Hashes of both halves for the line's length, and for the length of a line one shorter."""
    keys = []
    for shorter in (0, 1):
        length = F.char_length(line) - shorter
        half = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(F.lit("first"), length, F.substr(line, F.lit(1), half)),
                 F.xxhash64(F.lit("last"), length, F.right(line, length - half))]
    return F.array(*keys)


def near_lines(docs: DataFrame, min_chars: int, first: DataFrame) -> DataFrame:
    """Digests of the lines that are one edit from an earlier line; ``first`` has each digest's first place."""
    long = F.char_length("line") >= min_chars
    hashed = _lines(docs, long, F.xxhash64("line").alias("hash")).select("hash", F.explode(_halves(F.col("line"))).alias("half"))
    shared = hashed.groupBy("half").agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a < b").select("half")
    possible = staged(hashed.join(shared, "half", "left_semi").select("hash").distinct(), "possible-lines")
    bucket = lambda h: F.pmod(h, F.lit(FILTER_BUCKETS)).cast("int")
    buckets = F.broadcast(possible.select(bucket(F.col("hash")).alias("bucket")).distinct())
    texts = (
        _lines(docs, long, F.xxhash64("line").alias("hash")).withColumn("bucket", bucket(F.col("hash")))
        .join(buckets, "bucket", "left_semi").select("hash", "line").join(possible, "hash", "left_semi").distinct()
        .withColumn("digest", F.unhex(F.md5("line"))).join(first.select("digest", "first"), "digest")
    )
    texts = staged(texts, "possible-texts")
    gap = F.col("gap")
    before, after = F.substr("line", F.lit(1), gap), lambda skip: F.substr("line", gap + 1 + skip)
    variants = texts.select("hash", "line", F.explode(F.sequence(F.lit(0), F.char_length("line"))).alias("gap")).select(
        "hash", F.explode(F.array(F.xxhash64(gap, before, after(0)), F.xxhash64(gap, before, after(1)))).alias("variant"))
    same = Window.partitionBy("variant")
    met = variants.withColumns({"a": F.min("hash").over(same), "b": F.max("hash").over(same)}).where("a < b").select("variant", "hash").distinct()
    placed = met.join(texts.select("hash", "first"), "hash").withColumn("earliest", F.min(F.struct("first", "hash")).over(same)["hash"])
    links = placed.where("hash != earliest").select("hash", "earliest").distinct()
    others = texts.select(F.col("hash").alias("earliest"), F.col("line").alias("other"))
    return links.join(texts, "hash").join(others, "earliest").where(F.levenshtein("line", "other", 1) == 1).select("digest").distinct()


def dedup_lines(docs: DataFrame, min_chars: int = 20) -> DataFrame:
    """Remove from ``docs`` (doc_id, text) every line that repeats an earlier one or is one edit from it.

    Lines are what stands between line feeds.  Their order is by doc_id, then by place in the text; a
    null doc_id comes last.  Lines shorter than ``min_chars`` characters, which would be one edit apart by
    chance, go only if they repeat exactly; blank ones among them always stay.  Returns the rows of ``docs``
    with text shortened and dropped_lines, the numbers (from 0) of the removed lines; an input column of that
    name is replaced.  Null texts stay null.  Exactly repeated rows are treated as one document and repeated in
    the result.
    """
    docs = docs.drop("dropped_lines")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "doc", "no")
    digest = F.unhex(F.md5("line"))
    found = staged(_lines(docs, (F.char_length("line") >= min_chars) | F.col("line").rlike(r"\S"), digest.alias("digest")).drop("line"), "line-places")
    first = staged(found.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")), "first-lines")
    near = near_lines(docs, min_chars, first).withColumn("near", F.lit(True))
    repeated = staged(first.join(near, "digest", "left").where("n > 1 or near").select("digest", "first", F.coalesce("near", F.lit(False)).alias("near")), "repeated-lines")
    dropped = (
        found.join(repeated, "digest").where(F.col("near") | (place != F.col("first")))
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("doc").alias("_doc")).agg(F.sort_array(F.collect_set("no")).alias("dropped_lines"))
    )
    kept = F.filter(F.split("text", "\n"), lambda line, no: ~F.array_contains("dropped_lines", no))
    return (
        docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_doc")), "left")
        .withColumn("text", F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
        .select(*docs.columns, F.coalesce("dropped_lines", F.array().cast("array<int>")).alias("dropped_lines"))
    )
