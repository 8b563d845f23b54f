"""Exact duplicates of whole texts, safe when one text makes up much of the corpus.

Copies are merged three times, each time comparing digest and full text: inside each
task, then among the tasks that share a salt, then across salts.  A text that fills a
third of the corpus therefore reaches the last step as one row per salt.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import staged


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """For each row of ``docs`` (doc_id, text) the group of equal texts it belongs to.

    Returns doc_id, keep_id (the group's largest doc_id), group_size, kept and
    text_sha256, one row per input row; other input columns are not read.  Null texts
    equal empty ones.  A null doc_id is kept only where its group has no other.  Rows
    that repeat a group's largest doc_id count towards its size and are all kept, as
    nothing tells them apart.
    """
    text = ascii_lower(F.col("text"))
    members = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"))
    merged = (
        docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"),
                    (F.spark_partition_id() % salts).alias("salt"))
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size")
    )
    groups = staged(merged, "exact-groups")  # read back, so that the join can split a large group
    return members.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
