"""A training corpus from raw documents: filtered, deduplicated, mixed and encoded.

Every stage takes the session, the documents the stage before kept and the data folder, and returns a
DataFrame; ``run`` writes each result to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, line_dedup, mixing, queries, simhash, toxicity
from tidemark.llm.staging import staged
from tidemark.sources.tables import read_table


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of at most 8 MB, unless the session says otherwise: a batch is held several times over."""
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, by a model trained on the labelled ones."""
    _small_batches(spark)
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score_toxicity(docs, model).where(F.col("score") < queries.TOXIC_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines seen earlier; one of which no text is left goes."""
    left = line_dedup.dedup_lines(docs).where((F.size("dropped_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.size("dropped_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars")))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Documents are told apart by doc_id and text together, so different texts with the same id, or without one, are different documents.
    """
    _small_batches(spark)
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = simhash.simhash_groups(keyed.select(F.col("_key").alias("doc_id"), "text"), queries.SHINGLE_WORDS, queries.FINGERPRINT_BITS)
    first = staged(groups.where("doc_id = component_id").select(F.col("doc_id").alias("_key")).distinct(), "kept-documents")
    once = keyed.join(first, "_key", "left_semi").withColumn("_check", F.xxhash64(F.lit(1), "text", "doc_id"))
    return once.dropDuplicates(["_key", "_check"]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as the mix takes them: some not at all, those of scarce sources up to three times."""
    mixed = mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to."""
    _small_batches(spark)
    return bpe.encode_corpus(docs, queries.default_tokenizer()).select("doc_id", "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources to target weights", mix),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
