"""Jobs over the corpus tables of a data folder.

Each takes a session and a folder with the tables documents, labels, pages and embeddings (as
``<name>.parquet``), applies one operator to a whole table and returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, exact_dedup, language, line_dedup, lm_score, mixing, simhash, suffix_dedup, topk, toxicity, warc
from tidemark.sources.tables import read_table

SOURCE_WEIGHTS = (5, 2, 1)
"""Weights of the sources in code point order, repeating."""
TOXIC_SCORE = 0.7
"""Documents that score at least this are toxic."""
SHINGLE_WORDS, FINGERPRINT_BITS = 4, 4
"""Words of a SimHash shingle, and bits in which near duplicates may differ."""

EXACT_DUPLICATES_SQL = """
    WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t FROM documents)
    SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
           doc_id IS NOT DISTINCT FROM max(doc_id) OVER g AS kept, sha256(t) AS text_sha256
    FROM d WINDOW g AS (PARTITION BY t)
"""

TOP_INNER_PRODUCTS_SQL = """
    WITH v AS (
        SELECT DISTINCT vec_id, list_transform(embedding, lambda x: CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT)) AS v FROM embeddings
        WHERE vec_id IS NOT NULL AND embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
    s AS (SELECT q.vec_id AS query_id, c.vec_id, CAST(list_dot_product(CAST(q.v AS DOUBLE[]), CAST(c.v AS DOUBLE[])) AS BIGINT) AS score
          FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank, vec_id, score
    FROM s QUALIFY rank <= 5
"""


def _remainder(doc_id: str, n: int) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % n


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources to their target weights takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return mixing.mix_sources(docs, SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken", "copies")


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every text, by a context-mixing model of nine tenths of the documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 10) == 0, F.lit(False))
    scores = lm_score.score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or within one edit."""
    return line_dedup.dedup_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "dropped_lines")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the folder TOKENIZER_DIR names.
    """
    encoded = bpe.encode_corpus(read_table(spark, folder, "documents"), tokenizer or default_tokenizer())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Train on the labelled documents that are not held out."""
    return toxicity.train_on(docs, labels.where(_remainder("doc_id", 3) != 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with its offending sentences; a third of the documents is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"), "offending")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts every document belongs to, and which of them stays."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that stand in several documents."""
    return suffix_dedup.repeated_passages(read_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it is read back from the WARC archives it was written to."""
    number = lambda urn: F.try_to_number(F.replace(urn, F.lit(warc.PAGE_URN), F.lit("")), F.lit("S9999999999999999999")).cast("long")
    return warc.archive_round_trip(read_table(spark, folder, "pages")).select(
        number(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", F.col("warc_type").alias("record_type"), number(F.col("refers_to")).alias("refers_to"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in whole numbers."""
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = read_table(spark, folder, "embeddings").where(finite).select(
        "vec_id", F.transform(x, lambda v: F.floor(v.cast("double") * 256)).alias("vector"))
    best = topk.top_inner_products(rows, rows.where("vec_id % 50 = 0"))
    return best.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the labelled ones; a quarter of the documents is held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    model = language.train_on(docs.where(~held_out))
    return language.label_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
