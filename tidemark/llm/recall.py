"""What texts repeat of one another: the words that followed the same words in another text.

Some places of a text are anchors: the hash of the last few words decides, so that equal passages have equal anchors.  For every
anchor of the learned texts a table keeps the words up to the next one, as they stand in the two documents of least and greatest
hash.  The table grows with the corpus; texts meet it in a join, and no task holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, mix, split_words

ANCHOR_WORDS = 3
EVERY = 16
"""One place in so many is an anchor."""
FORESIGHT = 64
"""Words kept after an anchor, unless the next one comes first."""
LONGEST_RUN = 15
STATES = 2 * (LONGEST_RUN + 1)
NOTHING = -1
END = np.uint64(0)


def token_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every token: the words of each row, then its end."""
    n, rows = len(words.hash), len(words.rows)
    hashes = np.full(n + rows, END)
    hashes[np.arange(n) + words.doc] = words.hash
    return hashes, np.repeat(np.arange(rows), np.diff(words.first) + 1)


def short(hashes: np.ndarray) -> np.ndarray:
    """Half of a token's hash, by which foreseen words are compared."""
    return (hashes >> np.uint64(32)).astype("<u4")


def anchors(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens that follow an anchor, and the anchors' hashes."""
    if len(hashes) <= ANCHOR_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = np.zeros(len(hashes) - ANCHOR_WORDS, np.uint64)
    for i in range(ANCHOR_WORDS):
        key = mix(key + hashes[i : i + len(key)])
    at = np.flatnonzero((key % np.uint64(EVERY) == 0) & (doc[: len(key)] == doc[ANCHOR_WORDS:]))
    return at + ANCHOR_WORDS, key[at]


def states(hit: np.ndarray, new: np.ndarray) -> np.ndarray:
    """How well the foresight did just before each foreseen token: hits in a row, and whether it failed since ``new`` last stood."""
    at = np.arange(len(hit))
    start = np.maximum.accumulate(np.where(new, at, 0))
    missed = np.maximum.accumulate(np.where(np.concatenate(([False], ~hit[:-1])), at, 0)) if len(hit) else at
    failed = missed > start
    return np.minimum(at - np.maximum(start, missed), LONGEST_RUN) + failed * (LONGEST_RUN + 1)


def identified(docs: DataFrame, learn: Column) -> DataFrame:
    """doc_id, text, whether it is learned, and a hash of both that tells documents apart."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(learn, F.lit(False)).alias("learn")).withColumn("doc", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def foresight(texts: DataFrame) -> DataFrame:
    """(key, low, high): each anchor of the learned texts with what follows it in two documents; ``high`` is null if it has one."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                hashes, doc = token_hashes(words)
                at, keys = anchors(hashes, doc)
                ends = np.cumsum(np.bincount(doc, minlength=len(words.rows)))
                to = np.minimum(np.minimum(np.append(at[1:], len(hashes)), ends[doc[at]]), at + FORESIGHT)
                data, size = short(hashes), to - at
                spots = np.arange(size.sum()) + np.repeat(at - np.cumsum(size) + size, size)
                offsets = np.concatenate(([0], np.cumsum(size * 4))).astype(np.int32)
                after = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(data[spots].tobytes())])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column(0).take(pa.array(doc[at] + words.rows.start)), after], ["key", "doc", "after"])

    held = F.struct("doc", "after")
    found = texts.where("learn").select("doc", "text").mapInArrow(cut, "key long, doc long, after binary").groupBy("key").agg(F.min(held).alias("low"), F.max(held).alias("high"))
    return found.withColumn("high", F.when(F.col("high.doc") != F.col("low.doc"), F.col("high")))


def reliability(table: DataFrame) -> np.ndarray:
    """By state, how likely a document goes on as the other one with the same anchor did."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((STATES, 2), np.int64)
        for batch in batches:
            low, high = (np.diff(np.frombuffer(c.buffers()[1], np.int32)[c.offset : c.offset + len(c) + 1]) // 4 for c in batch.columns)
            size = np.minimum(low, high)
            sides = []
            for column, own in zip(batch.columns, (low, high)):
                data = np.frombuffer(b"".join(column.to_pylist()), "<u4")
                sides.append(data[np.arange(size.sum()) + np.repeat(np.cumsum(own) - own - np.cumsum(size) + size, size)])
            new = np.zeros(size.sum(), bool)
            new[(np.cumsum(size) - size)[size > 0]] = True
            hit = sides[0] == sides[1]
            np.add.at(counts, (states(hit, new), hit.astype(int)), 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(STATES)), pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["state", "misses", "hits"])

    pairs = table.where("high is not null").select("low.after", F.col("high.after").alias("other"))
    counts = pairs.mapInArrow(compare, "state long, misses long, hits long").groupBy("state").agg(F.sum("misses"), F.sum("hits")).collect()
    out = np.full(STATES, 0.5)
    for state, misses, hits in counts:
        out[state] = (hits + 0.5) / (hits + misses + 1)
    return out


def foreseen_by_document(texts: DataFrame, table: DataFrame) -> DataFrame:
    """(doc, foreseen): places in a document with what followed their anchors in another one; no row where none has them."""

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(2)):
                hashes, doc = token_hashes(words)
                at, keys = anchors(hashes, doc)
                rows = pa.array(doc[at] + words.rows.start)
                own = at - words.first[doc[at]] - doc[at]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(rows), batch.column(1).take(rows), pa.array(own.astype(np.int32)), pa.array(keys.view(np.int64))], ["doc", "learn", "at", "key"])

    other = F.when(F.col("learn") & (F.col("low.doc") == F.col("doc")), F.col("high.after")).otherwise(F.col("low.after"))
    asked = texts.select("doc", "learn", "text").mapInArrow(look, "doc long, learn boolean, at int, key long")
    met = asked.join(table, "key").select("doc", "at", other.alias("after")).where("after is not null")
    return met.groupBy("doc").agg(F.collect_set(F.struct("at", "after")).alias("foreseen"))


def foreseen_tokens(foreseen: pa.Array, first: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The foreseen half hash of every token or NOTHING, and where a foresight begins; ``first`` has each row's first token."""
    expected, new = np.full(total, NOTHING, np.int64), np.zeros(total, bool)
    sizes = foreseen.value_lengths().fill_null(0).to_numpy()
    flat = foreseen.flatten()
    if not len(flat):
        return expected, new
    at = flat.field("at").to_numpy() + np.repeat(first, sizes)
    order = np.argsort(at, kind="stable")
    after = [np.frombuffer(b, "<u4") for b in flat.field("after").take(pa.array(order)).to_pylist()]
    size, at = np.array([len(a) for a in after]), at[order]
    spots = np.arange(size.sum()) + np.repeat(at - np.cumsum(size) + size, size)
    row_end = np.repeat(np.append(first[1:], total)[np.searchsorted(first, at, "right") - 1], size)
    inside = spots < row_end
    expected[spots[inside]] = np.concatenate(after)[inside]  # of two, the later anchor's stays
    new[at] = True
    return expected, new
