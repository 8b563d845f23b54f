"""Passages that repeat across documents, by a sparse suffix array.

Of all suffixes only those that start at a minimiser are kept: the least hash among the word groups of every
window of ``min_words`` words.  Equal windows have equal minimisers, so a repeated passage holds the same one in each copy, and
suffixes whose minimiser occurs once are set aside.  The others are sorted; neighbours are compared and their matches extended to the left
and right.  Copies of a passage are certain to meet only where few suffixes share a minimiser.  Where more do
(a phrase of many documents), the hashes of all windows around it are grouped instead, which takes no pairs and loses none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.staging import staged
from tidemark.llm.words import mix, span_hashes, split_words

GROUP_WORDS = 12
"""Words hashed together to choose minimisers."""
NEIGHBOURS = 15
"""Suffixes that each one is compared with; minimisers of more suffixes go by the hashes of their windows."""
_FLUSH = 20_000


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """pick (minimum or maximum) over every ``width`` values in a row."""
    done, out = 1, values
    while done < width:
        step = min(done, width - done)
        out = pick(out[: len(out) - step], out[step:])
        done += step
    return out


def least_groups(hashes: np.ndarray, doc: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word groups, and the least one in the window that starts at each word; 0 where none fits into the text."""
    if len(hashes) < min_words:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at = np.arange(len(hashes) - GROUP_WORDS + 1)
    groups = np.maximum(span_hashes(hashes, at, at + GROUP_WORDS), np.uint64(1))
    least = _slide(groups, min_words - GROUP_WORDS + 1, np.minimum)
    least[doc[: len(least)] != doc[min_words - 1 :]] = 0
    return groups, least


def minimisers(hashes: np.ndarray, doc: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that start a minimiser, and the hashes of their word groups."""
    groups, least = least_groups(hashes, doc, min_words)
    if not len(groups):
        return np.zeros(0, np.int64), groups
    span = min_words - GROUP_WORDS + 1
    wide = np.concatenate([np.zeros(span - 1, np.uint64), least, np.zeros(span - 1, np.uint64)])
    at = np.flatnonzero(_slide(wide, span, np.maximum) == groups)
    return at, groups[at]


def _contexts(hashes: np.ndarray, first: np.ndarray, last: np.ndarray, own: np.ndarray, at: np.ndarray) -> pa.Array:
    """The words at each row of places ``at`` as bytes; past the text's ends stands its ``own`` value, which no other text has."""
    inside = (at >= first[:, None]) & (at < last[:, None])
    values = np.where(inside, (hashes >> np.uint64(32))[np.clip(at, 0, len(hashes) - 1)], (own >> np.uint64(32))[:, None]).astype(">u4")
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(at.shape[1] * 4), len(at), [None, pa.py_buffer(values.tobytes())]).cast(pa.binary())


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Leading columns in which rows of ``a`` and ``b`` agree."""
    return np.concatenate([a != b, np.ones((len(a), 1), bool)], axis=1).argmax(axis=1)


def _matches(rows: pa.Table, min_words: int) -> pa.RecordBatch:
    """Matches of sorted suffixes with their neighbours, extended both ways: per document and span, the least document it was matched with."""
    number, at, start = (rows.column(c).to_numpy() for c in ("number", "at", "start"))
    words = lambda c: np.frombuffer(b"".join(rows.column(c).to_pylist()), ">u4").reshape(len(rows), -1)
    right, left = words("right"), words("left")
    found = [np.zeros((5, 0), np.int64)]
    for step in range(1, min(NEIGHBOURS + 1, len(rows))):
        a = np.flatnonzero((start[step:] == start[:-step]) & (number[step:] != number[:-step]))
        b = a + step
        back, on = _common(left[a], left[b]), _common(right[a], right[b]) + GROUP_WORDS
        long = back + on >= min_words
        a, b, back, on = a[long], b[long], back[long], on[long]
        found += [np.stack([number[x], at[x] - back, at[x] + on, number[y], at[y] - back]) for x, y in ((a, b), (b, a))]
    spans = np.concatenate(found, axis=1)
    spans = spans[:, np.lexsort(spans[::-1])]
    fresh = np.ones(spans.shape[1], bool)
    fresh[1:] = (np.diff(spans[:3]) != 0).any(axis=0)
    kinds = (np.int64, np.int32, np.int32, np.int64, np.int32)
    return pa.RecordBatch.from_arrays([pa.array(v[fresh].astype(k)) for v, k in zip(spans, kinds)], ["number", "start_word", "end_word", "other", "other_at"])


def matched_suffixes(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Spans (number, start_word, end_word, other, other_at) that suffixes with the same minimiser have in common."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for at in range(0, batch.num_rows, _FLUSH):
                new = pa.Table.from_batches([batch.slice(at, _FLUSH)])
                held = new if held is None else pa.concat_tables([held.slice(max(0, len(held) - NEIGHBOURS)), new])
                yield _matches(held, min_words)

    order = ["start", "right", "left", "number", "at"]
    return suffixes.repartition("start").sortWithinPartitions(*order).mapInArrow(
        compare, "number long, start_word int, end_word int, other long, other_at int")


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in more than one document of ``docs`` (doc_id, text).

    Returns one row per passage: doc_id, start_word and end_word (words counted from 0, the end not
    included), other_doc_id (the smallest doc_id of the other documents that hold a window of it),
    class_id (equal for passages that share a window, directly or through others) and passage, its text.
    Words are compared with A-Z lower-cased; white space does not matter.  Passages that overlap or touch are one.
    Null, empty and shorter texts have none.  Rows that agree in doc_id and text are one document.
    """
    if min_words <= GROUP_WORDS:
        raise ValueError(f"min_words must exceed {GROUP_WORDS}")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("doc"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1)):
                at, groups = minimisers(words.hash, words.doc, min_words)
                rows = pa.array(words.doc[at] + words.rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(2).take(rows), pa.array((at - words.first[words.doc[at]]).astype(np.int32)), pa.array(groups.view(np.int64))],
                    ["doc_id", "doc", "at", "start"])

    starts = texts.mapInArrow(choose, "doc_id long, doc long, at int, start long")  # cheaper to find twice than to store
    shared = staged(starts.groupBy("start").agg(F.count("*").alias("n")).where("n > 1").select("start", (F.col("n") > NEIGHBOURS + 1).alias("crowded")), "shared-minimisers")
    order = [F.col("_id").isNull(), F.col("_id"), F.col("_doc")]
    places = [F.collect_set(F.when(F.col("crowded") == kind, F.col("at"))).alias(name) for kind, name in ((True, "crowded"), (False, "sparse"))]
    # Documents are numbered in the order of doc_id, so that windows and suffixes carry one short number and the least one has the least doc_id.
    held = staged(
        starts.join(shared, "start").groupBy(F.col("doc_id").alias("_id"), F.col("doc").alias("_doc")).agg(*places)
        .repartitionByRange(*order).sortWithinPartitions(*order).withColumn("number", F.monotonically_increasing_id()), "documents")
    is_held = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("doc") == F.col("_doc"))
    chosen = texts.join(held, is_held).select("number", "text", "crowded", "sparse")
    columns = "number long, at int, window long, fresh boolean, start long, right binary, left binary"
    names = [c.split()[0] for c in columns.split(", ")]
    around = np.arange(min_words - GROUP_WORDS)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The windows around crowded minimisers, and the suffixes at the others with the words on both sides."""
        for batch in batches:
            for words in split_words(batch.column(1)):
                numbers = batch.column(0).slice(words.rows.start, len(words.rows))

                def listed(column: int) -> tuple[np.ndarray, np.ndarray]:
                    places = batch.column(column).slice(words.rows.start, len(words.rows))
                    row = np.repeat(np.arange(len(words.rows)), places.value_lengths().to_numpy())
                    return places.flatten().to_numpy() + words.first[row], row

                groups, least = least_groups(words.hash, words.doc, min_words)
                at = np.flatnonzero(np.isin(least, groups[listed(2)[0]]))
                window, row = span_hashes(words.hash, at, at + min_words), words.doc[at]
                order = np.lexsort((window, row))
                again = (np.diff(window[order]) == 0) & (np.diff(row[order]) == 0)
                fresh = np.ones(len(at), bool)
                fresh[order[1:][again]] = False
                none = [pa.nulls(len(at), kind) for kind in (pa.int64(), pa.binary(), pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [numbers.take(pa.array(row)), pa.array((at - words.first[row]).astype(np.int32)), pa.array(window.view(np.int64)), pa.array(fresh), *none], names)
                places, rows = listed(3)
                own = mix(numbers.to_numpy().view(np.uint64) + np.uint64(1))
                for a in range(0, len(places), _FLUSH):
                    at, row = places[a : a + _FLUSH], rows[a : a + _FLUSH]
                    right, left = (_contexts(words.hash, words.first[row], words.first[row + 1], own[row], at[:, None] + side) for side in (GROUP_WORDS + around, -1 - around))
                    yield pa.RecordBatch.from_arrays(
                        [numbers.take(pa.array(row)), pa.array((at - words.first[row]).astype(np.int32)), pa.nulls(len(at), pa.int64()), pa.nulls(len(at), pa.bool_()),
                         pa.array(groups[at].view(np.int64)), right, left], names)

    parts = staged(chosen.mapInArrow(cut, columns), "windows-and-suffixes")
    windows = parts.where("window is not null").select("number", "at", "window", "fresh")
    matched = matched_suffixes(parts.where("start is not null").select("number", "at", "start", "right", "left"), min_words)
    # Every document brings a window once, and each task sends on no more than two documents of a window.
    holders = staged(
        windows.where("fresh").select("window", "number", "at").withColumn("rank", F.dense_rank().over(Window.partitionBy("window").orderBy("number"))).where("rank <= 2")
        .groupBy("window").agg(F.min(F.struct("number", "at")).alias("one"), F.max("number").alias("two")).where("one.number < two")
        .select("window", F.col("one.number").alias("one"), F.col("one.at").alias("one_at"), "two"), "window-holders")
    order_in = Window.partitionBy("number").orderBy("at")
    before = lambda c: F.lag(c).over(order_in)
    # A window that follows on from the one before, here and in the smallest document that holds it, adds no link.
    follows = (F.col("at") == before("at") + 1) & (F.col("one_at") == before("one_at") + 1) & (F.col("one") == before("one"))
    runs = (
        windows.select("window", "number", "at").join(holders, "window").drop("window")
        .withColumns({"new": F.coalesce((F.col("at") > before("at") + min_words).cast("int"), F.lit(1)), "link": ~F.coalesce(follows, F.lit(False))})
        .withColumn("passage", F.sum("new").over(order_in)).groupBy("number", "passage")
        .agg(F.min("at").alias("start_word"), (F.max("at") + min_words).alias("end_word"), F.min(F.when(F.col("number") == F.col("one"), F.col("two")).otherwise(F.col("one"))).alias("other"),
             F.collect_set(F.when(F.col("link"), F.struct("one", "one_at"))).alias("links")).drop("passage")
    )
    spans = runs.unionByName(matched.select(
        "number", "start_word", "end_word", "other", F.array(F.struct(F.col("other").alias("one"), F.col("other_at").alias("one_at"))).alias("links")))
    by_start = Window.partitionBy("number").orderBy("start_word", "end_word")
    reach = F.max("end_word").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    found = (
        spans.withColumn("new", F.coalesce((F.col("start_word") > reach).cast("int"), F.lit(1))).withColumn("passage", F.sum("new").over(by_start))
        .groupBy("number", "passage").agg(F.min("start_word").alias("start_word"), F.max("end_word").alias("end_word"), F.min("other").alias("other"),
                                          F.array_distinct(F.flatten(F.collect_list("links"))).alias("links"))
    )
    ids = held.select("number", "_id", "_doc")
    found = staged(
        found.join(ids, "number").join(ids.select(F.col("number").alias("other"), F.col("_id").alias("other_doc_id")), "other")
        .withColumn("passage_id", F.xxhash64(F.col("_id").isNull(), "_id", "_doc", "start_word")), "passages")
    of_one = found.groupBy(F.col("number").alias("one")).agg(F.collect_list(F.struct("start_word", "end_word", "passage_id")).alias("held"))
    within = lambda p: (p["start_word"] <= F.col("one_at")) & (F.col("one_at") < p["end_word"])
    links = found.select("passage_id", F.inline("links")).join(of_one, "one").select("passage_id", F.filter("held", within)[0]["passage_id"].alias("other"))
    passages = (
        found.join(components(links), F.col("passage_id") == F.col("node"), "left").withColumn("class_id", F.coalesce("root", "passage_id"))
        .groupBy("_id", "_doc").agg(F.collect_list(F.struct("start_word", "end_word", "other_doc_id", "class_id")).alias("passages"))
    )
    word = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return (
        texts.join(passages, is_held).withColumn("words", word)
        .select("doc_id", "words", F.explode("passages").alias("p"))
        .select("doc_id", "p.start_word", "p.end_word", "p.other_doc_id", "p.class_id", F.array_join(F.slice("words", F.col("p.start_word") + 1, F.col("p.end_word") - F.col("p.start_word")), " ").alias("passage"))
    )
