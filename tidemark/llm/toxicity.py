"""Toxicity by multiple-instance learning: labels of documents teach scores of sentences.

A sentence's score is a logistic function of its words, and a document is toxic when at least one
of its sentences is: its score is the noisy-or of theirs.  Training sees only document labels, yet
the sentence scores then say where the offence stands.  Beginnings of words have weights too, so that
inflected forms are known by their stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.workers import begin
from tidemark.llm.words import NOT_LETTERS, Words, mix, split_words

WEIGHT_BITS = 18
STEM_BYTES = (4, 5, 6)
MIN_DEVIATIONS = 2.5
"""Standard deviations from chance at which a word may tell the labels apart."""
_STOPS = np.isin(np.arange(256), list(b".!?\n"))


def _sentences(words: Words) -> np.ndarray:
    """Each word's sentence, numbered through the slice; rows and . ! ? or line feeds end one."""
    ends = np.concatenate(([0], np.cumsum(_STOPS[words.data])))[words.start]
    new = (np.diff(ends, prepend=-1) != 0) | (np.diff(words.doc, prepend=-1) != 0)
    return np.cumsum(new) - 1


def _slots(words: Words) -> np.ndarray:
    """Weights of each word (a row): its own, and those of its beginnings; slot 0 where it has none.

    A word that repeats the one before it adds nothing.
    """
    size, packed = words.end - words.start, np.zeros(len(words.start), np.uint64)
    hashes = [words.hash]
    for i in range(max(STEM_BYTES)):
        byte = words.data[np.minimum(words.start + i, len(words.data) - 1)].astype(np.uint64)
        packed = packed << np.uint64(8) | byte
        if i + 1 in STEM_BYTES:
            hashes.append(mix(packed))
    slots = np.stack([(h >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64) for h in hashes], axis=1)
    for column, least in enumerate(STEM_BYTES, 1):
        slots[size <= least, column] = 0
    slots[1:][words.hash[1:] == words.hash[:-1]] = 0
    return slots


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def score(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of the slice's rows, each word's sentence, and the sentences' scores."""
        sentence = _sentences(words)
        n = int(sentence[-1]) + 1 if len(sentence) else 0
        z = self.bias + np.bincount(sentence, self.weights[_slots(words)].sum(axis=1), n)
        doc = words.doc[np.searchsorted(sentence, np.arange(n))]
        spared = np.bincount(doc, np.logaddexp(0, z), len(words.rows))
        return -np.expm1(-spared), sentence, 1 / (1 + np.exp(-z))


def train(texts: pa.Array | pa.ChunkedArray, labels: np.ndarray, *, min_docs: int = 4, steps: int = 300, sparsity: float = 3e-5) -> ToxicityModel:
    """Fit sentence weights to document labels by proximal gradient steps.

    Words in fewer than ``min_docs`` texts get no weight, nor do those about as common in texts of either
    label; ``sparsity`` drives weights without a clear effect to zero.  Without texts of both labels the score is the same small value everywhere.
    """
    labels = np.asarray(labels, np.float64)
    weights, rows, share = np.zeros(1 << WEIGHT_BITS), len(labels), labels.mean() if len(labels) else 0.0
    if not 0 < share < 1:
        return ToxicityModel(weights, -12.0)
    # First count in how many texts each word stands, then keep only the words that tell something.
    texts_with, toxic = np.zeros(len(weights)), np.zeros(len(weights))
    for words in split_words(texts, NOT_LETTERS):
        seen = np.unique((words.doc[:, None] << WEIGHT_BITS | _slots(words)).ravel())
        slot, label = seen & ((1 << WEIGHT_BITS) - 1), labels[words.rows.start + (seen >> WEIGHT_BITS)]
        texts_with += np.bincount(slot, minlength=len(weights))
        toxic += np.bincount(slot, label, len(weights))
    used = (texts_with >= min_docs) & (np.abs(toxic - share * texts_with) >= MIN_DEVIATIONS * np.sqrt(share * (1 - share) * texts_with))
    used[0] = False
    slots, sentences, docs, base = [], [], [], 0
    for words in split_words(texts, NOT_LETTERS):
        sentence, slot = _sentences(words), _slots(words)
        word, column = np.nonzero(used[slot])
        slots.append(slot[word, column])
        sentences.append(sentence[word] + base)
        n = int(sentence[-1]) + 1 if len(sentence) else 0
        docs.append(words.doc[np.searchsorted(sentence, np.arange(n))] + words.rows.start)
        base += n
    if not base:
        return ToxicityModel(weights, -12.0)
    slot, sentence, doc = map(np.concatenate, (slots, sentences, docs))
    names, slot = np.unique(slot, return_inverse=True)
    w, bias = np.zeros(len(names)), np.log(labels.mean() * rows / base)
    first, second, rate = np.zeros(len(names) + 1), np.zeros(len(names) + 1), 0.15
    for step in range(1, steps + 1):
        z = bias + np.bincount(sentence, w[slot], base)
        spared = np.bincount(doc, np.logaddexp(0, z), rows)
        pull = np.where(labels > 0, -1 / np.maximum(np.expm1(np.minimum(spared, 50)), 1e-3), 1.0)
        slope = pull[doc] / (1 + np.exp(-z))
        gradient = np.append(np.bincount(slot, slope[sentence], len(names)), slope.sum()) / rows
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        move = rate / (np.sqrt(second / (1 - 0.99**step)) + 1e-4)
        bias -= move[-1] * first[-1] / (1 - 0.9**step)
        w = w - move[:-1] * first[:-1] / (1 - 0.9**step)
        w = np.sign(w) * np.maximum(np.abs(w) - move[:-1] * sparsity, 0)
    weights[names] = w
    return ToxicityModel(weights, float(bias))


def train_on(docs: DataFrame, labels: DataFrame, most_docs: int = 8000, seed: int = 17) -> ToxicityModel:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks.

    Of the labels at most ``most_docs`` are used, chosen by a seeded hash of doc_id; the bound keeps training on
    one machine at any corpus size.  Null labels and ids are left out.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    chosen = (
        labels.where("toxic is not null and doc_id is not null").select("doc_id", (F.col("toxic") > 0).cast("int").alias("toxic")).distinct()
        .orderBy(place, "doc_id", "toxic").limit(most_docs)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(place, "doc_id", "toxic", F.xxhash64("text")).select("text", "toxic").toArrow()
    return train(rows.column("text"), rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, sentence_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` with the score of their text and its offending sentences.

    offending lists the sentences that score at least ``sentence_score``, with their scores, in text order.
    Empty and null texts have no sentence and score 0.  Input columns named score or offending are replaced.
    """
    docs = docs.drop("score", "offending")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size
    kind = pa.list_(pa.struct([("sentence", pa.string()), ("score", pa.float64())]))
    names = docs.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("toxicity")
        for batch in batches:
            for words in split_words(batch.column(names.index("text")), NOT_LETTERS):
                scores, sentence, each_score = shared.value.score(words)
                bad: list[list] = [[] for _ in words.rows]
                for s in np.flatnonzero(each_score >= sentence_score):
                    a, b = np.searchsorted(sentence, (s, s + 1))
                    text = words.raw[words.start[a] : words.end[b - 1]].tobytes().decode("utf-8", "replace")
                    bad[words.doc[a]].append({"sentence": text, "score": float(each_score[s])})
                same = batch.slice(words.rows.start, len(words.rows)).columns
                yield pa.RecordBatch.from_arrays([*same, pa.array(scores), pa.array(bad, kind)], [*names, "score", "offending"])

    added = StructType.fromDDL("score double, offending array<struct<sentence: string, score: double>>")
    return docs.mapInArrow(each, StructType([*docs.schema.fields, *added.fields]))
