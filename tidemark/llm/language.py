"""Language of every word of a text, by a linear-chain conditional random field.

A word's features are the word itself (the lexicon), its first and last letters, and the triples of bytes it holds; learned transitions say how readily
the language changes from one word to the next.  Forward and backward passes over each sentence give every word's languages with their
probabilities, so text that switches between languages is told apart; a document's language is the one most of its words are in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.llm.words import NOT_LETTERS, Words, mix, split_words

WEIGHT_BITS = 18
AFFIX_BYTES = (1, 2, 3, 4)
UNKNOWN = "und"
"""Language of a text without letters."""
_STOPS = np.isin(np.arange(256), list(b".!?\n"))


def _sentence_starts(words: Words) -> np.ndarray:
    """The first word of each sentence; rows and . ! ? or line feeds end one."""
    ends = np.concatenate(([0], np.cumsum(_STOPS[words.data])))[words.start]
    return np.flatnonzero((np.diff(ends, prepend=-1) != 0) | (np.diff(words.doc, prepend=-1) != 0))


def _features(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number among ``chosen``, weight slot) of every feature of the chosen words."""
    start, end, data = words.start[chosen], words.end[chosen], words.data.astype(np.uint64)
    number, size = np.arange(len(chosen)), end - start
    who, hashes = [number], [words.hash[chosen]]
    first, last = np.zeros(len(chosen), np.uint64), np.zeros(len(chosen), np.uint64)
    for i in range(max(AFFIX_BYTES)):
        first = first << np.uint64(8) | data[np.minimum(start + i, len(data) - 1)]
        last = last << np.uint64(8) | data[np.maximum(end - 1 - i, 0)]
        if i + 1 in AFFIX_BYTES:
            long = size > i + 1
            who += [number[long], number[long]]
            hashes += [mix(first[long] + np.uint64((i + 1) << 40)), mix(last[long] + np.uint64((i + 9) << 40))]
    triples = np.maximum(size - 2, 0)
    at = np.repeat(start - np.cumsum(triples) + triples, triples) + np.arange(triples.sum())
    who.append(np.repeat(number, triples))
    hashes.append(mix(data[at] << np.uint64(16) | data[np.minimum(at + 1, len(data) - 1)] << np.uint64(8) | data[np.minimum(at + 2, len(data) - 1)] | np.uint64(1 << 50)))
    return np.concatenate(who), (np.concatenate(hashes) >> np.uint64(64 - WEIGHT_BITS)).astype(np.int64)


def forward_backward(fit: np.ndarray, first: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Label probabilities of all words at once, and the forward and backward messages.

    ``fit`` (words x labels) says how well each label fits each word, ``first`` where the sequences start, ``moves`` how readily one label follows
    another.  Sequences of any length advance together, the longest first.
    """
    labels = fit.shape[1]
    length = np.diff(np.append(first, len(fit)))
    order = np.argsort(-length, kind="stable")
    first, length = first[order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest + 1), "left")  # sequences longer than t
    ahead, behind = np.empty_like(fit), np.full_like(fit, 1 / labels)
    for t in range(longest):
        at = first[: active[t]] + t
        a = fit[at] * (ahead[at - 1] @ moves) if t else fit[at]
        ahead[at] = a / a.sum(axis=1, keepdims=True)
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        b = (fit[at + 1] * behind[at + 1]) @ moves.T
        behind[at] = b / b.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both / both.sum(axis=1, keepdims=True), ahead, behind


@dataclass
class LanguageModel:
    labels: list[str]
    weights: np.ndarray
    """Slots x labels."""
    moves: np.ndarray
    """Log weights of one label after another."""

    def fit(self, who: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
        scores = np.stack([np.bincount(who, w[slots], n) for w in self.weights.T], axis=1)
        return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30))

    def word_languages(self, words: Words) -> np.ndarray:
        """Probabilities of the labels (columns) for each word of a slice."""
        _, chosen, word = np.unique(words.hash, return_index=True, return_inverse=True)
        fit = self.fit(*_features(words, chosen), len(chosen))[word]
        return forward_backward(fit, _sentence_starts(words), np.exp(self.moves))[0]


def train(texts: pa.Array | pa.ChunkedArray, languages: list[str], *, steps: int = 40, joined: int = 3, seed: int = 5) -> LanguageModel:
    """Fit the field to texts of known language.

    Their sentences are shuffled and joined by threes, so that the transitions are learned from text that switches languages.
    """
    labels = sorted(set(languages))
    model = LanguageModel(labels, np.zeros((1 << WEIGHT_BITS, len(labels))), np.zeros((len(labels),) * 2))
    if len(labels) < 2:
        return model
    known = np.array([labels.index(x) for x in languages])
    who, slots, word, truth, first, n, seen = [], [], [], [], [], 0, 0
    for words in split_words(texts, NOT_LETTERS):
        _, chosen, inverse = np.unique(words.hash, return_index=True, return_inverse=True)
        w, s = _features(words, chosen)
        who.append(w + n)
        slots.append(s)
        word.append(inverse + n)
        truth.append(known[words.rows.start + words.doc])
        first.append(_sentence_starts(words) + seen)
        n, seen = n + len(chosen), seen + len(inverse)
    if not seen:
        return model
    who, slots, word, truth, first = map(np.concatenate, (who, slots, word, truth, first))
    shuffled = np.random.default_rng(seed).permutation(len(first))
    length = np.diff(np.append(first, seen))[shuffled]
    at = np.repeat(first[shuffled] - np.cumsum(length) + length, length) + np.arange(seen)
    word, truth, first = word[at], truth[at], (np.cumsum(length) - length)[::joined]
    inner = np.ones(seen, bool)
    inner[first] = False
    right = np.flatnonzero(inner)
    left = right - 1
    observed = np.bincount(truth[left] * len(labels) + truth[right], minlength=len(labels) ** 2).reshape(model.moves.shape)
    used, slots = np.unique(slots, return_inverse=True)
    weights, squares, moved = np.zeros((len(used), len(labels))), np.full((len(used), len(labels)), 1e-6), np.full(model.moves.shape, 1e-6)
    small = LanguageModel(labels, weights, model.moves)
    for _ in range(steps):
        fit = small.fit(who, slots, n)[word]
        chance, ahead, behind = forward_backward(fit, first, np.exp(small.moves))
        pairs = ahead[left][:, :, None] * np.exp(small.moves) * (fit[right] * behind[right])[:, None, :]
        pull = (observed - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)) / seen
        chance[np.arange(seen), truth] -= 1
        by_word = np.stack([np.bincount(word, c, n) for c in chance.T], axis=1)
        slope = -np.stack([np.bincount(slots, c[who], len(used)) for c in by_word.T], axis=1) / seen - 1e-7 * small.weights
        squares += slope**2
        moved += pull**2
        small.weights += 0.3 * slope / np.sqrt(squares)
        small.moves += 0.3 * pull / np.sqrt(moved)
    model.weights[used], model.moves = small.weights, small.moves
    return model


def train_on(docs: DataFrame, docs_per_language: int = 150, seed: int = 5) -> LanguageModel:
    """Train on documents (doc_id, text, lang); rows with a NULL language are left out.

    Of each language at most ``docs_per_language`` documents are used, chosen by a seeded hash; the bound keeps training on one machine at any corpus size.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    chosen = docs.where("lang is not null and text is not null").select("text", "lang", place.alias("place"))
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))).where(F.col("rank") <= docs_per_language)
    rows = ranked.orderBy("lang", "rank").select("text", "lang").toArrow()
    return train(rows.column("text"), rows.column("lang").to_pylist())


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` with the language of their text, its share of the words as score, and the runs of words in one language.

    NULL texts and texts without letters are ``und`` with score 0 and no runs.  Input columns named lang_pred, score or runs are replaced.
    """
    docs = docs.drop("lang_pred", "score", "runs")
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size per language
    names = docs.columns

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        labels = pa.array([*model.labels, UNKNOWN], pa.string())
        for batch in batches:
            for words in split_words(batch.column(names.index("text")), NOT_LETTERS):
                rows, n = len(words.rows), len(words.start)
                best, score, run = np.full(rows, len(model.labels)), np.zeros(rows), np.zeros(0, np.int64)
                label = np.zeros(0, np.int64)
                if n and model.labels:
                    chance = model.word_languages(words)
                    share = np.stack([np.bincount(words.doc, c, rows) for c in chance.T], axis=1)
                    count = np.diff(words.first)
                    some = count > 0
                    best[some] = share[some].argmax(axis=1)
                    score[some] = np.minimum(share[some].max(axis=1) / count[some], 1)
                    label = chance.argmax(axis=1)
                    run = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(words.doc, prepend=-1) != 0))
                lengths = np.diff(np.append(run, n)) if len(run) else run
                each_run = pa.StructArray.from_arrays([labels.take(pa.array(label[run])), pa.array(lengths, pa.int64())], ["lang", "words"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(run, words.first), pa.int32()), each_run)
                same = batch.slice(words.rows.start, rows).columns
                yield pa.RecordBatch.from_arrays([*same, labels.take(pa.array(best)), pa.array(score), runs], [*names, "lang_pred", "score", "runs"])

    added = StructType.fromDDL("lang_pred string, score double, runs array<struct<lang: string, words: bigint>>")
    found = docs.mapInArrow(each, StructType([*docs.schema.fields, *added.fields]))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))  # symbols beyond ASCII are no letters
    return found.select(*names, F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(lettered, F.col("score")).otherwise(0.0).alias("score"),
                        F.when(lettered, F.col("runs")).otherwise(F.array().cast(found.schema["runs"].dataType)).alias("runs"))
