"""Log probability of texts under a context-mixing language model learned from the corpus.

Common words have Huffman codes; one code, the escape, stands for all others.  Each bit of a code is
predicted by several counters, found by hashed contexts: the code's prefix alone, or together with the
last letters of the word before, with that word, or with the last two common words.  A logistic mixer
combines them with weights that depend on how much the counters have seen, and refines its weights as it
reads on in the text.  An escaped word then costs what its count gives it among uncommon words.

Where another learned text holds the same few words, one more bit comes first: whether the text goes on as that one
did.  If so, the word needs no code.

The corpus is counted by Spark.  What a task holds is of fixed size: the counters, the commonest words and
their counts.  Counts of all other words, and what followed in other texts, grow with the corpus and are joined.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import recall
from tidemark.llm.staging import staged, staged_within
from tidemark.llm.words import Words, mix, split_words

CONTEXTS = 3
BLOCK_WORDS = 64
"""Words read between two refinements of the mixer."""
START_WEIGHTS = np.array([0.1, 0.3, 0.3, 0.3])
RECALL_WEIGHTS = np.array([0.6, 0.4])
RATE = 0.002
_CHUNKS = 16
_SMOOTH = 0.1


def _codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Huffman codes of symbols with these counts: nodes passed, bits taken, and lengths."""
    queue = [(int(n), i) for i, n in enumerate(counts)]
    heapq.heapify(queue)
    above, number = {}, len(counts)
    while len(queue) > 1:
        (a, x), (b, y) = heapq.heappop(queue), heapq.heappop(queue)
        above[x], above[y] = (number, 0), (number, 1)
        heapq.heappush(queue, (a + b, number))
        number += 1
    paths = []
    for symbol in range(len(counts)):
        path, at = [], symbol
        while at in above:
            at, bit = above[at]
            path.append((at - len(counts), bit))
        paths.append(path[::-1])
    sizes = np.array([len(p) for p in paths])
    nodes, bits = (np.array([[s[k] for s in p] + [0] * (max(sizes, default=0) - len(p)) for p in paths], np.int64).reshape(len(paths), -1) for k in (0, 1))
    return nodes, bits, sizes


@dataclass
class Vocabulary:
    hashes: np.ndarray
    """The commonest tokens, sorted by hash."""
    counts: np.ndarray
    symbols: np.ndarray
    """Each token's code, the escape for all but the very commonest."""
    escape: int
    codes: tuple[np.ndarray, np.ndarray, np.ndarray]
    total: int
    distinct: int
    rare_total: int
    rare_distinct: int

    @staticmethod
    def of(hashes: np.ndarray, counts: np.ndarray, total: int, distinct: int, coded: int) -> Vocabulary:
        """From the commonest tokens in falling order of count."""
        escape = min(coded, len(hashes))
        rare = total - int(counts[:escape].sum())
        symbols = np.minimum(np.arange(len(hashes)), escape)
        order = np.argsort(hashes)
        return Vocabulary(hashes[order], counts[order], symbols[order], escape, _codes(np.append(counts[:escape], rare + 1)), total, distinct, rare, distinct - escape)


@dataclass
class Bits:
    """The coded bits of a slice's tokens."""

    token: np.ndarray
    node: np.ndarray
    bit: np.ndarray
    slots: list[np.ndarray]


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and last two bytes of every token: the words of each row, then its end."""
    hashes, doc = recall.token_hashes(words)
    at, tail = np.arange(len(words.hash)) + words.doc, np.zeros(len(hashes), np.uint64)
    last = words.data[words.end - 1].astype(np.uint64)
    tail[at] = last << np.uint64(8) | np.where(words.end - words.start > 1, words.data[np.maximum(words.end - 2, 0)], 0).astype(np.uint64)
    return hashes, doc, tail


def _after(values: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The value before each token in its row; 1 at the row's start."""
    before = np.roll(values, 1)
    before[np.flatnonzero(np.diff(doc, prepend=-1))] = 1
    return before


def coded_bits(vocabulary: Vocabulary, hashes: np.ndarray, doc: np.ndarray, tail: np.ndarray, place: np.ndarray, slot_bits: int) -> Bits:
    symbol = np.where(place >= 0, vocabulary.symbols[place], vocabulary.escape) if len(vocabulary.symbols) else np.zeros(len(hashes), np.int64)
    nodes, bits, sizes = vocabulary.codes
    size = sizes[symbol]
    token = np.repeat(np.arange(len(symbol)), size)
    step = np.arange(len(token)) - np.repeat(np.cumsum(size) - size, size)
    node, bit = nodes[symbol[token], step], bits[symbol[token], step]
    common = np.where(symbol < vocabulary.escape, np.arange(len(symbol)), -1)
    common = np.maximum.accumulate(common)
    begun = np.flatnonzero(np.diff(doc, prepend=-1))[doc]
    latest = np.where(common >= begun, symbol[np.maximum(common, 0)] + 2, 1).astype(np.uint64)
    latest = _after(latest, doc)
    contexts = [_after(tail, doc) + np.uint64(7), _after(hashes, doc), latest << np.uint64(20) | _after(latest, doc)]
    mixed = node.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return Bits(token, node, bit, [(mix(mix(c + np.uint64(i))[token] + mixed) >> np.uint64(64 - slot_bits)).astype(np.int64) for i, c in enumerate(contexts)])


def _find(vocabulary: Vocabulary, hashes: np.ndarray) -> np.ndarray:
    """Each token's place among the commonest, or -1."""
    if not len(vocabulary.hashes):
        return np.full(len(hashes), -1)
    place = np.minimum(np.searchsorted(vocabulary.hashes, hashes), len(vocabulary.hashes) - 1)
    return np.where(vocabulary.hashes[place] == hashes, place, -1)


def _stretch(p: np.ndarray) -> np.ndarray:
    return np.log(p / (1 - p))


def refined(inputs: np.ndarray, bit: np.ndarray, row: np.ndarray, block: np.ndarray, gate: np.ndarray, start: np.ndarray, rows: int) -> np.ndarray:
    """What each bit costs when its predictions are mixed; every row starts afresh and refines its weights after each block."""
    cost, sign, gates = np.zeros(len(bit)), bit * 2 - 1, int(gate.max(initial=0)) + 1
    order = np.argsort(block, kind="stable")
    cuts = np.concatenate((np.flatnonzero(np.diff(block[order], prepend=-1)), [len(order)]))
    weights = np.tile(start, (rows * gates, 1))
    for a, b in zip(cuts, cuts[1:]):
        at = order[a:b]
        own = row[at] * gates + gate[at]
        x, s = inputs[at], sign[at]
        z = np.einsum("ij,ij->i", weights[own], x) * s
        cost[at] = np.logaddexp(0, -z)
        pull = s / (1 + np.exp(z))
        for i in range(x.shape[1]):
            weights[:, i] += RATE * np.bincount(own, pull * x[:, i], rows * gates)
    return cost / np.log(2)


def mixed_bits(counters: list[np.ndarray], base: np.ndarray, coded: Bits, doc: np.ndarray, rows: int, open_: np.ndarray | None = None) -> np.ndarray:
    """Bits that each row's codes cost when the mixer starts afresh in every row; only tokens in ``open_`` are paid for."""
    if not len(coded.bit):
        return np.zeros(rows)
    p0 = ((base[:, 1] + 0.5) / (base.sum(axis=1) + 1))[coded.node]
    inputs = [_stretch(p0)]
    for table, slot in zip(counters, coded.slots):
        zero, one = table[slot, 0], table[slot, 1]
        inputs.append(_stretch((one + 4 * p0) / (zero + one + 4)))
        if table is counters[1]:
            gate = np.digitize(zero + one, (1, 30))
    row = doc[coded.token]
    block = (coded.token - np.flatnonzero(np.diff(doc, prepend=-1))[row]) // BLOCK_WORDS
    cost = refined(np.stack(inputs, axis=1), coded.bit, row, block, gate, START_WEIGHTS, rows)
    return np.bincount(row, cost if open_ is None else cost * open_[coded.token], rows)


def recalled_bits(reliable: np.ndarray, hashes: np.ndarray, doc: np.ndarray, expected: np.ndarray, new: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens are as foreseen, and the bits that each row pays to say so.

    A foresight is trusted as far as such ones held in the corpus, and as far as those before it held in this text.
    """
    at = np.flatnonzero(expected != recall.NOTHING)
    hit = np.zeros(len(hashes), bool)
    hit[at] = recall.short(hashes[at]) == expected[at]
    if not len(at):
        return hit, np.zeros(rows)
    own, row = hit[at], doc[at]
    apart = new[at] & ~np.concatenate(([False], (np.diff(at) == 1) & own[:-1] & (np.diff(row) == 0)))  # a run of hits goes on over the next anchor
    apart[np.flatnonzero(np.diff(row, prepend=-1))] = True
    begun = np.searchsorted(row, row)
    before = np.cumsum(own) - own
    rate = (before - before[begun] + 1) / (np.arange(len(at)) - begun + 2)
    inputs = np.stack([_stretch(reliable[recall.states(own, apart)]), _stretch(rate)], axis=1)
    block = (at - np.searchsorted(doc, row)) // BLOCK_WORDS
    return hit, np.bincount(row, refined(inputs, own.astype(int), row, block, np.zeros(len(at), int), RECALL_WEIGHTS, rows), rows)


def _batch(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v for v in columns.values()], list(columns))


def token_counts(docs: DataFrame) -> DataFrame:
    """(hash, n): how often each token occurs in the texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(0)):
                hashes, n = np.unique(tokens(words)[0], return_counts=True)
                yield _batch({"hash": hashes.view(np.int64), "n": n})

    return docs.select(F.col("text").cast("string")).mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def _counters(docs: DataFrame, vocabulary: Vocabulary, slot_bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Zeros and ones seen at every code prefix, alone and by context, over all of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    inner = max(1, vocabulary.escape)
    sizes = [inner * 2, *[2 << slot_bits] * CONTEXTS]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(n, np.int64) for n in sizes]
        for batch in batches:
            for words in split_words(batch.column(0)):
                hashes, doc, tail = tokens(words)
                coded = coded_bits(shared.value, hashes, doc, tail, _find(shared.value, hashes), slot_bits)
                for table, slot in zip(tables, [coded.node, *coded.slots]):
                    table += np.bincount(slot * 2 + coded.bit, minlength=len(table))
        chunks = [c for table in tables for c in np.array_split(table, _CHUNKS)]
        yield _batch({"chunk": np.arange(len(chunks), dtype=np.int32), "counts": pa.array([c.astype("<i8").tobytes() for c in chunks], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = np.frombuffer(counts.as_buffer(), "<i8")
                sums[chunk] = sums[chunk] + new if chunk in sums else new.copy()
        yield _batch({"chunk": pa.array(list(sums), pa.int32()), "counts": pa.array([c.tobytes() for c in sums.values()], pa.binary())})

    kind = "chunk int, counts binary"
    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, kind).repartition(_CHUNKS, "chunk").mapInArrow(add, kind).collect()
    if not parts:
        return np.zeros((inner, 2)), [np.zeros((1 << slot_bits, 2), np.float32) for _ in range(CONTEXTS)]
    flat = np.concatenate([np.frombuffer(bytes(p.counts), "<i8") for p in sorted(parts, key=lambda p: p.chunk)])
    tables = np.split(flat, np.cumsum(sizes)[:-1])
    return tables[0].reshape(-1, 2).astype(np.float64), [t.reshape(-1, 2).astype(np.float32) for t in tables[1:]]


def score_texts(docs: DataFrame, learn: Column, *, coded_words: int = 1023, common_words: int = 1 << 17, slot_bits: int = 18) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text) by a model of the rows for which ``learn`` is true.

    Tokens are the words, A-Z lower-cased, and one end per text; null texts count as empty.  Returns per row
    doc_id, n_tokens, n_known (tokens that the learned rows hold), train_tokens, base_score (log10 probability by
    smoothed token counts alone), score (by the model) and bits_per_byte (null for texts without bytes).
    """
    texts = recall.identified(docs, learn)
    train = texts.where("learn")
    counts = staged(token_counts(train), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "hash").limit(common_words).toArrow()
    vocabulary = Vocabulary.of(top.column("hash").to_numpy().view(np.uint64), top.column("n").to_numpy(), total, distinct, coded_words)
    base, counters = _counters(train, vocabulary, slot_bits)
    with staged_within(recall.foresight(texts), "foresight") as followed:
        reliable = recall.reliability(followed)
        foreseen = staged(recall.foreseen_by_document(texts, followed), "foreseen")
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, base, counters, reliable))  # of fixed size
    kind = "row long, doc_id long, hash long, times long, unforeseen long, n_tokens long, known long, known_log double, coded_log double, escaped long, escaped_log double, bytes long"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, base, counters, reliable = model.value
        row = TaskContext.get().partitionId() << 36
        logs = np.log10(vocabulary.counts + _SMOOTH)
        for batch in batches:
            for words in split_words(batch.column(1)):
                n = len(words.rows)
                hashes, doc, tail = tokens(words)
                place = _find(vocabulary, hashes)
                coded = coded_bits(vocabulary, hashes, doc, tail, place, slot_bits)
                foreseen = batch.column(2).slice(words.rows.start, n)
                hit, recalled = recalled_bits(reliable, hashes, doc, *recall.foreseen_tokens(foreseen, words.first[:-1] + np.arange(n), len(hashes)), n)
                known = place >= 0
                log = np.where(known, logs[place], 0.0) if len(logs) else np.zeros(len(place))
                escaped = ~known | (vocabulary.symbols[place] == vocabulary.escape) if len(logs) else ~known
                escaped &= ~hit
                nothing = lambda n: pa.nulls(n, pa.int64())
                text = batch.column(1).slice(words.rows.start, n)
                size = np.array([len(t.as_buffer()) if t.is_valid else 0 for t in text], np.int64)
                yield _batch({
                    "row": row + np.arange(n), "doc_id": batch.column(0).slice(words.rows.start, n), "hash": nothing(n), "times": nothing(n), "unforeseen": nothing(n),
                    "n_tokens": np.bincount(doc, minlength=n), "known": np.bincount(doc[known], minlength=n), "known_log": np.bincount(doc, log, n),
                    "coded_log": -np.log10(2) * (mixed_bits(counters, base, coded, doc, n, ~hit) + recalled), "escaped": np.bincount(doc[escaped], minlength=n),
                    "escaped_log": np.bincount(doc, log * escaped, n), "bytes": size})
                pairs = np.stack([doc[~known].astype(np.uint64), hashes[~known]], axis=1)
                order = np.lexsort((pairs[:, 1], pairs[:, 0]))
                pairs, missed = pairs[order], np.concatenate(([0], np.cumsum(~hit[~known][order])))
                new = np.flatnonzero(np.concatenate(([True], (np.diff(pairs.view(np.int64), axis=0) != 0).any(axis=1)))) if len(pairs) else np.zeros(0, np.int64)
                none, ends = pa.nulls(len(new), pa.float64()), np.append(new, len(pairs))
                yield _batch({
                    "row": row + pairs[new, 0].astype(np.int64), "doc_id": nothing(len(new)), "hash": pairs[new, 1].copy().view(np.int64),
                    "times": np.diff(ends), "unforeseen": np.diff(missed[ends]), "n_tokens": nothing(len(new)), "known": nothing(len(new)), "known_log": none,
                    "coded_log": none, "escaped": nothing(len(new)), "escaped_log": none, "bytes": nothing(len(new))})
                row += n

    parts = staged(texts.join(foreseen, "doc", "left").select("doc_id", "text", "foreseen").mapInArrow(score, kind), "text-scores")
    log = F.log10(F.coalesce("n", F.lit(0)) + _SMOOTH)
    rare = parts.where("hash is not null").select("row", "hash", "times", "unforeseen").join(counts, "hash", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rare_known"), F.sum(F.col("times") * log).alias("rare_log"), F.sum(F.col("unforeseen") * log).alias("rare_paid"))
    space = float(np.log10(total + _SMOOTH * (distinct + 1)))
    rare_space = float(np.log10(vocabulary.rare_total + _SMOOTH * (vocabulary.rare_distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    scored = F.col("coded_log") + F.col("escaped_log") + F.coalesce("rare_paid", F.lit(0.0)) - F.col("escaped") * rare_space
    return parts.where("hash is null").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("known_log") + rare_log - F.col("n_tokens") * space).alias("base_score"), scored.alias("score"),
        F.try_divide(-scored * float(np.log2(10)), F.col("bytes")).alias("bits_per_byte"))
