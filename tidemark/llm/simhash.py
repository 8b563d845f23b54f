"""Near duplicates by SimHash fingerprints, found through anchor points.

A fingerprint has 64 bits.  Its bits fall into three blocks, and each block is mapped to the
nearest word of the binary Golay code, which covers all 23-bit words within 3 bits.  Of two
fingerprints that differ in at most 4 bits, two blocks together differ in at most 2.  So a
fingerprint is sent, for each pair of blocks, to every anchor (a pair of code words) that is home to
a point within 2 bits, and two linked fingerprints always meet at an anchor.  They are compared in
full there.  Only distinct fingerprints travel, so copies cost nothing, and an anchor answers with
one link per fingerprint, never with all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm.components import components
from tidemark.llm.staging import staged
from tidemark.llm.workers import begin

BLOCKS = ((0, 22), (22, 21), (43, 21))
"""First bit and width of each block."""
GOLAY = 0b101011100011
"""Generator polynomial of the binary Golay code of length 23."""
COVERED_BITS = 4
_NONE = np.int32(1 << 30)


def fingerprint(text: str | None, shingle_words: int = 4, seed: int = 42) -> int:
    """Majority bits of the XXH64 hashes of the text's word shingles; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxh64_intdigest(joined, seed)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[: -shingle_words] + 1)).tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, bits) of every row of ``docs``; bits is the fingerprint as a signed bigint."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("simhash", homes.cache_clear)
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(each, "doc_id long, bits long")


@cache
def homes() -> np.ndarray:
    """The nearest code word's number for every 23-bit word."""
    number = np.arange(4096)
    codes = np.zeros(4096, np.int64)
    for bit in range(12):
        codes ^= np.where(number >> bit & 1, GOLAY << bit, 0)
    table = np.zeros(1 << 23, np.int16)
    for errors in range(4):
        for at in combinations(range(23), errors):
            table[codes ^ sum(1 << i for i in at)] = number
    return table


def _unique(rows: np.ndarray) -> np.ndarray:
    """Each row's distinct values, padded with _NONE."""
    rows = np.sort(rows, axis=1)
    rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = _NONE
    rows.sort(axis=1)
    return rows[:, : max(1, int((rows != _NONE).sum(axis=1).max(initial=0)))]


def anchors(bits: np.ndarray) -> np.ndarray:
    """For each fingerprint (a row) the anchors at which it is compared, padded with _NONE."""
    reach = []
    for first, width in BLOCKS:
        part = (bits >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64)
        flips = [np.array([sum(1 << i for i in at) for n in range(most + 1) for at in combinations(range(width), n)]) for most in range(3)]
        reach.append([_unique(homes()[part[:, None] ^ f].astype(np.int32)) for f in flips])
    found = []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        for most in range(3):
            left, right = reach[a][most][:, :, None], reach[b][2 - most][:, None, :]
            met = np.where((left == _NONE) | (right == _NONE), _NONE, pair << 24 | left << 12 | right)
            found.append(met.reshape(len(bits), -1))
    return _unique(np.concatenate(found, axis=1))


def near(group: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the fingerprints of ``group`` as all links within ``most_bits`` would.

    Each fingerprint reached is compared with those not yet reached, so a dense group takes few
    comparisons and gives one link per fingerprint.
    """
    left, child, parent = group, [], []
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            close = np.bitwise_count(left ^ queue.pop()) <= most_bits
            if close.any():
                queue.extend(left[close])
                child.append(left[close])
                parent.append(np.full(int(close.sum()), root))
                left = left[~close]
    return (np.concatenate(child), np.concatenate(parent)) if child else (group[:0], group[:0])


def _links(anchor: np.ndarray, bits: np.ndarray, most_bits: int, small: int = 16) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal anchors."""
    edge = np.flatnonzero(np.diff(anchor, prepend=-1, append=-1))
    size = np.diff(edge)
    for i in np.flatnonzero(size > small):
        yield near(bits[edge[i] : edge[i + 1]], most_bits)
    at = np.repeat(size <= small, size).nonzero()[0]
    for step in range(1, small):
        at = at[at + step < len(anchor)]
        at = at[anchor[at] == anchor[at + step]]
        if not len(at):
            break
        close = np.bitwise_count(bits[at] ^ bits[at + step]) <= most_bits
        yield bits[at[close]], bits[at[close] + step]


def near_fingerprints(distinct: DataFrame, most_bits: int = COVERED_BITS) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column ``bits``, enough to connect every linked pair."""
    if not 0 <= most_bits <= COVERED_BITS:
        raise ValueError(f"the anchors cover distances up to {COVERED_BITS}, not {most_bits}")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begin("simhash", homes.cache_clear)
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(bits), 500):
                part = bits[at : at + 500]
                to = anchors(part)
                row, _ = np.nonzero(to != _NONE)
                yield pa.RecordBatch.from_arrays([pa.array(to[to != _NONE]), pa.array(part[row].view(np.int64))], ["anchor", "bits"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, bits = np.zeros(0, np.int32), np.zeros(0, np.uint64)

        def out(upto: int) -> Iterator[pa.RecordBatch]:
            for a, b in _links(anchor[:upto], bits[:upto], most_bits):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            waiting.append(new)
            if len(new[0]) and (waiting[0][0][0] != new[0][-1] or len(anchor) and anchor[-1] != new[0][-1]):
                anchor = np.concatenate([anchor, *(x[0] for x in waiting)])
                bits = np.concatenate([bits, *(x[1] for x in waiting)])
                waiting = []
                done = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
                yield from out(done)
                anchor, bits = anchor[done:], bits[done:]
        anchor, bits = np.concatenate([anchor, *(x[0] for x in waiting)]), np.concatenate([bits, *(x[1] for x in waiting)])
        yield from out(len(anchor))

    sent = distinct.select("bits").mapInArrow(send, "anchor int, bits long")
    return sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, shingle_words: int = 4, most_bits: int = COVERED_BITS, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits; component_id is
    the smallest doc_id reachable over links.  Texts without words, null ones among them, have fingerprint
    zero and are linked like any other.  Repeated rows are repeated in the result; a null doc_id gets its
    component's id, or null where the component has no other.
    """
    marks = staged(fingerprints(docs, shingle_words, seed), "fingerprints")
    distinct = marks.groupBy("bits").agg(F.min("doc_id").alias("least"))
    roots = components(near_fingerprints(distinct, most_bits))
    rooted = staged(distinct.join(roots, F.col("bits") == F.col("node"), "left")
                    .select("bits", "least", F.coalesce("root", "bits").alias("root")), "fingerprint-roots")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = staged(rooted.join(least, "root").select("bits", "component_id"), "fingerprint-components")
    return marks.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
