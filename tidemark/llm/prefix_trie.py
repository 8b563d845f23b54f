"""A trie of conversations that begin alike, and what sharing their beginnings saves.

Every conversation becomes a path of digests, one per turn, each covering all turns up to it.  Sorted paths are split into shards by range,
so copies and a common first turn spread over many tasks.  Each shard encodes its part of the trie as balanced parentheses: a node opens before
its children and closes after them.  The closing parenthesis delimits a node's subtree, the rank of adjacent pairs counts its leaves, and cumulative arrays
give its conversations and savings.  Only nodes on a shard's first and last path can also stand in other shards; these shared spines, two paths a
shard, are merged at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.runs import grouped_rows
from tidemark.llm.staging import staged

WIDTH = 16
"""Bytes of a node's digest; the root's is empty."""
BLOCK = 64


class Parentheses:
    """A balanced sequence (1 opens, 0 closes) with the least excess of every block and of pairs of blocks above."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        excess = np.cumsum(bits.astype(np.int64) * 2 - 1)
        blocks = max(1, -(-len(bits) // BLOCK))
        self.excess = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
        self.excess[: len(bits)] = excess
        self.least = [self.excess.reshape(-1, BLOCK).min(axis=1)]
        while len(self.least[-1]) > 1:
            level = self.least[-1]
            level = np.append(level, np.iinfo(np.int64).max) if len(level) % 2 else level
            self.least[-1] = level
            self.least.append(level.reshape(-1, 2).min(axis=1))

    def _in_block(self, block: np.ndarray, target: np.ndarray, after: np.ndarray) -> np.ndarray:
        """The first place in each block, behind ``after``, with an excess of at most the target; -1 where there is none."""
        out = np.empty(len(block), np.int64)
        rows, place = self.excess.reshape(-1, BLOCK), np.arange(BLOCK)
        for a in range(0, len(block), 1 << 14):
            part = slice(a, a + (1 << 14))
            hit = (rows[block[part]] <= target[part, None]) & (place > after[part, None])
            out[part] = np.where(hit.any(axis=1), block[part] * BLOCK + hit.argmax(axis=1), -1)
        return out

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Where the parenthesis opened at each place closes."""
        target, block = self.excess[opens] - 1, opens // BLOCK
        close = self._in_block(block, target, opens % BLOCK)
        far = np.flatnonzero(close < 0)
        if not len(far):
            return close
        # Climb until a block to the right goes low enough, then descend to the first such block.
        target, node, found = target[far], block[far].copy(), np.full(len(far), -1)
        for level, least in enumerate(self.least[:-1]):
            hit = (found < 0) & (node % 2 == 0) & (least[np.minimum(node + 1, len(least) - 1)] <= target)
            found[hit] = level
            node[hit] += 1
            node[found < 0] //= 2
        for level in range(len(self.least) - 1, 0, -1):
            below = found >= level
            left = node[below] * 2
            node[below] = np.where(self.least[level - 1][left] <= target[below], left, left + 1)
        close[far] = self._in_block(node, target, np.full(len(far), -1))
        return close


def conversation_paths(turns: DataFrame) -> DataFrame:
    """(conv_id, path, sizes) of every conversation in ``turns`` (conv_id, place, role, text).

    ``path`` joins the digests of its nodes, ``sizes`` holds the UTF-8 bytes of its texts as 64-bit numbers.  Turns are taken by place; a
    row without a place only says that its conversation exists.  NULL roles and texts count as empty, and rows without a conv_id are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.when(F.col("place").isNotNull(), F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))))
    marks = turns.where("conv_id is not null").select("conv_id", "place", content.alias("content"), F.octet_length(text).cast("bigint").alias("size"))
    rows = marks.repartition("conv_id").sortWithinPartitions("conv_id", "place").drop("place")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        conv_id, path, sizes, held = None, [], [], 0
        kind = None

        def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield batch

        def batch() -> pa.RecordBatch:
            ids, paths, lengths = zip(*done)
            return pa.RecordBatch.from_arrays([pa.array(ids, kind), pa.array(paths, pa.binary()), pa.array(lengths, pa.binary())], ["conv_id", "path", "sizes"])

        for new, (key, content, size) in grouped_rows(typed(batches)):
            if new:
                if conv_id is not None:
                    done.append((conv_id, b"".join(path), np.array(sizes, np.int64).tobytes()))
                    held += len(path)
                if held > 100_000:
                    yield batch()
                    done, held = [], 0
                conv_id, path, sizes = key, [], []
            if content is not None:
                path.append(hashlib.md5((path[-1] if path else b"") + content).digest())
                sizes.append(size)
        if conv_id is not None:
            done.append((conv_id, b"".join(path), np.array(sizes, np.int64).tobytes()))
            yield batch()

    key = turns.schema["conv_id"].dataType.simpleString()
    return staged(rows.mapInArrow(each, f"conv_id {key}, path binary, sizes binary"), "conversation-paths")


def conversation_ends(paths: DataFrame) -> DataFrame:
    """(node, conv_id): the node where each conversation ends; a node's rows stand together, by conv_id, in one partition."""
    last = F.when(F.octet_length("path") > 0, F.substring("path", -WIDTH, WIDTH)).otherwise(F.lit(b""))
    return paths.select(last.alias("node"), "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")


NODES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("shared", pa.bool_()), *[(c, pa.int64()) for c in (
    "conv_id", "parent_conv_id", "depth", "size", "n_convs", "n_children", "n_leaves", "saved")]])
_NODES_DDL = ("node binary, parent binary, shared boolean, conv_id bigint, parent_conv_id bigint, depth bigint, size bigint, n_convs bigint, "
              "n_children bigint, n_leaves bigint, saved bigint")


def encode_shard(paths: Iterator[tuple[int, bytes, bytes]]) -> pa.RecordBatch | None:
    """The nodes of one shard's sorted paths; ``shared`` ones, on its first and last path, count without each other."""
    bits, digests, sizes, parents, least, ends, depths = bytearray(), [], [], [], [], [], []
    stack: list[int] = []
    previous, shared = None, set()

    def close(to: int) -> None:
        while len(stack) > to:
            node = stack.pop()
            bits.append(0)
            if stack:
                least[stack[-1]] = min(least[stack[-1]], least[node])

    for conv_id, path, lengths in paths:
        depth, same = len(path) // WIDTH, 0
        if previous is not None:
            most = min(len(previous), len(path)) // WIDTH
            while same < most and digests[stack[same + 1]] == path[same * WIDTH : same * WIDTH + WIDTH]:
                same += 1
            close(same + 1)
        own = np.frombuffer(lengths, np.int64)
        for d in range(same + 1 if stack else 0, depth + 1):
            parents.append(stack[-1] if stack else -1)
            stack.append(len(digests))
            bits.append(1)
            digests.append(path[(d - 1) * WIDTH : d * WIDTH] if d else b"")
            sizes.append(int(own[d - 1]) if d else 0)
            least.append(conv_id)
            ends.append(0)
            depths.append(d)
        least[stack[-1]] = min(least[stack[-1]], conv_id)
        ends[stack[-1]] += 1
        if previous is None:
            shared.update(stack)
        previous = path
    if previous is None:
        return None
    shared.update(stack)
    close(0)
    parent, size = np.array(parents), np.array(sizes, np.int64)
    trie = Parentheses(np.frombuffer(bits, np.uint8))
    opens = np.flatnonzero(trie.bits)
    closes = trie.find_close(opens)
    first, last = np.arange(len(opens)), np.arange(len(opens)) + (closes - opens + 1) // 2

    def within(values: np.ndarray) -> np.ndarray:
        """Sums over subtrees, which are ranges of nodes in order of opening."""
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[last] - sums[first]

    pairs = np.cumsum(trie.bits[:-1] > trie.bits[1:])  # rank of "()" by where it opens
    leaves = pairs[closes - 1] - np.where(opens > 0, pairs[opens - 1], 0)
    convs = within(np.array(ends))
    saved = within((convs - 1) * size)
    spine = np.zeros(len(opens), bool)
    spine[list(shared)] = True
    # A shared node counts what hangs below it outside the spines; the merge adds the rest.
    hung = np.flatnonzero(~spine)
    children = np.bincount(parent[hung], minlength=len(opens))
    under = hung[spine[parent[hung]]]
    sums = lambda values: np.bincount(parent[under], values[under], len(opens)).astype(np.int64)
    leaves, saved = np.where(spine, sums(leaves), leaves), np.where(spine, sums(saved), saved)
    least = np.array(least)
    by_name = [None if p < 0 or not spine[p] else digests[p] for p in parents]
    columns = [digests, by_name, spine, least, np.where(parent < 0, -1, least[parent]), depths, size, convs, children, leaves, saved]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, NODES)], schema=NODES)


def _merge_spines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of the shared nodes, deepest first, so that every child is added to its parent when that is complete."""
    rows = sorted((r for b in batches for r in b.to_pylist()), key=lambda r: -r["depth"])
    by_node = {r["node"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = r["n_leaves"] or 1
        r["saved"] += (r["n_convs"] - 1) * r["size"]
        above = by_node.get(r["parent"]) if r["depth"] else None
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved"] += r["saved"]
    if rows:
        yield pa.RecordBatch.from_pylist(rows, NODES)


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of ``paths`` (see :func:`conversation_paths`), the root included; none without conversations.

    ``conv_id`` is the smallest conversation that starts with the node's turns, ``n_convs`` their number, ``n_leaves`` the childless
    nodes in its subtree and ``saved`` the bytes that storing each of the subtree's texts once saves.  ``conv_id`` must be a whole number.
    """
    sorted_paths = paths.select(F.col("conv_id").cast("bigint"), "path", "sizes").repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = encode_shard(row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        if nodes is not None:
            for at in range(0, len(nodes), 50_000):
                yield nodes.slice(at, 50_000)

    nodes = staged(sorted_paths.mapInArrow(each, _NODES_DDL), "trie-nodes")
    alike = nodes.where("shared").groupBy("node").agg(
        F.max("parent").alias("parent"), F.lit(True).alias("shared"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("bigint").alias("parent_conv_id"),
        F.max("depth").alias("depth"), F.max("size").alias("size"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")])
    spines = staged(alike.coalesce(1).mapInArrow(_merge_spines, _NODES_DDL), "trie-spines")  # two paths a shard
    tops = spines.select(F.col("node").alias("parent"), F.col("conv_id").alias("top"))
    hung = nodes.where("not shared").join(tops, "parent", "left").withColumn("parent_conv_id", F.coalesce("top", "parent_conv_id"))
    names = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"]
    return hung.select(*names).unionByName(spines.select(*names))
