"""Exact top-k inner products by the threshold algorithm over sorted per-dimension lists.

Rows are dealt into blocks.  A task holds one block of candidates, sorted once along every
dimension, and one block of queries.  For a query it reads all lists from their best end in step and
scores what it meets.  No unread row can score more than the sum of the values where the lists
stand; once that bound is below the k-th best score, the block is done.  The blocks' best are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EXACT = 1 << 53
_LEAST, _MOST = -(1 << 63), (1 << 63) - 1


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers, short ones filled with zeros."""
    if {len(v) for v in vectors} == {width}:
        return np.stack(vectors.to_list())
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def _in_range(scores):
    """Whole numbers outside the range of a long become its nearest end; floats are exact and inside."""
    return np.clip(scores, _LEAST, _MOST) if getattr(scores, "dtype", object) == object else scores


def _by_size(values: np.ndarray) -> list[np.ndarray]:
    """Rows whose products with each other are exact in floats, and the few that need Python's whole numbers."""
    bound = np.sqrt(_EXACT / (values.shape[1] + 1))
    large = ((values > bound) | (values < -bound)).any(axis=1)
    return [np.flatnonzero(~large), np.flatnonzero(large)]


class SortedLists:
    """A block of vectors with one list of its rows per dimension, in ascending order of value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], np.ascontiguousarray(vectors[by_id])
        self.order = np.argsort(self.vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows other than the query's own, ties to the smaller id."""
        n = len(self.ids)
        dims = np.flatnonzero(query)
        down = query[dims] > 0
        seen, depth, read = np.zeros(n, bool), 0, max(4 * k, n // 64)
        ids, scores = self.ids[:0], np.zeros(0)
        while True:
            to = min(n, depth + read)
            met = np.concatenate([self.order[n - to : n - depth, dims[down]].ravel(), self.order[depth:to, dims[~down]].ravel()])
            if not len(dims):
                met, to = np.arange(n), n
            new = np.zeros(n, bool)
            new[met] = True
            new &= ~seen
            seen |= new
            rows = np.flatnonzero(new)
            rows = rows[self.ids[rows] != query_id]
            ids = np.concatenate([ids, self.ids[rows]])
            scores = np.concatenate([scores, _in_range(self.vectors[rows] @ query)])
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            if to == n or seen.all():
                return ids, scores
            bound = np.where(down, self.values[n - to, dims], self.values[to - 1, dims]) @ query[dims]
            if len(ids) == k and _in_range(bound) < scores[-1]:
                return ids, scores
            depth, read = to, read * 2


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, *, block_rows: int = 8192, query_rows: int = 1024) -> DataFrame:
    """The k highest inner products of every query over all vectors but its own (query_id, rank, vec_id, score).

    Both tables have vec_id and ``vector``, an array of whole numbers.  Ties go to the smaller vec_id; a
    query with fewer candidates gets them all.  Missing components of shorter vectors count as zero.
    Null vectors, vectors with null components and null ids take no part.  Rows repeated exactly count once.
    Components may be of any size; a score outside the range of a long is given, and ranked, as its nearest end.
    """
    usable = lambda df: df.select("vec_id", "vector").where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)").dropDuplicates()
    rows, asked = usable(vectors), usable(queries)
    extent = (F.count("*"), F.max(F.size("vector")))
    (row_n, row_width), (asked_n, asked_width) = rows.agg(*extent).first(), asked.agg(*extent).first()
    width = max(row_width or 0, asked_width or 0, 1)
    blocks, sides = max(1, -(-row_n // block_rows)), max(1, -(-asked_n // query_rows))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    cells = rows.select("vec_id", "vector", F.lit(False).alias("asks"), deal(blocks).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(sides - 1))).alias("side")).unionByName(
        asked.select("vec_id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), deal(sides).alias("side")))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        asks = cell.asks.to_numpy(bool)
        ids, values = cell.vec_id.to_numpy(), _matrix(cell.vector, width)
        found, sizes = [], _by_size(values)
        for i, some in enumerate(sizes):
            held = some[~asks[some]]
            for j, others in enumerate(sizes):
                asking = others[asks[others]]
                if len(held) and len(asking):
                    kind = object if i or j else np.float64
                    lists = SortedLists(ids[held], values[held].astype(kind))
                    found += [(q, *lists.best(q, v, k)) for q, v in zip(ids[asking], values[asking].astype(kind))]
        lengths = [len(x[1]) for x in found]
        stack = lambda parts: np.concatenate([np.zeros(0, np.int64), *(p.astype(np.int64) for p in parts)])
        return pd.DataFrame({"query_id": np.repeat(np.array([x[0] for x in found], np.int64), lengths),
                             "vec_id": np.concatenate([ids[:0], *(x[1] for x in found)]), "score": stack(x[2] for x in found)})

    best = cells.groupBy("block", "side").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
