"""Rows that stand together: streaming over sorted partitions, group by group, without holding a group."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

FLUSH_ROWS, FLUSH_BYTES = 20_000, 4 << 20


def grouped_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, tuple]]:
    """(first of its group, row) for every row; the first column is the group's key, NULL a key like any other."""
    last: object = batches  # equal to no key
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row[0] != last or last is batches, row
            last = row[0]


class Batches:
    """Collects result rows and gives them out as record batches of bounded size."""

    def __init__(self, schema: pa.Schema):
        self.schema, self.rows, self.bytes = schema, [], 0

    def add(self, row: tuple, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.bytes += size
        if len(self.rows) >= FLUSH_ROWS or self.bytes >= FLUSH_BYTES:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.rows), self.schema)]
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
            self.rows, self.bytes = [], 0


def joined_sha256(rows: DataFrame, key: str, text: str, separator: str, name: str = "sha256") -> DataFrame:
    """(``key``, ``name``): lower-case hex SHA-256 of each key's texts in UTF-8, joined in the order the rows stand.

    A key's rows must stand together in one partition.  They pass through one at a time, so a key may have any number.
    """
    kinds = rows.select(key)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, state, at = None, None, None
        for new, (group, value) in grouped_rows(batches):
            if new:
                if state is not None:
                    out.append((at, state.hexdigest()))
                state, at = hashlib.sha256(), group
                out = [] if out is None else out
            else:
                state.update(separator.encode())
            state.update((value or "").encode())
            if len(out) >= FLUSH_ROWS:
                yield pa.RecordBatch.from_pylist([{key: k, name: h} for k, h in out])
                out = []
        if state is not None:
            yield pa.RecordBatch.from_pylist([{key: k, name: h} for k, h in [*out, (at, state.hexdigest())]])

    return rows.select(key, text).mapInArrow(each, StructType([kinds.schema[0], StructField(name, StringType())]))
