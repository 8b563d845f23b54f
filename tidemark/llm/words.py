"""Words of a whole Arrow text column at once, with numpy.

A word is a run of bytes other than the six ASCII white-space characters, with A-Z
lower-cased.  Texts are worked through in slices of about a megabyte, so a task's
memory does not depend on how many or how long the texts of a batch are (a single
longer text makes a slice of its own).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
NOT_LETTERS = ~((_LOWER >= 97) & (_LOWER <= 122) | (np.arange(256) >= 128))

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {b: np.ones(1, np.uint64) for b in (_BASE, _INVERSE)}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        p = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        p[0] = 1
        _powers[base] = np.cumprod(p, dtype=np.uint64)
    return _powers[base][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``values[start:end]``, equal for equal content wherever it stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(_BASE, len(values)), dtype=np.uint64, out=sums[1:])
    content = (sums[ends] - sums[starts]) * powers(_INVERSE, len(values) + 1)[starts]
    return mix(content + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    rows: range
    """The batch's rows in this slice."""
    doc: np.ndarray
    """Each word's row, counted from the slice's first."""
    hash: np.ndarray
    first: np.ndarray
    """Each row's first word; one more entry closes the last row."""
    data: np.ndarray
    """The slice's bytes, A-Z lower-cased."""
    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about SLICE_BYTES with their bytes and row offsets."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def split_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE) -> Iterator[Words]:
    """The words between bytes flagged in ``breaks``; null texts count as empty."""
    for at, to, raw, offsets in slices(texts):
        data = _LOWER[raw]
        inside = ~breaks[data]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[filled] = inside[filled]
        closes[:-1] &= ~inside[1:]
        last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        closes[last] = inside[last]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        first = np.searchsorted(start, offsets)
        yield Words(range(at, to), np.repeat(np.arange(to - at), np.diff(first)),
                    span_hashes(data.astype(np.uint64) + np.uint64(1), start, end), first, data, raw, start, end)
