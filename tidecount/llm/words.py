"""Words of many texts at once, as numpy arrays over one byte buffer.

A word is a run of bytes other than ASCII white space (space and 0x09 to 0x0D), with A-Z lower-cased.
Words are identified by a 64-bit hash; within a corpus of a billion distinct words, the chance that any
two of them share one is about one in forty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Bytes of text handled at once; a longer text is handled alone.
CHUNK_BYTES = 4 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], dtype=np.uint64)
_KEEP = np.array([(1 << 8 * n) - 1 for n in range(8)] + [(1 << 64) - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * _MULTIPLIERS[2]
    x = (x ^ (x >> np.uint64(29))) * _MULTIPLIERS[1]
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  #: lower-cased bytes of all texts, then eight zero bytes
    start: np.ndarray  #: first byte of each word
    end: np.ndarray  #: byte after each word
    first: np.ndarray  #: first word of each text, and the number of words
    raw: np.ndarray | None = None  #: bytes as they were before lower-casing
    edge: np.ndarray | None = None  #: first byte of each text

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, eight bytes of every word at a time."""
        eight = np.ndarray((len(self.data) - 7,), "<u8", self.data, strides=(1,))
        length = self.end - self.start
        out = mix(length.astype(np.uint64) * _MULTIPLIERS[0] + (eight[self.start] & _KEEP[np.minimum(length, 8)]))
        at, done = np.flatnonzero(length > 8), 8
        while len(at):
            part = eight[self.start[at] + done] & _KEEP[np.minimum(length[at] - done, 8)]
            out[at] = mix(out[at] * _MULTIPLIERS[0] + part)
            done += 8
            at = at[length[at] > done]
        return out


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column and where each row begins in them; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def split_words(data: np.ndarray, at: np.ndarray) -> Words:
    """Split the texts ``data[at[i]:at[i + 1]]`` into words."""
    lower = np.zeros(len(data) + 8, np.uint8)
    np.take(_LOWER, data, out=lower[: len(data)])
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins, ends = inside.copy(), inside[:-1].copy()
    begins[1:] &= ~inside[:-1]
    ends &= ~inside[1:]
    edges = at[:-1][at[:-1] < at[1:]]  # a text begins and ends its words, whatever its neighbours hold
    begins[edges] = inside[edges]
    last = at[1:][at[:-1] < at[1:]] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(begins)
    return Words(lower, start, np.flatnonzero(ends) + 1, np.searchsorted(start, at), data, at)


def word_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, Words]]:
    """Yield (first row, row after the last, their words), few enough rows at a time to bound memory."""
    data, at = text_bytes(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + chunk_bytes, side="right")) - 1)
        end = min(end, len(column))
        yield row, end, split_words(data[at[row] : at[end]], at[row : end + 1] - at[row])
        row = end


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of each ``n`` successive words, from the hashes of the words; halves are hashed first and then joined."""
    if n == 1:
        return words
    left, right = ngram_hashes(words, n - n // 2), ngram_hashes(words, n // 2)
    count = max(0, len(words) - n + 1)
    return mix(left[:count] * _MULTIPLIERS[0] + right[n - n // 2 : n - n // 2 + count] + np.uint64(n))


def count_hashes(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], counters: int) -> np.ndarray:
    """How many hashes of all rows fall on each of ``counters`` (a power of two) counters, in a table of that size.

    ``hashes`` gets batches of ``rows``. Every task sends one table, so no more than that reaches a task or the driver.
    """
    size = min(counters, 1 << 14)
    schema = "part int, counts binary"

    def encode(total: dict[int, np.ndarray]) -> pa.RecordBatch:
        raw = [np.minimum(x, 0xFFFFFFFF).astype("<u4").tobytes() for x in total.values()]
        return pa.record_batch([pa.array(list(total), pa.int32()), pa.array(raw, pa.binary())], ["part", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.int64)
        for batch in batches:
            for found in hashes(batch):
                np.add.at(counts, (found & np.uint64(counters - 1)).view(np.int64), 1)
        yield encode(dict(enumerate(counts.reshape(-1, size))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                total[part] = total.get(part, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield encode(total)

    out = np.zeros((counters // size, size), np.uint32)
    for part, counts in rows.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        out[part] = np.frombuffer(counts, "<u4")
    return out.ravel()
