"""Byte-level BPE over many texts, calling the tokenizer once for each distinct unit of text.

The split pattern of byte-level vocabularies never joins a word with the white space after it, and takes at
most one space before it. A text therefore falls into units that are encoded alike wherever they stand: each
word with the space before it, and the white space that is left. Corpora repeat most of their units, so a
worker keeps the ids of those it has met, by a 64-bit hash.

White space beyond ASCII can join with ASCII white space beside it; texts that hold any are encoded whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from tidecount.llm.words import CHUNK_BYTES, Words, split_words, text_bytes

#: Split pattern of the byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space beyond ASCII in UTF-8: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")
_WIDE_LEAD = np.zeros(256, bool)
_WIDE_LEAD[[0xC2, 0xE1, 0xE2, 0xE3]] = True

Encode = Callable[[list[bytes]], Sequence[Sequence[int]]]


def _ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one after the other."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def split_units(data: np.ndarray, at: np.ndarray) -> tuple[Words, np.ndarray]:
    """The units of the texts ``data[at[i]:at[i + 1]]``, and which texts must be encoded whole (one unit each)."""
    words = split_words(data, at)
    wide = np.zeros(len(at) - 1, bool)
    for i in np.unique(np.searchsorted(at, np.flatnonzero(_WIDE_LEAD[data]), side="right") - 1):
        wide[i] = _WIDE_SPACE.search(data[at[i] : at[i + 1]]) is not None
    text = np.repeat(np.arange(len(at) - 1), np.diff(words.first))
    before = np.empty(len(words.start), np.int64)  # end of what comes before each word in its text
    before[1:] = words.end[:-1]
    has_words = np.flatnonzero(np.diff(words.first))
    before[words.first[has_words]] = at[has_words]
    joined = (words.start > before) & (data[np.maximum(words.start - 1, 0)] == 0x20)
    start = words.start - joined
    last = start - ((start > before) & ~joined)  # white space before a word that is no space stands alone
    tail = at[:-1].copy()  # white space after the last word
    tail[has_words] = words.end[words.first[has_words + 1] - 1]
    starts = np.concatenate([before, last, start, tail])
    ends = np.concatenate([last, start, words.end, at[1:]])
    texts = np.concatenate([text, text, text, np.arange(len(at) - 1)])
    keep = (ends > starts) & ~wide[texts]
    whole = np.flatnonzero(wide)
    starts, ends = np.concatenate([starts[keep], at[whole]]), np.concatenate([ends[keep], at[whole + 1]])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], ends[order]
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return Words(padded, starts, ends, np.searchsorted(starts, at)), wide


class UnitEncoder:
    """Encodes texts by ``encode``, which gets distinct units; keeps the ids of up to ``keep`` units."""

    def __init__(self, encode: Encode, keep: int = 1 << 21) -> None:
        self.encode, self.keep = encode, keep
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.start = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, units: list[bytes]) -> None:
        """Add units, whose hashes are sorted and new."""
        found = self.encode(units)
        length = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for x in found for i in x), np.uint32, int(length.sum()))
        at = np.searchsorted(self.hashes, hashes)
        self.start = np.insert(self.start, at, len(self.ids) + np.cumsum(length) - length)
        self.length = np.insert(self.length, at, length)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def texts(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts ``data[at[i]:at[i + 1]]``, and where each text begins in them."""
        units, _ = split_units(data, at)
        hashes, which = np.unique(units.hashes(), return_inverse=True)
        if len(self.hashes) + len(hashes) > self.keep:
            self._forget()
        found = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero((found == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[found] != hashes))
        if len(new):
            one = np.empty(len(hashes), np.int64)
            one[which] = np.arange(len(which))
            self._learn(hashes[new], [units.data[s:e].tobytes() for s, e in zip(units.start[one[new]].tolist(), units.end[one[new]].tolist(), strict=True)])
            found = np.searchsorted(self.hashes, hashes)
        length = self.length[found][which]
        ids = self.ids[_ranges(self.start[found][which], length)]
        return ids, np.append(0, np.cumsum(length))[units.first]

    def column(self, column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield (first row, row after the last, their ids, where each row begins in them) of a binary column."""
        data, at = text_bytes(column)
        row = 0
        while row < len(column):
            end = min(max(row + 1, int(np.searchsorted(at, at[row] + chunk_bytes, side="right")) - 1), len(column))
            yield row, end, *self.texts(data[at[row] : at[end]], at[row : end + 1] - at[row])
            row = end
