"""Byte-level BPE by dynamic programming over byte prefixes.

Of all tokens that end a byte prefix, only one can be the last token of that prefix's encoding. Keeping it for
every prefix gives the encoding of the whole by walking back from the end, and makes changes cheap: an appended
byte adds one entry, and after an edit only the entries near it are worked out anew.

A token ``b`` may follow the encoding of a prefix that ends in token ``a`` if encoding the bytes of ``a`` and
``b`` together gives just these two tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.llm.units import PATTERN, UnitEncoder, _ranges
from tidecount.llm.workers import returning_memory

_WHOLE = (1 << 31) - 1


class Vocabulary:
    """Ranks of a byte-level vocabulary, with the two tokens that each token is merged from."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = dict(zip(ranks.values(), ranks, strict=True))
        self.ends = dict.fromkeys((token[i:] for token in ranks for i in range(len(token))), -1) | ranks  # -1: ends a token only
        self.parts: dict[int, tuple[int, int] | None] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
            if len(token) > 1:
                left = self._last_merge(token, rank)
                self.parts[rank] = left
        self.ends |= {self.bytes[rank]: -1 for rank, parts in self.parts.items() if parts is None}  # merging never gives these

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: base64 of the token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def merge(self, piece: bytes, below: int = _WHOLE) -> list[int]:
        """Encode by merging the neighbours of least rank first, as long as that rank is under ``below``."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, _WHOLE), i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False)))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[x] for x in parts]

    def _last_merge(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one, or None if merging never makes it."""
        parts = self.merge(token, rank)
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def follows(self, a: int, b: int) -> bool:
        """Whether the bytes of tokens ``a`` and ``b`` together are encoded as these two tokens."""
        if (known := self.fits.get((a, b))) is None:
            if len(self.fits) > 1 << 20:
                self.fits.clear()
            known = self.fits[a, b] = self._apart(a, b)
        return known

    def _apart(self, a: int, b: int) -> bool:
        """Undo the merges of both tokens, latest first; no merge across their border may have come earlier."""
        made = _WHOLE  # rank of the merge undone last: what stands at the border was there until that merge
        from_left = False
        while True:
            across = self.ranks.get(self.bytes[a] + self.bytes[b], _WHOLE)
            if across < made or across == made and not from_left and made != _WHOLE:
                return False
            left, right = self.parts.get(a), self.parts.get(b)
            if left is None and right is None:
                return True
            if right is None or left is not None and a > b:
                made, a, from_left = a, left[1], True
            elif left is None or b > a:
                made, b, from_left = b, right[0], False
            else:  # the same token on both sides: merges go from left to right, so the right one is undone first
                made, b, from_left = b, right[0], False


class PrefixEncoding:
    """Encoding of one piece of text that follows appends and edits.

    ``last[i]`` is the last token of the encoding of the first ``i`` bytes.
    """

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b"") -> None:
        self.vocabulary, self.piece, self.last = vocabulary, b"", [-1]
        self.append(piece)

    def _find(self, end: int) -> int:
        v, piece, last = self.vocabulary, self.piece, self.last
        ends, fits = v.ends, v.fits
        for start in range(end - 1, -1, -1):
            rank = ends.get(piece[start:end])
            if rank is None:
                break
            if rank >= 0:
                if not start:
                    return rank
                fit = fits.get((last[start], rank))
                if fit or fit is None and v.follows(last[start], rank):
                    return rank
        raise ValueError("the vocabulary lacks single bytes")

    def append(self, more: bytes) -> None:
        """Add bytes at the end; no earlier entry changes."""
        self.piece += more
        for end in range(len(self.last), len(self.piece) + 1):
            self.last.append(self._find(end))

    def replace(self, start: int, end: int, new: bytes) -> int:
        """Put ``new`` in place of bytes ``start`` to ``end``; return how many entries were worked out.

        Once as many entries in a row as the longest token has bytes equal the old ones, all later ones do.
        """
        old, shift = self.last, len(new) - (end - start)
        self.piece = self.piece[:start] + new + self.piece[end:]
        self.last = old[: start + 1]
        longest, same = max(map(len, self.vocabulary.ranks)), 0
        for i in range(start + 1, len(self.piece) + 1):
            self.last.append(self._find(i))
            same = same + 1 if i - shift > end and self.last[i] == old[i - shift] else 0
            if same >= longest:
                self.last += old[i - shift + 1 :]
                return i - start
        return len(self.piece) - start

    def ids(self) -> list[int]:
        """The token ids of the whole piece."""
        out, at = [], len(self.piece)
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.bytes[self.last[at]])
        return out[::-1]


class TextEncoding:
    """Encoding of a text that grows at its end: only the last piece of the split pattern can change."""

    def __init__(self, vocabulary: Vocabulary, text: str = "") -> None:
        self.vocabulary, self.pieces = vocabulary, []
        self.append(text)

    def append(self, more: str) -> None:
        """Add text at the end."""
        rest = (self.pieces.pop()[0] if self.pieces else "") + more
        self.pieces += [(x, encode_piece(self.vocabulary, x.encode())) for x in regex.findall(PATTERN, rest)]

    def ids(self) -> list[int]:
        """The token ids of the whole text."""
        return [i for _, ids in self.pieces for i in ids]


def encode_piece(vocabulary: Vocabulary, piece: bytes) -> list[int]:
    """Ids of one match of the split pattern; a piece that is itself a token is that token."""
    rank = vocabulary.ranks.get(piece)
    return [rank] if rank is not None else PrefixEncoding(vocabulary, piece).ids()


@cache
def _worker(path: str) -> tuple[UnitEncoder, np.ndarray, np.ndarray, np.ndarray]:
    """The encoder of this worker process, and all tokens' bytes with their starts and lengths."""
    vocabulary, split = Vocabulary.read(path), regex.compile(PATTERN)

    def encode(units: list[bytes]) -> list[list[int]]:
        pieces = [split.findall(unit.decode()) for unit in units]
        ids = {x: encode_piece(vocabulary, x.encode()) for x in {x for found in pieces for x in found}}
        return [[i for x in found for i in ids[x]] for found in pieces]

    tokens = [vocabulary.bytes.get(i, b"") for i in range(max(vocabulary.bytes) + 1)]
    length = np.array([len(x) for x in tokens])
    return UnitEncoder(encode), np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def encode_texts(docs: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: one row (key, ids, decoded) for each row of ``docs``.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers, ``decoded`` the bytes they stand for. A null
    text counts as empty. Keys may repeat or be null; other columns are not read. ``ranks_path`` is a file that every
    executor can open.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens, start, length = _worker(ranks_path)
        for batch in batches:
            for row, end, ids, at in encoder.column(batch.column(1)):
                decoded, sizes = tokens[_ranges(start[ids], length[ids])].tobytes(), np.append(0, np.cumsum(length[ids]))[at]
                raw = ids.astype("<u4").tobytes()
                yield pa.record_batch([batch.column(0).slice(row, end - row), _binary(raw, at * 4), _binary(decoded, sizes)], ["key", "ids", "decoded"])

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(returning_memory(run), f"key {kind}, ids binary, decoded binary").withColumnRenamed("key", key)


def _binary(data: bytes, at: np.ndarray) -> pa.Array:
    """A binary column whose rows begin at ``at``."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def token_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of each document's ids and of the bytes decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the vocabulary for many languages, decode them, and digest both."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))
