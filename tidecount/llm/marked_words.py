"""SentencePiece encoding by a table of distinct words.

SentencePiece writes a space as a visible mark and puts one before the text. Where no piece of the vocabulary holds a mark
after another character, no piece crosses from one marked word into the next, so a word is segmented alike wherever it
stands. Each worker keeps a table of the marked words it has met, segments a word when it first comes up, and joins the
ids back to the words' positions. Texts repeat most of their words, and nothing is shuffled: to send a word to one corpus-wide
table and its ids back would cost more than to segment it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

MARK = "▁"
SPACE = 0x20
#: Bytes of text encoded at once, and ids decoded at once; a longer text is handled alone.
CHUNK_BYTES = 2 << 20
CHUNK_IDS = 1 << 18
#: Characters of words in a worker's table before it is begun anew.
KEEP = 4 << 20


class WordTable:
    """Ids of marked words. A word is given without its first mark, as a text of its own."""

    def __init__(self, model: SentencePieceProcessor, keep: int = KEEP) -> None:
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("a piece of this vocabulary crosses from one word into the next")
        if model.encode(" a  b ", out_type=str) != model.encode(f"{MARK}a{MARK}{MARK}b{MARK}", out_type=str) or model.decode(model.encode("ﬁ a  b ")) != "ﬁ a  b ":
            raise ValueError("this model changes texts before it segments them")
        self.model, self.keep = model, keep
        self._forget()

    def _forget(self) -> None:
        """Begin with one word: a mark alone, which the model would take for an empty text."""
        self.place, self.size = {"": 0}, 0
        self.ids, self.ends = np.array([self.model.piece_to_id(MARK)], np.int32), np.array([0, 1])

    def places(self, words: list[str]) -> np.ndarray:
        """Where distinct words stand in the table; those not in it yet are segmented now."""
        if self.size > self.keep:
            self._forget()
        if new := [word for word in words if word not in self.place]:
            found = self.model.encode(new, num_threads=1)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new)), strict=True))
            self.size += sum(map(len, new))
            ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(ends[-1]))])
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
        return np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))

    def texts(self, texts: pa.LargeBinaryArray) -> pa.LargeListArray:
        """The ids of whole texts."""
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if at[-1] > at[0] else np.zeros(0, np.uint8)
        at = at - at[0]
        begins = np.zeros(len(data) + 1, bool)
        begins[1:-1] = (data[1:] == SPACE) & (data[:-1] != SPACE)
        full = at[:-1] < at[1:]
        begins[at[:-1][full]] = True
        begins[-1] = False
        starts = np.flatnonzero(begins)
        if not len(starts):
            return pa.LargeListArray.from_arrays(np.zeros(len(texts) + 1, np.int64), pa.array([], pa.int32()))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
        coded = words.dictionary_encode()
        places = self.places([word[1:] for word in coded.dictionary.to_numpy(zero_copy_only=False)])
        by_position = pa.LargeListArray.from_arrays(self.ends, self.ids).take(pa.array(places[coded.indices.to_numpy()]))
        return pa.LargeListArray.from_arrays(by_position.offsets.to_numpy()[np.searchsorted(starts, at)], by_position.values)


@cache
def _worker(model_path: str) -> WordTable:
    return WordTable(SentencePieceProcessor(model_file=model_path))


def _spaced(column: pa.Array) -> pa.Array:
    """Texts with a space before each that isn't empty, and marks as the spaces they stand for."""
    column = pc.replace_substring(column.cast(pa.large_string()).fill_null(""), MARK, " ")
    return pc.if_else(pc.equal(column, ""), column, pc.binary_join_element_wise(pa.scalar("", pa.large_string()), column, pa.scalar(" ", pa.large_string()))).cast(pa.large_binary())


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cut rows of these sizes into runs of at most ``most`` in all, or of one row."""
    at, row = np.append(0, np.cumsum(sizes)), 0
    while row < len(sizes):
        end = max(row + 1, int(np.searchsorted(at, at[row] + most, side="right")) - 1)
        yield row, end
        row = end


def encode_pieces(docs: DataFrame, model_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text without begin or end ids: one row (key, ids) for each row of ``docs``.

    A null text counts as empty and has no ids. Keys may repeat or be null; other columns are not read. ``model_path`` is a
    file that every executor can open. Its model must leave texts as they are, and no piece may cross words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _worker(model_path)
        for batch in batches:
            column = batch.column(1)
            for row, end in _runs(pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False), CHUNK_BYTES):
                ids = table.texts(_spaced(column.slice(row, end - row)))
                yield pa.record_batch([batch.column(0).slice(row, end - row), ids.cast(pa.list_(pa.int32()))], ["key", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, ids array<int>").withColumnRenamed("key", key)


def decode_pieces(rows: DataFrame, model_path: str, ids: str = "ids") -> DataFrame:
    """``rows`` with a column ``decoded``: the text that their ids stand for; null ids stand for an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _worker(model_path).model
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids))
            for row, end in _runs(pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False), CHUNK_IDS):
                part = batch.slice(row, end - row)
                part_ids = column.slice(row, end - row)
                flat, at = part_ids.flatten().to_numpy(zero_copy_only=False).tolist(), np.append(0, np.cumsum(pc.list_value_length(part_ids).fill_null(0)))
                texts = model.decode([flat[a:b] for a, b in zip(at, at[1:], strict=False)], num_threads=1)
                yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    rows = rows.drop("decoded")
    return rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("decoded", StringType())]))


def piece_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of ids of each document, and digests of its ids, as decimals joined by commas, and of the text decoded from them."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(docs, path), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents with the vocabulary of word pieces, decode them, and digest both."""
    return piece_digests(spark.read.parquet(f"{folder}/documents.parquet"))
