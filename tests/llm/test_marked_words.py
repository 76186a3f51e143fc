"""Encoding by a table of words against the library on whole texts; odd texts are made up for the test."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from tidecount.llm import marked_words

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = [None, "", " ", "  ", "   ", " a", "a ", "a  ", "▁a", "a▁▁b", "\n a\n  b", "</s> <s> <unk>", "\x00 a\x00", "ﬁ ①　x y\tz", "<0x41> \U0001f600 \U0001f468‍\U0001f469", "a" * 5000, "ab " * 40000, "\U0001f600" * 300, " " * 70]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def texts(seed, n=600):
    rnd = random.Random(seed)
    parts = ["a", "the", " ", " ", " ", "\n", "\t", "tion", "12", "é", "日本", "▁", "Ж", "Zu", "!?", "\U0001f600", "\x7f"]
    return ODD + ["".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(n)]


def test_equals_the_library(spark, library):
    docs = spark.createDataFrame([(i % 50, t, 1.5) for i, t in enumerate(texts(1))], "doc_id int, text string, ids double")
    got = marked_words.decode_pieces(marked_words.encode_pieces(docs, MODEL), MODEL).collect()
    want = [(i % 50, ids, library.decode(ids)) for i, t in enumerate(texts(1)) for ids in [library.encode(t or "")]]
    assert sorted(map(tuple, got)) == sorted(want)


def test_small_table_gives_the_same(library):
    import pyarrow as pa

    table = marked_words.WordTable(library, keep=5)
    for _ in range(2):
        for text in texts(2):
            assert table.texts(marked_words._spaced(pa.array([text], pa.string()))).to_pylist() == [library.encode(text or "")]


def test_digests(spark, library):
    docs = spark.createDataFrame([(1, "a word,  a word"), (None, "über"), (3, None)], "doc_id long, text string")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    want = [(k, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))) for k, t in [(1, "a word,  a word"), (None, "über"), (3, "")] for ids in [library.encode(t)]]
    assert sorted(map(repr, map(tuple, marked_words.piece_digests(docs).collect()))) == sorted(map(repr, want))
    assert marked_words.piece_digests(docs.where("false")).collect() == []
