"""Token files and byte-level encoding against the public tokenizer libraries; odd texts are made up for the test."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidecount.llm import grammar_files, prefix_bpe
from tidecount.llm.units import PATTERN

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(FOLDER, "byte_bpe_50k.json")
ODD = [None, "", " ", "a ", "  a\n\n b", "x　 y  \n\nz", "l'été  it's\t\t1 234", "\r\n\r\n", "<|endoftext|> x", "ab" * 3000, "\x1c \x00z", "日本語 テキスト", "a\u0085\n\nb"]


@pytest.fixture(scope="module")
def vocabulary():
    return prefix_bpe.Vocabulary.read(RANKS)


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def texts(seed, n=300):
    rnd = random.Random(seed)
    parts = ["a", "the", " ", " ", "\n", "\t", "'s", "12", "é", "-", " ", "tion", "Zu", "!?"]
    return ODD + ["".join(rnd.choices(parts, k=rnd.randrange(40))) for _ in range(n)]


def test_encodes_and_decodes_like_the_library(spark, library):
    docs = spark.createDataFrame([(i % 50, t, b"x") for i, t in enumerate(texts(1))], "doc_id int, text string, ids binary")
    got = sorted((r.decoded, r.ids) for r in prefix_bpe.encode_texts(docs, RANKS).collect())
    assert got == sorted(((t or "").encode(), np.array(library.encode_ordinary(t or ""), "<u4").tobytes()) for t in texts(1))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([b"a", b"b", b"th", b"e", b" ", b"ing", b"\xc3", b"\xa9", b"0", b"=="]), max_size=14).map(b"".join), st.integers(0, 14), st.integers(0, 14), st.binary(max_size=4))
def test_edits_equal_encoding_anew(vocabulary, library, piece, a, b, new):
    a, b = sorted((min(a, len(piece)), min(b, len(piece))))
    edited = prefix_bpe.PrefixEncoding(vocabulary, piece)
    edited.replace(a, b, new)
    whole = piece[:a] + new + piece[b:]
    assert edited.piece == whole
    assert edited.last == prefix_bpe.PrefixEncoding(vocabulary, whole).last
    assert edited.ids() == (library._encode_single_piece(whole) if whole else [])


def test_edit_in_a_long_piece_stays_local(vocabulary):
    rnd = random.Random(5)
    piece = bytes(rnd.choices(b"abcdefghij", k=5000))
    edited = prefix_bpe.PrefixEncoding(vocabulary, piece)
    assert edited.replace(1000, 1003, b"zz") < 1000
    assert edited.last == prefix_bpe.PrefixEncoding(vocabulary, piece[:1000] + b"zz" + piece[1003:]).last


def test_appended_text(vocabulary, library):
    growing, text = prefix_bpe.TextEncoding(vocabulary), ""
    for part in ["It", "'", "s a", "  ", " \n", "\n b", "c", "1", "2 "]:
        growing.append(part)
        text += part
        assert growing.ids() == library.encode_ordinary(text)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=200), st.integers(2, 5))
def test_grammar_round_trip(ids, least):
    base, rules, lengths, sequence = grammar_files.compress(np.array(ids, np.uint32), least)
    assert grammar_files.expand(sequence, base, rules, lengths).tolist() == ids
    for a in range(0, len(ids), 7):
        assert grammar_files.decode_range(a, min(len(ids), a + 5), base, rules, lengths, sequence).tolist() == ids[a : a + 5]


def test_grammar_shortens_repetition():
    ids = np.tile(np.arange(70_000, 70_032, dtype=np.uint32), 400)
    base, rules, lengths, sequence = grammar_files.compress(ids)
    assert len(sequence) < len(ids) / 16 and lengths.max() >= 16
    assert (grammar_files.expand(sequence, base, rules, lengths) == ids).all()


def test_files_keep_order_and_starts(spark, tmp_path):
    rows = [(i * 7 % 313, t) for i, t in enumerate(texts(2))]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, start int").repartition(5)
    path = str(tmp_path / "ids")
    grammar_files.write_ids(docs, path, TOKENIZER)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    tokenizer.encode_special_tokens = True
    want, start = [], 0
    for key, text in sorted(rows, key=lambda x: (x[0], x[1] or "")):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        want.append((key, start, zlib.crc32(ids)))
        start += len(ids) // 4
    assert sorted((r.key, r.start, zlib.crc32(r.ids)) for r in grammar_files.read_ids(spark, path).collect()) == want
    some = sorted((r.key, r.start, zlib.crc32(r.ids)) for r in grammar_files.read_ids(spark, path, [5, 100, 9999]).collect())
    assert some == [x for x in want if x[0] in (5, 100)]


def test_empty_table_gives_no_documents(spark, tmp_path):
    grammar_files.write_ids(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"), TOKENIZER)
    assert grammar_files.read_ids(spark, str(tmp_path / "none")).collect() == []
