"""Stages of the corpus pipeline, and all of them in turn, on documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

import corpus_pipeline
from corpus_pipeline import encode_documents, keep_known_languages, keep_one_of_near_copies, leave_out_benchmarks
from tidecount.llm.prefix_bpe import Vocabulary
from tidecount.llm.units import PATTERN

ITEM = "Which of the seven old harbours along the coast kept its lamps burning through the whole winter of that year"
ODD = "doc_id long, text string, lang string, score double, lang_pred string, row_number int, row int, others int, id string, key string"


def table(spark, rows):
    """Documents with further columns that have the names of internal ones."""
    return spark.createDataFrame([(*row, 0.25, "own", 7, 8, 9, "x", "y") for row in rows], ODD)


def kept(frame):
    rows = frame.collect()
    assert all(tuple(r)[3:] == (0.25, "own", 7, 8, 9, "x", "y") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def prose(seed, words=40, parts=("tha", "ing", "ed", "wh")):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices(parts, k=3)) for _ in range(words))


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, None, None), (3, "12 ... 34", None), (None, "über", None)]
    assert kept(keep_known_languages(spark, table(spark, rows), "")) == sorted([(1, "some words"), (None, "über")], key=repr)


def test_languages_are_judged_by_row(spark):
    other = ("über", "sch", "ung", "z")
    rows = [(i % 40, prose(i, parts=other) if i % 2 else prose(i), "bb" if i % 2 else "aa") for i in range(80)]
    odd = [(3, "12 34", "aa"), (None, None, "aa"), (None, "", None)]
    clean = [(None, prose(99), None)]
    assert kept(keep_known_languages(spark, table(spark, rows + odd + clean), "")) == sorted([r[:2] for r in rows + clean], key=repr)


def test_near_copies_are_told_by_row(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (1, one), (1, two), (2, two + " more"), (None, three), (None, three), (None, one), (3, None), (3, ""), (4, "...")]
    want = [(1, one), (1, two), (None, three), (3, None), (3, ""), (4, "...")]
    assert kept(keep_one_of_near_copies(spark, table(spark, [(*r, None) for r in rows]), "")) == sorted(want, key=repr)


def test_benchmark_items_are_found_by_row(spark, folder):
    clean = [(1, prose(1)), (1, prose(1)), (None, prose(2)), (2, None), (2, "")]
    found = [(1, f"{prose(3)} {ITEM}"), (None, ITEM), (5, ITEM.upper())]
    assert kept(leave_out_benchmarks(spark, table(spark, [(*r, None) for r in clean + found]), folder)) == sorted(clean, key=repr)
    assert kept(leave_out_benchmarks(spark, table(spark, [(7, ITEM, None), (8, prose(4), None)]), folder)) == [(8, prose(4))]


def test_token_ids(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=Vocabulary.read(path).ranks, special_tokens={})
    rows = [(1, "some words", None), (1, None, None), (None, "über alles", None)]
    got = {(r.doc_id, r.n_tokens, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in encode_documents(spark, table(spark, rows), "").collect()}
    assert got == {(k, len(ids), tuple(ids)) for k, t, _ in rows for ids in [library.encode_ordinary(t or "")]}


def test_all_stages(spark, folder):
    rows = [(i, prose(i), "aa") for i in range(30)] + [(30, prose(4), None), (31, f"{ITEM} {prose(50)}", None), (32, "12 34", None), (None, prose(60), None)]
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    got = corpus_pipeline.run(spark, folder)
    assert got.columns == ["doc_id", "n_tokens", "ids"]
    assert {r.doc_id for r in got.collect()} == {*range(30), None}
    table(spark, rows).where("false").write.mode("overwrite").parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
