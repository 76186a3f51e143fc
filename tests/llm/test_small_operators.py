"""Sharding, top-k search, language identification and model scores against plain computations on rows made up for the test."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidecount.llm.language import identify_language, train_network
from tidecount.llm.lm_score import score_texts
from tidecount.llm.shards import assign_shards
from tidecount.llm.threshold_search import top_products


def test_shards_are_stable_weighted_and_numbered(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 7 > 0, F.lit("é")).alias("text"), F.lit(1).alias("shard"))
    rows = assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    sizes = Counter(r.shard for r in rows)
    assert abs(sizes[2] / 6000 - 0.5) < 0.03 and abs(sizes[0] / 6000 - 0.25) < 0.03
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    assert abs(sum(r.grown_shard == 3 for r in rows) / 6000 - 0.2) < 0.03
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    assert {(r.size, r.text_crc32) for r in rows} == {(18, zlib.crc32("é".encode())), (16, 0)}
    odd = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a")], "doc_id long, text string")
    assert len(assign_shards(odd, [1.0]).collect()) == 3
    with pytest.raises(ValueError, match="weight above 0"):
        assign_shards(odd, [1.0, 0.0])


def test_top_products_equal_all_products(spark):
    rnd = random.Random(3)
    rows = [(i, [rnd.choice([-0.5, 0.0, 0.25, rnd.random()]) for _ in range(5)]) for i in range(400)]
    odd = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [math.nan] * 5), (903, [1.0]), (904, [math.inf] * 5)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, rank int")
    got = {}
    for r in top_products(table.where("vec_id % 20 = 0"), table, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 64).astype(int) for i, v in rows}
    want = {q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:7] for q in range(0, 400, 20)}
    assert got == want
    assert top_products(table.where("false"), table).collect() == []


def test_languages_of_held_out_texts(spark):
    rnd = random.Random(4)
    parts = {"aa": ["tha", "ing", "ed", "wh"], "bb": ["über", "sch", "ung", "z"], "cc": ["ño", "ció", "qu", "os"]}
    rows = [(i, " ".join("".join(rnd.choices(parts[lang], k=3)) for _ in range(rnd.randint(3, 200))), lang) for i in range(450) for lang in [rnd.choice(list(parts))]]
    odd = [(1000, None, "aa"), (1001, "", "aa"), (1002, "12 ... 34", None)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + odd], "doc_id long, text string, lang string, score double")
    got = {r.doc_id: r for r in identify_language(docs, train_network(docs.where("doc_id < 300"))).collect()}
    assert np.mean([got[i].lang_pred == lang for i, _, lang in rows[300:]]) > 0.95
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (1000, 1001, 1002))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert train_network(docs.where("false")) is None
    assert identify_language(docs, None).where("lang_pred <> 'und'").isEmpty()


def test_scores_against_counts(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join(rnd.choices(["The", "the", "cat", "sat", f"w{i % 90}", "é"], k=rnd.randint(0, 60)))) for i in range(300)] + [(301, None), (302, " \n")]
    docs = spark.createDataFrame([(*r, 1) for r in [*rows, rows[7]]], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 200).collect()}
    assert len(got) == len(rows)
    split = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i in [*range(200), 7] for w in split[i])
    total, distinct = sum(counts.values()), len(counts)
    for i, words in split.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got[i].base_score == pytest.approx(base)
        assert got[i].score < 0
    assert score_texts(docs, F.lit(False)).where("n_known > 0").isEmpty()
