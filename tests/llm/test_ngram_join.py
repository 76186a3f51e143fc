"""N-gram components against all pairs worked out one by one, on small texts made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tidecount.llm import ngram_join
from tidecount.llm.components import connected_components
from tidecount.llm.ngram_join import ngram_components


def brute(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").encode().lower().split()
        k = min(n, len(words))
        sets[key] = {tuple(words[i : i + k]) for i in range(len(words) - k + 1)} if words else set()
    root = {key: key for key in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            x, y = sorted((find(a), find(b)))
            root[y] = x
    return {key: (len(sets[key]), find(key)) for key in sets}


def near_copies(seed):
    rnd = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(60)]
    passage = rnd.choices(vocabulary, k=40)
    rows = []
    for _ in range(12):
        base = rnd.choices(vocabulary, k=rnd.choice([2, 9, 30, 120]))
        if rnd.random() < 0.5:
            base += passage
        for _ in range(rnd.choice([1, 2, 8])):
            copy = list(base)
            for _ in range(rnd.choice([0, 0, 1, 2, 5])):
                copy[rnd.randrange(len(copy))] = rnd.choice(vocabulary)
            rows.append((len(rows) * 3 + 1, " ".join(copy)))
    rnd.shuffle(rows)
    return [*rows, (2, None), (5, ""), (8, " \n\t"), (11, "One"), (14, "one\n"), (17, "É one"), (20, "é one")]


@pytest.mark.parametrize(("seed", "n", "percent"), [(1, 3, 90), (2, 5, 80), (3, 3, 90), (4, 2, 60)])
def test_equals_all_pairs(spark, seed, n, percent):
    rows = near_copies(seed)
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in rows], "doc_id long, text string, id string, gram int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, n, percent).collect()}
    assert got == brute(rows, n, percent)


def edited_copies(seed, n):
    """Copies of one text with few or many words changed, some of them copied from earlier copies, cut short or drawn out."""
    rnd = random.Random(seed)
    copies = [[f"w{i}" for i in range(90)]]
    for i in range(n):
        copy = list(rnd.choice(copies) if rnd.random() < 0.3 else copies[0])
        for _ in range(rnd.choice([0, 1, 1, 2, 3, 5, 9])):
            copy[rnd.randrange(len(copy))] = f"x{rnd.randrange(3 * n)}"
        if rnd.random() < 0.2:
            copy = copy[: rnd.randrange(70, 90)] if rnd.random() < 0.5 else copy + [f"y{j}" for j in range(rnd.randrange(12))]
        copies.append(copy)
    return [(i, " ".join(copy)) for i, copy in enumerate(copies)]


@pytest.mark.parametrize(("seed", "n", "percent", "many"), [(1, 3, 90, 16), (4, 5, 80, 0), (5, 2, 60, 1)])
def test_many_copies_around_one_text(spark, monkeypatch, seed, n, percent, many):
    monkeypatch.setattr(ngram_join, "MANY", many)
    rows = edited_copies(seed, 300) + [(k + 1000, t) for k, t in near_copies(seed)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, n, percent).collect()}
    assert got == brute(rows, n, percent)


def test_repeated_and_missing_keys(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, None), (None, "a b c"), (3, "A  B C")], "doc_id long, text string")
    assert sorted(map(tuple, ngram_components(docs, 3, 90).collect())) == [(1, 1, 1), (3, 1, 1)]


def test_empty_table(spark):
    assert ngram_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)] + [(7, 7), (200, 7)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(chain + hub, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}
