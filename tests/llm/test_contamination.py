"""Benchmark items in documents; all texts are made up for the test."""

from __future__ import annotations

from tidecount.llm.contamination import find_contamination

ITEMS = [
    (1, "A train leaves Dover at 9 and covers 120 miles before it meets Anna who walks 120 miles toward Dover every single year."),
    (2, "Short but clear words here."),
    (3, "the cat"),
    (4, None),
    (5, "Which of these rivers flows through more than four capitals on its way toward the sea?"),
]
FILL = "plain filler words that stand around whatever was copied and mean nothing at all "


def found(spark, docs):
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in docs], "doc_id long, text string, item_id int, hash string")
    benchmark = spark.createDataFrame([(*x, 1) for x in ITEMS], "item_id long, text string, doc_id int")
    return {(r.doc_id, r.item_id): r.same_words for r in find_contamination(docs, benchmark).collect()}


def test_copies_and_new_values(spark):
    docs = [
        (1, FILL + ITEMS[0][1] + " " + FILL),
        (2, FILL + "a train leaves Paris at 7 and covers 85 miles before it meets Otto who walks 85 miles toward Paris every single year."),
        (3, FILL * 3),
        (4, ITEMS[4][1].upper()),
        (5, "Yes: short, but clear words here!"),
        (6, "the cat"),
        (7, None),
        (8, " ... "),
        (9, "Which of these rivers flows over plains and " + FILL),
        (10, FILL + ITEMS[0][1]),
        (10, FILL + ITEMS[0][1]),
    ]
    assert found(spark, docs) == {(1, 1): True, (2, 1): False, (4, 5): True, (5, 2): True, (10, 1): True}


def test_values_must_agree(spark):
    text = "a train leaves Paris at 7 and covers 85 miles before it meets Otto who walks 99 miles toward London every single year."
    assert found(spark, [(1, text)]) == {}


def test_empty_tables(spark):
    assert found(spark, []) == {}
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(spark.createDataFrame([(1, FILL)], "doc_id long, text string"), none).collect() == []


def test_names_that_open_sentences_and_many_numbers(spark):
    items = [
        (1, "Tom has 3 apples. Tina has 5 apples. Mia has 7 apples. How many apples do they have in total?"),
        (2, "Add 3 and 4 and 5 and 6 then take 7 and 8 and 9 and 10 from 11 12 13 14"),
    ]
    docs = [
        (1, FILL + "\nAnn has 4 apples. Otto has 6 apples. Eve has 9 apples. How many apples do they have in total? " + FILL),
        (2, FILL + "\nAdd 23 and 24 and 25 and 26 then take 27 and 28 and 29 and 30 from 31 32 33 34 " + FILL),
        (3, FILL + "\nAnn has 4 pears. Otto sold 6 plums. Eve has 9 nuts. " + FILL),
    ]
    rows = find_contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.same_words) for r in rows} == {(1, 1, 1.0, False), (2, 2, 1.0, False)}
