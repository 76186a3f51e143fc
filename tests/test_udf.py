"""User functions with a set-up for each task; the resource and all rows are made up for the test."""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from tidecount.operators.udf import map_with_setup
from tidecount.plans.udfs import AddressBook


def marking(folder):
    """A resource that leaves a file for each opening and each closing."""

    def mark(name):
        with open(f"{folder}/{name}-{uuid.uuid4().hex}", "w"):
            pass

    @contextmanager
    def opened():
        mark("opened")
        try:
            yield 10
        finally:
            mark("closed")

    return opened


def marks(folder):
    names = os.listdir(folder)
    return sum(x.startswith("opened") for x in names), sum(x.startswith("closed") for x in names)


def test_one_opening_and_closing_for_each_task(spark, tmp_path):
    rows = spark.range(0, 100, 1, 4)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    try:
        out = map_with_setup(rows, marking(tmp_path), lambda resource, batch: batch + resource, "id long").agg(F.sum("id")).first()[0]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert out == sum(range(100)) + 1000
    assert marks(tmp_path) == (4, 4)


def test_closed_after_an_error(spark, tmp_path):
    def fails(resource, batch):
        raise RuntimeError("broken on purpose")

    with pytest.raises(Exception, match="broken on purpose"):
        map_with_setup(spark.range(0, 10, 1, 1), marking(tmp_path), fails, "id long").collect()
    opened, closed = marks(tmp_path)
    assert opened == closed > 0


def test_longest_address_wins():
    book = AddressBook([("file:///a/", 1), ("file:///a/b/", 2), ("file:///a/", 3)])
    assert [book.find(x) for x in ("file:///a/b/c", "file:///a/bc", "file:///b", "")] == [(2, "c"), (1, "bc"), (None, "file:///b"), (None, "")]
