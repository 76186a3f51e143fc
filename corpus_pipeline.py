"""Turns a table of documents into token ids for training, in four stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes it and hands it on as the next stage's
``docs``. All stages but the last keep the columns of ``documents`` and only leave documents out.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.llm.contamination import find_contamination
from tidecount.llm.language import identify_language, train_network
from tidecount.llm.ngram_join import ngram_components
from tidecount.llm.prefix_bpe import encode_texts
from tidecount.llm.storage import stored
from tidecount.scratch import fresh_path

#: A text is in none of the languages if the likeliest of them is less than so many times as likely as by chance.
TIMES_CHANCE = 1.2


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a column that is different in every row, and its name: ``doc_id`` if that will do, else a new one.

    New keys are written to storage, so that they stay the same however often rows are read.
    """
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs, "doc_id"
    name = "row"
    while name.lower() in map(str.lower, docs.columns):
        name += "_"
    return stored(docs.withColumn(name, F.monotonically_increasing_id())), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents without letters, and those whose language can't be told.

    Each row is judged by its text alone. Where no document has a language to learn from, all documents with letters stay.
    """
    network = train_network(docs)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*(c for c in docs.columns if c != "text"))  # apart from the columns that are added
    known = identify_language(docs.select(others.alias("others"), "text"), network)
    sure = (F.col("lang_pred") != "und") & (F.col("score") >= TIMES_CHANCE / (len(network.languages) + TIMES_CHANCE - 1))
    return known.where(sure).select("others.*", "text").select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by four fifths of their five-word sequences, keep the one with the smallest id.

    Each row is a document of its own, also where ids are repeated or null. Null counts as the greatest id.
    """
    rows, key = with_row_key(docs)
    groups = ngram_components(rows, n=5, percent=80, key=key)
    if key == "doc_id":
        first = groups.where("component_id = doc_id").select(key)
    else:
        order = F.struct(F.col("doc_id").isNull(), "doc_id", key)
        first = groups.join(rows.select(key, "doc_id"), key).groupBy("component_id").agg(F.min(order)[key].alias(key))
    return rows.join(first, key, "left_semi").select(*docs.columns)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold a benchmark item; each row is judged by its own text, whatever its id."""
    rows, key = with_row_key(docs)
    found = find_contamination(rows, spark.read.parquet(f"{folder}/benchmark.parquet"), key=key).select(key).distinct()
    return rows.join(found, key, "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each row's text, as little-endian unsigned 32-bit integers, and how many there are; null has none."""
    ids = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("benchmarks", leave_out_benchmarks),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
