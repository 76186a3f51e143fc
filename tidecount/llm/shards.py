"""Shards by weighted rendezvous hashing.

Every shard scores every key, and the highest score wins. A shard that is added takes keys only into itself, one that
is removed gives its keys to all others, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Ranges of the key's hash within a shard that are numbered apart.
RANGES = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that scores ``key`` highest; a null key has a shard as any other.

    A shard's score is its weight over the negative logarithm of a number in (0, 1) drawn from the hash of key and shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")

    def score(shard: int, weight: float) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.lit(float(weight)) / -F.ln(drawn)).alias("score"), F.lit(-shard).alias("shard"))

    scores = [score(i, w) for i, w in enumerate(weights)]
    return -(F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float], grown_by: float | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row (key, size, text_crc32, law, shard, slot, grown_shard) for each row of ``docs``.

    Key and weights alone decide the shard. ``slot`` numbers the rows of a shard from 0 without gaps, rows of equal keys
    in the order of their texts' checksums. ``grown_shard`` is the shard once another of weight ``grown_by`` is added
    (1 if not given). ``size`` is the UTF-8 length of the text plus 16; a null text counts as empty. Other columns are not read.
    """
    content = F.coalesce(text, F.lit(""))
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(content).cast("long") + 16).alias("size"), F.crc32(content).alias("text_crc32"))

    def placed(of: DataFrame) -> DataFrame:
        return of.withColumn("shard", rendezvous_shard(F.col("key"), weights)).withColumn("range", F.pmod(F.xxhash64("key"), F.lit(RANGES)).cast("int"))

    counts = placed(docs.select(F.col(key).alias("key"))).groupBy("shard", "range").count()  # RANGES rows for a shard at most
    before = counts.select("shard", "range", (F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col("count")).alias("before"))
    order = Window.partitionBy("shard", "range").orderBy("key", "text_crc32", "size")
    numbered = placed(rows).withColumn("number", F.row_number().over(order)).join(before, ["shard", "range"])
    grown = rendezvous_shard(F.col("key"), [*weights, 1.0 if grown_by is None else grown_by])
    return numbered.select(F.col("key").alias(key), "size", "text_crc32", F.lit("key").alias("law"), "shard", (F.col("before") + F.col("number") - 1).cast("long").alias("slot"), grown.alias("grown_shard"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of equal weight."""
    return assign_shards(spark.read.parquet(f"{folder}/documents.parquet"), [1.0] * 40)
