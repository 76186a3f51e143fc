"""Exact search for the vectors of highest inner product, by the threshold algorithm.

Candidates lie in blocks. A block has a list for each dimension, sorted by value. For a query, all lists are read from
their better end at the same pace, and each vector met is scored in full. A vector not yet met can score no more than the
query's product with the values just read; once that bound is below the k-th best score, the block is done. Blocks
differ from each other only in which vectors they hold, so a query's best of all blocks are its best overall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates, and queries that meet a block together.
BLOCK = 4096
QUERIES = 512
#: Entries read from each list before the first look at the bound; four times as many before each later look.
FIRST_READ = 16


class SortedLists:
    """A block of integer vectors with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids = ids
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.most = float(np.abs(vectors).max(initial=0))
        self.vectors = vectors

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's id with the ids and scores of the ``k`` best vectors other than its own, ties to the smaller id.

        The queries read the lists together: what one of them meets is scored for all that are not done.
        """
        n = len(self.ids)
        exact = self.most * float(np.abs(queries).max(initial=0)) * queries.shape[1] < 2**52
        kind = np.float64 if exact else np.int64  # floating point multiplies faster
        vectors, asked = self.vectors.astype(kind), queries.astype(kind)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        open_, seen = np.arange(len(queries)), np.zeros(n, bool)
        read, upto = 0, min(FIRST_READ, n)
        while len(open_):
            met = np.full(n, upto == n)
            met[self.order[read:upto].ravel()] = True
            met[self.order[n - upto : n - read].ravel()] = True
            new = np.flatnonzero(met & ~seen)
            seen |= met
            scores = (asked[open_] @ vectors[new].T).astype(np.int64)
            bound = np.maximum(asked[open_], 0) @ self.values[n - upto].astype(kind) + np.minimum(asked[open_], 0) @ self.values[upto - 1].astype(kind)
            going = np.full(len(open_), upto < n)
            for i, (q, own) in enumerate(zip(open_.tolist(), scores, strict=True)):
                ids, kept = found[q]
                least = kept.min() if len(kept) == k else np.partition(own, len(own) - k - 1)[len(own) - k - 1] if len(own) > k else own.min(initial=0)
                near = np.flatnonzero(own >= least)
                near = near[self.ids[new[near]] != query_ids[q]]
                ids, kept = np.concatenate([ids, self.ids[new[near]]]), np.concatenate([kept, own[near]])
                best = np.lexsort((ids, -kept))[:k]
                found[q] = ids[best], kept[best]
                if len(best) == k and bound[i] < kept[best[-1]]:
                    going[i] = False
            open_ = open_[going]
            read, upto = upto, min(n, 4 * upto)
        for query_id, (ids, kept) in zip(query_ids.tolist(), found, strict=True):
            yield query_id, ids, kept


def _vectors(rows: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """(id, v, dims): whole-number vectors; null ones and those with null or non-finite parts are left out."""
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("x")).where("id IS NOT NULL AND x IS NOT NULL")
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    return rows.where(finite).select("id", F.transform("x", lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.size("x").alias("dims"))


def top_products(queries: DataFrame, candidates: DataFrame, k: int = 20, scale: float = 64.0, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` candidates of highest inner product for each query: (query_id, rank, vec_id, score).

    Components are scaled and rounded down to whole numbers first; scores must stay within 64 bits. Ties go to the smaller
    id. A query meets only vectors of its own length, and none with its own id. Rows with a null id or vector, or a null or
    non-finite component, take no part; of rows that repeat an id, the greatest vector does. Fewer candidates than ``k``
    give fewer rows. Other columns are not read.
    """
    asked, given = _vectors(queries, key, vector, scale), _vectors(candidates, key, vector, scale)
    asked, given = (x.groupBy("id").agg(F.max_by("v", F.struct("dims", "v")).alias("v"), F.max("dims").alias("dims")) for x in (asked, given))
    given = given.checkpoint()
    blocks = max(1, -(-given.count() // BLOCK))
    asked = asked.checkpoint()
    groups = max(1, -(-asked.count() // QUERIES))

    def one_of(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    left = asked.withColumn("g", one_of(groups)).withColumn("b", each_of(blocks)).withColumn("asks", F.lit(True))
    right = given.withColumn("b", one_of(blocks)).withColumn("g", each_of(groups)).withColumn("asks", F.lit(False))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        asks = rows["asks"].to_numpy()
        if asks.any() and not asks.all():
            vectors, ids = np.stack(rows["v"].to_numpy()).astype(np.int64), rows["id"].to_numpy()
            lists = SortedLists(ids[~asks], vectors[~asks])
            for query_id, found, scores in lists.best(ids[asks], vectors[asks], k):
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": found, "score": scores}))
        return pd.concat(out)

    found = left.unionByName(right).groupBy("g", "b", "dims").applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    return top_products(rows.where("vec_id % 20 = 0"), rows)
