"""k-means over whole-number vectors that looks again only at vectors whose cluster may have changed.

Vectors lie in blocks, with a heap for each cluster: its members in the order in which their bounds give way. A vector enters
with the gap between its distance to the nearest other centroid and that to its own. Each round, a cluster's drift grows by
how far its own centroid moved and how far any other did; only members whose gap lies within the drift since they entered can
be nearer to another centroid. They are popped and compared with all centroids, exactly. All others stay unread in
their heap.

A round writes its blocks to the session's shared folder and sends only sums over clusters to the driver, as many as there are
centroids and dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.llm.storage import Latest

#: Vectors in a block.
BLOCK = 4096
#: Bounds are rounded by this share, far more than floating point does, so that a vector is looked at too early, never too late.
SLACK = 1e-9
#: Squared lengths from here on could give distances beyond 64 bits.
LONGEST = 2.0**61


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors (rows) to centroids (columns)."""
    most = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if 4.0 * vectors.shape[1] * float(most) ** 2 < 2**53 else np.int64  # floating point multiplies faster
    x, c = vectors.astype(kind), centroids.astype(kind)
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


@dataclass
class Heaps:
    """The members of each cluster within a block, least gap first.

    Cluster ``c`` owns ``members[first[c]:first[c + 1]]`` and their ``gaps``, to which the cluster's drift on entering is added.
    Kept sorted: the members to pop are the first ones.
    """

    members: np.ndarray
    gaps: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, members: np.ndarray, gaps: np.ndarray, clusters: np.ndarray, k: int) -> Heaps:
        order = np.lexsort((gaps, clusters))
        return cls(members[order], gaps[order], np.searchsorted(clusters[order], np.arange(k + 1)))

    def clusters(self) -> np.ndarray:
        """The cluster of each member."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def expired(self, drift: np.ndarray) -> np.ndarray:
        """Places of the members whose gap lies within their cluster's drift."""
        ends = [a + np.searchsorted(self.gaps[a:b], d, side="right") for a, b, d in zip(self.first, self.first[1:], drift, strict=False)]
        return np.concatenate([np.arange(a, end) for a, end in zip(self.first, ends, strict=False)])


def rescan(vectors: np.ndarray, heaps: Heaps, drift: np.ndarray, centroids: np.ndarray) -> tuple[Heaps, np.ndarray, np.ndarray, np.ndarray]:
    """Pop expired members, find their nearest centroids and push them again: (heaps, popped, their old and new clusters)."""
    at = heaps.expired(drift)
    if not len(at):
        return heaps, at, at, at
    popped, clusters = heaps.members[at], heaps.clusters()
    distance = squared_distances(vectors[popped], centroids)
    new = distance.argmin(axis=1)  # of equal distances, the first
    least = distance[np.arange(len(at)), new]
    distance[np.arange(len(at)), new] = np.iinfo(np.int64).max
    upper, lower = np.sqrt(least.astype(float)), np.sqrt(distance.min(axis=1).astype(float))
    gaps = heaps.gaps.copy()
    gaps[at] = lower - upper - SLACK * (lower + upper + 1) + drift[new]
    old, joined = clusters[at], clusters.copy()
    joined[at] = new
    return Heaps.of(heaps.members, gaps, joined, len(centroids)), popped, old, new


def _packed(vectors: np.ndarray) -> bytes:
    """Whole numbers in the fewest bytes that hold them all."""
    kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if t == "<i8" or np.abs(vectors).max(initial=0) < 1 << (8 * int(t[2]) - 1))
    return vectors.astype(kind).tobytes()


def _unpacked(raw: bytes, count: int, dims: int) -> np.ndarray:
    return np.frombuffer(raw, f"<i{len(raw) // (count * dims)}").reshape(count, dims).astype(np.int64)


def _blocks(kept: DataFrame, dims: int) -> tuple[DataFrame, str]:
    """Vectors (id, v) in blocks that have no heaps yet."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), BLOCK):
                ids, v = (column.slice(row, BLOCK) for column in batch.columns)
                n = len(ids)
                vectors = v.flatten().to_numpy().reshape(n, dims)
                heaps = Heaps(np.arange(n), np.full(n, -np.inf), np.zeros(0, int))
                yield _block(pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids), _packed(vectors), heaps, [])

    schema = f"ids array<{kept.schema['id'].dataType.simpleString()}>, vectors binary, members binary, gaps binary, first array<int>, moved array<long>"
    return kept.mapInArrow(pack, schema), schema


def _block(ids: pa.Array, vectors: bytes, heaps: Heaps, moved: list[int]) -> pa.RecordBatch:
    raw = [pa.array([x], pa.binary()) for x in (vectors, heaps.members.astype("<i4").tobytes(), heaps.gaps.tobytes())]
    columns = [ids, *raw, pa.array([heaps.first.tolist()], pa.list_(pa.int32())), pa.array([moved], pa.list_(pa.int64()))]
    return pa.record_batch(columns, ["ids", "vectors", "members", "gaps", "first", "moved"])


def _read(batch: pa.RecordBatch, row: int, dims: int) -> tuple[np.ndarray, Heaps, bytes]:
    """Vectors and heaps of a block, and its vectors as stored."""
    vectors, members, gaps, first = (batch.column(i)[row] for i in range(1, 5))
    members = np.frombuffer(members.as_py(), "<i4")
    raw = vectors.as_py()
    return _unpacked(raw, len(members), dims), Heaps(members, np.frombuffer(gaps.as_py(), float), np.array(first.as_py(), int)), raw


def _assigned(blocks: DataFrame, schema: str, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """Blocks after a round. ``moved`` holds, for each centroid, what its members' sum and number changed by."""
    k, dims = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                vectors, heaps, raw = _read(batch, row, dims)
                if fresh := not len(heaps.first):  # all are in the first heap, with gaps that no drift is below
                    heaps.first = np.array([0] + [len(heaps.members)] * k)
                heaps, popped, old, new = rescan(vectors, heaps, drift, centroids)
                change = np.zeros((k, dims + 1), np.int64)
                others = np.flatnonzero((old != new) | fresh)
                counted = np.column_stack([vectors[popped[others]], np.ones(len(others), np.int64)])
                np.add.at(change, new[others], counted)
                if not fresh:
                    np.subtract.at(change, old[others], counted)
                yield _block(batch.column(0).slice(row, 1), raw, heaps, change.ravel().tolist())

    return blocks.mapInArrow(run, schema)


def _total(blocks: DataFrame, column: str, size: int) -> list[int]:
    """Sum, place by place, of an array column with ``size`` places."""
    out = [0] * size
    for place, total in blocks.select(F.posexplode(column)).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(38,0)"))).collect():
        out[place] = int(total)
    return out


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: float = 256.0, seed: int = 2, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster vectors around ``k`` centroids: (key, cluster, distance, cluster_inertia, inertia, centroid) for each vector.

    Components are scaled and rounded down to whole numbers, and all later work is exact. The first centroids are the
    vectors whose keys have the least hash with ``seed``. Each of the ``rounds`` assigns all vectors to the nearest
    centroid (ties to the smaller number) and moves every centroid with members to their mean, rounded down; at the end
    vectors are assigned once more. ``distance`` is squared; the inertias are its sums over the cluster and over all.

    Left out are vectors that are null, have another length than ``dims``, or a null or non-finite component, and those so long
    (about 1.5 thousand million, scaled) that a distance would not fit in 64 bits. Fewer vectors than ``k`` give fewer
    clusters. Rows that repeat a key count as often as they stand; a null key is hashed as an empty one. Other columns are not
    read.
    """
    spark = vectors.sparkSession
    finite = F.forall("x", lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    kept = vectors.select(F.col(key).alias("id"), F.col(vector).alias("x")).where((F.size("x") == dims) & finite)
    length = F.aggregate("x", F.lit(0.0), lambda total, x: total + x.cast("double") * scale * x.cast("double") * scale)
    kept = kept.where(length < LONGEST).select("id", F.transform("x", lambda x: F.floor(x.cast("double") * scale)).alias("v"))

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    start = kept.select(digest.alias("digest"), "v").orderBy("digest", "v").limit(k).collect()
    centroids = np.array([row.v for row in start], np.int64).reshape(len(start), dims)
    k = len(centroids)
    blocks, schema = _blocks(kept, dims)
    members, drift = np.zeros((k, dims + 1), object), np.zeros(k)
    latest = Latest(spark)
    for _ in range(rounds if k else 0):
        blocks = latest.store(_assigned(blocks, schema, centroids, drift))
        members = members + np.array(_total(blocks, "moved", k * (dims + 1)), object).reshape(k, dims + 1)
        moved = np.array([row[:-1] // row[-1] if row[-1] else own for row, own in zip(members, centroids, strict=True)], object).astype(np.int64)
        far = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
        others = np.array([np.delete(far, c).max(initial=0) for c in range(k)])
        drift, centroids = drift + (far + others) * (1 + SLACK), moved
    rows = latest.store(_members(_assigned(blocks, schema, centroids, drift), centroids, kept.schema["id"].dataType.simpleString()))
    sums = {c: int(total) for c, total in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    about = [(c, sums[c], sum(sums.values()), centroids[c].tolist()) for c in sorted(sums)]
    clusters = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    joined = rows.join(F.broadcast(clusters), "cluster")  # one row for each centroid
    return joined.select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def _members(blocks: DataFrame, centroids: np.ndarray, kind: str) -> DataFrame:
    """(id, cluster, distance) of each vector of the assigned ``blocks``."""
    dims = centroids.shape[1]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                vectors, heaps, _ = _read(batch, row, dims)
                cluster = np.empty(len(vectors), np.int32)
                cluster[heaps.members] = heaps.clusters()
                distance = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.record_batch([batch.column(0)[row].values, pa.array(cluster), pa.array(distance)], ["id", "cluster", "distance"])

    return blocks.mapInArrow(unpack, f"id {kind}, cluster int, distance long")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around 40 centroids; each centroid is given by its digest."""
    found = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.withColumn("centroid_sha256", digest).drop("centroid")
