"""Documents linked by the Jaccard similarity of their word n-gram sets.

The overlap of two documents is an entry of the product of the sparse document-by-n-gram matrix with its transpose.
Only a block of columns is multiplied: those of each document's rarest n-grams, so many that two similar documents
must share some. The product's entries are accumulated over that block, pairs are dropped whose sizes or entries rule
out the similarity, and the exact overlap decides on the rest.

Work stays in proportion to the input in groups of near copies. Equal texts are one row of the matrix. Then each row is
first compared with one partner, and the components found that way are left out of the product: a link within a component
adds nothing to it. Where an n-gram still joins many components, its documents are mostly edited versions of its partner.
They are told apart by their edits: the n-grams that only one of the document and the partner has, which few others share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.llm.components import connected_components
from tidecount.llm.storage import stored
from tidecount.llm.words import count_hashes, mix, ngram_hashes, word_chunks

#: Least and most counters of the n-gram frequency table (powers of two), one byte each. Within these there is one for each n-gram.
COUNTERS = (1 << 20, 1 << 25)
#: An n-gram joins many components if it has more documents than this outside of its partner's.
MANY = 16
#: Documents whose Jaccard distance to the partner is at most this have all their links near the partner.
NEAR = 0.5
#: Most marks in the filter of documents to compare (a power of two): 16 MB.
MOST_MARKS = 1 << 24


def _row_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (row, hashes of its words, its sorted set of n-grams); fewer than ``n`` words are one n-gram."""
    for row, end, words in word_chunks(column):
        hashes = words.hashes()
        for i in range(end - row):
            own = hashes[words.first[i] : words.first[i + 1]]
            yield row + i, own, np.unique(ngram_hashes(own, min(n, len(own)))) if len(own) else own


def ngram_frequencies(docs: DataFrame, n: int) -> np.ndarray:
    """How many n-grams fall on each counter, up to 255: an upper bound of an n-gram's number of documents.

    The number of counters, a power of two, follows the size of the texts. It changes which n-grams are taken for rare, and
    so the time the join takes, but no result.
    """
    grams = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    counters = min(COUNTERS[1], max(COUNTERS[0], 1 << int(grams).bit_length()))
    size, schema = min(counters, 1 << 16), "part int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint8)
        for batch in batches:
            for found in _several(own for _, _, own in _row_sets(batch.column(0), n)):
                at, more = np.unique(found & np.uint64(counters - 1), return_counts=True)
                at = at.view(np.int64)
                counts[at] = np.minimum(counts[at] + more, 255)
        for part, own in enumerate(counts.reshape(-1, size)):
            if own.any():
                yield pa.record_batch([pa.array([part], pa.int32()), pa.array([own.tobytes()], pa.binary())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = np.frombuffer(counts.as_buffer(), np.uint8)
                total[part] = np.minimum(total[part] + own.astype(np.uint16), 255).astype(np.uint8) if part in total else own.copy()
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["part", "counts"])

    out = np.zeros((counters // size, size), np.uint8)
    for part, counts in docs.select(F.col("text").cast("binary")).mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).toLocalIterator():
        out[part] = np.frombuffer(counts, np.uint8)
    return out.ravel()


def _several(sets: Iterator[np.ndarray], least: int = 1 << 18) -> Iterator[np.ndarray]:
    """The same hashes in fewer, longer arrays."""
    held, size = [], 0
    for own in sets:
        held.append(own)
        size += len(own)
        if size >= least:
            yield np.concatenate(held)
            held, size = [], 0
    if size:
        yield np.concatenate(held)


def _sets(docs: DataFrame, n: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(id, same, size, rare): a hash of the words, the size of the set and its rarest n-grams, for each row with words."""
    order = docs.sparkSession.sparkContext.broadcast(frequencies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, same, size, rare = [], [], [], []
            for row, words, grams in _row_sets(batch.column(1), n):
                if len(grams):
                    rows.append(row)
                    same.append(_sequence_hash(words).tobytes())
                    size.append(len(grams))
                    needed = -(-percent * len(grams) // 100)
                    first = len(grams) - needed + 1  # so many that no similar document lacks them all
                    by_count = np.argsort(order.value[(grams & np.uint64(len(frequencies) - 1)).view(np.int64)], kind="stable")
                    rare.append(grams[by_count[:first]].view(np.int64))
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(same, pa.binary()), pa.array(size, pa.int32()), pa.array(rare, pa.list_(pa.int64()))], ["id", "same", "size", "rare"])

    return docs.select("id", F.col("text").cast("binary")).mapInArrow(run, "id long, same binary, size int, rare array<long>")


def _sequence_hash(words: np.ndarray) -> np.ndarray:
    """128 bits that tell word sequences apart."""
    place = np.arange(1, len(words) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return np.array([np.add.reduce(mix(words ^ place)), np.add.reduce(mix(words + place * np.uint64(3)))], np.uint64)


def _with_sets(pairs: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """The ``pairs`` (a, b) with their whole n-gram sets (of_a, of_b).

    Sets are made only of documents that a table of at most ``MOST_MARKS`` marks lets through, so that texts need not move.
    """
    used = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    marks = min(MOST_MARKS, 1 << (8 * used.count() + 1024).bit_length())
    marked = count_hashes(used, lambda batch: iter([_place(batch.column(0))]), marks) > 0
    sent = docs.sparkSession.sparkContext.broadcast(marked)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(sent.value[(_place(batch.column(0)) & np.uint64(marks - 1)).view(np.int64)]))
            rows, sets = [], []
            for row, _, grams in _row_sets(batch.column(1), n):
                rows.append(row)
                sets.append(grams.view(np.int64))
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(sets, pa.list_(pa.int64()))], ["id", "grams"])

    sets = stored(docs.select("id", F.col("text").cast("binary")).mapInArrow(run, "id long, grams array<long>"))
    left, right = (sets.select(F.col("id").alias(x), F.col("grams").alias(f"of_{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b")


def _overlaps(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the ``pairs`` (a, b) whose whole n-gram sets are similar enough."""
    both = _with_sets(pairs, docs, n).withColumn("shared", F.size(F.array_intersect("of_a", "of_b")))
    return both.where(100 * F.col("shared") >= percent * (F.size("of_a") + F.size("of_b") - F.col("shared"))).select("a", "b")


def _edits(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """How documents ``a``, of component ``c``, differ from their partners ``b``: (a, b, c, linked, distance, edits, few, most).

    ``edits`` are the n-grams that only one of the two has, the document's own first. With E and F the edits of two documents
    x and y, the two differ in |E| + |F| - 2 |E and F| n-grams, and they link if that is at most (|x| + |y|) * (100 - percent) /
    (100 + percent). If x isn't linked to the partner, |E| alone is above that bound for x and the partner. So y can only link
    to x if they share more than half of F, give or take the difference in size: one of the first ``few`` edits of y is then
    among the first ``most`` of x.
    """
    both = _with_sets(pairs, docs, n).select("a", "b", "c", F.size("of_a").alias("size"), F.size("of_b").alias("partner"), *(F.array_sort(F.array_except(x, y)).alias(z) for x, y, z in (("of_a", "of_b", "own"), ("of_b", "of_a", "gone"))))
    both = both.select("a", "b", "c", "size", "partner", F.concat("own", "gone").alias("edits"), (F.size("own") + F.size("gone")).alias("e"))
    up, down = 100 + percent, 100 - percent
    excess = up * F.col("e") - down * (F.col("size") + F.col("partner"))
    few = F.col("e") - F.floor((up * F.col("e") + down * (F.col("partner") - F.col("size"))) / (2 * up))
    union = (F.col("size") + F.col("partner") + F.col("e")) / 2
    return both.select("a", "b", "c", (excess <= 0).alias("linked"), (F.col("e") / union).alias("distance"), "edits", few.cast("int").alias("few"), (F.col("e") + 1 - F.ceil(excess / (2 * up))).cast("int").alias("most"))


def _place(ids: pa.Array) -> np.ndarray:
    return mix(ids.to_numpy(zero_copy_only=False).view(np.uint64))


def ngram_components(docs: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Components of documents linked by word n-gram similarity: one row (key, n_shingles, component_id) for each key.

    Two documents link when the intersection of their sets of distinct ``n``-word sequences is at least ``percent``
    hundredths of the union. Fewer than ``n`` words are one sequence. A text without words, or null, has an empty set and
    links with nothing. ``component_id`` is the smallest key that links reach. Keys are whole numbers; rows without a
    key are left out, and of rows with the same key the one with the greatest text counts. Other columns are not read.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    if not docs.groupBy("id").count().where("count > 1").isEmpty():
        docs = docs.groupBy("id").agg(F.max("text").alias("text"))
    rows = stored(_sets(docs, n, percent, ngram_frequencies(docs, n)))
    alike = rows.groupBy("same").agg(F.min("id").alias("first"))
    copies = rows.select("id", "same", "size").join(alike, "same").select("id", "size", "first").checkpoint()
    singles = copies.where("id = first").select("id")
    sizes = rows.select("id", "size", F.size("rare").alias("own"))
    columns = rows.join(singles, "id", "left_semi").select("id", F.explode("rare").alias("gram"))
    several = columns.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    columns = stored(columns.join(several, "gram"))  # an n-gram of one document adds nothing to the product

    # Of the documents that share an n-gram, the partner is the one with the fewest n-grams of its own: copies lie around it.
    alone = columns.groupBy("id").count().join(sizes, "id").select("id", "size", F.col("count").alias("k"), (F.col("own") - F.col("count")).alias("own"))
    columns = columns.join(alone, "id")
    partner = columns.groupBy("gram").agg(F.min(F.struct("own", "id"))["id"].alias("p"))
    columns = stored(columns.drop("own").join(partner, "gram"))
    needed = F.ceil(F.col("size") * percent / 100)
    likely = F.ceil(2 * F.col("size") * percent / (100 + percent)) - needed + 1
    first = columns.where("p <> id").groupBy("id", "p", "size").count().where(F.col("count") >= likely).groupBy("id").agg(F.max_by("p", F.struct("count", "p")).alias("p"))
    links = _overlaps(first.select(F.col("id").alias("a"), F.col("p").alias("b")).checkpoint(), docs, n, percent).checkpoint()

    found = connected_components(links)
    columns = columns.join(found, "id", "left").select("gram", "id", "size", "k", F.coalesce("component", "id").alias("c"), "p")
    columns = stored(columns.join(found.select(F.col("id").alias("p"), F.col("component").alias("pc")), "p", "left").withColumn("pc", F.coalesce("pc", "p")))

    # Around a partner, documents are compared by their edits. By the triangle inequality, what links to a near one is in reach.
    many = columns.where("c <> pc").groupBy("gram").agg(F.count("*").alias("o")).where(F.col("o") > MANY).select("gram")
    pairs = columns.where("id <> p").join(many, "gram", "left_semi").select(F.col("id").alias("a"), F.col("p").alias("b"), "c").distinct()
    pairs = stored(pairs)
    edits = stored(_edits(pairs, docs, n, percent))
    reach = edits.where(F.col("distance") <= NEAR + 1 - percent / 100 + 1e-9)
    some = reach.select("b", "a", "c", F.explode(F.slice("edits", F.lit(1), F.col("few"))).alias("gram"))
    all_ = reach.where("NOT linked").select("b", F.col("a").alias("o"), F.col("c").alias("oc"), F.explode(F.slice("edits", F.lit(1), F.col("most"))).alias("gram"))
    edited = some.join(all_, ["b", "gram"]).where("c <> oc").select(F.least("a", "o").alias("a"), F.greatest("a", "o").alias("b")).distinct()
    links = links.union(edits.where("linked").select("a", "b"))

    done = edits.where(F.col("distance") <= NEAR).select(F.col("a").alias("id"), F.col("b").alias("p")).union(pairs.select(F.col("b").alias("id"), F.col("b").alias("p")).distinct())
    few = columns.join(many, "gram", "left_anti")
    columns = stored(few.unionByName(columns.join(many, "gram", "left_semi").join(done, ["id", "p"], "left_anti").select(*few.columns)))
    others = columns.where("c <> pc").select("gram", F.col("id").alias("o"), F.col("size").alias("o_size"), F.col("k").alias("o_k"), F.col("c").alias("oc"))

    def possible(shared: Column) -> Column:
        """Whether sizes allow the similarity: beyond its rarest n-grams, the larger document has ``needed - 1`` more to share."""
        larger, overlap = F.greatest("size", "o_size"), F.ceil((F.col("size") + F.col("o_size")) * percent / (100 + percent))
        return (F.least("size", "o_size") * 100 >= percent * larger) & (shared + F.ceil(larger * percent / 100) - 1 >= overlap)

    apart = (F.col("c") != F.col("oc")) & ((F.col("c") == F.col("pc")) | (F.col("id") < F.col("o")))
    product = columns.join(others, "gram").where(apart & possible(F.least("k", "o_k")))
    entries = product.groupBy(F.least("id", "o").alias("a"), F.greatest("id", "o").alias("b"), F.least("size", "o_size").alias("size"), F.greatest("size", "o_size").alias("o_size")).count()
    more = _overlaps(entries.where(possible(F.col("count"))).select("a", "b").union(edited).distinct().checkpoint(), docs, n, percent)

    groups = connected_components(links.union(more))
    named = copies.join(groups.withColumnRenamed("id", "first"), "first", "left").select("id", F.col("size").cast("long").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    return docs.select("id").join(named, "id", "left").select(F.col("id").alias(key), F.coalesce("n_shingles", F.lit(0).cast("long")).alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def shingle_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word sequences."""
    return ngram_components(spark.read.parquet(f"{folder}/documents.parquet"), n=3, percent=90)
