"""Token-id files compressed by grammar, with random access to any document.

Documents are stored in key order, in shards of about a million ids. Each shard is compressed by itself in the
manner of Re-Pair: frequent pairs of neighbouring ids are replaced by new symbols, again and again, until no pair is
frequent. A shard keeps its rules, how many ids each rule expands to, and the remaining sequence, so that a reader
finds the part of the sequence that holds a document and expands only that.

The files are Parquet, one row for each shard, so that Spark's writer commits them and a repeated task replaces its own.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidecount.llm.units import UnitEncoder, _ranges
from tidecount.scratch import fresh_path

#: Ids of a shard, unless a single document is longer.
SHARD_IDS = 1 << 20
#: Pairs that occur less often than this in a shard stay as they are: a rule would save next to nothing.
LEAST_PAIRS = 24
#: Compression ends once a count of the pairs shortens the sequence by less than this share.
LEAST_GAIN = 0.02
#: Rules made from one count of the pairs.
RULES_AT_ONCE = 8192


def compress(ids: np.ndarray, least: int = LEAST_PAIRS, at_once: int = RULES_AT_ONCE) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs: (first new symbol, rules as rows of two symbols, their expansion lengths, sequence)."""
    base = int(ids.max(initial=0)) + 1
    sequence, rules, removed = ids.astype(np.uint32), np.zeros((0, 2), np.int64), len(ids)
    while len(sequence) > 1 and removed > len(sequence) * LEAST_GAIN:
        small = base + len(rules) <= 1 << 16
        bits = np.uint64(32) if not small else np.uint32(16)
        pairs = sequence[:-1].astype(bits.dtype) << bits | sequence[1:]
        ordered = np.sort(pairs)
        edge = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        count = np.diff(np.append(edge, len(ordered)))
        often = np.flatnonzero(count >= least)
        often = often[np.argsort(-count[often], kind="stable")][:at_once]
        best = ordered[edge[often]]
        first, second = _apart(best >> bits, best & (bits.dtype.type(1) << bits) - bits.dtype.type(1))
        if not len(first):
            break
        chosen = first.astype(bits.dtype) << bits | second.astype(bits.dtype)
        size = base + len(rules)
        left, right = np.zeros(size, bool), np.zeros(size, bool)
        left[first], right[second] = True, True
        maybe = np.flatnonzero(left[sequence[:-1]] & right[sequence[1:]])
        rule = np.minimum(np.searchsorted(chosen, pairs[maybe]), len(chosen) - 1)
        hit = chosen[rule] == pairs[maybe]
        at, rule = maybe[hit], rule[hit]
        run = np.append(True, np.diff(at) > 1)  # hits overlap only within a run of one symbol: take every other one
        take = (np.arange(len(at)) - np.flatnonzero(run)[np.cumsum(run) - 1]) % 2 == 0
        at, rule = at[take], rule[take]
        sequence[at] = size + rule
        keep = np.ones(len(sequence), bool)
        keep[at + 1] = False
        sequence, removed = sequence[keep], len(at)
        rules = np.concatenate([rules, np.stack([first, second], axis=1)])
    return base, rules, expansion_lengths(base, rules), sequence


def _apart(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Of pairs in order of preference, those whose occurrences cannot overlap; sorted, as two rows."""
    left, right, out = set(), set(), []
    for a, b in zip(first.tolist(), second.tolist(), strict=True):
        if a not in right and b not in left and (a != b or a not in left and b not in right):
            left.add(a)
            right.add(b)
            out.append((a, b))
    return np.array(sorted(out), np.int64).reshape(-1, 2).T


def expansion_lengths(base: int, rules: np.ndarray) -> np.ndarray:
    """How many ids each rule stands for."""
    out = []
    for a, b in rules.tolist():
        out.append((1 if a < base else out[a - base]) + (1 if b < base else out[b - base]))
    return np.array(out, np.int64)


def expand(symbols: np.ndarray, base: int, rules: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ids that the symbols stand for: each rule is written out once, then copied to where it is used."""
    symbols = symbols.astype(np.int64)
    length, start = np.append(np.ones(base, np.int64), lengths), np.append(np.arange(base), base + np.cumsum(lengths) - lengths)
    table = np.arange(base + int(lengths.sum()))
    for (a, b), at in zip(rules.tolist(), start[base:].tolist(), strict=True):  # a rule uses only earlier ones
        middle, end = at + length[a], at + length[a] + length[b]
        table[at:middle], table[middle:end] = table[start[a] : start[a] + length[a]], table[start[b] : start[b] + length[b]]
    return table[_ranges(start[symbols], length[symbols])]


def decode_range(start: int, end: int, base: int, rules: np.ndarray, lengths: np.ndarray, sequence: np.ndarray) -> np.ndarray:
    """Ids ``start`` to ``end`` of a shard, expanding only the symbols that hold them."""
    size = np.ones(len(sequence), np.int64)
    size[sequence >= base] = lengths[sequence[sequence >= base] - base]
    after = np.cumsum(size)
    first, last = np.searchsorted(after, start, side="right"), np.searchsorted(after, end)
    skipped = int(after[first - 1]) if first else 0
    return expand(sequence[first : last + 1], base, rules, lengths)[start - skipped : end - skipped]


@cache
def _encoder(path: str) -> UnitEncoder:
    """The encoder of this worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return UnitEncoder(lambda units: [x.ids for x in tokenizer.encode_batch_fast([u.decode() for u in units], add_special_tokens=False)])


_SHARD = "task int, before long, keys array<{key}>, sizes array<int>, base int, rules binary, lengths binary, sequence binary"


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, end each with ``end_id``, and write the ids in ascending key order to ``path``.

    A null text counts as empty; null keys come first; rows with equal keys follow each other in the order of their
    texts. An empty table gives files without shards. Other columns are not read. A document stays in one shard.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = _encoder(tokenizer_path), TaskContext.get().partitionId()
        keys, sizes, ids, held, before = [], [], [], 0, 0

        def shard() -> pa.RecordBatch:
            base, rules, lengths, sequence = compress(np.concatenate(ids))
            raw = [x.astype("<u4").tobytes() for x in (rules, lengths, sequence)]
            return pa.record_batch(
                [pa.array([task], pa.int32()), pa.array([before]), pa.array([[k for x in keys for k in x]], pa.list_(kind)), pa.array([np.concatenate(sizes)], pa.list_(pa.int32())), pa.array([base], pa.int32()), *(pa.array([x], pa.binary()) for x in raw)],
                ["task", "before", "keys", "sizes", "base", "rules", "lengths", "sequence"],
            )

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for row, end, found, at in encoder.column(batch.column(1)):
                keys.append(batch.column(0).slice(row, end - row).to_pylist())
                sizes.append(np.diff(at) + 1)
                ids.append(np.insert(found, at[1:], end_id))
                held += len(ids[-1])
                if held >= SHARD_IDS:
                    yield shard()
                    keys, sizes, ids, held, before = [], [], [], 0, before + held
        if held:
            yield shard()

    name = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(run, _SHARD.format(key=name)).write.option("compression", "zstd").parquet(path)


def read_ids(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Read documents back: (key, start, ids), ``start`` being the ids of all documents before it.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included. With ``keys``, only the shards that hold one
    of them are read, and only these documents are expanded.
    """
    shards = spark.read.parquet(path)
    sums = shards.select("task", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("ids")).groupBy("task").agg(F.sum("ids").alias("ids"))
    offsets = sums.select("task", (F.sum("ids").over(Window.orderBy("task")) - F.col("ids")).alias("offset"))  # a row for each task that wrote
    wanted = shards if keys is None else shards.where(F.arrays_overlap("keys", F.array(*[F.lit(k) for k in keys])))
    kind = shards.schema["keys"].dataType.elementType.simpleString()
    only = None if keys is None else set(keys)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in ("task", "before", "base", "rules", "lengths", "sequence")}
                of, sizes = batch.column("keys")[i].values, batch.column("sizes")[i].values.to_numpy()
                rules, lengths, sequence = (np.frombuffer(row[x], "<u4").astype(np.int64) for x in ("rules", "lengths", "sequence"))
                rules, ends = rules.reshape(-1, 2), np.cumsum(sizes, dtype=np.int64)
                if only is None:
                    pick = np.arange(len(sizes))
                    raw = expand(sequence, row["base"], rules, lengths).astype("<u4")
                    ids = [raw[e - n : e].tobytes() for n, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
                else:
                    pick = np.array([j for j, k in enumerate(of.to_pylist()) if k in only], np.int64)
                    ids = [decode_range(e - n, e, row["base"], rules, lengths, sequence).astype("<u4").tobytes() for n, e in zip(sizes[pick].tolist(), ends[pick].tolist(), strict=True)]
                start = row["before"] + ends[pick] - sizes[pick]
                yield pa.record_batch([pa.array(np.full(len(pick), row["task"], np.int32)), of.take(pa.array(pick)), pa.array(start), pa.array(ids, pa.binary())], ["task", "key", "start", "ids"])

    docs = wanted.mapInArrow(run, f"task int, key {kind}, start long, ids binary")
    return docs.join(offsets, "task").select("key", (F.col("start") + F.col("offset")).alias("start"), "ids")


def corpus_file_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as grammar-compressed ids, read the files back and describe what they hold.

    One row per document: its first id's place in the whole corpus, its number of ids and their checksum.
    """
    path = fresh_path(spark, "ids")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer)
    return read_ids(spark, path).select(F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
