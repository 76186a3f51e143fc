"""Log-probability of texts under a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times its share within the class. Classes follow from
a word's last letters, so that unseen words have one too. The class is predicted by a softmax over hashed n-gram and skip
features. Every task follows the gradient over its own part of the corpus, and their weights are mixed, each row of the
table by how often the tasks met it. Word counts cover the whole training corpus: common words, of which there can be only
so many, travel to the tasks, and all others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.llm.language import held_out
from tidecount.llm.words import Words, mix, word_chunks

#: Groups of word classes, and classes in a group; class 0 holds only the end of a text.
SIDE = 8
CLASSES = SIDE * SIDE
#: Rows of the weight table (a power of two): 2.4 MB of weights, whatever the corpus.
ROWS = 1 << 13
#: Tokens in a gradient step, and its size.
BATCH, RATE = 8192, 0.5
#: A word is common if it makes up one in so many training tokens; there can't be more common words than that.
COMMON = 1 << 20
#: Distinct words that a task counts before it passes the counts on.
HELD = 1 << 20

_END = np.uint64(0x5851F42D4C957F2D)  #: stands for the end of a text, and for what precedes its first word
_SALTS = np.arange(1, 8, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)


@dataclass
class Tokens:
    """Tokens of a run of texts, each text with its end: hash and class of each, and where each text begins."""

    hashes: np.ndarray
    classes: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, words: Words) -> Tokens:
        """Tokens of these words; the class comes from the last two bytes of a word."""
        last = words.data[words.end - 1].astype(np.uint64) | np.where(words.end - words.start > 1, words.data[words.end - 2], 0).astype(np.uint64) << np.uint64(8)
        classes = (mix(last + np.uint64(1)) % np.uint64(CLASSES - 1) + np.uint64(1)).astype(np.uint8)
        ends = words.first[1:]
        return cls(np.insert(words.hashes(), ends, _END), np.insert(classes, ends, 0), words.first + np.arange(len(words.first)))

    def features(self) -> np.ndarray:
        """Rows of the weight table that speak for each token: a row of the result for each kind of feature."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

        def back(values: np.ndarray, n: int, start: int) -> np.ndarray:
            out = np.full(len(values), start, values.dtype)
            out[n:] = np.where(text[n:] == text[:-n], values[:-n], start) if len(values) > n else out[n:]
            return out

        word = [back(self.hashes, n, _END) for n in (1, 2)]
        kind = [back(self.classes, n, 0).astype(np.uint64) for n in (1, 2, 3, 4)]
        found = [word[0], word[1], word[0] * np.uint64(3) + word[1], kind[0] * np.uint64(CLASSES) + kind[1], kind[2], kind[3]]
        return np.stack([(mix(x + salt) & np.uint64(ROWS - 1)).astype(np.int64) for x, salt in zip(found, _SALTS, strict=False)])


class ClassModel:
    """Probabilities of classes: a softmax over ``SIDE`` groups, and one over the ``SIDE`` classes of each group.

    ``weights`` has ``SIDE + 1`` lines for each row of a feature: its say on the group, and on the classes of each group.
    """

    def __init__(self, mass: np.ndarray, weights: np.ndarray | None = None) -> None:
        share = (mass / mass.sum()).reshape(SIDE, SIDE)
        groups = share.sum(axis=1, keepdims=True)
        self.prior = np.log(np.concatenate([groups.T, share / groups])).astype(np.float32)
        self.weights = np.zeros((ROWS * (SIDE + 1), SIDE), np.float32) if weights is None else weights
        self.pace, self.met = np.zeros(len(self.weights)), np.zeros(len(self.weights))

    def _choice(self, lines: np.ndarray, prior: np.ndarray) -> np.ndarray:
        """Log-probabilities of the ``SIDE`` choices (rows) for each token, whose features are on these ``lines``."""
        total = np.take(self.weights, lines[0], axis=0, mode="clip")
        for own in lines[1:]:
            total += np.take(self.weights, own, axis=0, mode="clip")
        total = np.ascontiguousarray((total + prior).T)
        total -= total.max(axis=0)
        total -= np.log(np.exp(total).sum(axis=0))
        return total

    def score(self, tokens: Tokens, learn: bool = False) -> np.ndarray:
        """Natural logarithm of each class's probability; with ``learn``, follow the gradient after each batch."""
        features, out = tokens.features() * (SIDE + 1), np.empty(len(tokens.classes))
        for at in range(0, len(out), BATCH):
            group, member = np.divmod(tokens.classes[at : at + BATCH].astype(np.int64), SIDE)
            rows, each = features[:, at : at + BATCH], np.arange(len(group))
            levels = [(rows, np.zeros_like(group), group), (rows + group + 1, group + 1, member)]
            chances = [self._choice(lines, self.prior[of]) for lines, of, _ in levels]
            out[at : at + BATCH] = chances[0][group, each] + chances[1][member, each]
            for (lines, _, truth), chance in zip(levels, chances if learn else [], strict=learn):
                slope = np.exp(chance)
                slope[truth, each] -= 1
                self._step(lines, slope)
        return out

    def _step(self, lines: np.ndarray, slope: np.ndarray) -> None:
        """Step against the slope, by less on lines that have seen more of it."""
        steep, slope = (slope * slope).sum(axis=0).astype(np.float64), np.ascontiguousarray(slope.T)
        flat, once, side = self.weights.reshape(-1), np.ones(slope.shape[0]), np.arange(SIDE)
        for own in lines:
            times = np.bincount(own)[own]
            np.add.at(self.pace, own, times * steep)
            np.add.at(self.met, own, once)
            step = slope * (-RATE / np.sqrt(1 + self.pace[own])).astype(np.float32)[:, None]
            np.add.at(flat, (own[:, None] * SIDE + side).ravel(), step.ravel())


def count_words(texts: DataFrame) -> DataFrame:
    """(hash, class, n) for each distinct token of the binary column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> tuple[np.ndarray, ...]:
            hashes, classes, n = (np.concatenate(x) for x in zip(*held, strict=True))
            found, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            return found, classes[first], np.bincount(which, n).astype(np.int64)

        def rows(found: np.ndarray, classes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(found.view(np.int64)), pa.array(classes.astype(np.int32)), pa.array(n)], ["hash", "class", "n"])

        for batch in batches:
            for _, _, words in word_chunks(batch.column(0)):
                tokens = Tokens.of(words)
                held.append((tokens.hashes, tokens.classes, np.ones(len(tokens.hashes))))
                if sum(len(x[0]) for x in held) > 2 * HELD:
                    held = [merged()]
                    if len(held[0][0]) > HELD:
                        yield rows(*held.pop())
        if held:
            yield rows(*merged())

    parts = texts.select("text").mapInArrow(run, "hash long, class int, n long")
    return parts.groupBy("hash").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


def train_weights(texts: DataFrame, mass: np.ndarray, rounds: int = 1) -> np.ndarray:
    """The weights after ``rounds`` passes over the binary column ``text``, the tasks' weights being mixed after each.

    ``mass`` is the weight of each class before any feature speaks.
    """
    weights = ClassModel(mass).weights
    size = len(weights) // 64

    def encode(parts: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        own, met = ([x[i].tobytes() for x in parts.values()] for i in (0, 1))
        return pa.record_batch([pa.array(list(parts), pa.int32()), pa.array(own, pa.binary()), pa.array(met, pa.binary())], ["part", "weights", "met"])

    def blend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, own, met in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own, met = np.frombuffer(own, np.float32).reshape(size, SIDE), np.frombuffer(met)
                before, n = total.get(part, (np.zeros_like(own), np.zeros(size)))
                share = (met / np.maximum(met + n, 1)).astype(np.float32)[:, None]
                total[part] = before + (own - before) * share, n + met
        yield encode(total)

    for _ in range(rounds):
        sent = texts.sparkSession.sparkContext.broadcast(weights)

        def follow(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            model = ClassModel(mass, sent.value.copy())
            for batch in batches:
                for _, _, words in word_chunks(batch.column(0)):
                    model.score(Tokens.of(words), learn=True)
            if model.met.any():
                yield encode({i: (model.weights[i * size : (i + 1) * size], model.met[i * size : (i + 1) * size]) for i in range(64)})

        schema = "part int, weights binary, met binary"
        weights = weights.copy()
        for part, own in texts.select("text").mapInArrow(follow, schema).repartition("part").mapInArrow(blend, schema).select("part", "weights").collect():
            weights[part * size : (part + 1) * size] = np.frombuffer(own, np.float32).reshape(size, SIDE)  # one table in all
    return weights


def score_texts(docs: DataFrame, learns: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every whole text, learning from the rows where ``learns`` holds.

    One row (key, n_tokens, n_known, train_tokens, base_score, score) for each distinct key and text. ``base_score`` is the
    log10 probability under smoothed word counts alone, ``score`` that of the model; ``n_known`` tokens were seen in training.
    A null text counts as empty and has only its end. Without training rows every word is unseen. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text"), F.coalesce(learns, F.lit(False)).alias("learns"))
    taught = rows.where("learns")
    counts = count_words(taught).checkpoint()
    mass, kinds = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, n, v in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect():  # a row for each class
        mass[c], kinds[c] = n, v
    tokens, distinct = int(mass.sum()), int(kinds.sum())
    within = mass + 0.5 * (kinds + 1)  # each class has a share for unseen words
    common = counts.where(F.col("n") * COMMON >= tokens).select("hash", "n").toPandas()  # COMMON rows at most
    order = np.argsort(common["hash"].to_numpy().view(np.uint64))
    sent = spark.sparkContext.broadcast((train_weights(taught, within), common["hash"].to_numpy().view(np.uint64)[order], common["n"].to_numpy()[order]))
    names = ["key", "of", "hash", "main", "n_tokens", "n_known", "counts", "classes"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known, often = sent.value
        known, often, model = np.append(known, np.uint64(2**64 - 1)), np.append(often, 0), ClassModel(within, weights)
        for batch in batches:
            for row, end, words in word_chunks(batch.column(1)):
                said = Tokens.of(words)
                n = end - row
                text_of = np.repeat(np.arange(n), np.diff(said.first))
                classes = model.score(said) / np.log(10) - np.log10(within)[said.classes]
                place = np.searchsorted(known, said.hashes)
                found = (known[place] == said.hashes) & (often[place] > 0)
                of = np.add.reduceat(mix(said.hashes + np.arange(len(text_of), dtype=np.uint64) - said.first[text_of].astype(np.uint64)), said.first[:-1])
                rare = np.flatnonzero(~found)
                pair = np.lexsort((said.hashes[rare], text_of[rare]))
                rare = rare[pair]
                new = np.flatnonzero(np.append(True, (np.diff(text_of[rare]) != 0) | (said.hashes[rare][1:] != said.hashes[rare][:-1]))[: len(rare)])
                times = np.diff(np.append(new, len(rare)))
                rare = rare[new]
                texts = np.append(np.arange(n), text_of[rare])
                zeros = np.zeros(len(rare))
                columns = [
                    batch.column(0).take(pa.array(row + texts)),
                    of[texts].view(np.int64),
                    np.append(mix(of), said.hashes[rare]).view(np.int64),
                    np.append(np.ones(n, bool), zeros.astype(bool)),
                    np.append(np.diff(said.first), times),
                    np.append(np.bincount(text_of, found, n), zeros).astype(np.int64),
                    np.append(np.bincount(text_of, np.where(found, np.log10(often[place] + 0.5), 0), n), zeros),
                    np.append(np.bincount(text_of, classes, n), zeros),
                ]
                yield pa.record_batch([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], names)

    kind = docs.schema[key].dataType.simpleString()
    parts = rows.select("key", "text").mapInArrow(run, f"key {kind}, of long, hash long, main boolean, n_tokens long, n_known long, counts double, classes double")
    joined = parts.join(counts.where(F.col("n") * COMMON < tokens).select("hash", "n"), "hash", "left")
    rare = F.when(~F.col("main"), F.col("n_tokens")).otherwise(0)
    total = joined.groupBy("key", "of").agg(
        F.sum(F.col("main").cast("long")).alias("copies"),
        F.sum(F.when(F.col("main"), F.col("n_tokens"))).alias("n_tokens"),
        F.sum(F.when(F.col("n").isNotNull() | F.col("main"), F.col("n_known") + rare).otherwise(0)).alias("n_known"),
        F.sum(F.col("counts") + rare * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("counts"),
        F.sum("classes").alias("classes"),
    )
    each = {c: F.col(c) / F.col("copies") for c in ("n_tokens", "n_known", "counts", "classes")}
    whole = float(np.log10(tokens + 0.5 * (distinct + 1)))
    return total.select(
        F.col("key").alias(key),
        each["n_tokens"].cast("long").alias("n_tokens"),
        each["n_known"].cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (each["counts"] - each["n_tokens"] * whole).alias("base_score"),
        (each["counts"] + each["classes"]).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents, learnt from four fifths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = held_out(F.col("doc_id"), 5, 1)
    return score_texts(docs, ~apart).select("doc_id", apart.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
