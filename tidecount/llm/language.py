"""Language identification by a small convolutional network over bytes.

The network slides filters of several widths over a window of bytes, keeps each filter's strongest response, and turns
these into probabilities by a softmax. A filter's response to a window of bytes is a sum of table entries, one for each
byte, so that training and use are plain numpy. Texts are cut into windows of fixed length, all of which count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tidecount.llm.words import text_bytes

#: Bytes in a window; the last one of a text is filled up with zeros.
LENGTH = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  #: of each width
#: Labelled texts to learn from, for each language, and windows taken from each of them.
TEXTS, WINDOWS = 600, 4
PASSES, BATCH, RATE = 6, 64, 0.01

#: Bytes of letters: A-Z, a-z and all of other characters.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class ByteNetwork:
    """Filter tables by width (place, byte, filter), biases, and the layer from responses to languages."""

    languages: list[str]
    tables: list[np.ndarray]
    bias: np.ndarray
    out: np.ndarray

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> ByteNetwork:
        """A network before training."""
        draw = np.random.default_rng(seed)
        tables = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        units = FILTERS * len(WIDTHS)
        return cls(languages, tables, np.zeros(units, np.float32), draw.normal(0, 0.1, (units + 1, len(languages))).astype(np.float32))

    def responses(self, windows: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Each filter's strongest response to each window, after the bias, and where it was if ``places``."""
        top, where = [], []
        at = np.ascontiguousarray(windows.T, dtype=np.intp)  # places first, so that the greatest of a column is quick to find
        for table in self.tables:
            span = len(at) - len(table) + 1
            sums = np.take(table[0], at[:span], axis=0, mode="clip")
            more = np.empty_like(sums)
            for k in range(1, len(table)):
                sums += np.take(table[k], at[k : k + span], axis=0, mode="clip", out=more)
            top.append(sums.max(axis=0))
            if places:
                where.append(sums.argmax(axis=0))
        return np.tanh(np.concatenate(top, axis=1) + self.bias), np.concatenate(where, axis=1) if places else None

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """A row of language probabilities for each window."""
        return _softmax(self.responses(windows)[0] @ self.out[:-1] + self.out[-1])

    def train(self, windows: np.ndarray, labels: np.ndarray, passes: int = PASSES, seed: int = 0) -> None:
        """Fit by gradient descent with step sizes that adapt to each weight (Adam)."""
        draw, step = np.random.default_rng(seed), 0
        weights = [*self.tables, self.bias, self.out]
        mean, square = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for _ in range(passes):
            order = draw.permutation(len(windows))
            for at in range(0, len(order), BATCH):
                rows = order[at : at + BATCH]
                x, y = windows[rows], labels[rows]
                hidden, where = self.responses(x, places=True)
                error = _softmax(hidden @ self.out[:-1] + self.out[-1])
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                below = (error @ self.out[:-1].T) * (1 - hidden**2)
                slopes = [np.zeros_like(w) for w in self.tables]
                for i, slope in enumerate(slopes):
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    for k in range(len(slope)):
                        np.add.at(slope[k], (x[np.arange(len(y))[:, None], where[:, own] + k], np.arange(FILTERS)[None]), below[:, own])
                slopes += [below.sum(axis=0), np.concatenate([hidden.T @ error, error.sum(axis=0, keepdims=True)])]
                step += 1
                for w, g, m, s in zip(weights, slopes, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def cut_windows(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts ``data[at[i]:at[i + 1]]``, lower-cased, and the text of each."""
    size = np.diff(at)
    count = -(-size // LENGTH)
    text = np.repeat(np.arange(len(size)), count)
    filled = np.zeros(int(count.sum()) * LENGTH, np.uint8)
    place = np.arange(len(data)) + np.repeat((np.cumsum(count) - count) * LENGTH - at[:-1], size)
    filled[place] = _LOWER[data]
    return filled.reshape(-1, LENGTH), text


def train_network(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", texts: int = TEXTS) -> ByteNetwork | None:
    """Learn the languages of ``labelled`` from at most ``texts`` texts of each, chosen by the hash of the key.

    Rows with a null text or language teach nothing; without any others there is no network. Of a long text, windows spread
    over its whole length are used.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).where(F.length(text) > 0)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), "key")
    few = rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.octet_length(text).alias("size")).withColumn("n", F.row_number().over(order)).where(F.col("n") <= texts)
    piece = F.array(*[F.substring("text", (F.length("text") * (i / WINDOWS)).cast("int") + 1, LENGTH) for i in range(WINDOWS)])
    chosen = rows.select(F.col(key).alias("key"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(few.select("key", "lang").distinct(), ["key", "lang"])
    sample = chosen.select("lang", F.explode(F.array_distinct(piece)).alias("piece")).where("piece <> ''").orderBy("lang", "piece").toPandas()
    if not len(sample):
        return None
    languages = sorted(sample["lang"].unique())
    pieces = [x.encode()[:LENGTH] for x in sample["piece"]]
    draw = np.random.default_rng(0)
    pieces = [x[: draw.integers(8, LENGTH)] if draw.random() < 0.3 else x for x in pieces]  # short texts occur too
    windows, _ = cut_windows(np.frombuffer(b"".join(pieces), np.uint8), np.append(0, np.cumsum([len(x) for x in pieces])))
    network = ByteNetwork.new(languages)
    network.train(windows, np.searchsorted(languages, sample["lang"].to_numpy(dtype=str)))
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (0 to 1): the language of each whole text.

    A window counts by its letters. The language is the one with the highest mean probability, ties to the first by name.
    A null text, one without letters, and any text if there is no network get ``und`` and score 0. Columns of ``docs`` with
    these two names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            data, at = text_bytes(batch.column(batch.num_columns - 1))
            total = np.zeros((batch.num_rows, len(model.languages)))
            row = 0
            while row < batch.num_rows:
                end = min(max(row + 1, int(np.searchsorted(at, at[row] + (1 << 20), side="right")) - 1), batch.num_rows)
                windows, of = cut_windows(data[at[row] : at[end]], at[row : end + 1] - at[row])
                for i in range(0, len(windows), 64):
                    some = windows[i : i + 64]
                    np.add.at(total, row + of[i : i + 64], model.probabilities(some) * (1e-3 + _LETTER[some].sum(axis=1, keepdims=True)))
                row = end
            best = total.argmax(axis=1)
            score = total[np.arange(len(best)), best] / np.maximum(total.sum(axis=1), 1e-9)
            names = pa.array([model.languages[i] for i in best.tolist()], pa.string())
            yield pa.record_batch([*batch.columns[:-1], names, pa.array(np.minimum(score, 1.0))], names=[*kept, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    kept = docs.columns
    worded = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    if network is None:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    fields = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    given = docs.select(*docs.columns, F.col(text).cast("binary").alias("bytes to read"))
    out = given.mapInArrow(run, fields)
    return out.withColumns({"lang_pred": F.when(worded, F.col("lang_pred")).otherwise("und"), "score": F.when(worded, F.col("score")).otherwise(0.0)})


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the checksum of its key as text."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of those with a label."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = held_out(F.col("doc_id"), 4, 2)
    network = train_network(docs.where(~apart))
    return identify_language(docs.select("doc_id", "text"), network).select("doc_id", apart.alias("held_out"), "lang_pred", "score")
