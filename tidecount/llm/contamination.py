"""Benchmark items inside documents, also with other numbers, names and units.

Benchmark and documents are cut into windows of successive words. Besides the words themselves, a window has a template:
numbers, names and units give way to placeholders that tell only their kind. A join by hash finds the windows that a
document shares with an item. Where only templates agree, the values that fill the placeholders are compared: a question
with new values puts the same new value wherever the old one stood, mere likeness does not.

A capitalised word that opens a sentence can be a name or not, so windows with such words have a template for either. A window
with too few words besides its placeholders is stretched until it has enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.llm.words import Words, count_hashes, mix, ngram_hashes, word_chunks

#: Words in a window. A shorter item is one window.
WINDOW = 8
#: Share of an item's windows that a document must hold.
COVERAGE = 0.5
#: Words of a template window that must not be placeholders; a full window with fewer is stretched.
LEAST_WORDS = 5
#: Counters of the filter that keeps other windows out of the join (a power of two): 4 MB, whatever the benchmark.
FILTER = 1 << 20

#: Units of measure and currency, as written after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg ton tons ounce ounces pound pounds ml l liter liters litre litres gallon gallons "
    "second seconds minute minutes hour hours day days week weeks month months year years cent cents dollar dollars euro euros percent degree degrees"
).split()

_EDGE = np.zeros(256, bool)  #: ASCII punctuation, which is cut from both ends of a word
_EDGE[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True
_NUMBER, _NAME, _UNIT, _KINDS = (np.uint64(x) for x in (1, 2, 3, 4))  #: placeholders, below ``_KINDS``

_BASE = 0x9E3779B97F4A7C15  #: of the polynomial that hashes stretched windows


def _unit_hashes() -> np.ndarray:
    column = pa.array([" ".join(UNITS).encode()])
    return np.sort(next(word_chunks(column))[2].hashes())


def bare_words(words: Words, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words without the punctuation around them, the same with placeholders, each word's text, and its first byte and the one after it.

    A number begins with a digit. A name has a capital letter where no sentence begins. Words of punctuation alone vanish.
    """
    raw, start, end = words.raw, words.start.copy(), words.end.copy()
    at = np.arange(len(start))
    while len(at := at[(start[at] < end[at]) & _EDGE[words.data[start[at]]]]):
        start[at] += 1
    at = np.flatnonzero(start < end)
    while len(at := at[(start[at] < end[at]) & _EDGE[words.data[end[at] - 1]]]):
        end[at] -= 1
    stop = np.isin(words.data[words.end - 1], np.frombuffer(b".!?:", np.uint8))
    opens = np.append(True, stop[:-1])[: len(start)]
    opens[words.first[:-1][words.first[:-1] < len(start)]] = True
    opens[1:] |= np.add.reduceat(raw == 0x0A, words.start)[:-1].astype(bool) if len(start) > 1 else False
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    keep = start < end
    start, end, opens, text = start[keep], end[keep], opens[keep], text[keep]
    hashes = Words(words.data, start, end, words.first).hashes()
    template = hashes.copy()
    first = raw[start]
    template[(first >= 65) & (first <= 90) & ~opens] = _NAME
    template[np.isin(hashes, units)] = _UNIT
    template[_DIGIT[first]] = _NUMBER
    return hashes, template, text, start, end


def _whole(words: np.ndarray, at: np.ndarray, n: int, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``n`` words from ``at``, as ``_stretched`` returns them."""
    return at, at, at + n, mix(ngram_hashes(words, n)[at] + np.uint64(2 * n + kind))


def _stretched(template: np.ndarray, text: np.ndarray, at: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The windows of ``n`` words from ``at``, stretched to the right and to the left until ``LEAST_WORDS`` are no placeholders.

    Returns (at, first word, word after the last, hash) of those that stay within their text.
    """
    plain = np.flatnonzero(template >= _KINDS)
    if not len(at) or len(plain) < LEAST_WORDS:
        return at[:0], at[:0], at[:0], template[:0]
    right, left = np.searchsorted(plain, at) + LEAST_WORDS - 1, np.searchsorted(plain, at + n) - LEAST_WORDS
    end, begin = plain[np.minimum(right, len(plain) - 1)] + 1, plain[np.maximum(left, 0)]
    to_right = (right < len(plain)) & (text[end - 1] == text[at])
    to_left = (left >= 0) & (text[begin] == text[at])
    first, last = np.append(at[to_right], begin[to_left]), np.append(end[to_right], at[to_left] + n)
    power, inverse = (np.cumprod(np.append(np.uint64(1), np.full(len(template), x, np.uint64))) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.append(np.uint64(0), np.cumsum(mix(template + np.uint64(1)) * power[:-1]))
    side = np.repeat(np.array([2, 3], np.uint64), [to_right.sum(), to_left.sum()])
    return np.append(at[to_right], at[to_left]), first, last, mix((sums[last] - sums[first]) * inverse[first] + np.uint64(2 * n) + side)


def _window_rows(rows: DataFrame, lengths: range | list[int], allowed: np.ndarray | None = None) -> DataFrame:
    """Windows of each text in ``rows`` (id, text): (id, hash, place, windows, filling, further).

    With ``allowed``, windows of all ``lengths``, but only those that this filter lets through. Without it, windows of the
    greatest length, or the whole text where it is shorter. ``windows`` says how many places a text has for windows of that
    length, ``filling`` what stood where a template window has its placeholders, and ``further`` whether the window is stretched
    or takes words that open a sentence for names.
    """
    sent = None if allowed is None else rows.sparkSession.sparkContext.broadcast(allowed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        units = _unit_hashes()
        for batch in batches:
            for row, end, words in word_chunks(batch.column(1)):
                hashes, template, text, first, _ = bare_words(words, units)
                capital = (words.raw[first] >= 65) & (words.raw[first] <= 90)
                named = np.where(capital & (template >= _KINDS), _NAME, template)
                size = np.bincount(text, minlength=end - row)
                place = np.arange(len(text)) - (np.cumsum(size) - size)[text]
                filled, filled_named, opening = (np.append(0, np.cumsum(x)) for x in (template < _KINDS, named < _KINDS, named != template))
                for n in (n for n in lengths if n <= len(hashes)):
                    starts = len(hashes) - n + 1
                    fits = text[:starts] == text[n - 1 :]
                    if sent is None:
                        fits &= np.minimum(size, max(lengths))[text[:starts]] == n
                    few, few_named = filled[n:] - filled[:-n], filled_named[n:] - filled_named[:-n]
                    opens = fits & (opening[n:] > opening[:-n])
                    found = [(hashes, False, *_whole(hashes, np.flatnonzero(fits), n, 0))]
                    found.append((template, False, *_whole(template, np.flatnonzero(fits & (few > 0) & (few <= n - LEAST_WORDS)), n, 1)))
                    found.append((named, True, *_whole(named, np.flatnonzero(opens & (few_named <= n - LEAST_WORDS)), n, 1)))
                    if n == max(lengths):
                        found.append((template, True, *_stretched(template, text, np.flatnonzero(fits & (few > n - LEAST_WORDS)), n)))
                        found.append((named, True, *_stretched(named, text, np.flatnonzero(opens & (few_named > n - LEAST_WORDS)), n)))
                    for of, further, at, begin, stop, hashed in found:
                        if sent is not None:
                            ok = sent.value[(hashed & np.uint64(FILTER - 1)).view(np.int64)]
                            at, begin, stop, hashed = at[ok], begin[ok], stop[ok], hashed[ok]
                        filling = [hashes[i:j][of[i:j] < _KINDS].view(np.int64) for i, j in zip(begin.tolist(), stop.tolist(), strict=True)]
                        columns = [batch.column(0).take(pa.array(row + text[at])), pa.array(hashed.view(np.int64)), pa.array(place[at]), pa.array(size[text[at]] - n + 1), pa.array(filling, pa.list_(pa.int64())), pa.array(np.full(len(at), further))]
                        yield pa.record_batch(columns, ["id", "hash", "place", "windows", "filling", "further"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, hash long, place long, windows long, filling array<long>, further boolean")


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, key: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """Documents that hold benchmark items: (key, item, coverage, same_words).

    ``coverage`` is the share of the item's windows found in the document in their order, at least the one asked for, and
    ``same_words`` whether the words agree throughout or only the templates do. Items of fewer than ``LEAST_WORDS`` words,
    null or empty texts find nothing. Rows that repeat a key count as one document. Other columns are not read.
    """
    lengths = range(LEAST_WORDS, WINDOW + 1)
    items, texts = (rows.select(F.col(k).alias("id"), F.col(text).cast("binary").alias("text")) for rows, k in ((benchmark, item), (docs, key)))
    windows = _window_rows(items, lengths).checkpoint()
    used = count_hashes(windows.select("hash"), lambda batch: iter([batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)]), FILTER) > 0
    asked = windows.select(F.col("id").alias("item"), "hash", F.col("place").alias("at"), "windows", F.col("filling").alias("old"), F.col("further").alias("asked_further"))
    met = _window_rows(texts, lengths, used).drop("windows").join(asked, "hash")

    swaps = F.explode_outer(F.when(F.size("old") > 0, F.arrays_zip("old", "filling")))
    copy = ["id", "item", "shift"]  # words of a copy stand as far from each other as in the item
    further = (F.col("further") | F.col("asked_further")).cast("int")
    each = met.select("id", "item", (F.col("place") - F.col("at")).alias("shift"), (2 * F.col("at") + further).alias("mark"), further.alias("further"), "windows", swaps.alias("swap"))
    usual = F.when(F.col("further") == 0, F.col("swap.filling"))
    values = each.groupBy(*copy, "swap.old").agg(
        (F.min("swap.filling") != F.max("swap.filling")).alias("differ"), (F.min(usual) != F.max(usual)).alias("usual_differ"), F.collect_set("mark").alias("marks"), F.max("windows").alias("windows")
    )
    # Further windows must agree with all values, the others only among themselves: more windows to find never lose any.
    wrong = F.when(F.col("usual_differ"), F.col("marks")).when(F.col("differ"), F.filter("marks", lambda x: x % 2 == 1))
    copies = values.groupBy(*copy).agg(
        F.array_except(F.flatten(F.collect_list("marks")), F.flatten(F.collect_list(wrong))).alias("marks"),
        F.array_distinct(F.flatten(F.collect_list(F.when(F.col("old").isNull(), F.col("marks"))))).alias("same"),
        F.max("windows").alias("windows"),
    )

    def places(marks: str) -> Column:
        return F.size(F.array_distinct(F.transform(F.flatten(F.collect_set(marks)), lambda x: F.shiftright(x, 1))))

    found = copies.groupBy("id", "item").agg(places("marks").alias("found"), places("same").alias("same"), F.max("windows").alias("windows"))
    share = F.col("found") / F.col("windows")
    return found.where(share >= coverage).select(F.col("id").alias(key), F.col("item").alias(item), share.alias("coverage"), (F.col("same") == F.col("found")).alias("same_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other values."""
    return find_contamination(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
