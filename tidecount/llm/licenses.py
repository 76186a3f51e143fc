"""License notices inside documents.

Each template's fingerprints (hashes of a few successive words, thinned by winnowing) stand in an inverted index. A
document's own fingerprints pick the templates and the place to look at; there the words of both are aligned within a
band, which tolerates words that were changed, added or left out, and tells how much of the template is present and where.
Words that tell versions and variants apart are marked in the templates and can't be left out.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecount.llm.contamination import bare_words
from tidecount.llm.license_texts import NOTICES
from tidecount.llm.words import Words, ngram_hashes, word_chunks

#: Words in a fingerprint, and successive fingerprints of which the least is kept.
GRAM, WINNOW = 3, 2
#: Words that may be added or left out before an alignment leaves its band: so many, or a tenth of a longer template.
BAND = 8
#: Share of the template's words that a notice must have.
COVERAGE = 0.8

#: What a word counts for in an alignment if the notice must have it: more than all words without a mark.
MUST = 1 << 20


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Places of the fingerprints kept: the least of each ``WINNOW`` successive ones."""
    if len(hashes) < WINNOW:
        return np.arange(len(hashes))
    views = np.lib.stride_tricks.sliding_window_view(hashes, WINNOW)
    return np.unique(views.argmin(axis=1) + np.arange(len(views)))


def notice_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first byte and the byte after each word without the punctuation around it.

    A word also ends at a full stop between a digit and a letter, so that a version is read where the next space is missing.
    """
    hashes, _, text, start, end = bare_words(words, np.zeros(0, np.uint64))
    data = words.data
    stops = np.flatnonzero(data[1:-1] == ord(".")) + 1
    stops = stops[(data[stops - 1] >= 48) & (data[stops - 1] <= 57) & (data[stops + 1] >= 97) & (data[stops + 1] <= 122)]
    at = np.searchsorted(start, stops, side="right") - 1
    inside = at >= 0
    inside[inside] = stops[inside] < end[at[inside]]
    at, first = np.unique(at[inside], return_index=True)
    end[at] = stops[inside][first]
    hashes[at] = Words(data, start[at], end[at], words.first).hashes()
    return hashes, text, start, end


def align(template: np.ndarray, weights: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """Align ``template`` with ``words`` around ``words[shift]``: (weight in common, first word, word after the last).

    The heaviest common subsequence within ``band`` words on either side of the diagonal; of equal ones, the shortest span.
    """
    width = 2 * band + 1
    best = [(0, 0, 0)] * (width + 1)  # (weight in common, start, minus the end) by place in the band
    first = max(0, shift - band)
    words = words[first : max(0, shift + len(template) + band)].tolist()
    shift -= first
    for i, (word, weight) in enumerate(zip(template.tolist(), weights.tolist(), strict=True)):
        row = [(0, 0, 0)] * (width + 1)
        left = (0, 0, 0)
        for j in range(width):
            at = i + shift + j - band
            choice = max(best[j + 1], left)
            if 0 <= at < len(words) and words[at] == word:
                n, start, _ = best[j]
                choice = max(choice, (n + weight, start if n else at, -(at + 1)))
            row[j] = left = choice
        best = row
    n, start, end = max(best)
    return n, first + start, first - end


def find_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None, coverage: float = COVERAGE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices in whole texts: (key, license, coverage, start, end, notice).

    ``start`` and ``end`` are places in the text in UTF-8 bytes, ``coverage`` the share of the template's words that stand
    there in order. Of notices that overlap in a text, the one with the most words in common stays, then the higher coverage.
    Null and empty texts have none, repeated rows give repeated results, and other columns are not read. A license can have
    several templates, of three words at least. A template's words that are marked with ``=`` must stand in the notice.
    """
    given = NOTICES if templates is None else templates
    names, notices = zip(*((x, notice) for x, of in given.items() for notice in ([of] if isinstance(of, str) else of)), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, _, known = next(word_chunks(pa.array([x.encode() for x in notices], pa.binary()), 1 << 40))
        hashes, of, start, _ = notice_words(known)
        weight = np.where((start > 0) & (known.data[start - 1] == ord("=")), MUST + 1, 1)
        wanted, weights = ([x[of == i] for i in range(len(names))] for x in (hashes, weight))
        must = [own[x > 1] for own, x in zip(wanted, weights, strict=True)]
        bands, least, index = [max(BAND, len(own) // 10) for own in wanted], [], defaultdict(list)
        for i, own in enumerate(wanted):
            if len(own) < GRAM:
                raise ValueError(f"the template {names[i]!r} has fewer than {GRAM} words")
            grams = ngram_hashes(own, GRAM)
            kept = winnow(grams).tolist()
            least.append(max(1, len(kept) // 20))  # a long template has more than a few fingerprints where it stands
            for at in kept:
                index[int(grams[at])].append((i, at))
        fingerprints = np.sort(np.array(list(index), np.uint64))
        for batch in batches:
            for row, _, words in word_chunks(batch.column(1)):
                hashes, text_of, start, end = notice_words(words)
                grams = ngram_hashes(hashes, GRAM)
                hits = np.flatnonzero(fingerprints[np.minimum(np.searchsorted(fingerprints, grams), len(fingerprints) - 1)] == grams)
                looks = Counter((int(text_of[at]), i, (at - place) // bands[i]) for at in hits.tolist() for i, place in index[int(grams[at])])
                found = []
                for t, i, block in sorted(looks):
                    if sum(looks[t, i, block + x] for x in (-1, 0, 1)) < least[i]:
                        continue
                    low, high = np.searchsorted(text_of, [t, t + 1])
                    band, shift = bands[i], block * bands[i] + bands[i] // 2
                    if not np.isin(must[i], hashes[max(low, shift - band) : min(high, max(0, shift + len(wanted[i]) + band))]).all():
                        continue
                    n, a, b = align(wanted[i], weights[i], hashes[low:high], shift - low, band)
                    marked, n = divmod(n, MUST)
                    if marked == len(must[i]) and n >= coverage * len(wanted[i]):
                        found.append((t, -n, -n / len(wanted[i]), int(low + a), int(low + b), i))
                out, taken = [], defaultdict(list)
                for t, n, share, a, b, i in sorted(found):
                    if all(b <= x or y <= a for x, y in taken[t]):
                        taken[t].append((a, b))
                        origin = int(words.edge[t])
                        out.append((row + t, names[i], -share, int(start[a]) - origin, int(end[b - 1]) - origin, words.raw[start[a] : end[b - 1]].tobytes().decode()))
                if out:
                    rows, *rest = zip(*out, strict=True)
                    yield pa.record_batch([batch.column(0).take(pa.array(rows)), *(pa.array(x) for x in rest)], ["key", "license", "coverage", "start", "end", "notice"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("binary").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, license string, coverage double, start long, end long, notice string").withColumnRenamed("key", key)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
