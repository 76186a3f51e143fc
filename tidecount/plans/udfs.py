"""Jobs built on user functions: a flat map over lines, and a map with per-task setup.

Both run Python on Arrow batches (``mapInPandas``) with vectorized pandas string methods, never
row by row.
"""

from __future__ import annotations

from contextlib import closing

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tidecount.operators.udf import flat_map_pandas, map_with_setup
from tidecount.plans.common import lines
from tidecount.sources.tables import read_table

# A tag is '#' or '@' followed by a run of ASCII word characters.
TAG_PATTERN = r"([#@])([A-Za-z0-9_]+)"

# Addresses that every task may hold.
MOST_ADDRESSES = 100_000


def line_tags(batch: pd.DataFrame) -> pd.DataFrame:
    """User function: every ``#tag`` and ``@mention`` of each line, zero or more rows per line."""
    found = batch["value"].fillna("").str.findall(TAG_PATTERN)
    exploded = pd.DataFrame({"line_id": batch["line_id"], "found": found}).explode("found").dropna(subset=["found"])
    if exploded.empty:
        return pd.DataFrame({"line_id": pd.Series([], dtype="int64"), "pos": pd.Series([], dtype="int64"),
                             "kind": pd.Series([], dtype="object"), "tag": pd.Series([], dtype="object")})
    exploded["pos"] = exploded.groupby(level=0).cumcount()
    exploded["kind"] = exploded["found"].str[0].map({"#": "hashtag", "@": "mention"})
    exploded["tag"] = exploded["found"].str[1].str.lower()
    return exploded[["line_id", "pos", "kind", "tag"]].reset_index(drop=True)


def user_flat_map(spark: SparkSession, folder: str) -> DataFrame:
    """Hashtags and mentions of every line: ``line_id``, ``pos`` (0-based in the line), ``kind``, ``tag``."""
    feed = lines(spark, folder).select("line_id", "value")
    return flat_map_pandas(feed, line_tags, "line_id bigint, pos bigint, kind string, tag string")


class AddressBook:
    """Finds the source whose address an origin begins with; of several, the one with the longest address.

    Addresses are kept by length, so that a look-up tries one slice of the origin for each length there is.
    """

    def __init__(self, addresses: list[tuple[str, int]]) -> None:
        self.by_length: dict[int, dict[str, int]] = {}
        for address, source in sorted(addresses, reverse=True):  # of equal addresses, the smallest source stays
            self.by_length.setdefault(len(address), {})[address] = source
        self.lengths = sorted(self.by_length, reverse=True)

    def find(self, origin: str) -> tuple[int | None, str]:
        """The source, or None, and what follows its address."""
        for length in self.lengths:
            if (source := self.by_length[length].get(origin[:length])) is not None:
                return source, origin[length:]
        return None, origin

    def close(self) -> None:
        self.by_length.clear()


def trace_batch(book: AddressBook, batch: pd.DataFrame) -> pd.DataFrame:
    """Each line's source by its origin, looked up once for every origin of the batch."""
    codes, origins = pd.factorize(batch["origin"].fillna(""))
    found = [book.find(origin) for origin in origins]
    traced = pd.Series([source for source, _ in found], dtype="Int64").take(codes).reset_index(drop=True)
    places = [place for _, place in found]
    given = batch["source_id"].reset_index(drop=True)
    return pd.DataFrame({"line_id": batch["line_id"].to_numpy(), "source_id": given, "traced_id": traced, "place": pd.Series(places, dtype="object").take(codes).to_numpy(), "agrees": (traced == given).fillna(False).astype(bool)})


def task_setup_map(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each line back to a source by its origin: (line_id, source_id, traced_id, place, agrees).

    Every task builds an index of the sources' addresses once, before its first line. ``place`` is what the origin says beyond
    the address; ``agrees`` is false for lines filed under another source than the one they came from.
    """
    found = read_table(spark, folder, "line_sources").select("uri", "source_id").limit(MOST_ADDRESSES + 1).collect()
    if len(found) > MOST_ADDRESSES:
        raise ValueError(f"more than {MOST_ADDRESSES} addresses; join them by Spark instead")
    addresses = [(row.uri, row.source_id) for row in found]
    feed = lines(spark, folder).select("line_id", "source_id", "origin")
    schema = "line_id bigint, source_id bigint, traced_id bigint, place string, agrees boolean"
    return map_with_setup(feed, lambda: closing(AddressBook(addresses)), trace_batch, schema)
