"""Tokenizing operators: one row per token with its 0-based position in the text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecount.functions.tokens import split_pieces


def explode_tokens(
    df: DataFrame,
    text: str,
    keep: Sequence[str] = (),
    word: str = "word",
    pos: str = "pos",
    keep_empty: bool = False,
) -> DataFrame:
    """One row per token of ``text``: the ``keep`` columns, ``pos`` (bigint) and ``word``.

    Null text yields no rows. ``keep_empty`` keeps the leading empty piece of a regex split
    (see :func:`tidecount.functions.tokens.split_pieces`).
    """
    exploded = df.select(*keep, F.posexplode(split_pieces(F.col(text), keep_empty)).alias("_pos", "_word"))
    return exploded.select(*keep, F.col("_pos").cast("bigint").alias(pos), F.col("_word").alias(word))
