"""Text forms of count records.

``pair`` and ``named`` are written without escaping or spaces, nulls as ``null``; ``json`` is one
compact object with its keys in the given order, nulls kept as ``null`` and non-ASCII text as is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(c: Column | str) -> Column:
    return F.coalesce(_col(c).cast("string"), F.lit("null"))


def tuple_text(name: str, *fields: Column | str) -> Column:
    """``name(f1,f2,...)`` with each field's plain text; ``name=""`` gives a bare pair ``(f1,f2)``."""
    parts: list[Column] = []
    for i, f in enumerate(fields):
        if i:
            parts.append(F.lit(","))
        parts.append(_text(f))
    return F.concat(F.lit(name + "("), *parts, F.lit(")"))


def pair_text(word: Column | str, count: Column | str) -> Column:
    """``(word,count)``."""
    return tuple_text("", word, count)


def named_text(word: Column | str, count: Column | str, name: str = "WordCount") -> Column:
    """``WordCount(word,count)``."""
    return tuple_text(name, word, count)


def json_text(columns: Sequence[tuple[str, Column | str]]) -> Column:
    """One compact JSON object with the given ``(key, column)`` pairs in order, nulls kept."""
    return F.to_json(
        F.struct(*[_col(c).alias(k) for k, c in columns]),
        {"ignoreNullFields": "false"},
    )
