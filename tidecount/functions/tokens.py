"""Tokenizer expressions.

Words are maximal runs of ASCII letters, digits and ``_`` in the lower-cased text, the
meaning of the regex class ``\\w`` without Unicode flags. Accented or non-Latin letters split
words: ``Café Über_x 3.5`` gives ``caf``, ``ber_x``, ``3``, ``5``.

Everything here is a plain ``Column`` expression, so it runs inside whole-stage code
generation with no Python on the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One word: a maximal run of ASCII word characters.
WORD_RUN = r"[A-Za-z0-9_]+"
# A text that opens with a separator run (used by the split that keeps a leading empty piece).
STARTS_WITH_SEPARATOR = r"^[^A-Za-z0-9_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_case(text: Column | str) -> Column:
    """Lower case, one character for one: ``İ`` becomes ``i``, without the combining dot that would end a word."""
    return F.lower(F.translate(_col(text), "İ", "i"))


def tokens(text: Column | str, pattern: str = WORD_RUN) -> Column:
    """Array of the lower-cased words of ``text``; null text gives null (no tokens when exploded)."""
    return F.regexp_extract_all(lower_case(text), F.lit(pattern), 0)


def split_pieces(text: Column | str, keep_empty: bool = False) -> Column:
    """Array of pieces of ``text`` cut at separator runs.

    With ``keep_empty`` the result follows a regex split that keeps one leading empty piece when
    the text opens with a separator, drops trailing empty pieces, and maps an empty text to one
    empty piece: ``--a b--`` gives ``["", "a", "b"]``, ``---`` gives ``[]``, ``""`` gives
    ``[""]``. Without it, only the non-empty words are returned.
    """
    low = lower_case(text)
    words = F.regexp_extract_all(low, F.lit(WORD_RUN), 0)
    if not keep_empty:
        return words
    return (
        F.when(low == F.lit(""), F.array(F.lit("")))
        .when((F.size(words) > 0) & low.rlike(STARTS_WITH_SEPARATOR), F.concat(F.array(F.lit("")), words))
        .otherwise(words)
    )
