"""Training texts for filling in the middle: cut in three by a regex whose counts differ from row to row.

``regexp_count`` tells how many units a text has. A pattern made for each row, with one possessive counted group for the
prefix and one for the middle, then captures all three parts in a single match, and its replacement puts them in their
new order. Possessive groups never backtrack, so a match takes time and stack in no more than the length of the text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Units counted by one match, so that a long text isn't split into as many strings as it has units.
STRIDE = 1000


def _quoted(text: str) -> str:
    """``text`` as a literal part of a replacement."""
    return re.sub(r"([\\$])", r"\\\1", text)


def count_units(text: Column, unit: str = ".") -> Column:
    """How many matches of ``unit`` make up the text, which they must cover without gaps."""
    many = f"(?s)(?:{unit}){{{STRIDE}}}+"
    rest = F.regexp_replace(text, F.lit(rf"(?s)\A(?:(?:{unit}){{{STRIDE}}}+)*+"), F.lit(""))
    return (F.regexp_count(text, F.lit(many)).cast("long") * STRIDE + F.regexp_count(rest, F.lit(f"(?s){unit}"))).cast("long")


def fill_in_middle(
    docs: DataFrame, percent: int = 90, suffix_first: int = 20, seed: int = 1, marks: tuple[str, str, str] = MARKS, unit: str = ".", key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Move the middle of most texts to their end: (key, n, form, prefix_units, middle_units, output) for each row.

    ``n`` counts a text's units: code points, or the matches of another ``unit`` that covers every text without gaps. Both
    cuts, whether a text is rearranged (``percent`` hundredths of them) and whether its suffix comes first
    (``suffix_first`` hundredths of those) follow from a hash of ``seed`` and the key alone, so a new run gives the same.
    Forms are ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain``: unchanged, as are all
    empty texts and those that hold a mark. Plain rows have no prefix or middle. A null text counts as empty and a null
    key as an empty one; repeated rows give equal rows. Other columns are not read.
    """
    prefix, suffix, middle = marks
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("t"), digest.alias("digest"))
    h = [F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.col("t").contains(prefix) | F.col("t").contains(suffix) | F.col("t").contains(middle)
    plain = (F.col("t") == "") | marked | (h[2] % 100 >= percent)
    form = F.when(plain, "plain").when(h[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.select(key, "t", form.alias("form"), count_units(F.col("t"), unit).alias("n"), h[0].alias("h1"), h[1].alias("h2"))
    cuts = [F.col(x) % (F.col("n") + 1) for x in ("h1", "h2")]
    rows = rows.select(key, "t", "form", "n", F.least(*cuts).alias("a"), F.greatest(*cuts).alias("b"))
    pattern = F.format_string(rf"(?s)\A((?:{unit.replace('%', '%%')}){{%d}}+)((?:{unit.replace('%', '%%')}){{%d}}+)(.*+)\z", F.col("a"), F.col("b") - F.col("a"))
    p, s, m = map(_quoted, marks)
    order = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    moved = F.col("form") != "plain"
    return rows.select(
        key,
        "n",
        "form",
        F.when(moved, F.col("a")).alias("prefix_units"),
        F.when(moved, F.col("b") - F.col("a")).alias("middle_units"),
        F.when(moved, F.regexp_replace("t", pattern, order)).otherwise(F.col("t")).alias("output"),
    )


def restore_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    p, s, m = map(re.escape, marks)
    psm = F.regexp_replace(output, F.lit(rf"(?s)\A{p}(.*?){s}(.*?){m}(.*+)\z"), F.lit("$1$3$2"))
    spm = F.regexp_replace(output, F.lit(rf"(?s)\A{s}(.*?){p}(.*?){m}(.*+)\z"), F.lit("$2$3$1"))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def fill_in_middle_digests(docs: DataFrame) -> DataFrame:
    """Lengths and digests of each document's rearranged text and of the text rebuilt from it."""
    return fill_in_middle(docs).select(
        "doc_id",
        "n",
        "form",
        F.col("prefix_units").alias("prefix_chars"),
        F.col("middle_units").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def document_middles(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange all documents for filling in the middle, rebuild them, and digest both."""
    return fill_in_middle_digests(spark.read.parquet(f"{folder}/documents.parquet"))
