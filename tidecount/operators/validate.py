"""Checks of records against a required (non-null) schema before an archive write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_null_field(fields: Sequence[str]) -> Column:
    """Name of the first null field among ``fields`` in the given order; null when none is null."""
    expr = F.lit(None).cast("string")
    for f in reversed(list(fields)):
        expr = F.when(F.col(f).isNull(), F.lit(f)).otherwise(expr)
    return expr


def with_validity(df: DataFrame, fields: Sequence[str], valid: str = "valid", reason: str = "reason") -> DataFrame:
    """Add ``valid`` (all ``fields`` non-null) and ``reason`` (the first null field, else null)."""
    r = first_null_field(fields)
    return df.withColumn(reason, r).withColumn(valid, F.col(reason).isNull())


def split_valid(df: DataFrame, fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Records with all ``fields`` present, and the rest (with a ``reason`` column) for quarantine.

    Both halves are lazy filters of the same input; a writer that needs both runs two scans
    rather than caching the input, which keeps memory flat at any data size.
    """
    checked = with_validity(df, fields, "_valid", "reason")
    good = checked.filter(F.col("_valid")).drop("_valid", "reason")
    bad = checked.filter(~F.col("_valid")).drop("_valid")
    return good, bad
