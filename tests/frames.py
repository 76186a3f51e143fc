"""Comparison of a Spark result with expected rows as multisets, ignoring row order."""

from __future__ import annotations

import pandas as pd


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        elif pd.api.types.is_float_dtype(s) and s.dropna().apply(float.is_integer).all():
            df[c] = s.astype("Int64").astype(object).where(s.notna(), None).astype(str)
        else:
            df[c] = s.astype(object).where(s.notna(), None).astype(str)
    return df


def same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> tuple[bool, str]:
    """True when both frames hold the same multiset of rows over ``actual``'s columns."""
    a = _norm(actual)
    b = _norm(expected)[list(a.columns)]
    a = a.sort_values(list(a.columns)).reset_index(drop=True)
    b = b.sort_values(list(a.columns)).reset_index(drop=True)
    if len(a) != len(b):
        return False, f"{len(a)} rows, expected {len(b)}"
    if not (a.values == b.values).all():
        diff = a.merge(b, how="outer", indicator=True)
        return False, diff[diff["_merge"] != "both"].head(10).to_string()
    return True, ""
