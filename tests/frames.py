"""Order-insensitive comparison of a Spark result with a SQL result."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if type(v).__name__ in ("date", "datetime", "Timestamp"):
        return v.isoformat()[:10]
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sorted_rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(x) for x in rec) for rec in df[cols].itertuples(index=False, name=None)]

    def key(r):
        return tuple((x is None, f"{x:.6e}" if isinstance(x, float) else str(x)) for x in r)

    return sorted(rows, key=key)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    return a == b


def difference(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9) -> str | None:
    """None when both frames hold the same rows in any order, else a description."""
    cols = list(got.columns)
    if list(want.columns) != cols:
        return f"columns differ: {cols} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    bad = [
        (ra, rb)
        for ra, rb in zip(_sorted_rows(got, cols), _sorted_rows(want, cols))
        if not all(_close(x, y, rel) for x, y in zip(ra, rb))
    ]
    if bad:
        return f"{len(bad)} rows differ, first: {bad[0]}"
    return None
