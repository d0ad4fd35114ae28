"""Order-insensitive comparison of query results, with a tolerance for floating-point sums."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, (float, np.floating)) and math.isnan(v)):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("t", int(ts.value // 1000))
    if isinstance(v, dt.date):
        return ("t", int((pd.Timestamp(v) - pd.Timestamp(0)) // pd.Timedelta(microseconds=1)))
    if isinstance(v, (bool, np.bool_)):
        return ("b", bool(v))
    if isinstance(v, (int, np.integer)):
        return ("n", float(v))
    if isinstance(v, (float, np.floating)):
        return ("f", float(v))
    return ("s", str(v))


def _rows(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in df.astype(object).itertuples(index=False)]

    def exact(r):
        return tuple(("", "") if c is None else (c if c[0] != "f" else ("f", "")) for c in r)

    def full(r):
        return tuple(("", "") if c is None else c for c in r)

    return sorted(rows, key=lambda r: (exact(r), full(r)))


def same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> tuple[bool, str]:
    """Whether two frames hold the same rows in any order; doubles compare within ``rel``."""
    if list(left.columns) != list(right.columns):
        return False, f"columns differ: {list(left.columns)} vs {list(right.columns)}"
    a, b = _rows(left), _rows(right)
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for c, d in zip(x, y):
            if c is None or d is None:
                if c is not d:
                    return False, f"rows differ: {x} vs {y}"
            elif c[0] in "fn" and d[0] in "fn":
                if not math.isclose(c[1], d[1], rel_tol=rel, abs_tol=1e-9):
                    return False, f"rows differ: {x} vs {y}"
            elif c != d:
                return False, f"rows differ: {x} vs {y}"
    return True, ""
