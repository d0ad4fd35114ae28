"""The set-based page walk equals a literal sequential replay of the walk over every landed fetch."""

import datetime as dt
import json
import os

import pyarrow.parquet as pq
import pytest

from ticklake.operators import klines as kline_ops
from ticklake.session import prepare
from ticklake.sources.klines import parse_pages, scan_bars
from ticklake.sources.tables import read_table
from tests.conftest import DATA_DIR


def _int(text):
    try:
        if text is None or not str(text).strip().lstrip("+-").isdigit():
            return None
        return int(text)
    except ValueError:
        return None


def sequential_walk(rows):
    """Replay of the walk over one fetch's distinct pages, page by page."""
    pages = sorted(rows, key=lambda r: r["page_no"])
    month = pages[0]["unit_month"]
    lo = int(dt.datetime(month.year, month.month, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)
    nxt = dt.datetime(month.year + (month.month == 12), month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    hi = int(nxt.timestamp() * 1000)
    cursor, seen, read, stop = lo, set(), 0, "out_of_pages"
    for page in pages:
        try:
            bars = json.loads(page["body"])["result"]["list"]
        except (ValueError, KeyError, TypeError):
            bars = None
        if not bars:
            stop = "empty_page"
            break
        read += 1
        starts = sorted(s for s in (_int(b[0]) if b else None for b in bars) if s is not None)
        joined = 0
        for s in starts:
            if lo <= s < hi and s not in seen:
                seen.add(s)
                joined += 1
        if joined == 0:
            stop = "no_new"
            break
        if starts[-1] < cursor:
            stop = "behind_cursor"
            break
        cursor = starts[-1] + 1
        if cursor >= hi:
            stop = "reached_end"
            break
    return read, len(seen), cursor, stop


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_walk_matches_sequential_replay(spark, scale):
    folder = os.path.join(DATA_DIR, scale)
    prepare(spark)
    pages = parse_pages(read_table(spark, folder, "kline_pages"))
    got = {r.fetch_id: (r.pages_read, r.bars_kept, r.final_cursor, r.stop)
           for r in kline_ops.cursor_walk(pages, scan_bars(pages)).collect()}
    table = pq.read_table(os.path.join(folder, "kline_pages.parquet")).to_pylist()
    distinct = {(r["fetch_id"], r["page_no"]): r for r in table}
    by_fetch = {}
    for r in distinct.values():
        by_fetch.setdefault(r["fetch_id"], []).append(r)
    want = {f: sequential_walk(rows) for f, rows in by_fetch.items()}
    assert got == want
