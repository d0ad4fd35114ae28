"""Pages written to WARC files and read back, and the same bytes from the same table."""

import hashlib
from pathlib import Path

from ticklake.llm.warc import read_warc, write_warc


def _pages():
    long, other = "<p>é</p>" * 200, "x" * 1000
    return [(1, "http://a/ b", long), (2, None, long), (9, "http://a/\r\nX: y", long), (3, "http://b", "short"),
            (4, "http://b", "short"), (5, "http://c", None), (6, "http://c", ""), (7, "http://d", other), (8, "u", other[:-1]),
            (11, "http://e", other), (11, "http://e", other), (None, "http://f", other)]


def test_round_trip_with_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(*p, 1) for p in _pages()], "page_id long, url string, html string, digest int")
    write_warc(pages.repartition(4), f"{tmp_path}/a", file_bytes=300)
    found = read_warc(spark, f"{tmp_path}/a").collect()
    assert len(found) == len(_pages())
    html = {i: (h or "").encode() for i, _, h in _pages()}
    refers = {1: 9, 2: 9, 7: 11}
    for r in found:
        assert (r.payload_bytes, r.payload_digest) == (len(html[r.page_id]), hashlib.sha1(html[r.page_id]).hexdigest())
        assert r.refers_to == refers.get(r.page_id)
        assert r.record_type == ("revisit" if r.page_id in refers else "response")
        assert r.payload == (None if r.page_id in refers else html[r.page_id])


def test_files_depend_on_the_table_alone(spark, tmp_path):
    pages = spark.createDataFrame([p for p in _pages() if p[0] != 11], "page_id long, url string, html string")
    for name, parts in (("a", 1), ("b", 5)):
        write_warc(pages.repartition(parts), f"{tmp_path}/{name}")
    files = [{p.name: p.read_bytes() for p in Path(f"{tmp_path}/{x}/files").iterdir()} for x in "ab"]
    assert files[0] == files[1] and len(files[0]) > 1


def test_empty_table(spark, tmp_path):
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/none")
    assert read_warc(spark, f"{tmp_path}/none").count() == 0


def test_far_off_and_missing_ids_leave_the_writing_spread(spark, tmp_path):
    rows = [(k if k % 4 else None, f"u{k}", "x" * (50 + k % 7)) for k in range(2000)] + [(1 << 60, "far", "x")]
    write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/far")
    sizes = [r.records for r in spark.read.parquet(f"{tmp_path}/far/manifest").collect()]
    assert sum(sizes) == len(rows) and max(sizes) < len(rows) / 10
    assert sorted((r.page_id or 0, r.url) for r in read_warc(spark, f"{tmp_path}/far").collect()) == sorted(
        (i or 0, u) for i, u, _ in rows)
