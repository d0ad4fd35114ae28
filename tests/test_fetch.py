"""Fetching lands exact payloads and classifies every URL."""

import gzip

from ticklake.session import prepare
from ticklake.sources.fetch import FETCHED_SCHEMA, Response, land_fetches


class Answers:
    """Answers from a dict of payloads; any other address is a 404."""

    def __init__(self, held):
        self.held = held

    def __call__(self, url):
        return Response(200, self.held[url]) if url in self.held else Response(404, None)


def test_fetch_round_trip(spark, scratch):
    prepare(spark)
    urls = ["https://archive.test/spot/X/X_2024-01-01.csv.gz", "https://archive.test/spot/X/X_2024-01-02.csv.gz"]
    # Invented trade lines.
    held = {urls[0]: gzip.compress(b"id,timestamp,price,volume,side\n1,1704067200000,1,2,buy\n")}

    manifest = spark.createDataFrame([(u,) for u in urls], "url string")
    status = {r.url: (r.http_status, r.outcome) for r in land_fetches(manifest, Answers(held), scratch, n_tasks=2).collect()}
    assert status == {urls[0]: (200, "success"), urls[1]: (404, "missing")}
    body = spark.read.schema(FETCHED_SCHEMA).parquet(scratch).filter(f"url = '{urls[0]}'").first().body
    assert bytes(body) == held[urls[0]]
