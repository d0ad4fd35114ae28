"""Reports and out-of-range times on small inputs with hand-worked results."""

import datetime as dt

from ticklake.operators import fetch
from ticklake.sources.trades import parse_contract_lines, parse_spot_lines


def _at(text):
    return dt.datetime.fromisoformat(text)


def _lines(spark, archive, lines):
    rows = [(archive, _at("2024-01-03 00:00:00"), k, x) for k, x in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, "archive string, landed_at timestamp, line_no int, line string")


def _trades(spark):
    spot = parse_spot_lines(_lines(spark, "spot/XUSDT/XUSDT_2024-01-02.csv.gz", [
        "1,1704153600000,2.0,3.0,buy", "1,1704153600000,2.0,3.0,buy", "2,1704239999999,4.0,1.0,sell",
        "3,9223372036854775000,1.0,1.0,buy"]))
    contract = parse_contract_lines(_lines(spark, "trading/XUSD/XUSD2024-01-02.csv.gz", [
        "1704153600.5,XUSD,Buy,10,2.0,PlusTick,a,1,5.0,10.0", "1704067200000000,XUSD,Buy,10,2.0,PlusTick,b,1,5.0,10.0"]))
    return spot, contract


def test_downloads_end_with_an_outcome_or_the_fifth_attempt(spark):
    url = "https://Archive.test:443/spot/X/X_2024-01-01.csv.gz"
    statuses = [500, 200, 200, *[None] * 5, 503]
    rows = [(k, url, _at(f"2024-01-01 00:00:{k:02d}"), s) for k, s in enumerate(statuses)]
    table = spark.createDataFrame([*rows, (50, "no address", _at("2024-01-02 00:00:00"), 200)],
                                  "attempt_id long, url string, requested_at timestamp, http_status int")
    found = {r.service: tuple(r)[1:] for r in fetch.latency(fetch.classify(table)).collect()}
    assert found == {"archive.test": (dt.date(2024, 1, 1), 4, 9, 5, 3, 5 / 3, 4.0),
                     None: (dt.date(2024, 1, 2), 1, 1, 0, 1, 0.0, 0.0)}
