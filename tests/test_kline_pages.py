"""Kline pages with odd lists. All bodies are made up for the test."""

import datetime as dt

import pytest

from ticklake.jobs.ingest import kline_batch
from ticklake.sources.tables import SCHEMAS

BAR = '["1704067200000","1","2","1","2","3","4"]'


@pytest.mark.parametrize("elements, bars, status", [
    (f"{BAR},5", 1, "ok"), (f'"x",{BAR},null,{{"a":[1]}}', 1, "ok"), ("5", 0, "empty"), ("", 0, "empty"), (BAR, 1, "ok")])
def test_an_odd_element_leaves_the_other_bars_alone(spark, elements, bars, status):
    page = (1, "spot", "XUSDT", "5m", dt.date(2024, 1, 1), 0, dt.datetime(2024, 2, 1), f'{{"result":{{"list":[{elements}]}}}}')
    batch = kline_batch(spark.createDataFrame([page], SCHEMAS["kline_pages"]))
    assert (batch.klines.count(), batch.status.first().status) == (bars, status)


@pytest.mark.parametrize("body", ["not json", '{"result":{}}', '{"result":{"list":7}}', '{"retCode":10006}'])
def test_a_page_without_a_list_fails_its_fetch(spark, body):
    page = (1, "spot", "XUSDT", "5m", dt.date(2024, 1, 1), 0, dt.datetime(2024, 2, 1), body)
    assert kline_batch(spark.createDataFrame([page], SCHEMAS["kline_pages"])).status.first().status == "failed"


def test_values_are_parsed_once_a_bar_and_lists_once_a_page(spark, scratch):
    """However often typed bars are filtered, the plan checks the text of each value once."""
    page = (1, "spot", "XUSDT", "5m", dt.date(2024, 1, 1), 0, dt.datetime(2024, 2, 1), f'{{"result":{{"list":[{BAR}]}}}}')
    spark.createDataFrame([page], SCHEMAS["kline_pages"]).write.parquet(f"{scratch}/pages")
    kept = kline_batch(spark.read.parquet(f"{scratch}/pages")).kept
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert kept.count() == 1
    # One check for each of the six measures, and one place where the page's list is parsed.
    assert plan.count("[^0-9+.eE-]") == 6
    assert plan.count("ArrayType(ArrayType(") <= 1 and plan.count("from_json") <= 3
