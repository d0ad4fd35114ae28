"""Declared schemas of the landing-zone tables and a reader that always applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "catalog_docs": "market string, fetched_at timestamp, doc string",
    "spot_trade_lines": "archive string, landed_at timestamp, line_no int, line string",
    "contract_trade_lines": "archive string, landed_at timestamp, line_no int, line string",
    "kline_pages": (
        "fetch_id bigint, asset_type string, symbol string, freq string, unit_month date, page_no int, "
        "fetched_at timestamp, body string"
    ),
    "funding_exports": "export_id bigint, symbol string, requested_at timestamp, response string",
    "funding_rows": "workbook string, row_no int, cells array<string>",
    "lake_files": "path string, length bigint, modified_at timestamp",
    "fetch_attempts": (
        "attempt_id bigint, url string, requested_at timestamp, http_status int, n_bytes bigint, error string"
    ),
    "download_requests": (
        "request_id bigint, asset_type string, data_type string, symbols array<string>, start_date string, "
        "end_date string, freq string, quote_currency string, submitted_at timestamp"
    ),
    "catalog_history": "snapshot_id bigint, market string, fetched_at timestamp, doc string",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or no rows where nothing has been written yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
