"""ticklake: a Spark-native loader and query library for a crypto market-data lake.

It turns the landing zone of an exchange downloader (instrument catalogs, trade
archive lines, kline API pages, funding-rate exports, lake listings, fetch logs and
download requests) into typed, partitioned Parquet tables and the plans that keep
them complete, and builds OHLCV bars at twelve frequencies in batch or as a stream.
"""

__all__ = ["constants", "session"]
