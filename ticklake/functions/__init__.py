"""Column-level helpers: parsing, codes, buckets and paths, all JVM-side expressions."""

from .codes import bucket_start, bucket_start_for, fixed_width_us, freq_code
from .numbers import exact_decimal, exact_notional, finite_double, int64
from .paths import (archive_date, archive_symbol, export_file_name, kline_request_url, trade_archive_url,
                    unit_path, url_basename)
from .symbols import base_quote, contract_base_quote, market_category, spot_base_quote
from .times import (epoch_millis, epoch_seconds_text_to_ts, from_epoch_millis, history_end, history_start,
                    iso_seconds, lit_ts, millis_to_ts, request_time, sheet_time)

__all__ = [
    "archive_date", "archive_symbol", "base_quote", "bucket_start", "bucket_start_for", "contract_base_quote",
    "epoch_millis", "epoch_seconds_text_to_ts", "exact_decimal", "exact_notional",
    "finite_double", "fixed_width_us", "freq_code", "from_epoch_millis", "history_end", "history_start", "int64",
    "iso_seconds", "kline_request_url", "lit_ts", "market_category", "millis_to_ts",
    "request_time", "sheet_time", "spot_base_quote", "trade_archive_url", "unit_path", "url_basename",
]
