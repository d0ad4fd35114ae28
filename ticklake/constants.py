"""Vocabularies and fixed values of the exchange's data model."""

from __future__ import annotations

import datetime as dt

# Earliest instant the exchange serves history for.
HISTORY_START = dt.datetime(2020, 12, 18, tzinfo=dt.timezone.utc)

# Quote currencies accepted per market, as the exchange lists them.
SPOT_QUOTES = ["EUR", "BRL", "PLN", "TRY", "SOL", "BTC", "ETH", "DAI", "BRZ", "USDT", "USDC", "USDE"]
CONTRACT_QUOTES = ["USD", "USDT", "USDC", "FUTURE"]
QUOTES_BY_MARKET = {"spot": SPOT_QUOTES, "contract": CONTRACT_QUOTES}

# Order in which spot symbol suffixes are tried when splitting base and quote.
SPOT_SUFFIX_ORDER = ["USDT", "USDC", "USDE", "EUR", "BRL", "PLN", "TRY", "SOL", "BTC", "ETH", "DAI", "BRZ"]

# Order in which perpetual contract suffixes are tried; PERP is quoted in USDC.
PERPETUAL_SUFFIX_ORDER = ["USDT", "PERP", "USD"]
PERP_QUOTE = "USDC"

MARKETS = ["spot", "contract"]
DATA_TYPES = ["klines", "trades", "fundingrate"]

# Bar frequency -> the service's interval code. Case matters: 1m is a minute, 1M a month.
FREQ_CODES = {
    "1m": "1",
    "5m": "5",
    "15m": "15",
    "30m": "30",
    "60m": "60",
    "2h": "120",
    "4h": "240",
    "6h": "360",
    "12h": "720",
    "1d": "D",
    "1w": "W",
    "1M": "M",
}
FREQS = list(FREQ_CODES)

# Fixed bar widths in microseconds; 1w and 1M are calendar buckets.
_MINUTE_US = 60 * 1_000_000
FIXED_WIDTH_US = {
    "1m": _MINUTE_US,
    "5m": 5 * _MINUTE_US,
    "15m": 15 * _MINUTE_US,
    "30m": 30 * _MINUTE_US,
    "60m": 60 * _MINUTE_US,
    "2h": 120 * _MINUTE_US,
    "4h": 240 * _MINUTE_US,
    "6h": 360 * _MINUTE_US,
    "12h": 720 * _MINUTE_US,
    "1d": 1440 * _MINUTE_US,
}

# Largest number of bars one kline request returns.
KLINE_PAGE_SIZE = 1000

# Statuses worth asking again, and the attempt budget per URL.
RETRYABLE_STATUSES = [408, 429, 500, 502, 503, 504]
MAX_ATTEMPTS = 5

# Default service endpoints; both are options of the functions that use them.
DEFAULT_API_BASE = "https://api.tickvault.example"
DEFAULT_ARCHIVE_BASE = "https://archive.tickvault.example"
DEFAULT_LAKE_ROOT = "/lake/data"

# Catalog entries skipped at the head of each market's document (they describe the market).
CATALOG_HEAD_SKIP = {"spot": 1, "contract": 2}
