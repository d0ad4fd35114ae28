"""Symbol parsing and service categories as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import PERP_QUOTE, PERPETUAL_SUFFIX_ORDER, SPOT_SUFFIX_ORDER


def _strip_suffix(symbol: Column, suffix: str) -> Column:
    return symbol.substr(F.lit(1), F.length(symbol) - F.lit(len(suffix)))


def spot_base_quote(symbol: Column) -> tuple[Column, Column]:
    """(base, quote) split on the first known spot suffix; no match gives nulls."""
    base = quote = None
    for suffix in SPOT_SUFFIX_ORDER:
        cond = symbol.endswith(suffix)
        base = (F.when(cond, _strip_suffix(symbol, suffix)) if base is None
                else base.when(cond, _strip_suffix(symbol, suffix)))
        quote = F.when(cond, F.lit(suffix)) if quote is None else quote.when(cond, F.lit(suffix))
    return base, quote


def contract_base_quote(symbol: Column, instrument_type: Column) -> tuple[Column, Column]:
    """(base, quote) by instrument type: futures quote FUTURE, perpetuals split on a suffix."""
    perpetual = instrument_type == "perpetual"
    base = F.when(instrument_type == "future", F.lit(None).cast("string"))
    quote = F.when(instrument_type == "future", F.lit("FUTURE"))
    for suffix in PERPETUAL_SUFFIX_ORDER:
        cond = perpetual & symbol.endswith(suffix)
        base = base.when(cond, _strip_suffix(symbol, suffix))
        quote = quote.when(cond, F.lit(PERP_QUOTE if suffix == "PERP" else suffix))
    return base, quote


def base_quote(symbol: Column, instrument_type: Column) -> tuple[Column, Column]:
    """Spot parsing for type spot, contract parsing for every other type."""
    sb, sq = spot_base_quote(symbol)
    cb, cq = contract_base_quote(symbol, instrument_type)
    is_spot = instrument_type.eqNullSafe("spot")
    return F.when(is_spot, sb).otherwise(cb), F.when(is_spot, sq).otherwise(cq)


def market_category(market: Column, symbol: Column) -> Column:
    """Service category for kline requests: spot, linear or inverse; null when unsupported."""
    contract = market == "contract"
    return (
        F.when(market == "spot", F.lit("spot"))
        .when(contract & (symbol.endswith("USDT") | symbol.endswith("USDC")), F.lit("linear"))
        .when(contract & symbol.endswith("USD"), F.lit("inverse"))
    )
