"""Strict text-to-number parsing as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal text with an optional exponent; NaN, inf and empty text do not match.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def _decimal_chars_only(text: Column) -> Column:
    """True when text holds only digits, signs, dots and exponent marks (a cheap pre-check)."""
    return ~text.rlike("[^0-9+.eE-]") & (text != "")


def finite_double(text: Column) -> Column:
    """Double value of decimal text (exponent allowed), or null unless it is a finite number.

    The character check rules out what the double cast would otherwise accept
    (NaN, Infinity, hex floats, type suffixes); the cast itself rejects malformed
    forms such as ``1.2.3`` or ``-``. Together they accept exactly
    ``DECIMAL_PATTERN``, without running a regular expression per value. Text of
    those characters never casts to NaN, so only overflow to infinity is ruled out.
    """
    value = text.try_cast("double")
    return F.when(_decimal_chars_only(text) & (F.abs(value) < F.lit(float("inf"))), value)


def exact_decimal(text: Column, precision: int = 38, scale: int = 18) -> Column:
    """Exact decimal value of decimal text (exponent allowed), or null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def int64(text: Column) -> Column:
    """64-bit integer value of integer text, or null (also on overflow)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def exact_notional(amount: Column, factor: Column | None = None) -> Column:
    """``amount``, or its product with ``factor``, of valid decimal texts, rounded half up to 8 decimals.

    Products are exact for prices of up to 11 decimals and volumes of up to 8; where one
    is too large for that, the product of doubles counts. Beyond 20 digits before the
    point there is no value.
    """
    kind = "decimal(28,8)"
    if factor is None:
        return amount.try_cast(kind)
    product = F.round(amount.try_cast("decimal(19,11)") * factor.try_cast("decimal(18,8)"), 8)
    return F.coalesce(product.try_cast(kind), (amount.try_cast("double") * factor.try_cast("double")).try_cast(kind))
