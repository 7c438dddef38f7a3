"""Exact money arithmetic in whole cents.

Amounts are stored as DOUBLE euros.  Rounding and sums of binary doubles drift,
so every rule converts to integer cents first, computes in 64-bit integers and
converts back only at the end.  Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(euros: Column) -> Column:
    """Whole cents of a euro amount, rounded half away from zero, as BIGINT."""
    return F.round(euros * F.lit(100)).cast("bigint")


def euros(cents_col: Column) -> Column:
    """DOUBLE euros from whole cents."""
    return cents_col.cast("double") / F.lit(100.0)


def div_round_half_away(numerator: Column, denominator: int) -> Column:
    """Integer division rounded half away from zero (``denominator`` > 0)."""
    half = denominator // 2
    magnitude = F.floor((F.abs(numerator) + F.lit(half)) / F.lit(denominator)).cast("bigint")
    return F.when(numerator < 0, -magnitude).otherwise(magnitude)


def discount_cents(price_cents: Column, quantity: Column, percent: Column) -> Column:
    """Discount of a sale line in cents: price x quantity x percent / 100, rounded."""
    gross_pct = price_cents * quantity.cast("bigint") * percent.cast("bigint")
    return div_round_half_away(gross_pct, 100)


def line_amount_cents(unit_price: Column, quantity: Column, percent: Column):
    """(discount_cents, total_cents) of a sale line; NULL when any input is NULL."""
    price_cents = cents(unit_price)
    disc = discount_cents(price_cents, quantity, percent)
    total = price_cents * quantity.cast("bigint") - disc
    return disc, total
