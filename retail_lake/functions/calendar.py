"""Calendar expressions on DATE columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Months with seasonal sales: January and July.
SALE_MONTHS = (1, 7)


def is_weekend(date_col: Column) -> Column:
    """True on Saturday and Sunday (``weekday`` counts Monday as 0)."""
    return F.weekday(date_col) >= 5


def is_sale_month(date_col: Column, sale_months=SALE_MONTHS) -> Column:
    return F.month(date_col).isin(*sale_months)


def month_start(date_col: Column) -> Column:
    """First day of the date's month (NULL stays NULL)."""
    return F.trunc(date_col, "month")


def iso_weekday(date_col: Column) -> Column:
    """1 for Monday through 7 for Sunday."""
    return (F.weekday(date_col) + 1).cast("int")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole months from one month start to another."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
