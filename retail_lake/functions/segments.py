"""Customer age rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age segments: upper age bound (exclusive) and label, then the label for older customers.
AGE_SEGMENTS = [(25, "Young Adults"), (40, "Prime Shoppers"), (60, "Mature Customers")]
OLDEST_SEGMENT = "Senior Shoppers"


def segment_of_age(age: Column) -> Column:
    """Segment label of an age; NULL age gives NULL."""
    out = F.when(age.isNotNull(), F.lit(OLDEST_SEGMENT))
    for bound, label in reversed(AGE_SEGMENTS):
        out = F.when(age < bound, F.lit(label)).otherwise(out)
    return out


def clamp(value: Column, lo: int = 18, hi: int = 75) -> Column:
    """Truncate toward zero to an integer, then clamp into [lo, hi]; NULL stays NULL."""
    truncated = value.cast("double").cast("long")
    return F.when(value.isNull(), F.lit(None)).otherwise(
        F.greatest(F.lit(lo).cast("long"), F.least(F.lit(hi).cast("long"), truncated))
    ).cast("int")
