"""Text rules: canonical spellings, id cleanup and e-mail normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical payment methods and sales channels of the sales files.
PAYMENT_METHODS = ["Cash", "Credit Card", "Debit Card", "PayPal", "Gift Card"]
CHANNELS = ["In-Store", "Online"]

# Customer id used for sales without a known customer.
ANONYMOUS = "ANONYMOUS"


# Unicode white space, as trimmed by common text tools (ASCII controls
# 09-0D and 1C-1F, space, NEL, no-break spaces and the Unicode space separators).
WHITE_SPACE = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def trim_ws(c: Column) -> Column:
    """Trim Unicode white space at both ends."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def clean_id(c: Column) -> Column:
    """Trimmed, upper-cased id; empty after trimming becomes NULL."""
    return F.nullif(F.upper(trim_ws(c)), F.lit(""))


def canonical(c: Column, vocabulary) -> Column:
    """The vocabulary entry equal to ``c`` ignoring case and surrounding spaces, else NULL."""
    lookup = F.create_map(*[x for word in vocabulary for x in (F.lit(word.lower()), F.lit(word))])
    return F.try_element_at(lookup, F.lower(trim_ws(c)))


def normalized_email(c: Column) -> Column:
    """Trimmed, lower-cased e-mail; empty after trimming becomes NULL."""
    return F.nullif(F.lower(trim_ws(c)), F.lit(""))


def is_known_customer(customer_id: Column) -> Column:
    """True for a customer id that names a person: not NULL, empty or ANONYMOUS."""
    return customer_id.isNotNull() & (customer_id != F.lit("")) & (customer_id != F.lit(ANONYMOUS))
