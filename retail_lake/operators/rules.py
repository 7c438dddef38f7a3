"""Row rules: lineage stamps, key pools, ages and segments, prices, line amounts,
anonymous customers, calendar flags and text standardization.

Each is a projection of built-in expressions (no shuffle, no Python per row).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions import money
from retail_lake.functions.calendar import SALE_MONTHS, is_sale_month, is_weekend
from retail_lake.functions.segments import clamp, segment_of_age
from retail_lake.functions.text import ANONYMOUS, CHANNELS, PAYMENT_METHODS, canonical, clean_id
from retail_lake.schemas import RECEIPT_COLUMNS

# Brands sold at a premium: the 2nd to 4th brand of the catalogue.
PREMIUM_BRANDS = ("Velmont", "Arcadi", "Sorrelle")


def lineage_columns(df: DataFrame, source_file: str, at=None) -> DataFrame:
    """Append ``ingestion_timestamp`` (``at``, or the query's current time) and ``source_file``."""
    stamp = F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()
    return df.withColumns({"ingestion_timestamp": stamp, "source_file": F.lit(source_file)})


def active_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys of rows whose ``is_active`` is true (false and NULL excluded), not deduplicated."""
    return df.where(F.col("is_active")).select(F.col(key).alias("key"))


def clamp_age(df: DataFrame, column: str = "age", lo: int = 18, hi: int = 75) -> DataFrame:
    return df.withColumn(column, clamp(F.col(column), lo, hi))


def age_segment(df: DataFrame, age: str = "age", out: str = "customer_segment") -> DataFrame:
    return df.withColumn(out, segment_of_age(F.col(age)))


def product_pricing(df: DataFrame, base: str = "price", premium_brands=PREMIUM_BRANDS,
                    markup: str = "1.5", cost_ratio: str = "0.6") -> DataFrame:
    """Set ``price`` and ``cost`` from a base price in exact decimal arithmetic.

    Premium brands (matched exactly) are marked up; cost is ``cost_ratio`` of
    the unrounded price; both round half away from zero to cents.
    """
    raw_base = F.col(base).cast("decimal(20,6)")
    raw = F.when(F.col("brand").isin(*premium_brands), raw_base * F.lit(markup).cast("decimal(4,2)")) \
           .otherwise(raw_base)
    price = F.round(raw, 2).cast("double")
    cost = F.round(raw * F.lit(cost_ratio).cast("decimal(4,2)"), 2).cast("double")
    return df.withColumns({"price": price, "cost": cost})


def line_amounts(df: DataFrame) -> DataFrame:
    """Recompute ``discount_amount`` and ``total_amount`` from unit price, quantity and percent."""
    disc, total = money.line_amount_cents(F.col("unit_price"), F.col("quantity"), F.col("discount_percent"))
    return df.withColumns({"discount_amount": money.euros(disc), "total_amount": money.euros(total)})


def anonymous_fill(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """NULL or empty customer ids become ANONYMOUS; everything else is kept as is."""
    return df.withColumn(column, F.coalesce(F.nullif(F.col(column), F.lit("")), F.lit(ANONYMOUS)))


def calendar_flags(df: DataFrame, column: str = "transaction_date", sale_months=SALE_MONTHS) -> DataFrame:
    return df.withColumns({
        "is_weekend": is_weekend(F.col(column)),
        "is_sale_month": is_sale_month(F.col(column), sale_months),
    })


def standardize_receipts(df: DataFrame) -> DataFrame:
    """Trimmed upper-case ids and canonical payment and channel spellings."""
    return df.withColumns({
        "store_id": clean_id(F.col("store_id")),
        "product_id": clean_id(F.col("product_id")),
        "customer_id": clean_id(F.col("customer_id")),
        "payment_method": canonical(F.col("payment_method"), PAYMENT_METHODS),
        "channel": canonical(F.col("channel"), CHANNELS),
    }).select(*RECEIPT_COLUMNS)


# Expected results, as DuckDB SQL.
ACTIVE_KEYS_SQL = """
SELECT 'store' AS entity, store_id AS key FROM stores WHERE is_active
UNION ALL SELECT 'product', product_id FROM products WHERE is_active
UNION ALL SELECT 'customer', customer_id FROM shoppers WHERE is_active
"""

AGE_CLAMP_SQL = """
SELECT customer_id, CASE WHEN age IS NOT NULL THEN CAST(greatest(18, least(75, age)) AS INTEGER) END AS age
FROM shoppers
"""

AGE_SEGMENT_SQL = """
SELECT customer_id, age,
       CASE WHEN age IS NULL THEN NULL WHEN age < 25 THEN 'Young Adults'
            WHEN age < 40 THEN 'Prime Shoppers' WHEN age < 60 THEN 'Mature Customers'
            ELSE 'Senior Shoppers' END AS customer_segment
FROM shoppers
"""

PRODUCT_PRICING_SQL = """
SELECT product_id, brand,
       CAST(round(raw, 2) AS DOUBLE) AS price,
       CAST(round(raw * CAST(0.6 AS DECIMAL(4,2)), 2) AS DOUBLE) AS cost
FROM (SELECT product_id, brand,
             CASE WHEN brand IN ('Velmont', 'Arcadi', 'Sorrelle')
                  THEN CAST(price AS DECIMAL(20,6)) * CAST(1.5 AS DECIMAL(4,2))
                  ELSE CAST(price AS DECIMAL(20,6)) END AS raw
      FROM products) AS p
"""

LINE_AMOUNTS_SQL = """
WITH c AS (
  SELECT transaction_id, landed_at, unit_price, quantity, discount_percent,
         CAST(round(unit_price * 100) AS BIGINT) AS pc,
         CAST(round(unit_price * 100) AS BIGINT) * quantity * discount_percent AS n
  FROM receipts),
d AS (SELECT *, CASE WHEN n < 0 THEN -((-n + 50) // 100) ELSE (n + 50) // 100 END AS dc FROM c)
SELECT transaction_id, landed_at, unit_price, quantity, discount_percent,
       dc / 100.0 AS discount_amount, (pc * quantity - dc) / 100.0 AS total_amount
FROM d
"""

ANONYMOUS_FILL_SQL = """
SELECT transaction_id, transaction_date, transaction_time, store_id, product_id,
       coalesce(nullif(customer_id, ''), 'ANONYMOUS') AS customer_id,
       quantity, unit_price, discount_percent, discount_amount, total_amount,
       payment_method, channel, landed_at
FROM receipts
"""

CALENDAR_FLAGS_SQL = """
SELECT transaction_id, landed_at, transaction_date,
       isodow(transaction_date) >= 6 AS is_weekend,
       month(transaction_date) IN (1, 7) AS is_sale_month
FROM receipts
"""

STANDARDIZE_SQL = """
SELECT transaction_id, transaction_date, transaction_time,
       nullif(upper(trim(store_id, E' \\t\\n\\r')), '') AS store_id,
       nullif(upper(trim(product_id, E' \\t\\n\\r')), '') AS product_id,
       nullif(upper(trim(customer_id, E' \\t\\n\\r')), '') AS customer_id,
       quantity, unit_price, discount_percent, discount_amount, total_amount,
       CASE lower(trim(payment_method, E' \\t\\n\\r')) WHEN 'cash' THEN 'Cash'
            WHEN 'credit card' THEN 'Credit Card' WHEN 'debit card' THEN 'Debit Card'
            WHEN 'paypal' THEN 'PayPal' WHEN 'gift card' THEN 'Gift Card' END AS payment_method,
       CASE lower(trim(channel, E' \\t\\n\\r')) WHEN 'in-store' THEN 'In-Store'
            WHEN 'online' THEN 'Online' END AS channel,
       landed_at
FROM receipts
"""

LINEAGE_STAMP_SQL = """
SELECT transaction_id, transaction_date, transaction_time, store_id, product_id, customer_id, quantity, unit_price,
       discount_percent, discount_amount, total_amount, payment_method, channel, landed_at,
       TIMESTAMP '2025-04-30 00:00:00' AS ingestion_timestamp, 'receipts.csv' AS source_file
FROM receipts
"""
