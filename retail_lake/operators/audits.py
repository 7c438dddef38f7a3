"""Audits of sales and master data: orphans, inactive entities, impossible
dates, amounts, value domains, prices, costs, areas, segments, e-mails and
landing delays.

Sales are compared with the masters through joins that Spark plans itself:
small masters are broadcast by adaptive execution once their size is known,
large ones are shuffled, and a hot key on the sales side (a flagship store,
the anonymous customer) is split by the adaptive skew-join handling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions import money
from retail_lake.functions.segments import segment_of_age
from retail_lake.functions.text import CHANNELS, PAYMENT_METHODS, is_known_customer, normalized_email
from retail_lake.operators.joins import spread_lookup

# Floor area ranges per store size category, in square metres (both ends included).
SIZE_RANGES = {"Small": (100, 200), "Medium": (201, 400), "Large": (401, 600), "Extra Large": (601, 1000)}

# Documented value domains of a sales row.
FIRST_SALE_DATE = "2023-01-01"
LAST_SALE_DATE = "2024-12-31"
OPENING_HOURS = (9, 20)
QUANTITY_RANGE = (1, 4)
DISCOUNT_PERCENTS = (0, 10, 20, 30, 50)

_ENTITIES = (("store", "store_id"), ("product", "product_id"), ("customer", "customer_id"))



def _sales_per_key(receipts: DataFrame, key: str) -> DataFrame:
    """(key_value, rows, revenue): summed before any join, so that only one row per key meets its master."""
    return (receipts.groupBy(F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("total_amount").alias("revenue")))


def orphan_keys(receipts: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """(key_kind, key_value, rows, revenue) for sales ids with no master row.

    NULL store and product ids are orphans (key_value NULL); NULL, empty and
    ANONYMOUS customers never are.
    """
    masters = {"store": stores, "product": products, "customer": customers}
    parts = []
    for kind, key in _ENTITIES:
        sales = receipts.where(is_known_customer(F.col(key))) if kind == "customer" else receipts
        known = masters[kind].select(F.col(key).alias("key_value"))
        parts.append(_sales_per_key(sales, key).join(known, "key_value", "left_anti")
                     .select(F.lit(kind).alias("key_kind"), "key_value", "rows", "revenue"))
    return reduce(DataFrame.unionByName, parts)


def inactive_entity_sales(receipts: DataFrame, stores: DataFrame, products: DataFrame,
                          customers: DataFrame) -> DataFrame:
    """(entity, key_value, rows, revenue) for sales against masters marked inactive (NULL is not false)."""
    masters = {"store": stores, "product": products, "customer": customers}
    parts = []
    for kind, key in _ENTITIES:
        inactive = masters[kind].where(F.col("is_active") == F.lit(False)).select(F.col(key).alias("key_value"))
        parts.append(_sales_per_key(receipts, key).join(inactive, "key_value", "left_semi")
                     .select(F.lit(kind).alias("entity"), "key_value", "rows", "revenue"))
    return reduce(DataFrame.unionByName, parts)


def sales_before_start(receipts: DataFrame, stores: DataFrame, products: DataFrame,
                       customers: DataFrame) -> DataFrame:
    """Sales dated before their store opened, product launched or customer registered."""
    s = stores.select("store_id", "opening_date")
    p = products.select("product_id", "launch_date")
    c = customers.select("customer_id", "registration_date")
    d = F.col("transaction_date")
    sales = (receipts.where(d.isNotNull())
             .select("transaction_id", "landed_at", "transaction_date", "store_id", "product_id", "customer_id"))
    # Anonymous sales, a large part of all, share one customer id.
    joined = spread_lookup(sales.join(s, "store_id", "left").join(p, "product_id", "left"), c, "customer_id", sales,
                           ["transaction_id", "landed_at"])
    flags = joined.select(
        "transaction_id", "landed_at", "transaction_date",
        F.coalesce(F.col("opening_date") > d, F.lit(False)).alias("before_opening"),
        F.coalesce(F.col("launch_date") > d, F.lit(False)).alias("before_launch"),
        F.coalesce(F.col("registration_date") > d, F.lit(False)).alias("before_registration"))
    return flags.where(F.col("before_opening") | F.col("before_launch") | F.col("before_registration"))


def amount_mismatches(receipts: DataFrame) -> DataFrame:
    """Sales whose stored discount or total (in whole cents) differs from the recomputed amounts."""
    disc, total = money.line_amount_cents(F.col("unit_price"), F.col("quantity"), F.col("discount_percent"))
    inputs_known = (F.col("unit_price").isNotNull() & F.col("quantity").isNotNull()
                    & F.col("discount_percent").isNotNull())
    stored_disc = money.cents(F.col("discount_amount"))
    stored_total = money.cents(F.col("total_amount"))
    differs = (~F.coalesce(stored_disc == disc, F.lit(False))) | (~F.coalesce(stored_total == total, F.lit(False)))
    return (receipts.where(inputs_known)
            .select("transaction_id", "landed_at", "discount_amount", "total_amount",
                    money.euros(disc).alias("expected_discount"), money.euros(total).alias("expected_total"),
                    differs.alias("_differs"))
            .where("_differs").drop("_differs"))


def rule_checks():
    """ARRAY<STRING> with each rule's name where the row breaks it and NULL where it holds."""
    d = F.col("transaction_date")
    t = F.col("transaction_time")
    hour = F.substring(t, 1, 2).try_cast("int")
    lo_h, hi_h = OPENING_HOURS
    time_ok = t.rlike(r"^[0-9]{2}:[0-5][0-9]:00\z") & hour.between(lo_h, hi_h)
    q_lo, q_hi = QUANTITY_RANGE
    rules = [
        ("date", ~F.coalesce(d.between(F.lit(FIRST_SALE_DATE).cast("date"), F.lit(LAST_SALE_DATE).cast("date")),
                             F.lit(False))),
        ("time", ~F.coalesce(time_ok, F.lit(False))),
        ("quantity", ~F.coalesce(F.col("quantity").between(q_lo, q_hi), F.lit(False))),
        ("discount", ~F.coalesce(F.col("discount_percent").isin(*DISCOUNT_PERCENTS), F.lit(False))),
        ("payment", ~F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False))),
        ("channel", ~F.coalesce(F.col("channel").isin(*CHANNELS), F.lit(False))),
        ("customer", F.col("customer_id").isNull() | (F.col("customer_id") == "")),
    ]
    return F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])


def broken_rules():
    """ARRAY<STRING> of the domain rules a sales row breaks (exact comparisons)."""
    return F.array_except(rule_checks(), F.array(F.lit(None).cast("string")))


def domain_violations(receipts: DataFrame) -> DataFrame:
    """One row per (sales row, broken domain rule).

    The checks are exploded and the passing ones filtered out afterwards, so
    the whole step stays in generated code (no lambda functions per row).
    """
    return (receipts.select("transaction_id", "landed_at", F.explode(rule_checks()).alias("rule"))
            .where(F.col("rule").isNotNull()))


def unit_price_mismatch(receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose unit price is a cent or more away from the list price of their (unique) product."""
    unique_products = (products.groupBy("product_id")
                       .agg(F.count(F.lit(1)).alias("_n"), F.first("price").alias("list_price"))
                       .where(F.col("_n") == 1).drop("_n"))
    j = receipts.select("transaction_id", "landed_at", "product_id", "unit_price").join(
        unique_products, "product_id", "inner")
    gap = F.abs(money.cents(F.col("unit_price")) - money.cents(F.col("list_price")))
    return (j.where(F.col("unit_price").isNotNull() & F.col("list_price").isNotNull() & (gap >= 1))
            .select("transaction_id", "landed_at", "product_id", "unit_price", "list_price"))


def product_cost_problems(products: DataFrame) -> DataFrame:
    """Products whose cost exceeds the price, or is more than a cent from 60% of it."""
    pc, cc = money.cents(F.col("price")), money.cents(F.col("cost"))
    problem = (F.when(cc > pc, F.lit("above_price"))
               .when(F.abs(cc * 10 - pc * 6) > 10, F.lit("ratio")))
    return (products.where(F.col("price").isNotNull() & F.col("cost").isNotNull())
            .select("product_id", "price", "cost", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def store_area_problems(stores: DataFrame) -> DataFrame:
    """Stores whose size category is unknown or whose floor area lies outside its range."""
    cat, sqm = F.col("size_category"), F.col("size_sqm")
    known = cat.isin(*SIZE_RANGES)
    in_range = F.lit(False)
    for name, (lo, hi) in SIZE_RANGES.items():
        in_range = in_range | ((cat == name) & sqm.between(lo, hi))
    problem = F.when(~known, F.lit("unknown_category")).when(~in_range, F.lit("out_of_range"))
    return (stores.where(cat.isNotNull() & sqm.isNotNull())
            .select("store_id", "size_category", "size_sqm", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def segment_mismatches(customers: DataFrame) -> DataFrame:
    expected = segment_of_age(F.col("age"))
    return (customers.where(F.col("age").isNotNull() & F.col("customer_segment").isNotNull())
            .select("customer_id", "age", "customer_segment", expected.alias("expected_segment"))
            .where(F.col("customer_segment") != F.col("expected_segment")))


def shared_emails(customers: DataFrame) -> DataFrame:
    """Normalized e-mails held by two or more customer rows, with the sorted customer ids.

    The id list is part of the answer, so each shared address is gathered in
    one group; addresses are personal, so a group holds a handful of ids.
    """
    return (customers.select(normalized_email(F.col("email")).alias("email"), "customer_id")
            .where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("shoppers"), F.sort_array(F.collect_list("customer_id")).alias("customer_ids"))
            .where(F.col("shoppers") >= 2))


def landed_date(ts_col):
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts_col) / F.lit(86_400_000_000)).cast("int"))


def late_arrivals(receipts: DataFrame, late_after_days: int = 3) -> DataFrame:
    """Per UTC landing day: rows, rows landing more than ``late_after_days`` after the sale,
    the greatest lag and rows without a sale date."""
    ld = landed_date(F.col("landed_at"))
    lag = F.datediff(ld, F.col("transaction_date"))
    return (receipts.select(ld.alias("landed_date"), lag.alias("lag"), F.col("transaction_date"))
            .groupBy("landed_date").agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(F.col("lag") > late_after_days).alias("late_rows"),
                F.max("lag").cast("int").alias("max_lag_days"),
                F.count_if(F.col("transaction_date").isNull()).alias("undated_rows")))


ORPHAN_KEYS_SQL = """
SELECT 'store' AS key_kind, r.store_id AS key_value, CAST(count(*) AS BIGINT) AS rows, sum(total_amount) AS revenue
FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = r.store_id) GROUP BY r.store_id
UNION ALL
SELECT 'product', r.product_id, CAST(count(*) AS BIGINT), sum(total_amount)
FROM receipts r WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id) GROUP BY r.product_id
UNION ALL
SELECT 'customer', r.customer_id, CAST(count(*) AS BIGINT), sum(total_amount)
FROM receipts r WHERE r.customer_id IS NOT NULL AND r.customer_id <> '' AND r.customer_id <> 'ANONYMOUS'
  AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = r.customer_id) GROUP BY r.customer_id
"""

INACTIVE_ENTITY_SALES_SQL = """
SELECT 'store' AS entity, store_id AS key_value, CAST(count(*) AS BIGINT) AS rows, sum(total_amount) AS revenue
FROM receipts WHERE store_id IN (SELECT store_id FROM stores WHERE is_active = false) GROUP BY store_id
UNION ALL
SELECT 'product', product_id, CAST(count(*) AS BIGINT), sum(total_amount)
FROM receipts WHERE product_id IN (SELECT product_id FROM products WHERE is_active = false) GROUP BY product_id
UNION ALL
SELECT 'customer', customer_id, CAST(count(*) AS BIGINT), sum(total_amount)
FROM receipts WHERE customer_id IN (SELECT customer_id FROM shoppers WHERE is_active = false) GROUP BY customer_id
"""

SALES_BEFORE_START_SQL = """
SELECT * FROM (
  SELECT r.transaction_id, r.landed_at, r.transaction_date,
         coalesce(s.opening_date > r.transaction_date, false) AS before_opening,
         coalesce(p.launch_date > r.transaction_date, false) AS before_launch,
         coalesce(c.registration_date > r.transaction_date, false) AS before_registration
  FROM receipts r
  LEFT JOIN stores s ON s.store_id = r.store_id
  LEFT JOIN products p ON p.product_id = r.product_id
  LEFT JOIN shoppers c ON c.customer_id = r.customer_id
  WHERE r.transaction_date IS NOT NULL) AS f
WHERE before_opening OR before_launch OR before_registration
"""

AMOUNT_MISMATCH_SQL = """
WITH c AS (
  SELECT transaction_id, landed_at, discount_amount, total_amount,
         CAST(round(unit_price * 100) AS BIGINT) AS pc, quantity,
         CAST(round(unit_price * 100) AS BIGINT) * quantity * discount_percent AS n
  FROM receipts
  WHERE unit_price IS NOT NULL AND quantity IS NOT NULL AND discount_percent IS NOT NULL),
d AS (SELECT *, CASE WHEN n < 0 THEN -((-n + 50) // 100) ELSE (n + 50) // 100 END AS dc FROM c)
SELECT transaction_id, landed_at, discount_amount, total_amount,
       dc / 100.0 AS expected_discount, (pc * quantity - dc) / 100.0 AS expected_total
FROM d
WHERE coalesce(CAST(round(discount_amount * 100) AS BIGINT) = dc, false) = false
   OR coalesce(CAST(round(total_amount * 100) AS BIGINT) = pc * quantity - dc, false) = false
"""

DOMAIN_VIOLATIONS_SQL = """
SELECT transaction_id, landed_at, rule FROM (
  SELECT transaction_id, landed_at, 'date' AS rule FROM receipts
   WHERE transaction_date IS NULL OR transaction_date NOT BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
  UNION ALL SELECT transaction_id, landed_at, 'time' FROM receipts
   WHERE NOT coalesce(regexp_full_match(transaction_time, '[0-9]{2}:[0-5][0-9]:00')
                      AND TRY_CAST(substr(transaction_time, 1, 2) AS INTEGER) BETWEEN 9 AND 20, false)
  UNION ALL SELECT transaction_id, landed_at, 'quantity' FROM receipts
   WHERE quantity IS NULL OR quantity NOT BETWEEN 1 AND 4
  UNION ALL SELECT transaction_id, landed_at, 'discount' FROM receipts
   WHERE discount_percent IS NULL OR discount_percent NOT IN (0, 10, 20, 30, 50)
  UNION ALL SELECT transaction_id, landed_at, 'payment' FROM receipts
   WHERE payment_method IS NULL OR payment_method NOT IN ('Cash', 'Credit Card', 'Debit Card', 'PayPal', 'Gift Card')
  UNION ALL SELECT transaction_id, landed_at, 'channel' FROM receipts
   WHERE channel IS NULL OR channel NOT IN ('In-Store', 'Online')
  UNION ALL SELECT transaction_id, landed_at, 'customer' FROM receipts
   WHERE customer_id IS NULL OR customer_id = '') AS v
"""

UNIT_PRICE_MISMATCH_SQL = """
WITH p AS (SELECT product_id, any_value(price) AS list_price FROM products GROUP BY product_id HAVING count(*) = 1)
SELECT r.transaction_id, r.landed_at, r.product_id, r.unit_price, p.list_price
FROM receipts r JOIN p ON p.product_id = r.product_id
WHERE r.unit_price IS NOT NULL AND p.list_price IS NOT NULL
  AND abs(CAST(round(r.unit_price * 100) AS BIGINT) - CAST(round(p.list_price * 100) AS BIGINT)) >= 1
"""

PRODUCT_COST_SQL = """
SELECT product_id, price, cost, problem FROM (
  SELECT product_id, price, cost,
         CASE WHEN CAST(round(cost * 100) AS BIGINT) > CAST(round(price * 100) AS BIGINT) THEN 'above_price'
              WHEN abs(CAST(round(cost * 100) AS BIGINT) * 10 - CAST(round(price * 100) AS BIGINT) * 6) > 10
              THEN 'ratio' END AS problem
  FROM products WHERE price IS NOT NULL AND cost IS NOT NULL) AS x
WHERE problem IS NOT NULL
"""

STORE_AREA_SQL = """
SELECT store_id, size_category, size_sqm, problem FROM (
  SELECT store_id, size_category, size_sqm,
         CASE WHEN size_category NOT IN ('Small', 'Medium', 'Large', 'Extra Large') THEN 'unknown_category'
              WHEN NOT ((size_category = 'Small' AND size_sqm BETWEEN 100 AND 200)
                     OR (size_category = 'Medium' AND size_sqm BETWEEN 201 AND 400)
                     OR (size_category = 'Large' AND size_sqm BETWEEN 401 AND 600)
                     OR (size_category = 'Extra Large' AND size_sqm BETWEEN 601 AND 1000)) THEN 'out_of_range'
         END AS problem
  FROM stores WHERE size_category IS NOT NULL AND size_sqm IS NOT NULL) AS x
WHERE problem IS NOT NULL
"""

SEGMENT_MISMATCH_SQL = """
SELECT * FROM (
  SELECT customer_id, age, customer_segment,
         CASE WHEN age < 25 THEN 'Young Adults' WHEN age < 40 THEN 'Prime Shoppers'
              WHEN age < 60 THEN 'Mature Customers' ELSE 'Senior Shoppers' END AS expected_segment
  FROM shoppers WHERE age IS NOT NULL AND customer_segment IS NOT NULL) AS x
WHERE customer_segment <> expected_segment
"""

LATE_ARRIVALS_SQL = """
SELECT landed_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE lag > 3) AS BIGINT) AS late_rows,
       CAST(max(lag) AS INTEGER) AS max_lag_days,
       CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS BIGINT) AS undated_rows
FROM (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landed_date, transaction_date,
             CAST(timezone('UTC', landed_at) AS DATE) - transaction_date AS lag FROM receipts) AS x
GROUP BY landed_date
"""

_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

SHARED_EMAILS_SQL = f"""
SELECT email, CAST(count(*) AS BIGINT) AS shoppers, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT customer_id, nullif(lower(regexp_replace(email, '^{_WS}+|{_WS}+$', '', 'g')), '') AS email
      FROM shoppers) AS e
WHERE email IS NOT NULL
GROUP BY email HAVING count(*) >= 2
"""
