"""Customer analytics over deduplicated sales: RFM, top spenders, cohorts,
new versus returning buyers.

Every query first reduces sales to one row per customer (or per customer and
month) with a partially aggregated ``groupBy``; windows then run over those
small per-customer rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.calendar import month_start, months_between_starts
from retail_lake.functions.money import cents, euros
from retail_lake.functions.text import is_known_customer

FIRST_DAY = "2023-01-01"
LAST_DAY = "2024-12-31"


def customer_rfm(sales: DataFrame, customers: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary value of each master customer who bought."""
    per_customer = (sales.where(F.col("transaction_date").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max("transaction_date").alias("last_purchase"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.sum("total_amount").alias("monetary")))
    known = per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
    return known.select("customer_id", "last_purchase",
                        F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase")).cast("int").alias("recency_days"),
                        "frequency", "monetary")


def top_customers_by_spend(sales: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` known customers with the highest spend, summed in cents (ties by customer id)."""
    spend = (sales.where(is_known_customer(F.col("customer_id")) & F.col("total_amount").isNotNull())
             .groupBy("customer_id")
             .agg(euros(F.sum(cents(F.col("total_amount")))).alias("spend"), F.count(F.lit(1)).alias("receipts")))
    top = spend.orderBy(F.col("spend").desc(), F.col("customer_id").asc()).limit(n)
    # Ranks are assigned to the n rows that survive the top-n, not to the table.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("spend").desc(), F.col("customer_id").asc())).cast("int"))
    return ranked.select("rank", "customer_id", "spend", "receipts")


def customer_months(sales: DataFrame, first_day: str = FIRST_DAY, last_day: str = LAST_DAY) -> DataFrame:
    """Distinct (customer_id, month) of known customers' purchases within the date range,
    with each customer's first purchase month as ``cohort_month``."""
    d = F.col("transaction_date")
    months = (sales.where(is_known_customer(F.col("customer_id"))
                          & d.between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
              .select("customer_id", month_start(d).alias("month"))
              .distinct())
    # At most one row per month of the date range per customer, so the window is small.
    return months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort buying again in each later month."""
    cm = customer_months(sales)
    counts = (cm.groupBy("cohort_month", months_between_starts(F.col("month"), F.col("cohort_month"))
                         .alias("month_offset"))
              .agg(F.count(F.lit(1)).alias("customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "month_offset", "customers", (F.col("customers") / size).alias("retention"))


def new_vs_returning_monthly(sales: DataFrame) -> DataFrame:
    """Per month: first-time buyers, returning buyers and anonymous sales."""
    cm = customer_months(sales)
    buyers = cm.groupBy("month").agg(
        F.count_if(F.col("month") == F.col("cohort_month")).alias("new_customers"),
        F.count_if(F.col("month") > F.col("cohort_month")).alias("returning_customers"))
    d = F.col("transaction_date")
    anon = (sales.where(~is_known_customer(F.col("customer_id"))
                        & d.between(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date")))
            .groupBy(month_start(d).alias("month")).agg(F.count(F.lit(1)).alias("anonymous_receipts")))
    return (buyers.join(anon, "month", "left")
            .select("month", "new_customers", "returning_customers",
                    F.coalesce(F.col("anonymous_receipts"), F.lit(0)).alias("anonymous_receipts")))


_DEDUP = """WITH d AS (
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) AS rn
               FROM receipts WHERE transaction_id IS NOT NULL) AS ranked WHERE rn = 1)
"""

_KNOWN = "customer_id IS NOT NULL AND customer_id <> '' AND customer_id <> 'ANONYMOUS'"

CUSTOMER_RFM_SQL = _DEDUP + """
SELECT d.customer_id, max(transaction_date) AS last_purchase,
       CAST(DATE '2025-01-01' - max(transaction_date) AS INTEGER) AS recency_days,
       CAST(count(*) AS BIGINT) AS frequency, sum(total_amount) AS monetary
FROM d WHERE transaction_date IS NOT NULL AND d.customer_id IN (SELECT customer_id FROM shoppers)
GROUP BY d.customer_id
"""

TOP_CUSTOMERS_SQL = _DEDUP + f"""
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend, receipts
FROM (SELECT customer_id, sum(round(total_amount * 100)::BIGINT) / 100.0 AS spend, CAST(count(*) AS BIGINT) AS receipts
      FROM d WHERE {_KNOWN} AND total_amount IS NOT NULL GROUP BY customer_id) AS s
ORDER BY spend DESC, customer_id LIMIT 100
"""

_CM = _DEDUP + f"""
, cm AS (SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month FROM d
         WHERE {_KNOWN} AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'),
f AS (SELECT customer_id, min(month) AS cohort_month FROM cm GROUP BY customer_id)
"""

COHORT_RETENTION_SQL = _CM + """
, c AS (SELECT f.cohort_month,
               CAST((year(cm.month) - year(f.cohort_month)) * 12 + month(cm.month) - month(f.cohort_month) AS INTEGER)
                 AS month_offset, CAST(count(*) AS BIGINT) AS customers
        FROM cm JOIN f ON f.customer_id = cm.customer_id GROUP BY 1, 2)
SELECT c.cohort_month, c.month_offset, c.customers,
       c.customers / (SELECT count(*) FROM f WHERE f.cohort_month = c.cohort_month) AS retention
FROM c
"""

NEW_VS_RETURNING_SQL = _CM + f"""
, b AS (SELECT cm.month, CAST(count(*) FILTER (WHERE cm.month = f.cohort_month) AS BIGINT) AS new_customers,
               CAST(count(*) FILTER (WHERE cm.month > f.cohort_month) AS BIGINT) AS returning_customers
        FROM cm JOIN f ON f.customer_id = cm.customer_id GROUP BY cm.month),
a AS (SELECT date_trunc('month', transaction_date)::DATE AS month, count(*) AS n FROM d
      WHERE NOT ({_KNOWN}) AND transaction_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31' GROUP BY 1)
SELECT b.month, b.new_customers, b.returning_customers, CAST(coalesce(a.n, 0) AS BIGINT) AS anonymous_receipts
FROM b LEFT JOIN a ON a.month = b.month
"""
