"""One-row summaries of the sales fact and the three master tables.

Each summary is one global aggregate: partial aggregates per task, one small
final merge, and ``count_distinct`` planned by Spark with an ``Expand``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.operators.quality import pct_half_up


def sales_summary(sales: DataFrame) -> DataFrame:
    """Date range, distinct stores, products and customers, revenue and mean sale value.

    Distinct counts ignore NULL; ANONYMOUS and the empty string each count as
    one customer.  The mean divides by the number of non-NULL totals.
    """
    return sales.agg(
        F.min("transaction_date").alias("first_transaction"),
        F.max("transaction_date").alias("last_transaction"),
        F.count_distinct("store_id").alias("unique_stores"),
        F.count_distinct("product_id").alias("unique_products"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("total_amount").alias("total_revenue"),
        F.avg("total_amount").alias("avg_order_value"),
    )


def revenue_discount_summary(sales: DataFrame) -> DataFrame:
    """Transactions, revenue, date range, rounded mean sale value and discounted share."""
    base = sales.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("total_amount").alias("total_revenue"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.avg("total_amount").alias("_mean"),
        F.count_if(F.col("discount_percent") > 0).alias("discounted"),
    )
    return base.select(
        "transactions", "total_revenue", "first_date", "last_date",
        F.round(F.col("_mean"), 2).alias("avg_order_value"),
        "discounted",
        pct_half_up(F.col("discounted"), F.col("transactions"), 1).alias("discounted_pct"),
    )


def table_preview(df: DataFrame, n: int = 5, order_by=None) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order (NULLs first), or any ``n`` rows without an order.

    With an order this is a top-n: each task keeps its own first ``n`` rows
    and only those are merged, so the table is never sorted as a whole.
    """
    if not order_by:
        return df.limit(n)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def store_summary(stores: DataFrame) -> DataFrame:
    return stores.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_active")).alias("active"),
        F.count_distinct("city").alias("cities"),
    )


def product_summary(products: DataFrame) -> DataFrame:
    return products.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_active")).alias("active"),
        F.count_distinct("brand").alias("brands"),
        F.count_distinct("category").alias("categories"),
    )


def customer_summary(customers: DataFrame) -> DataFrame:
    return customers.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("is_active")).alias("active"),
        F.count_if(F.col("loyalty_member")).alias("loyalty_members"),
    )


def _reconcile_metrics(df: DataFrame) -> DataFrame:
    return df.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.sum("total_amount").alias("revenue"),
        F.count_if(F.col("transaction_date").isNull()).cast("double").alias("null_dates"),
        F.datediff(F.min("transaction_date"), F.lit("1970-01-01").cast("date")).cast("double").alias("first_date"),
        F.datediff(F.max("transaction_date"), F.lit("1970-01-01").cast("date")).cast("double").alias("last_date"),
        F.count_distinct("transaction_id").cast("double").alias("transaction_ids"),
    )


RECONCILE_METRICS = ("rows", "revenue", "null_dates", "first_date", "last_date", "transaction_ids")


def summary_reconcile(raw: DataFrame, bronze: DataFrame) -> DataFrame:
    """(metric, raw_value, bronze_value, matches) comparing a raw sales table with its bronze copy."""
    def long(df, side):
        entries = [F.struct(F.lit(m).alias("metric"), F.col(m).alias(side)) for m in RECONCILE_METRICS]
        return _reconcile_metrics(df).select(F.inline(F.array(*entries)))

    both = long(raw, "raw_value").join(long(bronze, "bronze_value"), "metric")
    r, b = F.col("raw_value"), F.col("bronze_value")
    same = F.when(F.col("metric") == "revenue",
                  F.coalesce(F.abs(r - b) <= F.lit(1e-9) * F.greatest(F.abs(r), F.abs(b)), r.isNull() & b.isNull())) \
            .otherwise(r.eqNullSafe(b))
    return both.select("metric", "raw_value", "bronze_value", same.alias("matches"))


SALES_SUMMARY_SQL = """
SELECT min(transaction_date) AS first_transaction, max(transaction_date) AS last_transaction,
       CAST(count(DISTINCT store_id) AS BIGINT) AS unique_stores,
       CAST(count(DISTINCT product_id) AS BIGINT) AS unique_products,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS unique_customers,
       sum(total_amount) AS total_revenue, avg(total_amount) AS avg_order_value
FROM receipts
"""

REVENUE_DISCOUNT_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS transactions, sum(total_amount) AS total_revenue,
       min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       round(avg(total_amount), 2) AS avg_order_value,
       CAST(count(*) FILTER (WHERE discount_percent > 0) AS BIGINT) AS discounted,
       floor((count(*) FILTER (WHERE discount_percent > 0) * 2000 + count(*)) / (2 * count(*))) / 10.0
         AS discounted_pct
FROM receipts
"""

STORE_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active,
       CAST(count(DISTINCT city) AS BIGINT) AS cities FROM stores
"""

PRODUCT_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active,
       CAST(count(DISTINCT brand) AS BIGINT) AS brands, CAST(count(DISTINCT category) AS BIGINT) AS categories
FROM products
"""

CUSTOMER_SUMMARY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS records, CAST(count(*) FILTER (WHERE is_active) AS BIGINT) AS active,
       CAST(count(*) FILTER (WHERE loyalty_member) AS BIGINT) AS loyalty_members FROM shoppers
"""

SUMMARY_RECONCILE_SQL = """
WITH m AS (SELECT CAST(count(*) AS DOUBLE) AS rows, sum(total_amount) AS revenue,
                  CAST(count(*) FILTER (WHERE transaction_date IS NULL) AS DOUBLE) AS null_dates,
                  CAST(min(transaction_date) - DATE '1970-01-01' AS DOUBLE) AS first_date,
                  CAST(max(transaction_date) - DATE '1970-01-01' AS DOUBLE) AS last_date,
                  CAST(count(DISTINCT transaction_id) AS DOUBLE) AS transaction_ids FROM receipts)
SELECT 'rows' AS metric, rows AS raw_value, rows AS bronze_value, true AS matches FROM m
UNION ALL SELECT 'revenue', revenue, revenue, true FROM m
UNION ALL SELECT 'null_dates', null_dates, null_dates, true FROM m
UNION ALL SELECT 'first_date', first_date, first_date, true FROM m
UNION ALL SELECT 'last_date', last_date, last_date, true FROM m
UNION ALL SELECT 'transaction_ids', transaction_ids, transaction_ids, true FROM m
"""
