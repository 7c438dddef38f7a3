"""Store-level rankings and time series over deduplicated sales.

Sales are first aggregated to (store, day), (store, product) or (store, month)
rows; the windows run over those aggregates, whose size per store is bounded by
the calendar or the catalogue rather than by the number of sales, so a store
holding a large share of all sales does not make one window task heavy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.money import cents, euros


def top_products_per_store(sales: DataFrame, k: int = 3) -> DataFrame:
    """Each store's ``k`` best-selling products by units (ties by product id)."""
    units = (sales.where(F.col("store_id").isNotNull() & F.col("product_id").isNotNull()
                         & F.col("quantity").isNotNull())
             .groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units")))
    w = Window.partitionBy("store_id").orderBy(F.col("units").desc(), F.col("product_id").asc())
    return (units.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("store_id", "rank", "product_id", "units"))


def store_rank_in_city(sales: DataFrame, stores: DataFrame, year: int = 2024) -> DataFrame:
    """Stores ranked within their city by revenue of ``year``, summed in cents (ties share a rank)."""
    revenue = (sales.where(F.year("transaction_date") == year)
               .groupBy("store_id").agg(euros(F.sum(cents(F.col("total_amount")))).alias("revenue")))
    j = revenue.join(stores.select("store_id", "city"), "store_id", "inner")
    w = Window.partitionBy("city").orderBy(F.col("revenue").desc_nulls_last())
    return j.select("city", "store_id", "revenue", F.rank().over(w).cast("int").alias("rank"))


def daily_store_totals(sales: DataFrame) -> DataFrame:
    """(store_id, transaction_date, daily_revenue) with both keys non-NULL; all-NULL amounts give 0."""
    return (sales.where(F.col("store_id").isNotNull() & F.col("transaction_date").isNotNull())
            .groupBy("store_id", "transaction_date")
            .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("daily_revenue")))


def store_running_revenue(sales: DataFrame) -> DataFrame:
    w = (Window.partitionBy("store_id").orderBy("transaction_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily_store_totals(sales).withColumn("running_revenue", F.sum("daily_revenue").over(w))


def store_7day_moving_revenue(sales: DataFrame, days: int = 7) -> DataFrame:
    """Revenue over the ``days`` calendar days ending on each day a store sold."""
    day_no = F.unix_date(F.col("transaction_date"))
    w = Window.partitionBy("store_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return daily_store_totals(sales).select(
        "store_id", "transaction_date",
        F.sum("daily_revenue").over(w).alias("revenue_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_with_sales"))


def store_yoy_monthly_growth(sales: DataFrame, year: int = 2024) -> DataFrame:
    """Each store's monthly revenue in ``year`` against the same month a year earlier."""
    d = F.col("transaction_date")
    monthly = (sales.where(F.col("store_id").isNotNull() & F.year(d).isin(year, year - 1))
               .groupBy("store_id", F.month(d).cast("int").alias("month"))
               .agg(F.sum(F.when(F.year(d) == year, F.col("total_amount"))).alias("revenue_this"),
                    F.sum(F.when(F.year(d) == year - 1, F.col("total_amount"))).alias("revenue_prev"),
                    F.count_if(F.year(d) == year).alias("_n_this"),
                    F.count_if(F.year(d) == year - 1).alias("_n_prev")))
    this, prev = F.col("revenue_this"), F.when(F.col("_n_prev") > 0, F.col("revenue_prev"))
    growth = F.when(prev.isNotNull() & (prev != 0), F.lit(100.0) * (this - prev) / prev)
    return (monthly.where(F.col("_n_this") > 0)
            .select("store_id", "month", this.alias(f"revenue_{year}"), prev.alias(f"revenue_{year - 1}"),
                    growth.alias("growth_pct")))


_DEDUP = """WITH d AS (
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) AS rn
               FROM receipts WHERE transaction_id IS NOT NULL) AS ranked WHERE rn = 1)
"""

TOP_PRODUCTS_PER_STORE_SQL = _DEDUP + """
SELECT store_id, rank, product_id, units FROM (
  SELECT store_id, product_id, units,
         CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_id) AS INTEGER) AS rank
  FROM (SELECT store_id, product_id, CAST(sum(quantity) AS BIGINT) AS units FROM d
        WHERE store_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2) AS u) AS r
WHERE rank <= 3
"""

STORE_RANK_IN_CITY_SQL = _DEDUP + """
SELECT s.city, r.store_id, r.revenue,
       CAST(rank() OVER (PARTITION BY s.city ORDER BY r.revenue DESC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT store_id, sum(round(total_amount * 100)::BIGINT) / 100.0 AS revenue FROM d WHERE year(transaction_date) = 2024 GROUP BY 1) AS r
JOIN stores s ON s.store_id = r.store_id
"""

_DAILY = _DEDUP + """
, t AS (SELECT store_id, transaction_date, coalesce(sum(total_amount), 0.0) AS daily_revenue FROM d
        WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2)
"""

STORE_RUNNING_REVENUE_SQL = _DAILY + """
SELECT store_id, transaction_date, daily_revenue,
       sum(daily_revenue) OVER (PARTITION BY store_id ORDER BY transaction_date
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM t
"""

STORE_7DAY_SQL = _DAILY + """
SELECT a.store_id, a.transaction_date, sum(b.daily_revenue) AS revenue_7d,
       CAST(count(*) AS INTEGER) AS days_with_sales
FROM t a JOIN t b ON a.store_id = b.store_id
 AND b.transaction_date BETWEEN a.transaction_date - 6 AND a.transaction_date
GROUP BY 1, 2
"""

STORE_YOY_SQL = _DEDUP + """
, m AS (SELECT store_id, year(transaction_date) AS y, CAST(month(transaction_date) AS INTEGER) AS month,
               sum(total_amount) AS revenue
        FROM d WHERE store_id IS NOT NULL AND year(transaction_date) IN (2023, 2024) GROUP BY 1, 2, 3)
SELECT a.store_id, a.month, a.revenue AS revenue_2024, b.revenue AS revenue_2023,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN 100.0 * (a.revenue - b.revenue) / b.revenue END
         AS growth_pct
FROM m a LEFT JOIN m b ON b.store_id = a.store_id AND b.month = a.month AND b.y = 2023
WHERE a.y = 2024
"""
