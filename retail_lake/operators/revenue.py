"""Revenue breakdowns over deduplicated sales.

Where a breakdown needs master attributes, sales are first aggregated to the
master's key (store or product), so the join and the final grouping see one
row per key instead of one per sale; the partial aggregation also absorbs hot
keys such as a flagship store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.calendar import is_weekend, iso_weekday, month_start

VALID_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:00\z"


def daily_store_revenue(sales: DataFrame) -> DataFrame:
    """Per (store_id, transaction_date), NULLs as groups: sales, units and revenue."""
    return sales.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"))


def monthly_brand_category_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Per (month, brand, category): sales, units and revenue; unknown products give NULL attributes."""
    per_product = (sales.groupBy(month_start(F.col("transaction_date")).alias("month"), "product_id")
                   .agg(F.count(F.lit(1)).alias("receipts"), F.sum("quantity").alias("units"),
                        F.sum("total_amount").alias("revenue")))
    attrs = products.select("product_id", "brand", "category")
    return (per_product.join(attrs, "product_id", "left")
            .groupBy("month", "brand", "category")
            .agg(F.sum("receipts").alias("receipts"), F.sum("units").alias("units"),
                 F.sum("revenue").alias("revenue")))


def store_type_city_rollup(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Revenue by (store_type, city) with per-type subtotals (level 1) and a grand total (level 2)."""
    per_store = sales.groupBy("store_id").agg(F.count(F.lit(1)).alias("receipts"),
                                              F.sum("total_amount").alias("revenue"))
    attrs = stores.select("store_id", "store_type", "city")
    rolled = (per_store.join(attrs, "store_id", "left")
              .rollup("store_type", "city")
              .agg(F.grouping_id("store_type", "city").alias("_gid"),
                   F.sum("receipts").alias("receipts"), F.sum("revenue").alias("revenue")))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "store_type", "city", "receipts", "revenue")


def product_margin_by_brand(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost of goods and margin per brand over sales of uniquely known, costed products."""
    costed = (products.groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("_n"), F.first("cost").alias("cost"), F.first("brand").alias("brand"))
              .where((F.col("_n") == 1) & F.col("cost").isNotNull()).drop("_n"))
    per_product = (sales.where(F.col("quantity").isNotNull() & F.col("total_amount").isNotNull())
                   .groupBy("product_id").agg(F.sum("total_amount").alias("revenue"),
                                              F.sum("quantity").alias("units")))
    by_brand = (per_product.join(costed, "product_id", "inner")
                .groupBy("brand").agg(F.sum("revenue").alias("revenue"),
                                      F.sum(F.col("cost") * F.col("units")).alias("cost_of_goods")))
    margin = F.col("revenue") - F.col("cost_of_goods")
    return by_brand.select("brand", "revenue", "cost_of_goods", margin.alias("margin"),
                           F.when(F.col("revenue") != 0, F.lit(100.0) * margin / F.col("revenue")).alias("margin_pct"))


def discount_month_effect(sales: DataFrame) -> DataFrame:
    """Per calendar month 1-12: sales, discounted share, mean discount percent and revenue."""
    return (sales.where(F.col("transaction_date").isNotNull())
            .groupBy(F.month("transaction_date").cast("int").alias("month"))
            .agg(F.count(F.lit(1)).alias("receipts"),
                 F.count_if(F.col("discount_percent") > 0).alias("_disc"),
                 F.avg("discount_percent").alias("avg_discount_percent"),
                 F.sum("total_amount").alias("revenue"))
            .select("month", "receipts", (F.col("_disc") / F.col("receipts")).alias("discounted_share"),
                    "avg_discount_percent", "revenue"))


def weekend_quantity_profile(sales: DataFrame) -> DataFrame:
    """Distribution of units per sale on weekends and weekdays; shares sum to 1 per side."""
    counts = (sales.where(F.col("transaction_date").isNotNull() & F.col("quantity").isNotNull())
              .groupBy(is_weekend(F.col("transaction_date")).alias("is_weekend"), "quantity")
              .agg(F.count(F.lit(1)).alias("receipts")))
    side = Window.partitionBy("is_weekend")
    return counts.select("is_weekend", "quantity", "receipts",
                         (F.col("receipts") / F.sum("receipts").over(side)).alias("share"))


def payment_channel_mix(sales: DataFrame) -> DataFrame:
    """Sales, revenue and share of sales per (payment_method, channel) as stored."""
    counts = sales.groupBy("payment_method", "channel").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").alias("revenue"))
    # One row per spelling pair: the share's denominator is a sum over a few hundred rows.
    return counts.select("payment_method", "channel", "receipts", "revenue",
                         (F.col("receipts") / F.sum("receipts").over(Window.partitionBy())).alias("share"))


def segment_loyalty_revenue(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales, revenue and customers per (known, customer_segment, loyalty_member)."""
    per_customer = sales.groupBy("customer_id").agg(F.count(F.lit(1)).alias("receipts"),
                                                    F.sum("total_amount").alias("revenue"))
    attrs = customers.select("customer_id", "customer_segment", "loyalty_member", F.lit(True).alias("known"))
    j = per_customer.join(attrs, "customer_id", "left")
    return (j.groupBy(F.coalesce(F.col("known"), F.lit(False)).alias("known"), "customer_segment", "loyalty_member")
            .agg(F.sum("receipts").alias("receipts"), F.sum("revenue").alias("revenue"),
                 F.count("customer_id").alias("customers")))


def hourly_traffic_profile(sales: DataFrame) -> DataFrame:
    """Sales and revenue per (ISO weekday, hour) for well-formed times."""
    t = F.col("transaction_time")
    return (sales.where(F.col("transaction_date").isNotNull() & t.rlike(VALID_TIME))
            .groupBy(iso_weekday(F.col("transaction_date")).alias("weekday"),
                     F.substring(t, 1, 2).try_cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").alias("revenue")))


DEDUP_CTE = """WITH d AS (
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) AS rn
               FROM receipts WHERE transaction_id IS NOT NULL) AS ranked WHERE rn = 1)
"""

DAILY_STORE_REVENUE_SQL = DEDUP_CTE + """
SELECT store_id, transaction_date, CAST(count(*) AS BIGINT) AS receipts, CAST(sum(quantity) AS BIGINT) AS units,
       sum(total_amount) AS revenue
FROM d GROUP BY store_id, transaction_date
"""

MONTHLY_BRAND_CATEGORY_SQL = DEDUP_CTE + """
SELECT date_trunc('month', d.transaction_date)::DATE AS month, p.brand, p.category,
       CAST(count(*) AS BIGINT) AS receipts, CAST(sum(d.quantity) AS BIGINT) AS units, sum(d.total_amount) AS revenue
FROM d LEFT JOIN products p ON p.product_id = d.product_id
GROUP BY 1, 2, 3
"""

STORE_TYPE_CITY_ROLLUP_SQL = DEDUP_CTE + """
, j AS (SELECT s.store_type, s.city, d.total_amount FROM d LEFT JOIN stores s ON s.store_id = d.store_id)
SELECT 0 AS level, store_type, city, CAST(count(*) AS BIGINT) AS receipts, sum(total_amount) AS revenue
FROM j GROUP BY store_type, city
UNION ALL SELECT 1, store_type, NULL, CAST(count(*) AS BIGINT), sum(total_amount) FROM j GROUP BY store_type
UNION ALL SELECT 2, NULL, NULL, CAST(count(*) AS BIGINT), sum(total_amount) FROM j
"""

PRODUCT_MARGIN_SQL = DEDUP_CTE + """
, p AS (SELECT product_id, any_value(cost) AS cost, any_value(brand) AS brand FROM products
        GROUP BY product_id HAVING count(*) = 1 AND any_value(cost) IS NOT NULL)
SELECT brand, sum(total_amount) AS revenue, sum(cost * quantity) AS cost_of_goods,
       sum(total_amount) - sum(cost * quantity) AS margin,
       CASE WHEN sum(total_amount) <> 0
            THEN 100.0 * (sum(total_amount) - sum(cost * quantity)) / sum(total_amount) END AS margin_pct
FROM d JOIN p ON p.product_id = d.product_id
WHERE quantity IS NOT NULL AND total_amount IS NOT NULL
GROUP BY brand
"""

DISCOUNT_MONTH_SQL = DEDUP_CTE + """
SELECT CAST(month(transaction_date) AS INTEGER) AS month, CAST(count(*) AS BIGINT) AS receipts,
       count(*) FILTER (WHERE discount_percent > 0) / count(*) AS discounted_share,
       avg(discount_percent) AS avg_discount_percent, sum(total_amount) AS revenue
FROM d WHERE transaction_date IS NOT NULL GROUP BY 1
"""

WEEKEND_QUANTITY_SQL = DEDUP_CTE + """
SELECT is_weekend, quantity, receipts, receipts / sum(receipts) OVER (PARTITION BY is_weekend) AS share
FROM (SELECT isodow(transaction_date) >= 6 AS is_weekend, quantity, CAST(count(*) AS BIGINT) AS receipts
      FROM d WHERE transaction_date IS NOT NULL AND quantity IS NOT NULL GROUP BY 1, 2) AS c
"""

PAYMENT_CHANNEL_SQL = DEDUP_CTE + """
SELECT payment_method, channel, receipts, revenue, receipts / sum(receipts) OVER () AS share
FROM (SELECT payment_method, channel, CAST(count(*) AS BIGINT) AS receipts, sum(total_amount) AS revenue
      FROM d GROUP BY 1, 2) AS c
"""

SEGMENT_LOYALTY_SQL = DEDUP_CTE + """
SELECT c.customer_id IS NOT NULL AS known, c.customer_segment, c.loyalty_member,
       CAST(count(*) AS BIGINT) AS receipts, sum(d.total_amount) AS revenue,
       CAST(count(DISTINCT d.customer_id) AS BIGINT) AS customers
FROM d LEFT JOIN shoppers c ON c.customer_id = d.customer_id
GROUP BY 1, 2, 3
"""

HOURLY_TRAFFIC_SQL = DEDUP_CTE + """
SELECT CAST(isodow(transaction_date) AS INTEGER) AS weekday, CAST(substr(transaction_time, 1, 2) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS receipts, sum(total_amount) AS revenue
FROM d WHERE transaction_date IS NOT NULL
  AND regexp_full_match(transaction_time, '([01][0-9]|2[0-3]):[0-5][0-9]:00')
GROUP BY 1, 2
"""
