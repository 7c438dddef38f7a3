"""The reporting table: every transaction with its store, product and the customer's segment at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.operators.dedup import dedup_receipts
from retail_lake.operators.joins import spread_lookup
from retail_lake.operators.shoppers import DELETE
from retail_lake.schemas import RECEIPT_COLUMNS

CUSTOMER_FIELDS = ["customer_segment", "loyalty_member"]


def _utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def customer_periods(changes: DataFrame) -> DataFrame:
    """``customer_id, from_day, to_day`` (the first day after, NULL for the last period), ``deleted`` and the customer's fields.

    On each day the change with the highest number of those exported by then is in force, so an old
    change that is exported late starts no period.  A customer has at most one period per day.
    """
    state = F.struct(F.col("change_id"), (F.col("change_type") == DELETE).alias("deleted"), *CUSTOMER_FIELDS)
    daily = changes.groupBy("customer_id", _utc_day(F.col("exported_at")).alias("from_day")).agg(F.max(state).alias("state"))
    by_day = Window.partitionBy("customer_id").orderBy("from_day")
    in_force = daily.withColumn("state", F.max("state").over(by_day))
    starts = in_force.withColumn("before", F.lag("state.change_id").over(by_day)).where("before IS NULL OR before <> state.change_id")
    return starts.select("customer_id", "from_day", F.lead("from_day").over(by_day).alias("to_day"), "state.deleted",
                         *[F.col(f"state.{c}").alias(c) for c in CUSTOMER_FIELDS])


def sales_mart(receipts: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per transaction, its last landed version, with attributes of its store, product and customer.

    ``customer_segment`` and ``loyalty_member`` are those in force on the sale day: a later change never alters the
    sales before it.  Before a customer's first change, and for sales without a date, the customer master
    decides.  Unknown ids give NULLs.
    """
    sales = dedup_receipts(receipts.select(*RECEIPT_COLUMNS))
    periods = customer_periods(changes).select("customer_id", "from_day", "to_day", "deleted",
                                               F.struct(*CUSTOMER_FIELDS).alias("changed"))
    master = customers.select("customer_id", F.struct(*CUSTOMER_FIELDS).alias("master"))
    day = F.col("transaction_date")
    on_day = (day >= F.col("from_day")) & (F.col("to_day").isNull() | (day < F.col("to_day")))
    customer = F.when(F.col("deleted").isNull(), F.col("master")).when(~F.col("deleted"), F.col("changed"))
    placed = (sales.join(stores.select("store_id", "city", "store_type"), "store_id", "left")
              .join(products.select("product_id", "brand", "category"), "product_id", "left"))
    # Anonymous sales, a large part of all, share one customer id.
    known = spread_lookup(placed, master, "customer_id", receipts, ["transaction_id"])
    return (spread_lookup(known, periods, "customer_id", receipts, ["transaction_id"], where=on_day)
            .withColumn("customer", customer)
            .select("transaction_id", "transaction_date", "store_id", "city", "store_type", "product_id", "brand", "category",
                    "customer_id", *[F.col(f"customer.{c}").alias(c) for c in CUSTOMER_FIELDS], "quantity", "total_amount"))


# The same by looking up each sale's change, as DuckDB SQL.
SALES_MART_SQL = f"""
WITH sales AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC,
                      {", ".join(f"{c} DESC NULLS LAST" for c in RECEIPT_COLUMNS if c not in ("transaction_id", "landed_at"))}) AS place
               FROM receipts QUALIFY place = 1),
latest AS (SELECT s.transaction_id, max(u.change_id) AS change_id FROM sales s JOIN shopper_updates u
           ON u.customer_id = s.customer_id AND CAST(timezone('UTC', u.exported_at) AS DATE) <= s.transaction_date GROUP BY ALL),
changes AS (SELECT * FROM shopper_updates QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY exported_at) = 1)
SELECT s.transaction_id, s.transaction_date, s.store_id, st.city, st.store_type, s.product_id, p.brand, p.category, s.customer_id,
       CASE WHEN c.change_type IS NULL THEN m.customer_segment WHEN c.change_type <> 'delete' THEN c.customer_segment END AS customer_segment,
       CASE WHEN c.change_type IS NULL THEN m.loyalty_member WHEN c.change_type <> 'delete' THEN c.loyalty_member END AS loyalty_member,
       s.quantity, s.total_amount
FROM sales s LEFT JOIN stores st USING (store_id) LEFT JOIN products p USING (product_id) LEFT JOIN shoppers m ON m.customer_id = s.customer_id
LEFT JOIN latest l ON l.transaction_id = s.transaction_id LEFT JOIN changes c ON c.change_id = l.change_id
"""
