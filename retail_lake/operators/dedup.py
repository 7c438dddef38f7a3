"""Receipt deduplication and the duplicate report.

Sales rows may be delivered twice (identical copies) or re-sent later with
changed values under the same transaction id.  The latest landing wins.

Picking the latest row is a ranking window filtered to the first row: Spark
plans it with a per-task group limit before the shuffle (``WindowGroupLimit``),
so each map task passes on at most one row per transaction id and a key
repeated in a third of all rows still costs one row per task.  The duplicate
report is a grouped aggregation, combined inside each task the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.operators.joins import split_repeated
from retail_lake.schemas import RECEIPT_COLUMNS

# Expected result of the latest-landing deduplication, as DuckDB SQL.
LATEST_RECEIPTS_SQL = """
SELECT transaction_id, transaction_date, transaction_time, store_id, product_id, customer_id,
       quantity, unit_price, discount_percent, discount_amount, total_amount, payment_method,
       channel, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) AS rn
      FROM receipts WHERE transaction_id IS NOT NULL) AS ranked
WHERE rn = 1
"""

DUPLICATE_RECEIPTS_SQL = """
SELECT transaction_id, count(*) AS copies,
       count(DISTINCT row(transaction_date, transaction_time, store_id, product_id, customer_id,
             quantity, unit_price, discount_percent, discount_amount, total_amount,
             payment_method, channel, landed_at)) AS versions,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM receipts WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) > 1
"""


def latest_per_key(df: DataFrame, key: str, order, columns=None) -> DataFrame:
    """One row per non-NULL ``key``: the row greatest in ``order`` (a column name or a list).

    Rows tied on ``order`` are broken by the remaining columns (greatest
    first, NULL last), so the result is the same on every run and layout.
    Output keeps ``columns`` order.
    """
    order = [order] if isinstance(order, str) else list(order)
    columns = list(columns or df.columns)
    rest = [c for c in columns if c != key and c not in order]
    ranking = Window.partitionBy(key).orderBy(*[F.col(c).desc_nulls_last() for c in order + rest])
    return (df.where(F.col(key).isNotNull())
              .withColumn("_rank", F.row_number().over(ranking))
              .where(F.col("_rank") == 1)
              .select(*columns))


def latest_of_repeated(df: DataFrame, key: str, order, columns=None) -> DataFrame:
    """As ``latest_per_key``, for wide tables in which most keys occur once: rows of those are neither sorted nor shuffled."""
    once, others = split_repeated(df.where(F.col(key).isNotNull()), key)
    latest = latest_per_key(others, key, order, columns)
    return once.select(*latest.columns).union(latest)


def dedup_receipts(receipts: DataFrame) -> DataFrame:
    """One row per transaction id: the latest-landed version, 14 columns unchanged."""
    return latest_of_repeated(receipts, "transaction_id", "landed_at", RECEIPT_COLUMNS)


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Transactions delivered more than once: copies, distinct versions, first and last landing.

    Repeated ids are found from the id column alone; whole rows are compared only for those.
    """
    whole_row = F.struct(*[F.col(c) for c in RECEIPT_COLUMNS])
    repeated = receipts.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("transaction_id")
    return (receipts.join(repeated, "transaction_id", "left_semi")
            .groupBy("transaction_id").agg(
                F.count(F.lit(1)).alias("copies"),
                F.count_distinct(whole_row).alias("versions"),
                F.min("landed_at").alias("first_landed_at"),
                F.max("landed_at").alias("last_landed_at")))
