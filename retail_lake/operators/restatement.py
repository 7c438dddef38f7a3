"""How reported revenue changed after the fact, as late and corrected sales landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.operators.joins import split_repeated
from retail_lake.schemas import RECEIPT_COLUMNS

# Amounts are summed as decimals, so that an amount taken out again leaves nothing behind.
AMOUNT = "decimal(30,8)"


def utc_month(instant: Column) -> Column:
    """First day of the month of an instant in UTC, whatever the session's time zone is."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
    return F.trunc(day, "month")


def revenue_restatement(receipts: DataFrame) -> DataFrame:
    """``sale_month, known_month, receipts, revenue``: each month's sales as known at the end of each later month.

    At a month's end a transaction counts as its last landed row until then.  When that row changes, the old one is
    booked with minus and the new one with plus; running totals of these entries are the revenue known at
    each month's end.  Sales without a date form a group of their own.
    """
    rest = [c for c in RECEIPT_COLUMNS if c not in ("transaction_id", "landed_at")]
    landed = receipts.select(*RECEIPT_COLUMNS, utc_month(F.col("landed_at")).alias("known_month"))
    last = Window.partitionBy("transaction_id", "known_month").orderBy(*[F.col(c).desc_nulls_last() for c in ["landed_at", *rest]])
    sale = F.struct(F.trunc("transaction_date", "month").alias("sale_month"), F.col("total_amount").try_cast(AMOUNT).alias("amount"))
    # Most transactions land once and never change; only the others have to be put in order.
    once, others = split_repeated(landed, "transaction_id")
    # At most one row per transaction and month of landing goes on from here.
    states = (others.withColumn("_rank", F.row_number().over(last)).where("_rank = 1")
              .select("transaction_id", "known_month", sale.alias("new")))
    earlier = Window.partitionBy("transaction_id").orderBy("known_month")
    changes = states.withColumn("old", F.lag("new").over(earlier))
    entries = F.array_compact(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("new").alias("sale")),
        F.when(F.col("old").isNotNull(), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("sale")))))
    booked = (changes.select("known_month", F.inline(entries))
              .union(once.select("known_month", F.lit(1), sale))
              .groupBy("sale.sale_month", "known_month")
              .agg(F.sum("sign").alias("receipts"), F.sum(F.col("sign") * F.col("sale.amount")).alias("amount"),
                   F.sum(F.when(F.col("sale.amount").isNotNull(), F.col("sign"))).alias("amounts")))
    # From here on there is one row per pair of months.
    months = F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    end = landed.agg(F.max("known_month").alias("last_month"))
    grid = (booked.groupBy("sale_month").agg(F.min("known_month").alias("first_month")).join(F.broadcast(end))
            .select(F.col("sale_month").alias("month"), F.explode(months).alias("known")))
    filled = grid.join(booked, F.col("month").eqNullSafe(F.col("sale_month")) & (F.col("known") == F.col("known_month")), "left")
    so_far = Window.partitionBy("month").orderBy("known").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("receipts", "amount", "amounts")}
    return filled.select(F.col("month").alias("sale_month"), F.col("known").alias("known_month"), total["receipts"].cast("long").alias("receipts"),
                         F.when(total["amounts"] > 0, total["amount"].cast("double")).alias("revenue"))


# The same by replaying each month's end, as DuckDB SQL.
REVENUE_RESTATEMENT_SQL = f"""
WITH landed AS (SELECT *, CAST(date_trunc('month', timezone('UTC', landed_at)) AS DATE) AS landed_month FROM receipts),
months AS (SELECT CAST(unnest(generate_series(min(landed_month), max(landed_month), INTERVAL 1 MONTH)) AS DATE) AS known_month FROM landed),
known AS (SELECT known_month, landed.*, row_number() OVER (PARTITION BY known_month, transaction_id ORDER BY landed_at DESC,
                 {", ".join(f"{c} DESC NULLS LAST" for c in RECEIPT_COLUMNS if c not in ("transaction_id", "landed_at"))}) AS place
          FROM months JOIN landed ON landed_month <= known_month),
totals AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS sale_month, known_month, count(*) AS receipts, sum(total_amount) AS revenue
           FROM known WHERE place = 1 GROUP BY ALL),
firsts AS (SELECT sale_month, min(known_month) AS first_month FROM totals GROUP BY sale_month)
SELECT f.sale_month, m.known_month, coalesce(t.receipts, 0) AS receipts, t.revenue
FROM firsts f JOIN months m ON m.known_month >= f.first_month
LEFT JOIN totals t ON t.sale_month IS NOT DISTINCT FROM f.sale_month AND t.known_month = m.known_month
"""
