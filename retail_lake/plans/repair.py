"""Comparison of a stored sales table with its source, and repair of the sale days that differ."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.operators.rules import lineage_columns
from retail_lake.schemas import RECEIPT_COLUMNS
from retail_lake.sources import catalog

DAY = "transaction_date"


def _sums(rows: DataFrame, side: str) -> DataFrame:
    """Per sale day, the number of rows and a sum of their hashes."""
    row_hash = F.xxhash64(*RECEIPT_COLUMNS, *[F.col(c).isNull() for c in RECEIPT_COLUMNS]).cast("decimal(38,0)")
    return rows.groupBy(F.col(DAY).alias(f"{side}_day")).agg(F.count("*").alias(f"{side}_rows"), F.sum(row_hash).alias(f"{side}_hash"))


def compare_days(source: DataFrame, stored: DataFrame) -> DataFrame:
    """``transaction_date, source_rows, stored_rows, missing_rows, surplus_rows`` for each day in either table.

    Copies count.  Days whose row counts and hash sums agree are equal; only the rows of the
    others are compared with each other.
    """
    days = (_sums(source, "source").join(_sums(stored, "stored"), F.col("source_day").eqNullSafe(F.col("stored_day")), "full")
            .select(F.coalesce("source_day", "stored_day").alias("day"), F.coalesce("source_rows", F.lit(0)).alias("source_rows"),
                    F.coalesce("stored_rows", F.lit(0)).alias("stored_rows"),
                    (~F.col("source_hash").eqNullSafe(F.col("stored_hash")) | ~F.col("source_rows").eqNullSafe(F.col("stored_rows"))).alias("differs"))
            .checkpoint())
    doubtful = days.where("differs").select("day")

    def counted(rows: DataFrame, sign: int) -> DataFrame:
        return rows.join(doubtful, rows[DAY].eqNullSafe(doubtful["day"]), "left_semi").select(*RECEIPT_COLUMNS, F.lit(sign).alias("sign"))

    balance = counted(source, 1).union(counted(stored, -1)).groupBy(*RECEIPT_COLUMNS).agg(F.sum("sign").alias("more"))
    differences = balance.groupBy(F.col(DAY).alias("changed_day")).agg(
        F.sum(F.greatest("more", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("surplus"))
    return (days.join(differences, F.col("day").eqNullSafe(F.col("changed_day")), "left")
            .select(F.col("day").alias(DAY), "source_rows", "stored_rows", F.coalesce("missing", F.lit(0)).alias("missing_rows"),
                    F.coalesce("surplus", F.lit(0)).alias("surplus_rows")))


def repair_days(source: DataFrame, table: str, root: str, source_file: str, at=None) -> DataFrame:
    """Reload the days of a stored sales table that differ from ``source``, leaving the files of all others.

    Returns the comparison from before the repair with ``final_rows``, the rows stored afterwards.  A second
    run finds no difference and writes nothing.
    """
    found = compare_days(source, source.sparkSession.table(table)).checkpoint()
    days = [r[0] for r in found.where("missing_rows > 0 OR surplus_rows > 0").select(DAY).collect()]
    if days:
        differs = F.coalesce(F.col(DAY).isin([d for d in days if d is not None]), F.lit(None in days))
        catalog.replace_partitions(lineage_columns(source.where(differs), source_file, at), table, root, days)
    final = source.sparkSession.table(table).groupBy(F.col(DAY).alias("final_day")).agg(F.count("*").alias("final"))
    return (found.join(final, F.col(DAY).eqNullSafe(F.col("final_day")), "left")
            .select(*found.columns, F.coalesce("final", F.lit(0)).alias("final_rows")))
