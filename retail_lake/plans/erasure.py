"""Erasure of deleted customers from the bronze tables.

A customer whose last change is a delete is erased: the row leaves the customer table, and past
sales become anonymous.  Only sale days with such sales are rewritten.  Afterwards the files of
earlier versions that still hold an erased id are removed.

Every step looks at what is stored, so a run that was stopped can simply be repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.text import ANONYMOUS, clean_id, is_known_customer
from retail_lake.operators.shoppers import DELETE
from retail_lake.sources import catalog


def erased_customers(changes: DataFrame) -> DataFrame:
    """Ids, trimmed and upper-cased as ``erased_id``, whose change with the highest number is a delete."""
    return (changes.groupBy(clean_id(F.col("customer_id")).alias("erased_id"))
            .agg(F.max_by("change_type", "change_id").alias("last"))
            .where((F.col("last") == DELETE) & F.col("erased_id").isNotNull()).select("erased_id"))


def erase_customers(changes: DataFrame, root: str, customers: str = "bronze_shoppers", sales: str = "bronze_receipts") -> list[str]:
    """Erase the deleted customers of the change feed from both stored tables.

    Returns the folders that still hold an erased id because another process wrote them: the
    owner of ``root`` has to remove those.  The list is empty if the tables were written by this process.
    """
    spark = changes.sparkSession
    erased = erased_customers(changes).checkpoint()
    erased_id = clean_id(F.col("customer_id"))

    def of_erased(rows: DataFrame) -> DataFrame:
        # Anonymous sales, a large share of all, are left out before the join.
        return (rows.where(is_known_customer(F.col("customer_id"))).withColumn("erased_id", erased_id)
                .join(erased, "erased_id", "left_semi"))

    stored = spark.table(customers)
    if not of_erased(stored).isEmpty():
        remaining = stored.withColumn("erased_id", erased_id).join(erased, "erased_id", "left_anti").select(*stored.columns)
        catalog.table_overwrite(remaining, customers, root, properties=catalog.current_version(spark, customers, root).properties)

    stored = spark.table(sales)
    days = [r[0] for r in of_erased(stored).select("transaction_date").distinct().collect()]
    if days:
        touched = F.coalesce(F.col("transaction_date").isin([d for d in days if d is not None]), F.lit(None in days))
        flagged = (stored.where(touched).withColumn("erased_id", erased_id)
                   .join(erased.withColumn("gone", F.lit(True)), "erased_id", "left"))
        anonymous = flagged.withColumn("customer_id", F.when(F.col("gone"), F.lit(ANONYMOUS)).otherwise(F.col("customer_id")))
        catalog.replace_partitions(anonymous.select(*stored.columns), sales, root, days)
    return [folder for table in (customers, sales) for folder in catalog.forget_old_files(spark, table, root, of_erased)]
