"""Landed sales files: header checks, typed parsing, quarantine and recovery from it, the upsert
of parsed rows into the bronze sales table, and taking files back out of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.operators.dedup import latest_of_repeated, latest_per_key
from retail_lake.operators.joins import with_ids, without_ids
from retail_lake.schemas import RECEIPT_COLUMNS, SALES_COLUMNS
from retail_lake.sources import catalog, upload
from retail_lake.sources.workspace import checkpoint_root

#: Partition column of the table of parsed lines: 0 for lines that were clean as they landed, then one number for each recovery.
RECOVERY = "recovery"
LINE_KEY = ["file_name", "line_no"]


def parse_uploads(lines: DataFrame, materialize: bool = False):
    """``(clean, quarantined)`` from landed lines; every data line lands in exactly one.

    ``clean`` carries file_name, line_no, the 13 typed sales columns and the
    file's landed_at; ``quarantined`` carries file_name, line_no, reason and
    the line text.  With ``materialize`` the classification is computed once
    and checkpointed, for callers that store both outputs.
    """
    classified = upload.classify_lines(lines)
    if materialize:
        classified = classified.checkpoint()
    return upload.clean_rows(classified), upload.quarantine(classified)


def merge_uploads(receipts: DataFrame, clean_uploads: DataFrame) -> DataFrame:
    """Upsert parsed upload rows into sales by transaction id; the latest landing wins.

    Ties on landed_at go to the upload row, then to the greater file name and
    line number.  A ranking over those keys (then the remaining columns) picks
    the winner per transaction, so the result is the same on every run and
    rerunning the merge on its own output changes nothing.
    """
    base = receipts.select(*RECEIPT_COLUMNS, F.lit(0).alias("_src"),
                           F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("line_no"))
    ups = (clean_uploads.where(F.col("transaction_id").isNotNull())
           .select(*SALES_COLUMNS, "landed_at", F.lit(1).alias("_src"), "file_name", "line_no"))
    order = ["landed_at", "_src", "file_name", "line_no"]
    merged = latest_of_repeated(base.unionByName(ups), "transaction_id", order)
    return merged.select(*RECEIPT_COLUMNS)


def merge_into_table(receipts: DataFrame, clean_uploads: DataFrame, table: str, root: str) -> DataFrame:
    """Write the merged sales as a new version of ``table`` (by day) and return it."""
    merged = merge_uploads(receipts, clean_uploads)
    stored = catalog.table_overwrite_partitioned(merged, table, root, ("transaction_date",))
    return stored.select(*RECEIPT_COLUMNS)


def replace_sales(table: str, root: str, leaving: DataFrame, entering: DataFrame) -> DataFrame:
    """Take sales out of a stored table and put others in, rewriting only the sale days that change.

    ``leaving`` holds the transaction_id and stored transaction_date of each row to go, ``entering`` the
    new rows.  All other days keep their files.  Returns the whole table with ``day_touched``.
    """
    spark = entering.sparkSession
    days = [r[0] for r in leaving.select("transaction_date").union(entering.select("transaction_date")).distinct().collect()]
    day = F.col("transaction_date")
    # At most one value per sale day: Spark prunes the partitions to read by this list.
    touched = F.coalesce(day.isin([d for d in days if d is not None]), F.lit(None in days))
    stored = spark.table(table)
    if days:
        others = without_ids(stored.where(touched), leaving, "transaction_id")
        stored = catalog.replace_partitions(others.unionByName(entering.select(*stored.columns)), table, root, days)
    return stored.select(*RECEIPT_COLUMNS, touched.alias("day_touched"))


def merge_batch(clean_uploads: DataFrame, table: str, root: str) -> DataFrame:
    """Upsert parsed rows of newly landed files into an already merged sales table.

    Of a transaction's rows in the batch the last landed one counts (then the greater file name and line number).  It
    replaces the stored row unless that one landed later.  Merging a batch again changes no row.
    """
    newest = latest_per_key(clean_uploads.where(F.col("transaction_id").isNotNull())
                            .select(*RECEIPT_COLUMNS, "file_name", "line_no"),
                            "transaction_id", ["landed_at", "file_name", "line_no"]).select(*RECEIPT_COLUMNS)
    stored = with_ids(clean_uploads.sparkSession.table(table), newest, "transaction_id").select(
        "transaction_id", F.col("transaction_date").alias("stored_date"), F.col("landed_at").alias("stored_at"))
    # The table is only searched for ids and dates; what enters is kept for the two uses below.
    entering = (newest.join(stored, "transaction_id", "left")
                .where(F.col("stored_at").isNull() | (F.col("stored_at") <= F.col("landed_at"))).checkpoint())
    leaving = entering.where(F.col("stored_at").isNotNull()).select("transaction_id", F.col("stored_date").alias("transaction_date"))
    return replace_sales(table, root, leaving, entering)


def withdraw_files(receipts: DataFrame, clean_uploads: DataFrame, withdrawn: Column, table: str, root: str) -> DataFrame:
    """Take files back out of a merged sales table, as if they had never landed.

    ``clean_uploads`` holds the parsed rows of all merged files, and ``withdrawn`` tells those to take back.  A
    transaction whose row came from such a file gets its best other row, or leaves the table.  Doing so
    again changes no row.
    """
    uploads = clean_uploads.withColumn("_withdrawn", F.coalesce(withdrawn, F.lit(False)))
    affected = uploads.where("_withdrawn").select("transaction_id").distinct()
    base = with_ids(receipts, affected, "transaction_id")
    rest = uploads.where("NOT _withdrawn").join(affected, "transaction_id", "left_semi")
    stored = with_ids(receipts.sparkSession.table(table).select(*RECEIPT_COLUMNS), affected, "transaction_id")
    found = merge_uploads(base, rest).select("transaction_id", F.struct(*RECEIPT_COLUMNS).alias("new"))
    # Rows that already are as they should be, because nothing of a withdrawn file was in force, stay untouched.
    changed = (stored.select("transaction_id", F.struct(*RECEIPT_COLUMNS).alias("old")).join(found, "transaction_id", "left")
               .where(~F.col("old").eqNullSafe(F.col("new"))).checkpoint())
    return replace_sales(table, root, changed.select("old.transaction_id", "old.transaction_date"),
                         changed.where(F.col("new").isNotNull()).select("new.*"))


def store_parsed(lines: DataFrame, clean_table: str, quarantine_table: str, root: str) -> None:
    """Parse landed lines into a table of typed rows and a quarantine that ``recover_quarantine`` can work on."""
    checkpoint_root(lines.sparkSession)
    classified = upload.classify_lines(lines).checkpoint()
    clean = upload.clean_rows(classified).withColumn(RECOVERY, F.lit(0))
    catalog.table_overwrite_partitioned(clean, clean_table, root, (RECOVERY,))
    held = classified.where(F.col("reason").isNotNull()).select(*LINE_KEY, "landed_at", "reason", "line")
    catalog.table_overwrite(held, quarantine_table, root)


def recover_quarantine(lines: DataFrame, clean_table: str, quarantine_table: str, root: str) -> DataFrame:
    """Move the quarantined lines whose meaning is still clear to the table of typed rows.

    Recovered rows are appended as a partition of their own, so no stored file is rewritten, and only then leave the
    quarantine.  A run that stopped between the two steps can be repeated: lines that are in the typed table already
    are not appended again.  Returns every line that was in quarantine with ``left_reason`` and its sales columns.
    ``lines`` holds the landed lines, of which only the headers are read.
    """
    spark = lines.sparkSession
    checkpoint_root(spark)
    judged = upload.mend_lines(spark.table(quarantine_table), lines.where("line_no = 1")).checkpoint()
    recovered = judged.where("left_reason IS NULL")
    clean = spark.table(clean_table)
    entering = recovered.join(clean.select(*LINE_KEY), LINE_KEY, "left_anti").checkpoint()
    if not entering.isEmpty():
        number = (clean.agg(F.max(RECOVERY)).first()[0] or 0) + 1
        catalog.replace_partitions(entering.withColumn(RECOVERY, F.lit(number)), clean_table, root, [number])
    if not recovered.isEmpty():
        left = judged.where("left_reason IS NOT NULL").select(*LINE_KEY, "landed_at", F.col("left_reason").alias("reason"), "line")
        catalog.table_overwrite(left, quarantine_table, root)
    return judged.select(*LINE_KEY, "left_reason", *SALES_COLUMNS)


def header_report(lines: DataFrame) -> DataFrame:
    return upload.header_check(lines)


def typed_lines(lines: DataFrame) -> DataFrame:
    return upload.typed_scan(lines)
