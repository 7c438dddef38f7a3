"""Streaming operators: each starts a query and returns the ``StreamingQuery``.

Every query takes a checkpoint folder; restarting with the same folder
resumes where the previous run stopped.  ``available_now=True`` drains what
has landed and stops, which suits scheduled runs; otherwise the query keeps
running on a processing-time trigger.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from retail_lake.operators.dedup import latest_per_key
from retail_lake.operators.rules import lineage_columns
from retail_lake.operators.shoppers import DELETE, latest_changes
from retail_lake.schemas import CUSTOMER_COLUMNS, RECEIPT_COLUMNS, RECEIPTS
from retail_lake.sources import catalog, upload
from retail_lake.sources.folders import complete_runs, new_run_folder, record_run, try_read

BATCH = "batch_id"


def read_landing(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int = 8) -> DataFrame:
    """Stream the Parquet files landing in ``folder``, oldest first, a few files per micro-batch."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def ingest_stream(stream: DataFrame, table_path: str, checkpoint: str, at=None,
                  source_file: str = "receipts.csv", available_now: bool = True,
                  interval: str = "1 minute") -> StreamingQuery:
    """Append every arriving row, with lineage columns, to a day-partitioned Parquet table.

    The file sink's commit log makes the output exactly-once: files of a
    micro-batch become visible only when it commits, and a restarted query
    redoes uncommitted batches without repeating committed ones.  The rows of a day
    are brought together first, so a micro-batch adds few files, however many tasks read it.
    """
    rows = lineage_columns(stream, source_file, at).hint("rebalance", "transaction_date")
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .partitionBy("transaction_date"))
    return _trigger(writer, available_now, interval).start(table_path)


def _changelog_writer(out: str):
    """foreachBatch function writing a micro-batch's records to ``out/batch_id=<n>/attempt=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{out}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}")
    return write


def _aggregate_stream(agg: DataFrame, out: str, checkpoint: str, available_now: bool, interval: str):
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(_changelog_writer(out)))
    return _trigger(writer, available_now, interval).start()


def _snapshots(out: str) -> str:
    return f"{out.rstrip('/')}_snapshots"


def latest_records(spark: SparkSession, out: str, keys, columns) -> DataFrame:
    """Per key, the record of the latest micro-batch (attempts of one batch are identical).

    When a snapshot made by ``compact`` exists, only the batches after it are
    read (the batch folders before it are pruned by partition filters).
    """
    log = try_read(spark, out)
    if log is None:
        return None
    rest = [c for c in columns if c not in keys]
    log = log.select(F.col(BATCH).cast("long").alias(BATCH), *keys, *rest)
    runs = complete_runs(spark, _snapshots(out))
    if runs:
        snap = spark.read.parquet(runs[-1])
        upto = snap.select(F.max(BATCH)).first()[0]
        log = log.where(F.col(BATCH) > F.lit(upto)).unionByName(snap.select(BATCH, *keys, *rest))
    return _latest(log, keys, rest).select(*keys, *rest)


def _latest(log: DataFrame, keys, rest) -> DataFrame:
    """Per key, the record of the highest batch id (records of one batch agree)."""
    ranking = Window.partitionBy(*keys).orderBy(F.col(BATCH).desc(), *[F.col(c).desc_nulls_last() for c in rest])
    return log.withColumn("_rank", F.row_number().over(ranking)).where(F.col("_rank") == 1).drop("_rank")


def compact(spark: SparkSession, out: str, keys, columns) -> str:
    """Fold all change records so far into a snapshot that later reads start from.

    The snapshot keeps each key's latest record with its batch id; records of
    later batches still override it.  Nothing is deleted.
    """
    rest = [c for c in columns if c not in keys]
    current = spark.read.parquet(out).select(F.col(BATCH).cast("long").alias(BATCH), *keys, *rest)
    runs = complete_runs(spark, _snapshots(out))
    if runs:
        snap = spark.read.parquet(runs[-1])
        upto = snap.select(F.max(BATCH)).first()[0]
        current = current.where(F.col(BATCH) > F.lit(upto)).unionByName(snap.select(BATCH, *keys, *rest))
    folded = _latest(current, keys, rest).select(BATCH, *keys, *rest)
    path = new_run_folder(_snapshots(out))
    folded.write.mode("errorifexists").parquet(path)
    record_run(spark, _snapshots(out), path)
    return path


def store_day_revenue_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                             interval: str = "1 minute") -> StreamingQuery:
    """Running sales, units and revenue per (store_id, transaction_date) as rows arrive.

    No watermark: every delivered row counts however late it lands, so the
    state holds one row per store and day.
    """
    agg = stream.groupBy("store_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("receipts"), F.sum("quantity").alias("units"),
        F.sum("total_amount").alias("revenue"))
    return _aggregate_stream(agg, out, checkpoint, available_now, interval)


STORE_DAY_KEYS = ["store_id", "transaction_date"]
STORE_DAY_COLUMNS = ["store_id", "transaction_date", "receipts", "units", "revenue"]


def read_store_day_revenue(spark: SparkSession, out: str) -> DataFrame:
    return latest_records(spark, out, STORE_DAY_KEYS, STORE_DAY_COLUMNS)


def first_arrival_stream(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Append the first-landed row of each transaction id to the table in ``out``; later arrivals are dropped.

    The ids stored with earlier micro-batches tell which transactions have passed, so they outlive any stop and take no
    memory between batches.  Rows that arrive together are ordered by landing time.  A batch counts once its
    folder is recorded: one that stopped before is written again elsewhere, one that is run again adds nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, folder = batch.sparkSession, f"{out}/{BATCH}={batch_id}"
        stored = complete_runs(spark, out)
        if any(path.startswith(f"{folder}/") for path in stored):
            return
        rest = [F.col(c).desc_nulls_last() for c in RECEIPT_COLUMNS if c not in ("transaction_id", "landed_at")]
        arrival = Window.partitionBy("transaction_id").orderBy(F.col("landed_at").asc_nulls_last(), *rest)
        first = (batch.select(*RECEIPT_COLUMNS).where(F.col("transaction_id").isNotNull())
                 .withColumn("_rank", F.row_number().over(arrival)).where("_rank = 1").drop("_rank"))
        if stored:
            first = first.join(spark.read.schema(RECEIPTS).parquet(*stored).select("transaction_id"), "transaction_id", "left_anti")
        path = new_run_folder(folder)
        first.select(*RECEIPT_COLUMNS).write.mode("errorifexists").parquet(path)
        record_run(spark, out, path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_first_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """The rows that ``first_arrival_stream`` has let pass so far."""
    stored = complete_runs(spark, out)
    return spark.read.schema(RECEIPTS).parquet(*stored) if stored else spark.createDataFrame([], RECEIPTS)


#: Versions of the customer table that are left for readers while batches are merged.
KEPT_VERSIONS = 3


def start_customer_table(customers: DataFrame, name: str, root: str) -> None:
    """Store the customer master as the table that a change stream keeps up to date, unless it is there."""
    if catalog.open_table(customers.sparkSession, _states(name), root) is None:
        states = customers.select(*CUSTOMER_COLUMNS, F.lit(None).cast("long").alias("change_id"), F.lit(False).alias("deleted"))
        catalog.table_overwrite(states, _states(name), root)
    _show_customers(customers.sparkSession, name)


def _states(name: str) -> str:
    return f"{name}_states"


def _show_customers(spark: SparkSession, name: str) -> None:
    """``name`` shows the customers that are not deleted, always of the current version."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(CUSTOMER_COLUMNS)} FROM {_states(name)} WHERE NOT deleted")


def merge_customer_batch(changes: DataFrame, batch_id: int, name: str, root: str) -> None:
    """Merge one micro-batch of changes into the stored customer table.

    Of a customer's changes, the stored one included, the highest-numbered decides, so an older change never
    overwrites a newer one.  Deleted customers keep their change number for that.  The batch number is stored
    in the same step as the rows: a batch that is run again changes nothing.
    """
    spark = changes.sparkSession
    stored = catalog.open_table(spark, _states(name), root)
    if batch_id <= int(catalog.table_properties(spark, _states(name)).get(BATCH, -1)):
        return
    newest = latest_changes(changes).select(*CUSTOMER_COLUMNS, "change_id", (F.col("change_type") == DELETE).alias("deleted"))
    merged = latest_per_key(stored.unionByName(newest), "customer_id", "change_id")
    catalog.table_overwrite(merged.select(*stored.columns), _states(name), root, properties={BATCH: str(batch_id)})
    # Readers may still be at the version before this one.
    catalog.expire_versions(spark, _states(name), root, keep=KEPT_VERSIONS)


def customer_upsert_stream(changes: DataFrame, name: str, root: str, checkpoint: str, available_now: bool = True,
                           interval: str = "1 minute") -> StreamingQuery:
    """Merge each micro-batch of the change feed into table ``name``, started by ``start_customer_table``."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_customer_batch(batch, batch_id, name, root)

    writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _trigger(writer, available_now, interval).start()


def upload_parse_stream(lines: DataFrame, clean_out: str, quarantine_out: str, checkpoint: str,
                        available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Parse landed lines per micro-batch into clean typed rows and a quarantine.

    Each micro-batch holds whole files, so the header check sees a file's
    first line together with its data lines.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = upload.classify_lines(batch).persist()
        attempt = uuid.uuid4().hex
        upload.clean_rows(classified).write.mode("errorifexists").parquet(
            f"{clean_out}/{BATCH}={batch_id}/attempt={attempt}")
        upload.quarantine(classified).write.mode("errorifexists").parquet(
            f"{quarantine_out}/{BATCH}={batch_id}/attempt={attempt}")
        classified.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now, interval).start()


def read_parsed(spark: SparkSession, out: str) -> DataFrame:
    """Parsed rows of all micro-batches, one per (file_name, line_no)."""
    rows = try_read(spark, out)
    if rows is None:
        return None
    cols = [c for c in rows.columns if c not in (BATCH, "attempt")]
    return latest_records(spark, out, ["file_name", "line_no"], cols)


def event_time():
    """Sale instant from the date and a well-formed HH:MM:SS time (NULL otherwise)."""
    text = F.concat_ws(" ", F.col("transaction_date").cast("string"), F.col("transaction_time"))
    ok = F.col("transaction_time").rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z")
    return F.when(ok & F.col("transaction_date").isNotNull(), F.to_timestamp(text, "yyyy-MM-dd HH:mm:ss"))


def hourly_revenue_stream(stream: DataFrame, table_path: str, checkpoint: str, delay: str = "2 days",
                          available_now: bool = True, interval: str = "1 minute") -> StreamingQuery:
    """Hourly store revenue by sale time, closed once the watermark passes the hour.

    Rows whose sale time is more than ``delay`` behind the latest sale time
    seen are dropped as too late; finished hours are appended once.  Sales dated
    after their own landing are left out before the watermark is taken: one such
    row would otherwise make all later sales count as too late.
    """
    timed = (stream.withColumn("event_time", event_time())
             .where(F.col("event_time") <= F.coalesce("landed_at", F.current_timestamp())))
    agg = (timed.withWatermark("event_time", delay)
           .groupBy(F.window("event_time", "1 hour").alias("hour"), "store_id")
           .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").alias("revenue"))
           .select(F.col("hour.start").alias("hour_start"), "store_id", "receipts", "revenue"))
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(table_path)
