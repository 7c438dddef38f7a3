"""Bronze layer: raw tables stored unchanged with lineage columns.

``bronze_ingest`` is the full ingestion run: type each input with its fixed
schema, profile it, stamp lineage, replace one bronze table per input (sales
partitioned by day) and report what was stored.  ``IncrementalIngest``
appends newly landed sales run by run with a commit log, so stopped or
repeated runs neither lose nor double rows.
"""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_lake import schemas
from retail_lake.operators.quality import quality_report, quality_report_sql
from retail_lake.operators.rules import lineage_columns
from retail_lake.sources import catalog, csv
from retail_lake.sources.folders import try_read
from retail_lake.sources.workspace import checkpoint_root, run_id, small_tasks

LINEAGE = ("ingestion_timestamp", "source_file")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Columns of ``schema`` in its order and types (by name; missing columns are NULL)."""
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def bronze_ingest(tables: dict, root: str, prefix: str = "bronze_", at=None,
                  partitioned=(("receipts", ("transaction_date",)),), source: str = "") -> DataFrame:
    """Ingest named raw tables into bronze tables and return the ingestion report.

    ``tables`` maps an input name to ``(DataFrame, schema)``.  Each input is
    conformed to its schema, stamped with ``ingestion_timestamp`` (``at``) and
    ``source_file`` ('<name>.csv'), all with the same time (by default the start of the run), and replaces ``<prefix><name>``; inputs
    listed in ``partitioned`` are stored one folder per partition value.  The
    report holds the quality profile of every input plus a ``stored_rows``
    metric read back from each written table.  Writes go to new folders and
    switch the catalog name only on success, so a failed run leaves the
    previous tables readable, and a rerun with the same ``at`` gives the same
    tables.  ``source``, the folder of the inputs, is recorded with each table.
    """
    at = at or datetime.now(timezone.utc)
    parts = dict(partitioned)
    reports = []
    for name, (df, schema) in tables.items():
        checkpoint_root(df.sparkSession)
        typed = conform(df, schema)
        stamped = lineage_columns(typed, f"{name}.csv", at)
        table = f"{prefix}{name}"
        if name in parts:
            stored = catalog.table_overwrite_partitioned(stamped, table, root, parts[name], properties={"source": source})
        else:
            stored = catalog.table_overwrite(stamped, table, root, properties={"source": source})
        with small_tasks(df.sparkSession):
            reports.append(quality_report(typed, name).checkpoint())
        reports.append(stored.agg(F.count(F.lit(1)).cast("double").alias("value")).select(
            F.lit(name).alias("table_name"), F.lit("stored_rows").alias("metric"),
            F.lit(None).cast("string").alias("column_name"), "value"))
    return reduce(DataFrame.unionByName, reports)


#: CSV files of the source system and their columns.
CSV_SCHEMAS = {"stores": schemas.STORES, "products": schemas.PRODUCTS, "customers": schemas.CUSTOMERS, "sales": schemas.SALES}


def csv_bronze_ingest(spark: SparkSession, folder: str, root: str, at=None, multiline: bool = False) -> DataFrame:
    """Ingest ``<name>.csv`` below ``folder`` for each of ``CSV_SCHEMAS`` into ``bronze_<name>``.

    Fields that do not parse and empty text become NULL.  Large files are read by several tasks, unless
    ``multiline`` says that quoted fields may hold line breaks: then each file is one task.
    Returns the ingestion report, with the ``total_revenue`` of the stored sales.
    """
    tables = {}
    for name, schema in CSV_SCHEMAS.items():
        rows = csv.csv_typed_scan(spark, f"{folder}/{name}.csv", schema, multiline=multiline)
        empty_as_null = [F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType.typeName() == "string"
                         else F.col(f.name) for f in schema]
        tables[name] = rows.select(*empty_as_null), schema
    report = bronze_ingest(tables, root, at=at, partitioned=(("sales", ("transaction_date",)),))
    revenue = spark.table("bronze_sales").agg(F.sum("total_amount").alias("value")).select(
        F.lit("sales").alias("table_name"), F.lit("total_revenue").alias("metric"),
        F.lit(None).cast("string").alias("column_name"), "value")
    return report.unionByName(revenue)


def without_lineage(df: DataFrame) -> DataFrame:
    return df.drop(*LINEAGE)


class IncrementalIngest:
    """Append newly landed rows to a day-partitioned table, one committed run at a time.

    Layout below ``base``::

        data/run_id=<n>/attempt=<id>/transaction_date=<day>/part-*.parquet
        commits/run_id=<n>/part-*.parquet   (one row: run_id, attempt, low, high, merged_days)

    Run ``n`` takes rows with ``low < landed_at <= high`` where ``low`` is the
    previous committed cutoff, writes them under a fresh attempt folder and
    then writes its commit row.  Readers see only committed attempts, so a
    run stopped before its commit leaves no visible rows, and rerunning a run
    whose cutoff is already committed adds nothing.

    ``compact`` is such a run too: it stores the rows of some days anew, and its
    commit names them in ``merged_days``, so that their earlier files are no longer read.
    """

    COMMIT = "attempt string, low timestamp, high timestamp, merged_days array<string>"

    def __init__(self, spark: SparkSession, base: str, time_column: str = "landed_at",
                 partition_by=("transaction_date",)):
        self.spark = spark
        self.base = base.rstrip("/")
        self.time_column = time_column
        self.partition_by = list(partition_by)

    @property
    def data_path(self) -> str:
        return f"{self.base}/data"

    @property
    def commits_path(self) -> str:
        return f"{self.base}/commits"

    def commits(self) -> DataFrame:
        schema = f"{self.COMMIT}, run_id long"
        commits = try_read(self.spark, self.commits_path, schema=schema)
        return self.spark.createDataFrame([], schema) if commits is None else commits

    def last_commit(self):
        """(run_id, high) of the latest committed run, or (0, None)."""
        row = self.commits().agg(F.max(F.struct("run_id", "high")).alias("c")).first()["c"]
        return (0, None) if row is None else (row["run_id"], row["high"])

    def run(self, source: DataFrame, cutoff: datetime, at=None, source_file: str = "receipts.csv",
            stop_before_commit: bool = False) -> int:
        """Append the rows landed after the last commit and up to ``cutoff``; return the run id.

        ``stop_before_commit`` ends the run after its data write, as a crash
        would, leaving the run uncommitted.
        """
        last_id, low = self.last_commit()
        if low is not None and cutoff <= low:
            return last_id
        run_no = last_id + 1
        attempt = run_id()
        t = F.col(self.time_column)
        window = t <= F.lit(cutoff)
        if low is not None:
            window = window & (t > F.lit(low))
        rows = lineage_columns(source.where(window), source_file, at)
        (rows.hint("rebalance", *self.partition_by)
             .write.mode("errorifexists").partitionBy(*self.partition_by)
             .parquet(f"{self.data_path}/run_id={run_no}/attempt={attempt}"))
        if stop_before_commit:
            return run_no
        self._commit(run_no, attempt, low, cutoff)
        return run_no

    def _commit(self, run_no: int, attempt: str, low, high, merged_days=None) -> None:
        """Make a run visible; fails if another one took its number meanwhile."""
        commit = self.spark.createDataFrame([(attempt, low, high, merged_days)], self.COMMIT)
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.commits_path}/run_id={run_no}")

    def table(self) -> DataFrame:
        """Rows of all committed runs (lineage columns included)."""
        return self._live().drop("run_id", "attempt", "_file", "_file_size")

    def _live(self) -> DataFrame:
        """The rows in force with their run, file and its size."""
        # Commits are listed before the data, so the files of every commit seen are seen as well.
        commits = self.commits()
        data = try_read(self.spark, self.data_path)
        if data is None:
            raise FileNotFoundError(f"nothing ingested below {self.base}")
        data = data.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_file_size"))
        live = data.join(commits.select("run_id", "attempt"), ["run_id", "attempt"], "left_semi")
        merged = (commits.select("run_id", F.explode("merged_days").alias("merged_day"))
                  .groupBy("merged_day").agg(F.max("run_id").alias("merged_by")))
        if merged.isEmpty():
            return live
        replaced = self._day_text().eqNullSafe(F.col("merged_day")) & (F.col("run_id") < F.col("merged_by"))
        return live.join(merged, replaced, "left_anti")

    def _day_text(self):
        """The partition of a row as text."""
        return F.col(self.partition_by[0]).cast("string")

    def files(self) -> DataFrame:
        """``day`` (the partition as text), ``rows``, ``files``, ``bytes``, and the first and last run that wrote them."""
        return self._files(self._live())

    def _files(self, live: DataFrame) -> DataFrame:
        per_file = live.groupBy(self._day_text().alias("day"), "run_id", "_file").agg(
            F.count("*").alias("rows"), F.max("_file_size").alias("bytes"))
        return per_file.groupBy("day").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"),
                                           F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"))

    def compact(self, file_bytes: int = 128 << 20) -> int:
        """Merge the files of each day that has several into one, or one per ``file_bytes``; return the days rewritten.

        For tables partitioned by one column.  All other days keep their files, as do those that an earlier
        compaction wrote and that nothing was added to since.  Rows, lineage columns and the landing cutoff stay as they
        are.  Readers switch to the new files with the commit; a run that stops before it changes nothing.
        """
        if len(self.partition_by) != 1:
            raise ValueError("only tables with one partition column can be compacted")
        compactions = self.commits().where("merged_days IS NOT NULL").select(F.col("run_id").alias("first_run"))
        live = self._live()
        scattered = self._files(live).where("files > 1")
        done = scattered.where("first_run = last_run").join(compactions, "first_run", "left_semi").select(F.col("day").alias("done"))
        # At most one row per partition of the table.
        found = (scattered.join(done, F.col("day").eqNullSafe(F.col("done")), "left_anti")
                 .select("day", F.ceil(F.col("bytes") / file_bytes).alias("parts")).collect())
        if not found:
            return 0
        last_id, high = self.last_commit()
        attempt, days = run_id(), [r.day for r in found]
        column = F.col(self.partition_by[0])
        touched = F.coalesce(self._day_text().isin([d for d in days if d is not None]), F.lit(None in days))
        rows = live.where(touched).drop("run_id", "attempt", "_file", "_file_size")
        parts = self.spark.createDataFrame(found, "day string, _parts long")
        part = F.pmod(F.xxhash64(*rows.columns), F.col("_parts"))
        # Each task gets whole days, or whole parts of large ones, and so writes one file for each.
        spread = rows.join(parts, self._day_text().eqNullSafe(F.col("day"))).withColumn("_part", part).repartition(column, "_part")
        (spread.select(*rows.columns).write.mode("errorifexists").partitionBy(*self.partition_by)
         .parquet(f"{self.data_path}/run_id={last_id + 1}/attempt={attempt}"))
        self._commit(last_id + 1, attempt, high, high, days)
        return len(days)


_RECEIPT_COLS = ("transaction_id, transaction_date, transaction_time, store_id, product_id, customer_id, quantity, "
                 "unit_price, discount_percent, discount_amount, total_amount, payment_method, channel, landed_at")

# What the replaced and appended tables must hold, for DuckDB.
STORES_TABLE_SQL = """
SELECT store_id, store_name, city, store_type, size_category, size_sqm, opening_date, is_active FROM stores
"""
RECEIPTS_TABLE_SQL = f"SELECT {_RECEIPT_COLS} FROM receipts"


def bronze_ingest_sql(tables: dict) -> str:
    """Expected report of ``bronze_ingest`` as DuckDB SQL: the quality report plus stored row counts."""
    stored = " UNION ALL ".join(
        f"SELECT '{n}' AS table_name, 'stored_rows' AS metric, NULL AS column_name, CAST(count(*) AS DOUBLE) AS value"
        f" FROM {n}" for n in tables)
    return f"{quality_report_sql(tables)} UNION ALL {stored}"
