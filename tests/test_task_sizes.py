"""The work of one task stays small however large a table is."""

from __future__ import annotations

from pyspark.sql import functions as F

from retail_lake.plans import bronze, upload
from retail_lake.schemas import RECEIPTS
from retail_lake.sources import catalog, csv, workspace

READ, SHUFFLED = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def _sales_of_one_day(spark, rows=20_000):
    known = {"transaction_id": F.col("id").cast("string"), "transaction_date": F.lit("2024-01-01").cast("date"),
             "landed_at": F.lit("2024-01-02").cast("timestamp")}
    return spark.range(0, rows, 1, 8).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in RECEIPTS])


def test_profile_runs_in_small_tasks(spark, tmp_path, monkeypatch):
    seen, report, before = [], bronze.quality_report, spark.conf.get(READ)

    def watched(*args):
        seen.append(int(spark.conf.get(READ)))
        return report(*args)

    monkeypatch.setattr(bronze, "quality_report", watched)
    found = bronze.bronze_ingest({"receipts": (_sales_of_one_day(spark, 10), RECEIPTS)}, str(tmp_path), "profiled_")
    assert seen == [workspace.TASK_BYTES[READ]] and spark.conf.get(READ) == before
    assert found.where("metric = 'row_count'").first()["value"] == 10


def test_keys_are_counted_in_small_tasks_with_few_partitions(spark, monkeypatch):
    monkeypatch.setitem(workspace.TASK_BYTES, SHUFFLED, 10_000)
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(first, None)
    with workspace.small_tasks(spark):
        # Spark makes no partition smaller than 1 MB here.
        counts = spark.range(4_000_000).groupBy(F.xxhash64("id").alias("key")).count()
        counted = [r["n"] for r in counts.groupBy(F.spark_partition_id()).agg(F.sum("count").alias("n")).collect()]
    assert sum(counted) == 4_000_000 and max(counted) < 250_000
    assert spark.conf.get(first, None) == before


def test_large_day_is_stored_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(workspace.TASK_BYTES, SHUFFLED, 10_000)
    stored = catalog.table_overwrite_partitioned(_sales_of_one_day(spark), "one_day", str(tmp_path))
    assert len(stored.inputFiles()) > 1 and stored.count() == 20_000


def test_merged_sales_are_stored_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(workspace.TASK_BYTES, SHUFFLED, 10_000)
    sales = _sales_of_one_day(spark)
    uploads = sales.limit(5).withColumn("file_name", F.lit("a.csv")).withColumn("line_no", F.lit(2))
    upload.merge_into_table(sales, uploads, "one_merged_day", str(tmp_path))
    stored = spark.table("one_merged_day")
    assert len(stored.inputFiles()) > 1 and stored.count() == 20_000


def test_exported_files_are_small_enough_for_one_task(spark, tmp_path):
    csv.csv_export(spark.range(600_000).coalesce(1), str(tmp_path / "export"))
    rows = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv").text(str(tmp_path / "export"))
    assert rows.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] <= 500_001
