"""Versions of stored tables: shared files, history, plain tables and removal of old rows."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from retail_lake.sources import catalog

DAYS = [date(2024, 1, 1), date(2024, 1, 2), None]


def files_of(root):
    return {os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


@pytest.fixture
def days(spark, tmp_path):
    rows = spark.createDataFrame([(i, DAYS[i % 3], "a+b/c %") for i in range(9)], "v int, day date, code string")
    return catalog.table_overwrite_partitioned(rows, "day_parts", str(tmp_path), ["day"])


def test_untouched_partitions_keep_their_files(spark, tmp_path, days):
    before = files_of(tmp_path)
    new = spark.createDataFrame([(100, None, "n"), (101, date(2024, 1, 3), "n")], "v int, day date, code string")
    stored = catalog.replace_partitions(new, "day_parts", str(tmp_path), [None, date(2024, 1, 2), date(2024, 1, 3)])
    assert {(r.v, r.day) for r in stored.collect()} == {(0, DAYS[0]), (3, DAYS[0]), (6, DAYS[0]), (100, None), (101, date(2024, 1, 3))}
    current = catalog.current_version(spark, "day_parts", str(tmp_path))
    assert before < files_of(tmp_path)
    assert current.folders["day=2024-01-01"] == catalog.versions(spark, "day_parts", str(tmp_path))[0].folders["day=2024-01-01"]
    assert catalog.read_version(spark, "day_parts", str(tmp_path), 1).count() == 9
    plan = stored.where("day = DATE'2024-01-01'")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_failed_replacement_leaves_the_old_table(spark, tmp_path, days):
    broken = spark.createDataFrame([("x", None, "n")], "v string, day date, code string").withColumn("v", F.raise_error(F.lit("stop")).cast("int"))
    with pytest.raises(Exception, match="stop"):
        catalog.replace_partitions(broken, "day_parts", str(tmp_path), [None])
    assert spark.table("day_parts").count() == 9


def test_partitions_by_text_are_shared_and_forgotten(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.createDataFrame([(1, "a+b/c %"), (2, "x=y"), (3, None)], "v int, code string")
    catalog.table_overwrite_partitioned(rows, "text_parts", root, ["code"])
    catalog.replace_partitions(rows.where("v = 1").withColumn("v", F.lit(9)), "text_parts", root, ["a+b/c %"])
    assert {tuple(r) for r in spark.table("text_parts").collect()} == {(9, "a+b/c %"), (2, "x=y"), (3, None)}
    assert catalog.forget_old_files(spark, "text_parts", root, lambda rows: rows.where("v = 2")) == []
    assert len(catalog.versions(spark, "text_parts", root)) == 2
    assert catalog.forget_old_files(spark, "text_parts", root, lambda rows: rows.where("v = 1")) == []
    assert len(catalog.versions(spark, "text_parts", root)) == 1 and len(files_of(root)) == 3
    assert spark.table("text_parts").count() == 3


def test_files_of_other_processes_are_reported_not_removed(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    catalog.table_overwrite(spark.range(3), "kept_files", root)
    catalog.table_overwrite(spark.range(1), "kept_files", root)
    monkeypatch.setattr(catalog, "_written", set())
    left = catalog.forget_old_files(spark, "kept_files", root, lambda rows: rows.where("id = 2"))
    assert len(left) == 2 and len(files_of(root)) >= 2


def test_newest_version_is_found_again_without_the_catalog(spark, tmp_path, days):
    root = str(tmp_path)
    spark.sql("DROP VIEW day_parts")
    for table in catalog.table_list(spark, "version_%day_parts").collect():
        spark.sql(f"DROP TABLE {table.tableName}")
    assert catalog.open_table(spark, "day_parts", root).count() == 9
    assert catalog.open_table(spark, "never_written", root) is None


def test_plain_table_survives_a_failed_switch(spark, tmp_path):
    spark.range(4).write.saveAsTable("plain_rows")
    with pytest.raises(Exception):
        catalog.table_overwrite(spark.range(2), "plain_rows", str(tmp_path), properties={"bad": None})
    assert spark.table("plain_rows").count() == 4
    assert catalog.table_overwrite(spark.range(2), "plain_rows", str(tmp_path), properties={"source": "it's"}).count() == 2
    assert catalog.table_properties(spark, "plain_rows")["source"] == "it's"
