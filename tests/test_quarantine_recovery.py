"""Quarantined sales lines: what is recovered, with which values, and what a repeated run changes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_lake import jobs
from retail_lake.plans import upload as upload_plan
from retail_lake.schemas import SALES_COLUMNS
from retail_lake.sources import upload
from retail_lake.sources.tables import read_raw

LANDED = dt.datetime(2024, 5, 1)
# Made-up sale, written correctly and with other forms of its date and numbers.
GOOD = ["T1", "2024-02-29", "10:00:00", "S1", "P1", "C,1", "2", "10.5", "0", "0", "21.0", "Card", "Online"]
LOOSE = ["T1", "29.02.2024", "10:00:00", "S1", "P1", "C,1", "2.00", "10,5", "0.0", "0", "21,0", "Card", "Online"]


def csv_line(values):
    return ",".join(f'"{v}"' if "," in v else v for v in values)


def landed(spark, files):
    rows = [(name, i, line, LANDED) for name, lines in files.items() for i, line in enumerate(lines, start=1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")


def recovered(spark, root, files, name="few"):
    lines = landed(spark, files)
    tables = f"{name}_rows", f"{name}_held"
    upload_plan.store_parsed(lines, *tables, root)
    return lines, tables, {(r.file_name, r.line_no): r for r in upload_plan.recover_quarantine(lines, *tables, root).collect()}


def test_clear_lines_are_mended_and_others_keep_a_reason(spark, tmp_path):
    header, turned = ",".join(SALES_COLUMNS), list(reversed(SALES_COLUMNS))
    files = {
        "good.csv": [header, csv_line(GOOD), csv_line(LOOSE), "", "a,b", csv_line([*GOOD[:1], "30.02.2024", *GOOD[2:]]),
                     csv_line([*GOOD[:6], "2.5", *GOOD[7:]])],
        "turned.csv": ["﻿" + ",".join(turned) + "\r", csv_line(LOOSE[::-1]) + "\r", "", "a,b"],
        "twice.csv": [",".join([*SALES_COLUMNS[:12], SALES_COLUMNS[0]]), csv_line(GOOD)],
    }
    lines, tables, found = recovered(spark, str(tmp_path), files)
    assert {key: r.left_reason for key, r in found.items()} == {
        ("good.csv", 3): None, ("good.csv", 4): "empty", ("good.csv", 5): "field_count", ("good.csv", 6): "unparseable",
        ("good.csv", 7): "unparseable", ("turned.csv", 2): None, ("turned.csv", 3): "empty", ("turned.csv", 4): "field_count",
        ("twice.csv", 2): "header"}
    stored = {(r.file_name, r.line_no): tuple(r[c] for c in SALES_COLUMNS) for r in spark.table(tables[0]).collect()}
    assert set(stored) == {("good.csv", 2), ("good.csv", 3), ("turned.csv", 2)} and len(set(stored.values())) == 1
    assert all(r[c] is None for r in found.values() if r.left_reason for c in SALES_COLUMNS)
    assert spark.table(tables[1]).count() == 7


def test_a_stopped_or_repeated_recovery_adds_no_row_twice(spark, tmp_path):
    files = {"a.csv": [",".join(SALES_COLUMNS), csv_line(LOOSE), "x"]}
    lines, tables, _ = recovered(spark, str(tmp_path), files, "again")
    assert upload_plan.recover_quarantine(lines, *tables, str(tmp_path)).count() == 1
    assert spark.table(tables[0]).count() == 1
    # As after a stop between the two steps: the row is loaded, but its line is still in quarantine.
    held = upload.classify_lines(lines).where("reason IS NOT NULL").select("file_name", "line_no", "landed_at", "reason", "line")
    upload_plan.catalog.table_overwrite(held, tables[1], str(tmp_path))
    assert upload_plan.recover_quarantine(lines, *tables, str(tmp_path)).count() == 2
    assert spark.table(tables[0]).count() == 1 and spark.table(tables[1]).count() == 1


def test_sample_lines_give_each_quarantined_line_once(spark, mid_root):
    found = jobs.upload_quarantine_recovery(spark, mid_root)
    held = upload.quarantine(upload.classify_lines(read_raw(spark, mid_root, "upload_lines")))
    assert sorted(found.select("file_name", "line_no").collect()) == sorted(held.select("file_name", "line_no").collect())
    loaded = spark.table("upload_rows").where(F.col(upload_plan.RECOVERY) > 0).select("file_name", "line_no", *SALES_COLUMNS)
    kept = found.where("left_reason IS NULL").drop("left_reason")
    assert kept.count() > 0 and kept.exceptAll(loaded).isEmpty() and loaded.exceptAll(kept).isEmpty()
