"""Compaction of a table that was appended to run by run."""

from __future__ import annotations

import datetime as dt

import pytest

from retail_lake.plans.bronze import IncrementalIngest

COLUMNS = ["id", "transaction_date", "landed_at", "ingestion_timestamp", "source_file"]


@pytest.fixture
def appended(spark, tmp_path):
    """Made-up sales of three days and one without a day, landed in three runs; row 1 is delivered twice."""
    days = [dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]
    rows = [(i // 2 if i < 2 else i, days[i % 3], dt.datetime(2024, 2, 1 + i // 4)) for i in range(12)]
    rows += [(99, dt.date(2024, 1, 9), dt.datetime(2024, 2, 1))]
    sales = spark.createDataFrame(rows, "id long, transaction_date date, landed_at timestamp")
    table = IncrementalIngest(spark, str(tmp_path))
    for day in (1, 2, 3):
        table.run(sales, dt.datetime(2024, 2, day), f"2024-03-0{day} 00:00:00")
    return table, sales


def rows_of(table):
    return sorted(map(str, table.table().select(*COLUMNS).collect()))


def files_of(table):
    return {r.day: r.files for r in table.files().collect()}


def paths_of(table):
    return {(str(r.transaction_date), r._file) for r in table._live().collect()}


def test_compaction_keeps_rows_and_single_files(appended):
    table, _ = appended
    before, open_reader, paths = rows_of(table), table.table(), paths_of(table)
    assert files_of(table) == {"2024-01-01": 3, "2024-01-02": 3, None: 3, "2024-01-09": 1}
    assert table.compact() == 3
    assert rows_of(table) == before and set(files_of(table).values()) == {1}
    assert {p for p in paths_of(table) if p[0] == "2024-01-09"} == {p for p in paths if p[0] == "2024-01-09"}
    assert sorted(map(str, open_reader.select(*COLUMNS).collect())) == before
    paths = paths_of(table)
    assert table.compact() == 0 and paths_of(table) == paths


def test_later_runs_go_on_from_the_cutoff(appended, spark):
    table, sales = appended
    table.compact()
    before = rows_of(table)
    late = spark.createDataFrame([(100, dt.date(2024, 1, 1), dt.datetime(2024, 2, 5))], sales.schema)
    table.run(sales.union(late), dt.datetime(2024, 2, 6), "2024-03-04 00:00:00")
    assert len(rows_of(table)) == len(before) + 1 and files_of(table)["2024-01-01"] == 2
    assert table.compact() == 1 and len(rows_of(table)) == len(before) + 1 and files_of(table)["2024-01-01"] == 1


def test_a_compaction_that_stops_changes_nothing(appended, monkeypatch):
    table, _ = appended
    before, paths = rows_of(table), paths_of(table)

    def stop(*_):
        raise KeyboardInterrupt
    monkeypatch.setattr(table, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        table.compact()
    assert rows_of(table) == before and paths_of(table) == paths


def test_large_days_keep_several_files(appended, spark):
    table, _ = appended
    before = rows_of(table)
    # Spark would put parts as small as these into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        merged = table.compact(file_bytes=1000)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert merged == 3
    assert rows_of(table) == before and max(files_of(table).values()) > 1
    assert table.compact(file_bytes=1000) == 0
