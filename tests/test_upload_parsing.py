"""Landed CSV lines: Spark parsing against a line-by-line recomputation with Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import duckdb
import pytest

from retail_lake.plans import upload as upload_plan
from retail_lake.schemas import SALES, SALES_HEADER
from retail_lake.sources.tables import raw_table_path, read_raw

INT = re.compile(r"-?[0-9]+")
DOUBLE = re.compile(r"-?[0-9]+(\.[0-9]+)?")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def _typed(text, dtype):
    if text is None:
        return None
    if dtype == "int":
        if not INT.fullmatch(text):
            return None
        v = int(text)
        return v if -2 ** 31 <= v < 2 ** 31 else None
    if dtype == "double":
        return float(text) if DOUBLE.fullmatch(text) else None
    if dtype == "date":
        if not DATE.fullmatch(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return text


def _fields(line):
    return next(csv.reader([line], strict=False)) if line else [""]


def _expected(lines):
    """(typed rows, quarantine reasons) recomputed line by line."""
    header_ok = {}
    for f, n, line, _ in lines:
        if n == 1:
            text = line[:-1] if line.endswith("\r") else line
            header_ok[f] = text.lstrip("﻿") == SALES_HEADER if text.startswith("﻿") else text == SALES_HEADER
    typed, reasons = {}, {}
    types = [fld.dataType.simpleString() for fld in SALES.fields]
    for f, n, line, _ in lines:
        if n <= 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        fields = [x if x != "" else None for x in _fields(text)]
        values = [_typed(fields[i] if i < len(fields) else None, t) for i, t in enumerate(types)]
        if text != "":
            typed[(f, n)] = tuple(values)
        if not header_ok.get(f, False):
            reasons[(f, n)] = "header"
        elif text == "":
            reasons[(f, n)] = "empty"
        elif len(fields) != len(types):
            reasons[(f, n)] = "field_count"
        elif any(fields[i] is not None and values[i] is None for i in range(len(types))):
            reasons[(f, n)] = "unparseable"
    return typed, reasons


@pytest.fixture(scope="module", params=["mid", "odd"])
def sample_root(request, mid_root, odd_root):
    return mid_root if request.param == "mid" else odd_root


def test_typed_scan_matches_line_by_line_parse(spark, sample_root):
    lines = duckdb.sql(f"SELECT * FROM read_parquet('{raw_table_path(sample_root, 'upload_lines')}')").fetchall()
    want, _ = _expected(lines)
    got = {(r[0], r[1]): tuple(r[2:]) for r in
           upload_plan.typed_lines(read_raw(spark, sample_root, "upload_lines")).collect()}
    assert set(got) == set(want)
    bad = [(k, got[k], want[k]) for k in want if got[k] != want[k]]
    assert not bad, bad[:3]


def test_quarantine_reasons_and_partition(spark, sample_root):
    lines = duckdb.sql(f"SELECT * FROM read_parquet('{raw_table_path(sample_root, 'upload_lines')}')").fetchall()
    _, want = _expected(lines)
    clean, quarantined = upload_plan.parse_uploads(read_raw(spark, sample_root, "upload_lines"))
    got = {(r["file_name"], r["line_no"]): r["reason"] for r in quarantined.collect()}
    assert got == want
    clean_keys = {(r["file_name"], r["line_no"]) for r in clean.select("file_name", "line_no").collect()}
    data_lines = {(f, n) for f, n, _, _ in lines if n > 1}
    assert clean_keys.isdisjoint(got) and clean_keys | set(got) == data_lines


def test_header_check_counts(spark, small_root):
    report = {r["file_name"]: r for r in upload_plan.header_report(read_raw(spark, small_root, "upload_lines")).collect()}
    lines = duckdb.sql(f"SELECT file_name, line_no FROM read_parquet('{raw_table_path(small_root, 'upload_lines')}')"
                       ).fetchall()
    for f in {x[0] for x in lines}:
        assert report[f]["data_lines"] == sum(1 for g, n in lines if g == f and n > 1)


def test_quoted_fields_made_up_for_the_test(spark):
    # Invented lines covering quotes, doubled quotes, unclosed quotes and short rows.
    rows = [("f.csv", 1, SALES_HEADER, dt.datetime(2024, 1, 1)),
            ("f.csv", 2, 'T1,2024-02-30,"10:00:00",S,P,"C, x",1,"2,5",0,0,"1.5","Pay ""Pal""",On', dt.datetime(2024, 1, 1)),
            ("f.csv", 3, 'T2,2024-01-01,09:00:00,S,P,C,2,1.0,10', dt.datetime(2024, 1, 1)),
            ("f.csv", 4, '"T3,unclosed', dt.datetime(2024, 1, 1)),
            ("f.csv", 5, "\r", dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp")
    got = {r["line_no"]: r for r in upload_plan.typed_lines(df).collect()}
    assert set(got) == {2, 3, 4}
    assert got[2]["transaction_date"] is None and got[2]["customer_id"] == "C, x"
    assert got[2]["unit_price"] is None and got[2]["total_amount"] == 1.5
    assert got[2]["payment_method"] == 'Pay "Pal"'
    assert got[3]["discount_percent"] == 10 and got[3]["payment_method"] is None
    assert got[4]["transaction_id"] == "T3,unclosed"
