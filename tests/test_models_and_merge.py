"""Held-out accuracy of the models and a brute-force check of the upload merge."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import duckdb
from pyspark.sql import functions as F

from retail_lake import jobs
from retail_lake.operators import lookup
from retail_lake.plans import models
from retail_lake.plans import upload as upload_plan
from retail_lake.sources.tables import raw_table_path, read_raw

from frames import compare, duckdb_over


def test_price_lookup_matches_expected_sql(spark, mid_root):
    problems = compare(jobs.receipt_price_lookup(spark, mid_root), duckdb_over(mid_root), lookup.PRICE_LOOKUP_SQL)
    assert not problems, problems


def test_forecast_beats_flat_mean_on_held_out_weeks(spark, mid_root):
    latest = jobs._latest_receipts(spark, mid_root, "store_id", "transaction_date", "total_amount")
    stores = read_raw(spark, mid_root, "stores")
    cut = dt.date(2024, 12, 3)
    fc = models.store_revenue_forecast(latest, stores, horizon=28, last_day=str(cut))
    actual = (latest.where(F.col("transaction_date").between(cut + dt.timedelta(days=1), cut + dt.timedelta(days=28)))
              .groupBy("store_id", "transaction_date").agg(F.sum("total_amount").alias("y")))
    history = (latest.where(F.col("transaction_date").between(dt.date(2023, 1, 1), cut))
               .groupBy("store_id").agg((F.sum("total_amount") / F.countDistinct("transaction_date")).alias("m")))
    joined = (fc.join(history, "store_id")
              .join(actual, (fc.store_id == actual.store_id) & (fc.forecast_date == actual.transaction_date), "left")
              .select(F.abs(F.col("revenue_forecast") - F.coalesce("y", F.lit(0.0))).alias("e_model"),
                      F.abs(F.col("m") - F.coalesce("y", F.lit(0.0))).alias("e_flat")))
    errs = joined.agg(F.sum("e_model"), F.sum("e_flat")).first()
    assert errs[0] < errs[1]


def test_segments_are_repeatable_and_distinct(spark, small_root):
    a = {r["customer_id"]: r["segment"] for r in jobs.customer_kmeans_segments(spark, small_root).collect()}
    b = {r["customer_id"]: r["segment"] for r in jobs.customer_kmeans_segments(spark, small_root).collect()}
    assert a == b and len(set(a.values())) == 4


def test_upload_merge_matches_brute_force(spark, mid_root):
    clean, _ = upload_plan.parse_uploads(read_raw(spark, mid_root, "upload_lines"))
    got = {r["transaction_id"]: tuple(r) for r in upload_plan.merge_uploads(jobs._receipts(spark, mid_root),
                                                                           clean).collect()}
    cands = defaultdict(list)
    utc = dt.timezone.utc
    for r in duckdb.sql(f"SELECT * FROM read_parquet('{raw_table_path(mid_root, 'receipts')}')").fetchall():
        row = tuple(r[:13]) + (r[13].astimezone(utc).replace(tzinfo=None),)
        cands[r[0]].append(((row[13], 0, "", 0), row))
    for r in clean.collect():
        if r["transaction_id"] is None:
            continue
        row = tuple(r[c] for c in jobs.RECEIPT_COLUMNS)
        cands[r["transaction_id"]].append(((r["landed_at"], 1, r["file_name"], r["line_no"]), row))
    assert set(got) == set(cands)
    for tid, options in cands.items():
        best_key = max(k for k, _ in options)
        winners = {row for k, row in options if k == best_key}
        assert got[tid] in winners, tid


def test_backtest_reports_every_store_over_the_held_out_days(spark, mid_root):
    rows = jobs.store_forecast_backtest(spark, mid_root).collect()
    assert rows and all(r["days"] == 28 for r in rows)
    assert sum(r["mae"] for r in rows) < sum(r["flat_mae"] for r in rows)
