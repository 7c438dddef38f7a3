"""Jobs that change stored tables day by day: batch merges, withdrawn files, erased customers, the mart and restated revenue."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from retail_lake import jobs
from retail_lake.functions.text import clean_id
from retail_lake.operators import restatement, shoppers
from retail_lake.plans import erasure, mart, repair, repurchase
from retail_lake.plans import upload as upload_plan
from retail_lake.schemas import RECEIPT_COLUMNS
from retail_lake.sources import catalog
from retail_lake.sources.tables import read_raw

from frames import compare, duckdb_over


@pytest.fixture(params=["mid_root", "odd_root"])
def root(request):
    return request.getfixturevalue(request.param)


def rows_of(df):
    return Counter(map(tuple, df.select(*RECEIPT_COLUMNS).collect()))


def test_batch_merge_equals_the_full_merge(spark, root):
    found = jobs.upload_merge_touched_days(spark, root)
    clean, _ = upload_plan.parse_uploads(read_raw(spark, root, "upload_lines"))
    full = rows_of(upload_plan.merge_uploads(jobs._receipts(spark, root), clean))
    assert rows_of(found) == full
    batch = clean.where("landed_at >= '2024-07-01'")
    assert rows_of(upload_plan.merge_batch(batch, "sales_merged_by_batch", jobs.tables_root(spark))) == full


def test_withdrawn_files_never_landed(spark, root):
    found = jobs.upload_files_withdraw(spark, root)
    clean, _ = upload_plan.parse_uploads(read_raw(spark, root, "upload_lines"))
    withdrawn = F.expr("landed_at >= '2024-04-01' AND landed_at < '2024-07-01'")
    rest = rows_of(upload_plan.merge_uploads(jobs._receipts(spark, root), clean.where(~withdrawn)))
    assert rows_of(found) == rest
    again = upload_plan.withdraw_files(jobs._receipts(spark, root), clean, withdrawn, "sales_without_withdrawn", jobs.tables_root(spark))
    assert rows_of(again) == rest and again.where("day_touched").isEmpty()


@pytest.fixture
def stored(spark, tmp_path):
    """Four made-up sales on three days, one without a date."""
    rows = [("T1", "2024-01-01", 1), ("T2", "2024-01-01", 5), ("T3", "2024-01-02", 1), ("T4", None, 1)]
    frame = sales(spark, rows)
    catalog.table_overwrite_partitioned(frame, "few_sales", str(tmp_path))
    return str(tmp_path)


def sales(spark, rows):
    """Sales from (transaction_id, transaction_date, day of landing in May 2024)."""
    given = spark.createDataFrame(rows, "transaction_id string, day string, landed int")
    known = {"transaction_id": F.col("transaction_id"), "transaction_date": F.col("day").cast("date"),
             "landed_at": F.make_timestamp(F.lit(2024), F.lit(5), "landed", F.lit(0), F.lit(0), F.lit(0))}
    schema = {f.name: f.dataType for f in jobs.schemas.RECEIPTS}
    return given.select(*[known.get(c, F.lit(None).cast(schema[c])).alias(c) for c in RECEIPT_COLUMNS])


def test_only_touched_days_are_rewritten(spark, stored):
    # T1 moves to another day, T2 was already replaced by a later row, T4 stays.
    batch = sales(spark, [("T1", "2024-01-03", 2), ("T2", "2024-01-09", 2)]).withColumns({"file_name": F.lit("f"), "line_no": F.lit(1)})
    found = upload_plan.merge_batch(batch, "few_sales", stored)
    got = {r.transaction_id: (str(r.transaction_date), r.day_touched) for r in found.collect()}
    assert got == {"T1": ("2024-01-03", True), "T2": ("2024-01-01", True), "T3": ("2024-01-02", False), "T4": ("None", False)}
    old, new = catalog.versions(spark, "few_sales", stored)
    same = {spec for spec in new.folders if old.folders.get(spec) == new.folders[spec]}
    assert same == {"transaction_date=2024-01-02", f"transaction_date={catalog.NO_VALUE}"}


def test_erased_customers_leave_no_trace(spark, root):
    jobs.bronze_ingest_all(spark, root)
    updates = read_raw(spark, root, "shopper_updates")
    last = {}
    for r in updates.select(clean_id(F.col("customer_id")).alias("id"), "change_id", "change_type").collect():
        last[r.id] = max(last.get(r.id, (0, "")), (r.change_id, r.change_type))
    gone = {i for i, (_, kind) in last.items() if kind == "delete"}
    raw = jobs._receipts(spark, root).withColumn("id", clean_id(F.col("customer_id"))).collect()
    at = RECEIPT_COLUMNS.index("customer_id")
    expected = Counter(tuple("ANONYMOUS" if k == at and r.id in gone else r[k] for k in range(len(RECEIPT_COLUMNS))) for r in raw)
    assert any(r.id in gone for r in raw)
    assert rows_of(jobs.customer_erasure(spark, root)) == expected
    assert spark.table("erasure_open_folders").isEmpty()
    tables = jobs.tables_root(spark)
    files = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
    for name in ("bronze_receipts", "bronze_shoppers"):
        held = files.schema("customer_id string").parquet(f"{tables}/{name}").select(clean_id(F.col("customer_id"))).distinct().collect()
        assert not gone & {r[0] for r in held}
    version = catalog.table_properties(spark, "bronze_receipts")["version"]
    assert erasure.erase_customers(updates, tables) == []
    assert catalog.table_properties(spark, "bronze_receipts")["version"] == version


def test_reconciliation_sees_what_is_stored(spark, mid_root):
    jobs.bronze_ingest_all(spark, mid_root)
    assert all(r.matches for r in jobs.summary_reconcile(spark, mid_root).collect())
    tables = jobs.tables_root(spark)
    day = spark.table("bronze_receipts").agg(F.min("transaction_date")).first()[0]
    catalog.replace_partitions(spark.table("bronze_receipts").where("false"), "bronze_receipts", tables, [day])
    version = catalog.table_properties(spark, "bronze_receipts")["version"]
    assert {r.metric for r in jobs.summary_reconcile(spark, mid_root).where("NOT matches").collect()} >= {"rows", "revenue", "first_date"}
    assert jobs.receipts_silver_build(spark, mid_root).where(F.col("transaction_date") == F.lit(day)).isEmpty()
    assert catalog.table_properties(spark, "bronze_receipts")["version"] == version
    assert "source_file" in spark.table("bronze_receipts").columns
    catalog.table_overwrite(spark.range(1), "bronze_receipts", tables)


@pytest.mark.parametrize("job, sql", [(jobs.revenue_restatement, restatement.REVENUE_RESTATEMENT_SQL), (jobs.sales_mart_build, mart.SALES_MART_SQL),
                                      (jobs.customer_version_changes, shoppers.VERSION_CHANGES_SQL)])
def test_equals_a_replay(spark, root, job, sql):
    problems = compare(job(spark, root), duckdb_over(root), sql)
    assert not problems, "\n".join(problems)


def test_later_landings_change_no_earlier_month(spark, mid_root):
    receipts = jobs._receipts(spark, mid_root)
    early = restatement.revenue_restatement(receipts.where("landed_at < '2024-06-01'"))
    all_of_it = restatement.revenue_restatement(receipts).where("known_month < '2024-06-01'")
    assert Counter(map(tuple, early.collect())) == Counter(map(tuple, all_of_it.collect()))


def test_only_days_that_differ_are_reloaded(spark, stored):
    # The source has T1 twice and another version of T3; the table has T2, which the source lacks.
    source = sales(spark, [("T1", "2024-01-01", 1), ("T1", "2024-01-01", 1), ("T3", "2024-01-02", 2), ("T4", None, 1), ("T5", "2024-02-01", 1)])
    found = {str(r.transaction_date): tuple(r)[1:] for r in repair.repair_days(source, "few_sales", stored, "sales.csv").collect()}
    assert found == {"2024-01-01": (2, 2, 1, 1, 2), "2024-01-02": (1, 1, 1, 1, 1), "None": (1, 1, 0, 0, 1), "2024-02-01": (1, 0, 1, 0, 1)}
    assert rows_of(spark.table("few_sales")) == rows_of(source)
    old, new = catalog.versions(spark, "few_sales", stored)
    assert {spec for spec in new.folders if old.folders.get(spec) == new.folders[spec]} == {f"transaction_date={catalog.NO_VALUE}"}
    again = repair.repair_days(source, "few_sales", stored, "sales.csv")
    assert again.where("missing_rows + surplus_rows > 0").isEmpty() and len(catalog.versions(spark, "few_sales", stored)) == 2


def test_scores_are_calibrated_and_rank_as_well_as_purchase_days(spark, mid_root):
    receipts, customers = jobs._receipts(spark, mid_root), read_raw(spark, mid_root, "shoppers")
    rows = repurchase.repurchase_scores(receipts, customers).toPandas()
    bought = rows["bought_again"].astype(bool)
    assert len(rows) > 1000 and abs(rows["score"].mean() - bought.mean()) < 0.1

    def ranked_right(column):
        places = rows[column].rank()
        return (places[bought].sum() - bought.sum() * (bought.sum() + 1) / 2) / (bought.sum() * (~bought).sum())
    assert ranked_right("score") >= ranked_right("purchase_days") - 0.02
    early = repurchase.repurchase_scores(receipts.where("transaction_date < '2024-10-01'"), customers).toPandas()
    both = rows.merge(early, on="customer_id")
    assert len(both) == len(rows) and (both["score_x"] - both["score_y"]).abs().max() < 1e-6
