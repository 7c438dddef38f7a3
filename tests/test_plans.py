"""Physical plans: no Python per row, one scan per profile, pruned and pushed-down scans."""

from __future__ import annotations

import pytest

from retail_lake import jobs
from retail_lake.operators import quality
from retail_lake.sources import catalog
from retail_lake.sources.workspace import job_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


ROW_JOBS = ["receipt_line_amounts", "receipts_standardize", "receipt_domain_check", "daily_store_revenue",
            "store_type_city_rollup", "cohort_retention", "store_7day_moving_revenue", "upload_csv_typed_scan",
            "stratified_receipt_sample", "shopper_history_scd2", "approx_basket_value_quantiles"]


@pytest.mark.parametrize("name", ROW_JOBS)
def test_no_python_in_plan(spark, small_root, name):
    plan = _plan(getattr(jobs, name)(spark, small_root))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_profile_scans_each_table_once(spark, small_root):
    df = jobs._receipts(spark, small_root)
    plan = quality.quality_report(df, "receipts")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_profile_keeps_no_counters_per_id(spark, small_root):
    assert "Expand" not in _plan(quality.quality_report(jobs._receipts(spark, small_root), "receipts"))


def test_scans_read_only_needed_columns(spark, small_root):
    plan = _plan(jobs.daily_store_revenue(spark, small_root))
    assert "payment_method" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_filters_reach_the_scan(spark, small_root):
    plan = _plan(jobs.customer_rfm(spark, small_root))
    assert "PushedFilters: [IsNotNull(transaction_id)" in plan


def test_day_filter_prunes_partitions(spark, small_root):
    stored = catalog.table_overwrite_partitioned(jobs._receipts(spark, small_root), "plan_days",
                                                 job_folder(spark, "plan_test"))
    plan = _plan(stored.where("transaction_date = DATE'2023-03-01'"))
    assert "PartitionFilters: [isnotnull(transaction_date" in plan


def test_table_listing_uses_like_semantics(spark, small_root):
    root = job_folder(spark, "list_test")
    catalog.table_overwrite(jobs.read_raw(spark, small_root, "stores"), "bronzeware", root)
    names = {r["tableName"] for r in catalog.table_list(spark, "bronze_%").collect()}
    assert "bronzeware" in names
