"""Each job against SQL stating its expected result, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest

from retail_lake import jobs
from retail_lake.operators import audits, customers, dedup, quality, revenue, rules, store_trends, summaries
from retail_lake.schemas import RECEIPT_COLUMNS
from retail_lake.sources import upload

from frames import compare, duckdb_over

MASTERS_AND_SALES = {
    "stores": ["store_id", "store_name", "city", "store_type", "size_category", "size_sqm", "opening_date",
               "is_active"],
    "products": ["product_id", "product_name", "brand", "category", "gender", "season", "price", "cost",
                 "size_range", "color_options", "launch_date", "is_active"],
    "shoppers": ["customer_id", "first_name", "last_name", "email", "age", "gender", "city", "registration_date",
                 "customer_segment", "loyalty_member", "is_active"],
    "receipts": RECEIPT_COLUMNS,
}

CASES = {
    "active_keys": (jobs.active_keys, rules.ACTIVE_KEYS_SQL),
    "shopper_age_clamp": (jobs.shopper_age_clamp, rules.AGE_CLAMP_SQL),
    "shopper_age_segment": (jobs.shopper_age_segment, rules.AGE_SEGMENT_SQL),
    "product_pricing": (jobs.product_pricing, rules.PRODUCT_PRICING_SQL),
    "receipt_line_amounts": (jobs.receipt_line_amounts, rules.LINE_AMOUNTS_SQL),
    "receipt_anonymous_fill": (jobs.receipt_anonymous_fill, rules.ANONYMOUS_FILL_SQL),
    "receipt_calendar_flags": (jobs.receipt_calendar_flags, rules.CALENDAR_FLAGS_SQL),
    "receipts_standardize": (jobs.receipts_standardize, rules.STANDARDIZE_SQL),
    "table_row_counts": (jobs.table_row_counts, quality.table_row_counts_sql(jobs.RAW_TABLE_NAMES)),
    "null_profile": (jobs.null_profile, quality.null_profile_sql("receipts", RECEIPT_COLUMNS)),
    "key_cardinality": (jobs.key_cardinality, quality.key_cardinality_sql(
        "receipts", [c for c in RECEIPT_COLUMNS if "id" in c])),
    "quality_report": (jobs.quality_report, quality.quality_report_sql(MASTERS_AND_SALES)),
    "sales_summary": (jobs.sales_summary, summaries.SALES_SUMMARY_SQL),
    "revenue_discount_summary": (jobs.revenue_discount_summary, summaries.REVENUE_DISCOUNT_SUMMARY_SQL),
    "store_summary": (jobs.store_summary, summaries.STORE_SUMMARY_SQL),
    "product_summary": (jobs.product_summary, summaries.PRODUCT_SUMMARY_SQL),
    "customer_summary": (jobs.customer_summary, summaries.CUSTOMER_SUMMARY_SQL),
    "duplicate_receipts_report": (jobs.duplicate_receipts_report, dedup.DUPLICATE_RECEIPTS_SQL),
    "orphan_key_report": (jobs.orphan_key_report, audits.ORPHAN_KEYS_SQL),
    "inactive_entity_sales": (jobs.inactive_entity_sales, audits.INACTIVE_ENTITY_SALES_SQL),
    "sales_before_start": (jobs.sales_before_start, audits.SALES_BEFORE_START_SQL),
    "amount_consistency_audit": (jobs.amount_consistency_audit, audits.AMOUNT_MISMATCH_SQL),
    "receipt_domain_check": (jobs.receipt_domain_check, audits.DOMAIN_VIOLATIONS_SQL),
    "unit_price_mismatch": (jobs.unit_price_mismatch, audits.UNIT_PRICE_MISMATCH_SQL),
    "product_cost_check": (jobs.product_cost_check, audits.PRODUCT_COST_SQL),
    "store_area_category_check": (jobs.store_area_category_check, audits.STORE_AREA_SQL),
    "segment_age_mismatch": (jobs.segment_age_mismatch, audits.SEGMENT_MISMATCH_SQL),
    "late_arrival_report": (jobs.late_arrival_report, audits.LATE_ARRIVALS_SQL),
    "daily_store_revenue": (jobs.daily_store_revenue, revenue.DAILY_STORE_REVENUE_SQL),
    "monthly_brand_category_revenue": (jobs.monthly_brand_category_revenue, revenue.MONTHLY_BRAND_CATEGORY_SQL),
    "store_type_city_rollup": (jobs.store_type_city_rollup, revenue.STORE_TYPE_CITY_ROLLUP_SQL),
    "product_margin_by_brand": (jobs.product_margin_by_brand, revenue.PRODUCT_MARGIN_SQL),
    "discount_month_effect": (jobs.discount_month_effect, revenue.DISCOUNT_MONTH_SQL),
    "weekend_quantity_profile": (jobs.weekend_quantity_profile, revenue.WEEKEND_QUANTITY_SQL),
    "payment_channel_mix": (jobs.payment_channel_mix, revenue.PAYMENT_CHANNEL_SQL),
    "segment_loyalty_revenue": (jobs.segment_loyalty_revenue, revenue.SEGMENT_LOYALTY_SQL),
    "hourly_traffic_profile": (jobs.hourly_traffic_profile, revenue.HOURLY_TRAFFIC_SQL),
    "customer_rfm": (jobs.customer_rfm, customers.CUSTOMER_RFM_SQL),
    "top_customers_by_spend": (jobs.top_customers_by_spend, customers.TOP_CUSTOMERS_SQL),
    "cohort_retention": (jobs.cohort_retention, customers.COHORT_RETENTION_SQL),
    "new_vs_returning_monthly": (jobs.new_vs_returning_monthly, customers.NEW_VS_RETURNING_SQL),
    "top_products_per_store": (jobs.top_products_per_store, store_trends.TOP_PRODUCTS_PER_STORE_SQL),
    "store_rank_in_city": (jobs.store_rank_in_city, store_trends.STORE_RANK_IN_CITY_SQL),
    "store_running_revenue": (jobs.store_running_revenue, store_trends.STORE_RUNNING_REVENUE_SQL),
    "store_7day_moving_revenue": (jobs.store_7day_moving_revenue, store_trends.STORE_7DAY_SQL),
    "store_yoy_monthly_growth": (jobs.store_yoy_monthly_growth, store_trends.STORE_YOY_SQL),
    "upload_header_check": (jobs.upload_header_check, upload.HEADER_CHECK_SQL),
    "upload_late_files": (jobs.upload_late_files, upload.LATE_FILES_SQL),
    "shopper_email_duplicates": (jobs.shopper_email_duplicates, audits.SHARED_EMAILS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, mid_root, name):
    job, sql = CASES[name]
    con = duckdb_over(mid_root)
    problems = compare(job(spark, mid_root), con, sql)
    assert not problems, "\n".join(problems)


# Queries whose expected result picks among tied duplicates are checked on the
# clean sample only; on the odd sample they are covered by law tests.
TIE_FREE = {k for k in CASES if not k.startswith(("daily_", "monthly_", "store_", "product_margin", "discount_",
                                                    "weekend_", "payment_", "segment_loyalty", "hourly_",
                                                    "customer_rfm", "top_", "cohort_", "new_vs"))}


@pytest.mark.parametrize("name", sorted(TIE_FREE))
def test_matches_expected_sql_on_odd_rows(spark, odd_root, name):
    job, sql = CASES[name]
    con = duckdb_over(odd_root)
    problems = compare(job(spark, odd_root), con, sql)
    assert not problems, "\n".join(problems)
