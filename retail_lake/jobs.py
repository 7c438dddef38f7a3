"""Runnable jobs: each takes a session and the folder holding the raw tables.

Every job reads the raw Parquet tables it needs from ``root`` (stores,
products, shoppers, shopper_updates, receipts, upload_lines), runs one
operator chain and returns the result as a lazy DataFrame.  Jobs that write
tables or keep stream state do so under the session's checkpoint folder (see
``retail_lake.sources.workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake import schemas
from retail_lake.operators import (affinity, audits, customers, dedup, lookup, quality, restatement, revenue, rules,
                                   shoppers, sketches, store_trends, summaries)
from retail_lake.plans import bronze, erasure, mart, models, recommend, repurchase, silver, synth
from retail_lake.plans import upload as upload_plan
from retail_lake.schemas import RECEIPT_COLUMNS
from retail_lake.sources import catalog, csv
from retail_lake.sources import upload as upload_source
from retail_lake.sources.tables import read_raw
from retail_lake.sources.workspace import checkpoint_root, job_folder, small_tasks

MASTER_TABLES = ("stores", "products", "shoppers")
RAW_TABLE_NAMES = ("stores", "products", "shoppers", "shopper_updates", "receipts", "upload_lines")


def _receipts(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "receipts").select(*RECEIPT_COLUMNS)


def _latest_receipts(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Latest-landed row per transaction id, carrying only ``columns`` (all when none are named).

    Naming the columns a job needs lets the Parquet scan read just those; rows
    tied on landed_at may then be told apart by fewer columns, which the
    deduplication rule allows (any one of the tied rows).
    """
    receipts = _receipts(spark, root)
    if columns:
        keep = ["transaction_id", "landed_at"] + [c for c in columns if c not in ("transaction_id", "landed_at")]
        return dedup.latest_per_key(receipts.select(*keep), "transaction_id", "landed_at")
    return dedup.dedup_receipts(receipts)


def _masters(spark: SparkSession, root: str):
    return tuple(read_raw(spark, root, t) for t in MASTER_TABLES)


# Row rules -----------------------------------------------------------------

def active_keys(spark: SparkSession, root: str) -> DataFrame:
    """Keys of active stores, products and customers: the pools sales may refer to."""
    stores, products, customer_master = _masters(spark, root)
    parts = [rules.active_keys(stores, "store_id").selectExpr("'store' AS entity", "key"),
             rules.active_keys(products, "product_id").selectExpr("'product' AS entity", "key"),
             rules.active_keys(customer_master, "customer_id").selectExpr("'customer' AS entity", "key")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def shopper_age_clamp(spark: SparkSession, root: str) -> DataFrame:
    """Customer ages truncated and clamped into 18..75 (NULL stays NULL)."""
    return rules.clamp_age(read_raw(spark, root, "shoppers")).select("customer_id", "age")


def shopper_age_segment(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's segment derived from the stored age, without clamping."""
    return rules.age_segment(read_raw(spark, root, "shoppers")).select("customer_id", "age", "customer_segment")


def product_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Prices from the base price: premium brands marked up by half, cost at 60% of the unrounded price."""
    return rules.product_pricing(read_raw(spark, root, "products")).select("product_id", "brand", "price", "cost")


def receipt_line_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Discount and total of every sale recomputed exactly in cents."""
    return rules.line_amounts(_receipts(spark, root)).select(
        "transaction_id", "landed_at", "unit_price", "quantity", "discount_percent",
        "discount_amount", "total_amount")


def receipt_anonymous_fill(spark: SparkSession, root: str) -> DataFrame:
    """Sales with a NULL or empty customer id marked ANONYMOUS."""
    return rules.anonymous_fill(_receipts(spark, root))


def receipt_calendar_flags(spark: SparkSession, root: str) -> DataFrame:
    """Weekend and sale-month flags of every sale."""
    return rules.calendar_flags(_receipts(spark, root)).select(
        "transaction_id", "landed_at", "transaction_date", "is_weekend", "is_sale_month")


def receipts_standardize(spark: SparkSession, root: str) -> DataFrame:
    """Sales with trimmed upper-case ids and canonical payment and channel spellings."""
    return rules.standardize_receipts(_receipts(spark, root))


def lineage_columns_stamp(spark: SparkSession, root: str, at: str = "2025-04-30 00:00:00",
                          source_file: str = "receipts.csv") -> DataFrame:
    """Every sale stamped with an ingestion time and a source file name."""
    return rules.lineage_columns(_receipts(spark, root), source_file, at)


# Profiles and summaries ----------------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each raw table."""
    return quality.table_row_counts({t: read_raw(spark, root, t) for t in RAW_TABLE_NAMES})


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the sales table, with their share of rows."""
    return quality.null_profile(_receipts(spark, root))


def key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each id-like sales column, NULL counting as a value."""
    return quality.key_cardinality(_receipts(spark, root))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One advisory profile of the four raw tables: rows, missing values, id cardinality."""
    tables = {t: read_raw(spark, root, t) for t in MASTER_TABLES}
    tables["receipts"] = _receipts(spark, root)
    return quality.quality_reports(tables)


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row sales summary: date range, distinct stores, products, customers, revenue, mean sale."""
    return summaries.sales_summary(_receipts(spark, root))


def revenue_discount_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of sales, revenue, dates, rounded mean sale and discounted share."""
    return summaries.revenue_discount_summary(_receipts(spark, root))


def store_summary(spark: SparkSession, root: str) -> DataFrame:
    """Stores, active stores and distinct towns."""
    return summaries.store_summary(read_raw(spark, root, "stores"))


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Products, active products, distinct brands and categories."""
    return summaries.product_summary(read_raw(spark, root, "products"))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, active customers and loyalty members."""
    return summaries.customer_summary(read_raw(spark, root, "shoppers"))


def table_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First ``n`` receipts by (transaction_id, landed_at), NULLs first: a top-n, not a sort of the table."""
    return summaries.table_preview(_receipts(spark, root), n, ["transaction_id", "landed_at"])


# Deduplication and audits --------------------------------------------------

def duplicate_receipts_report(spark: SparkSession, root: str) -> DataFrame:
    """Transactions delivered more than once: copies, distinct versions, first and last landing."""
    return dedup.duplicate_receipts(_receipts(spark, root))


def orphan_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Sales ids without a master row, with their rows and revenue."""
    return audits.orphan_keys(_receipts(spark, root), *_masters(spark, root))


def inactive_entity_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales booked against stores, products or customers marked inactive."""
    return audits.inactive_entity_sales(_receipts(spark, root), *_masters(spark, root))


def sales_before_start(spark: SparkSession, root: str) -> DataFrame:
    """Sales dated before their store opened, product launched or customer registered."""
    return audits.sales_before_start(_receipts(spark, root), *_masters(spark, root))


def amount_consistency_audit(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose stored discount or total differs from the exact recomputation."""
    return audits.amount_mismatches(_receipts(spark, root))


def receipt_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Every broken value-domain rule of every sale, one row each."""
    return audits.domain_violations(_receipts(spark, root))


def unit_price_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose unit price is a cent or more off their product's list price."""
    return audits.unit_price_mismatch(_receipts(spark, root), read_raw(spark, root, "products"))


def product_cost_check(spark: SparkSession, root: str) -> DataFrame:
    """Products whose cost exceeds the price or is not 60% of it within a cent."""
    return audits.product_cost_problems(read_raw(spark, root, "products"))


def store_area_category_check(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose floor area does not fit their size category."""
    return audits.store_area_problems(read_raw(spark, root, "stores"))


def segment_age_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose stored segment disagrees with their age."""
    return audits.segment_mismatches(read_raw(spark, root, "shoppers"))


def shopper_email_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """E-mail addresses shared by several customers, ignoring case and spaces."""
    return audits.shared_emails(read_raw(spark, root, "shoppers"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC landing day: rows, late rows, greatest lag and undated rows."""
    return audits.late_arrivals(_receipts(spark, root))


# Revenue breakdowns --------------------------------------------------------

def daily_store_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and revenue per store and day, over deduplicated sales."""
    latest = _latest_receipts(spark, root, "store_id", "transaction_date", "quantity", "total_amount")
    return revenue.daily_store_revenue(latest)


def monthly_brand_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Sales, units and revenue per month, brand and category."""
    latest = _latest_receipts(spark, root, "transaction_date", "product_id", "quantity", "total_amount")
    return revenue.monthly_brand_category_revenue(latest, read_raw(spark, root, "products"))


def store_type_city_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Revenue by store type and town, with per-type subtotals and a grand total."""
    latest = _latest_receipts(spark, root, "store_id", "total_amount")
    return revenue.store_type_city_rollup(latest, read_raw(spark, root, "stores"))


def product_margin_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, cost of goods and gross margin per brand."""
    latest = _latest_receipts(spark, root, "product_id", "quantity", "total_amount")
    return revenue.product_margin_by_brand(latest, read_raw(spark, root, "products"))


def discount_month_effect(spark: SparkSession, root: str) -> DataFrame:
    """Discounting and revenue per calendar month."""
    latest = _latest_receipts(spark, root, "transaction_date", "discount_percent", "total_amount")
    return revenue.discount_month_effect(latest)


def weekend_quantity_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of units per sale on weekends and weekdays."""
    return revenue.weekend_quantity_profile(_latest_receipts(spark, root, "transaction_date", "quantity"))


def payment_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Sales, revenue and share per payment method and channel."""
    latest = _latest_receipts(spark, root, "payment_method", "channel", "total_amount")
    return revenue.payment_channel_mix(latest)


def segment_loyalty_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and customers per segment and loyalty membership, anonymous sales apart."""
    latest = _latest_receipts(spark, root, "customer_id", "total_amount")
    return revenue.segment_loyalty_revenue(latest, read_raw(spark, root, "shoppers"))


def hourly_traffic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per weekday and hour."""
    latest = _latest_receipts(spark, root, "transaction_date", "transaction_time", "total_amount")
    return revenue.hourly_traffic_profile(latest)


# Customers -----------------------------------------------------------------

def customer_rfm(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value of every known customer who bought."""
    latest = _latest_receipts(spark, root, "customer_id", "transaction_date", "total_amount")
    return customers.customer_rfm(latest, read_raw(spark, root, "shoppers"))


def top_customers_by_spend(spark: SparkSession, root: str) -> DataFrame:
    """The 100 customers who spent the most."""
    return customers.top_customers_by_spend(_latest_receipts(spark, root, "customer_id", "total_amount"))


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each first-purchase cohort buying again in each later month."""
    return customers.cohort_retention(_latest_receipts(spark, root, "customer_id", "transaction_date"))


def new_vs_returning_monthly(spark: SparkSession, root: str) -> DataFrame:
    """First-time and returning buyers per month, with anonymous sales."""
    latest = _latest_receipts(spark, root, "customer_id", "transaction_date")
    return customers.new_vs_returning_monthly(latest)


# Stores --------------------------------------------------------------------

def top_products_per_store(spark: SparkSession, root: str) -> DataFrame:
    """Each store's three best-selling products by units."""
    latest = _latest_receipts(spark, root, "store_id", "product_id", "quantity")
    return store_trends.top_products_per_store(latest)


def store_rank_in_city(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked within their town by 2024 revenue."""
    latest = _latest_receipts(spark, root, "store_id", "transaction_date", "total_amount")
    return store_trends.store_rank_in_city(latest, read_raw(spark, root, "stores"))


def store_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each store's cumulative revenue by day."""
    latest = _latest_receipts(spark, root, "store_id", "transaction_date", "total_amount")
    return store_trends.store_running_revenue(latest)


def store_7day_moving_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each store's revenue over the seven days ending on each day it sold."""
    latest = _latest_receipts(spark, root, "store_id", "transaction_date", "total_amount")
    return store_trends.store_7day_moving_revenue(latest)


def store_yoy_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Each store's 2024 monthly revenue against the same month of 2023."""
    latest = _latest_receipts(spark, root, "store_id", "transaction_date", "total_amount")
    return store_trends.store_yoy_monthly_growth(latest)


# Sketches and samples ------------------------------------------------------

def approx_distinct_customers_store_day(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per store and day."""
    return sketches.approx_distinct_customers(_receipts(spark, root))


def approx_basket_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of sale value per store, from quantile summaries."""
    return sketches.approx_basket_quantiles(_latest_receipts(spark, root, "store_id", "total_amount"))


def approx_heavy_hitter_products(spark: SparkSession, root: str) -> DataFrame:
    """Products with at least 1% of all units sold."""
    return sketches.heavy_hitter_products(_receipts(spark, root))


def approx_key_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values of each id-like sales column, estimated with HyperLogLog++."""
    return sketches.approx_key_cardinality(_receipts(spark, root))


def stratified_receipt_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of sales within each store."""
    return sketches.sample_receipts(_receipts(spark, root), fraction, seed)


def product_customer_affinity(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 product pairs bought by the most common customers."""
    return affinity.product_affinity(_latest_receipts(spark, root, "customer_id", "product_id"))


# Lookups and draws ---------------------------------------------------------

def receipt_price_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Sales with their list price; sales of unknown products go to a side table."""
    priced, unmatched = lookup.price_lookup(_receipts(spark, root), read_raw(spark, root, "products"))
    catalog.table_overwrite(unmatched, "receipts_unknown_product", tables_root(spark))
    return priced.select("transaction_id", "landed_at", "product_id", "unit_price")


def assign_foreign_keys(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Each customer gets a home store drawn from the active stores; a fifth get none."""
    stores, _, customer_master = _masters(spark, root)
    pool = lookup.numbered_pool(stores.where("is_active"), "store_id")
    out = lookup.assign_foreign_keys(customer_master.select("customer_id"), pool, F.col("customer_id"),
                                     "home_store_id", seed, null_percent=20.0)
    return out.select("customer_id", "home_store_id")


def weighted_assign(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """A suggested quantity per sale: weekend and weekday weights of the sales generator."""
    sales = rules.calendar_flags(_receipts(spark, root))
    cases = [(F.col("is_weekend"), *synth.WEEKEND_QUANTITY), (None, *synth.WEEKDAY_QUANTITY)]
    key = F.concat_ws("|", F.col("transaction_id"), F.col("landed_at").cast("string"))
    out = lookup.weighted_assign(sales, "suggested_quantity", key, cases, seed)
    return out.select("transaction_id", "landed_at", "transaction_date", "is_weekend", "suggested_quantity")


# Customer master -----------------------------------------------------------

def shopper_changes_merge(spark: SparkSession, root: str) -> DataFrame:
    """Customer master with the change feed applied, stored as customers_current."""
    merged = shoppers.merge_changes(read_raw(spark, root, "shoppers"), read_raw(spark, root, "shopper_updates"))
    return catalog.table_overwrite(merged, "customers_current", tables_root(spark))


def customer_version_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the change feed did to the customer table: two stored versions of it, compared field by field."""
    folder, customer_master = job_folder(spark, "customer_versions"), read_raw(spark, root, "shoppers").select(*schemas.CUSTOMER_COLUMNS)
    catalog.table_overwrite(customer_master, "customers_versioned", folder)
    catalog.table_overwrite(shoppers.merge_changes(customer_master, read_raw(spark, root, "shopper_updates")), "customers_versioned", folder)
    return shoppers.version_changes(*[catalog.read_version(spark, "customers_versioned", folder, number) for number in (1, 2)])


def shopper_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's versions with the change interval they held, stored as customers_history."""
    history = shoppers.version_history(read_raw(spark, root, "shoppers"), read_raw(spark, root, "shopper_updates"))
    return catalog.table_overwrite(history, "customers_history", tables_root(spark))


def household_linking(spark: SparkSession, root: str) -> DataFrame:
    """Households of customers linked by shared e-mails, directly or through chains."""
    return shoppers.households(read_raw(spark, root, "shoppers"), read_raw(spark, root, "shopper_updates"))


# Tables and ingestion ------------------------------------------------------

INGEST_AT = "2025-04-30 00:00:00"


def tables_root(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/tables"


def _typed_inputs(spark: SparkSession, root: str) -> dict:
    names = {"stores": schemas.STORES, "products": schemas.PRODUCTS, "shoppers": schemas.CUSTOMERS,
             "receipts": schemas.RECEIPTS}
    return {n: (read_raw(spark, root, n), s) for n, s in names.items()}


def bronze_ingest_all(spark: SparkSession, root: str, at: str = INGEST_AT) -> DataFrame:
    """Full bronze ingestion of the four raw tables; returns the ingestion report."""
    return bronze.bronze_ingest(_typed_inputs(spark, root), tables_root(spark), "bronze_", at, source=root)


def _bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The bronze table of a raw table as it is stored; ingested first if it is missing or came from another folder."""
    if catalog.table_properties(spark, f"bronze_{name}").get("source") != root:
        bronze.bronze_ingest({name: _typed_inputs(spark, root)[name]}, tables_root(spark), "bronze_", INGEST_AT, source=root)
    return spark.table(f"bronze_{name}")


def dimension_table_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace bronze_stores with the store master and read it back."""
    stores = bronze.conform(read_raw(spark, root, "stores"), schemas.STORES)
    return catalog.table_overwrite(stores, "bronze_stores", tables_root(spark))


def receipts_partitioned_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Replace bronze_receipts, one folder per sale day, and read it back."""
    stored = catalog.table_overwrite_partitioned(_receipts(spark, root), "bronze_receipts", tables_root(spark))
    return stored.select(*RECEIPT_COLUMNS)


def receipts_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export sales as headered CSV and read them back with the fixed schema."""
    folder = job_folder(spark, "receipts_csv")
    csv.csv_export(_receipts(spark, root), folder)
    return csv.read_export(spark, folder, schemas.RECEIPTS)


def receipt_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Latest-landed version of each transaction, stored by day as receipts_latest."""
    latest = _latest_receipts(spark, root)
    stored = catalog.table_overwrite_partitioned(latest, "receipts_latest", tables_root(spark))
    return stored.select(*RECEIPT_COLUMNS)


def receipts_incremental_ingest(spark: SparkSession, root: str, at: str = INGEST_AT) -> DataFrame:
    """Ingest receipts month by month of landing time; one run stops before its commit and
    is redone, and one committed run is repeated, to show neither loses nor doubles rows."""
    receipts = _receipts(spark, root)
    ingest = bronze.IncrementalIngest(spark, job_folder(spark, "receipts_incremental"))
    months = (receipts.select(F.date_trunc("month", "landed_at").alias("m")).distinct()
              .orderBy("m").collect())
    last = receipts.agg(F.max("landed_at").alias("t")).first()["t"]
    cutoffs = [r["m"] for r in months[1:]] + [last]
    for i, cutoff in enumerate(cutoffs):
        if i == 1:
            ingest.run(receipts, cutoff, at, stop_before_commit=True)
        ingest.run(receipts, cutoff, at)
        if i == 2:
            ingest.run(receipts, cutoff, at)
    return ingest.table().select(*RECEIPT_COLUMNS)


def summary_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales reconciled with the bronze sales table as it is stored."""
    return summaries.summary_reconcile(_receipts(spark, root), _bronze(spark, root, "receipts"))


def customer_erasure(spark: SparkSession, root: str) -> DataFrame:
    """Deleted customers erased from the bronze tables; returns the bronze sales, theirs now anonymous."""
    for name in ("shoppers", "receipts"):
        _bronze(spark, root, name)
    left = erasure.erase_customers(read_raw(spark, root, "shopper_updates"), tables_root(spark))
    catalog.table_overwrite(spark.createDataFrame([(f,) for f in left], "folder string"), "erasure_open_folders", tables_root(spark))
    return spark.table("bronze_receipts").select(*RECEIPT_COLUMNS)


def sales_mart_build(spark: SparkSession, root: str) -> DataFrame:
    """The reporting table sales_mart: every transaction with its store, product and the customer's segment that day."""
    built = mart.sales_mart(_receipts(spark, root), *_masters(spark, root), read_raw(spark, root, "shopper_updates"))
    stored = catalog.table_overwrite_partitioned(built, "sales_mart", tables_root(spark))
    return stored.select(*built.columns)


# Landed files --------------------------------------------------------------

def upload_csv_typed_scan(spark: SparkSession, root: str) -> DataFrame:
    """Landed CSV lines parsed into typed sales rows."""
    return upload_plan.typed_lines(read_raw(spark, root, "upload_lines"))


def upload_late_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales files that arrived more than a day after the sale day in their name."""
    return upload_source.late_files(read_raw(spark, root, "upload_lines"))


def upload_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Header check of every landed sales file."""
    return upload_plan.header_report(read_raw(spark, root, "upload_lines"))


def upload_csv_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines split into clean rows and a quarantine with one reason each."""
    clean, quarantined = upload_plan.parse_uploads(read_raw(spark, root, "upload_lines"), materialize=True)
    catalog.table_overwrite(clean, "upload_clean", tables_root(spark))
    return catalog.table_overwrite(quarantined, "upload_quarantine", tables_root(spark))


def upload_quarantine_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined lines whose meaning is still clear loaded as typed rows; the others stay, each with its reason."""
    lines, tables = read_raw(spark, root, "upload_lines"), ("upload_rows", "upload_rows_held")
    upload_plan.store_parsed(lines, *tables, tables_root(spark))
    return upload_plan.recover_quarantine(lines, *tables, tables_root(spark))


def _clean_uploads(spark: SparkSession, root: str) -> DataFrame:
    """The typed rows of all landed lines, stored so that several steps can read them without parsing again."""
    clean, _ = upload_plan.parse_uploads(read_raw(spark, root, "upload_lines"))
    with small_tasks(spark):
        clean.write.parquet(folder := job_folder(spark, "parsed_uploads"))
    return spark.read.schema(clean.schema).parquet(folder)


def upload_receipts_merge(spark: SparkSession, root: str) -> DataFrame:
    """Parsed upload rows upserted into the sales table; the latest landing wins."""
    return upload_plan.merge_into_table(_receipts(spark, root), _clean_uploads(spark, root), "bronze_receipts_merged", tables_root(spark))


def _merged_until(spark: SparkSession, root: str, name: str, landed_before: str | None = None) -> DataFrame:
    """Store all receipts and the files landed before an instant, merged, as table ``name``; returns all parsed rows."""
    clean = _clean_uploads(spark, root)
    first = clean.where(F.col("landed_at") < F.lit(landed_before).cast("timestamp")) if landed_before else clean
    upload_plan.merge_into_table(_receipts(spark, root), first, name, tables_root(spark))
    return clean


def upload_merge_touched_days(spark: SparkSession, root: str, batch_start: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """The files landed from ``batch_start`` on merged into the table of all earlier sales, rewriting only touched days."""
    clean = _merged_until(spark, root, "sales_merged_by_batch", batch_start)
    batch = clean.where(F.col("landed_at") >= F.lit(batch_start).cast("timestamp"))
    return upload_plan.merge_batch(batch, "sales_merged_by_batch", tables_root(spark))


def upload_files_withdraw(spark: SparkSession, root: str, first: str = "2024-04-01T00:00:00Z",
                          before: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """The files landed in a period taken back out of the merged sales, rewriting only touched days."""
    clean = _merged_until(spark, root, "sales_without_withdrawn")
    withdrawn = (F.col("landed_at") >= F.lit(first).cast("timestamp")) & (F.col("landed_at") < F.lit(before).cast("timestamp"))
    return upload_plan.withdraw_files(_receipts(spark, root), clean, withdrawn, "sales_without_withdrawn", tables_root(spark))


def receipts_silver_build(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sales layer from bronze, rejects stored apart."""
    clean, rejects = silver.silver_receipts(_bronze(spark, root, "receipts"), *_masters(spark, root))
    with small_tasks(spark):
        catalog.table_overwrite(rejects, "silver_receipt_rejects", tables_root(spark))
    stored = catalog.table_overwrite_partitioned(clean, "silver_receipts", tables_root(spark))
    return stored.select(*RECEIPT_COLUMNS, "customer_known")


# Generated tables ----------------------------------------------------------

def _row_count(spark: SparkSession, root: str, name: str) -> int:
    return read_raw(spark, root, name).count()


def synth_stores(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many stores as the store table holds, in its towns."""
    stores = read_raw(spark, root, "stores")
    return synth.synth_stores(spark, _row_count(spark, root, "stores"), synth.vocabulary(stores, "city"), seed)


def synth_products(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many products as the product table holds, with its brands and categories."""
    products = read_raw(spark, root, "products")
    return synth.synth_products(spark, _row_count(spark, root, "products"), synth.vocabulary(products, "brand"),
                                synth.vocabulary(products, "category"), seed)


def synth_customers(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many customers as the customer table holds, with its names and towns."""
    shoppers_df = read_raw(spark, root, "shoppers")
    return synth.synth_customers(spark, _row_count(spark, root, "shoppers"),
                                 synth.vocabulary(shoppers_df, "first_name"),
                                 synth.vocabulary(shoppers_df, "last_name"),
                                 synth.vocabulary(read_raw(spark, root, "stores"), "city"), seed)


def synth_sales(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """As many sales as the sales table holds, over the active stores, products and customers."""
    stores, products, shoppers_df = _masters(spark, root)
    products = products.dropDuplicates(["product_id"])
    return synth.synth_sales(stores, products, shoppers_df, _row_count(spark, root, "receipts"), seed)


# Models --------------------------------------------------------------------

def revenue_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Each month's sales and revenue as they were known at the end of each later month."""
    checkpoint_root(spark)
    with small_tasks(spark):
        return restatement.revenue_restatement(_receipts(spark, root)).checkpoint()


def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behavioural customer segments by k-means on recency, frequency, spend and age."""
    latest = _latest_receipts(spark, root, "customer_id", "transaction_date", "total_amount")
    return models.customer_segments(latest, read_raw(spark, root, "shoppers"))


def customer_repurchase_score(spark: SparkSession, root: str) -> DataFrame:
    """How likely each customer was to buy in the last quarter of 2024, scored from earlier sales, and whether they did."""
    return repurchase.repurchase_scores(_receipts(spark, root), read_raw(spark, root, "shoppers"))


def customer_product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten new products for each customer, learned from sales before October 2024, and whether they bought them next."""
    return recommend.recommend_products(_receipts(spark, root), read_raw(spark, root, "products"), read_raw(spark, root, "shoppers"))


def store_forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Forecast error per store on the last 28 days of 2024, held out from the fit, against a flat forecast."""
    latest = _latest_receipts(spark, root, "store_id", "transaction_date", "total_amount")
    return models.forecast_backtest(latest, read_raw(spark, root, "stores"))


def store_revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue forecast per store for the next 28 days."""
    latest = _latest_receipts(spark, root, "store_id", "transaction_date", "total_amount")
    return models.store_revenue_forecast(latest, read_raw(spark, root, "stores"))


TABLE_PREVIEW_SQL = """
SELECT transaction_id, transaction_date, transaction_time, store_id, product_id, customer_id, quantity, unit_price,
       discount_percent, discount_amount, total_amount, payment_method, channel, landed_at
FROM receipts ORDER BY transaction_id NULLS FIRST, landed_at NULLS FIRST LIMIT 5
"""
