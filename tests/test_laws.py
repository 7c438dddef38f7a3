"""Laws and brute-force checks for jobs whose result SQL cannot state simply."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from retail_lake import jobs, schemas
from retail_lake.operators import dedup, lookup, shoppers
from retail_lake.plans import bronze
from retail_lake.sources import catalog, csv
from retail_lake.sources.tables import raw_table_path, read_raw
from retail_lake.sources.workspace import job_folder


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_dedup_is_idempotent(spark, odd_root):
    once = jobs._latest_receipts(spark, odd_root)
    twice = dedup.dedup_receipts(once)
    assert _multiset(once) == _multiset(twice)
    assert once.count() == once.select("transaction_id").distinct().count()


def test_csv_round_trip_keeps_values(spark, odd_root):
    raw = jobs._receipts(spark, odd_root)
    folder = job_folder(spark, "csv_test")
    csv.csv_export(raw, folder)
    csv.csv_export(raw.limit(3), folder)
    csv.csv_export(raw, folder)
    back = csv.read_export(spark, folder, schemas.RECEIPTS)
    text = [f.name for f in schemas.RECEIPTS.fields if f.dataType.simpleString() == "string"]
    normalized = raw.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c)
                              for c in raw.columns])
    assert _multiset(back) == _multiset(normalized)


def test_failed_overwrite_keeps_previous_table(spark, small_root):
    root = job_folder(spark, "overwrite_test")
    stores = read_raw(spark, small_root, "stores")
    catalog.table_overwrite(stores, "t_overwrite", root)
    broken = stores.withColumn("size_sqm", F.raise_error(F.lit("boom")))
    with pytest.raises(Exception):
        catalog.table_overwrite(broken, "t_overwrite", root)
    assert spark.table("t_overwrite").count() == stores.count()
    catalog.table_overwrite(stores.select("store_id"), "t_overwrite", root)
    assert spark.table("t_overwrite").columns == ["store_id"]


def test_partitioned_overwrite_replaces_all_days(spark, small_root):
    root = job_folder(spark, "partition_test")
    raw = jobs._receipts(spark, small_root)
    catalog.table_overwrite_partitioned(raw, "t_days", root)
    jan = raw.where(F.month("transaction_date") == 1)
    stored = catalog.table_overwrite_partitioned(jan, "t_days", root)
    assert stored.count() == jan.count()
    plan = stored.where(F.col("transaction_date") == "2023-01-05")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "transaction_date" in plan


def test_incremental_ingest_survives_stop_and_repeat(spark, small_root):
    raw = jobs._receipts(spark, small_root)
    ingest = bronze.IncrementalIngest(spark, job_folder(spark, "incremental_test"))
    months = [r["m"] for r in raw.select(F.date_trunc("quarter", "landed_at").alias("m")).distinct()
              .orderBy("m").collect()][1:]
    last = raw.agg(F.max("landed_at")).first()[0]
    for i, cutoff in enumerate(months + [last]):
        if i % 2 == 0:
            ingest.run(raw, cutoff, stop_before_commit=True)
        ingest.run(raw, cutoff)
        ingest.run(raw, cutoff)
    table = ingest.table().select(*schemas.RECEIPT_COLUMNS)
    assert _multiset(table) == _multiset(raw)


def test_households_match_union_find(spark, mid_root):
    got = {r["customer_id"]: (r["household_id"], r["household_size"]) for r in
           shoppers.households(read_raw(spark, mid_root, "shoppers"),
                               read_raw(spark, mid_root, "shopper_updates")).collect()}
    rows = duckdb.sql(f"""SELECT customer_id, email FROM read_parquet('{raw_table_path(mid_root, 'shoppers')}')
                          UNION ALL SELECT customer_id, email
                          FROM read_parquet('{raw_table_path(mid_root, 'shopper_updates')}')""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for cid, email in rows:
        find(cid)
        if email is None:
            continue
        e = email.strip().lower()
        if not e or "@" not in e:
            continue
        if e in by_email:
            a, b = find(cid), find(by_email[e])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            by_email[e] = cid
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    want = {}
    for group in members.values():
        for cid in group:
            want[cid] = (min(group), len(group))
    assert got == want


def test_key_cardinality_estimates_within_two_percent(spark, mid_root):
    exact = {r["column_name"]: r["distinct_count"] for r in jobs.key_cardinality(spark, mid_root).collect()}
    for r in jobs.approx_key_cardinality(spark, mid_root).collect():
        assert abs(r["distinct_est"] - exact[r["column_name"]]) <= 0.02 * exact[r["column_name"]]


def test_heavy_hitters_threshold(spark, mid_root):
    raw = jobs._receipts(spark, mid_root).where("product_id IS NOT NULL AND quantity > 0")
    units = {r[0]: r[1] for r in raw.groupBy("product_id").agg(F.sum("quantity")).collect()}
    total = sum(units.values())
    got = {r[0]: r[1] for r in jobs.approx_heavy_hitter_products(spark, mid_root).collect()}
    assert {p for p, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[p] >= 0.009 * total and abs(u - units[p]) <= 0.001 * total for p, u in got.items())


def test_synthetic_tables_are_consistent_and_repeatable(spark, small_root):
    stores = jobs.synth_stores(spark, small_root)
    products = jobs.synth_products(spark, small_root)
    customers = jobs.synth_customers(spark, small_root)
    sales = jobs.synth_sales(spark, small_root)
    for df, key in ((stores, "store_id"), (products, "product_id"), (customers, "customer_id"),
                    (sales, "transaction_id")):
        assert df.count() == df.select(key).distinct().count()
    assert stores.where("NOT ((size_category = 'Small' AND size_sqm BETWEEN 100 AND 200) OR "
                        "(size_category = 'Medium' AND size_sqm BETWEEN 201 AND 400) OR "
                        "(size_category = 'Large' AND size_sqm BETWEEN 401 AND 600) OR "
                        "(size_category = 'Extra Large' AND size_sqm BETWEEN 601 AND 1000))").count() == 0
    assert customers.where("age < 18 OR age > 75").count() == 0
    raw_stores, raw_products, raw_shoppers = jobs._masters(spark, small_root)
    active_stores = {r[0] for r in raw_stores.where("is_active").select("store_id").collect()}
    active_products = {r[0] for r in raw_products.where("is_active").select("product_id").collect()}
    got = sales.select("store_id", "product_id", "customer_id", "quantity", "discount_percent",
                       "transaction_date").collect()
    assert {r[0] for r in got} <= active_stores and {r[1] for r in got} <= active_products
    anon = sum(r[2] == "ANONYMOUS" for r in got) / len(got)
    assert 0.15 < anon < 0.25
    assert all(1 <= r[3] <= 4 for r in got)
    assert all(r[4] in (0, 10) for r in got if r[5].month not in (1, 7))
    assert _multiset(sales) == _multiset(jobs.synth_sales(spark, small_root))


def test_weighted_assign_frequencies(spark, mid_root):
    rows = jobs.weighted_assign(spark, mid_root).where("is_weekend IS NOT NULL").collect()
    weekday = Counter(r["suggested_quantity"] for r in rows if not r["is_weekend"])
    n = sum(weekday.values())
    for value, weight in zip([1, 2, 3], [0.6, 0.3, 0.1]):
        assert abs(weekday[value] / n - weight) < 0.03
    assert set(weekday) <= {1, 2, 3}


def test_foreign_keys_come_from_the_active_pool(spark, mid_root):
    stores, _, shoppers_df = jobs._masters(spark, mid_root)
    active = {r[0] for r in stores.where("is_active").select("store_id").collect()}
    rows = jobs.assign_foreign_keys(spark, mid_root).collect()
    assert len(rows) == shoppers_df.count()
    keys = [r["home_store_id"] for r in rows]
    assert {k for k in keys if k is not None} <= active
    assert abs(sum(k is None for k in keys) / len(keys) - 0.2) < 0.03
    pool = lookup.numbered_pool(stores.where("is_active"), "store_id")
    positions = sorted(r["pos"] for r in pool.collect())
    assert positions == list(range(len(active)))


def test_price_lookup_fails_on_duplicate_products(spark, small_root):
    products = read_raw(spark, small_root, "products")
    with pytest.raises(lookup.DuplicateKeyError):
        lookup.price_lookup(jobs._receipts(spark, small_root), products.unionByName(products.limit(1)))


def test_price_lookup_splits_matched_and_unknown(spark, odd_root):
    raw = jobs._receipts(spark, odd_root)
    priced, unmatched = lookup.price_lookup(raw, read_raw(spark, odd_root, "products"))
    assert priced.count() + unmatched.count() == raw.count()


def test_silver_build_splits_every_latest_row(spark, odd_root):
    clean = jobs.receipts_silver_build(spark, odd_root)
    rejects = spark.table("silver_receipt_rejects")
    latest = jobs._latest_receipts(spark, odd_root)
    assert clean.count() + rejects.count() == latest.count()
    assert clean.where("quantity NOT BETWEEN 1 AND 4 OR payment_method IS NULL").count() == 0


def test_models_produce_segments_and_forecasts(spark, small_root):
    seg = jobs.customer_kmeans_segments(spark, small_root)
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2, 3}
    fc = jobs.store_revenue_forecast(spark, small_root)
    per_store = Counter(r[0] for r in fc.select("store_id").collect())
    assert per_store and set(per_store.values()) == {28}
    assert fc.where("revenue_forecast < 0").count() == 0


def test_history_has_one_current_version_per_surviving_customer(spark, mid_root):
    history = jobs.shopper_history_scd2(spark, mid_root)
    merged = jobs.shopper_changes_merge(spark, mid_root)
    current = history.where("is_current").select(*schemas.CUSTOMER_COLUMNS)
    assert _multiset(current) == _multiset(merged)


def test_checkpoint_folder_is_the_sessions(spark):
    from retail_lake.sources.workspace import checkpoint_root
    root = checkpoint_root(spark).removeprefix("file:")
    assert root.startswith(spark.conf.get("spark.checkpoint.dir"))
