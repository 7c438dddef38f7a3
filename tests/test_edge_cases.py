"""Operators on small invented rows, including odd values (NULLs, ties, case and space variants).

All names, ids and values below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from retail_lake import schemas
from retail_lake.operators import audits, dedup, quality, rules, shoppers, summaries

D = dt.date
T = dt.datetime


def _sales(spark, rows):
    """Receipts rows from (transaction_id, date, store, customer, quantity, price, pct, total, payment, channel, landed)."""
    full = [(r[0], r[1], "10:00:00", r[2], "PRD00001", r[3], r[4], r[5], r[6], None, r[7], r[8], r[9], r[10])
            for r in rows]
    return spark.createDataFrame(full, schemas.RECEIPTS)


def test_line_amounts_round_half_away_from_zero(spark):
    df = _sales(spark, [
        ("a", D(2023, 1, 1), "ST1", "C1", 1, 0.05, 10, None, "Cash", "Online", T(2023, 1, 1)),
        ("b", D(2023, 1, 1), "ST1", "C1", -1, 0.05, 10, None, "Cash", "Online", T(2023, 1, 1)),
        ("c", D(2023, 1, 1), "ST1", "C1", 3, 19.99, 30, None, "Cash", "Online", T(2023, 1, 1)),
        ("d", D(2023, 1, 1), "ST1", "C1", 3, None, 30, None, "Cash", "Online", T(2023, 1, 1)),
    ])
    got = {r["transaction_id"]: (r["discount_amount"], r["total_amount"])
           for r in rules.line_amounts(df).collect()}
    assert got["a"] == (0.01, 0.04)
    assert got["b"] == (-0.01, -0.04)
    assert got["c"] == (17.99, 41.98)
    assert got["d"] == (None, None)


def test_age_rules_on_boundaries_and_nulls(spark):
    df = spark.createDataFrame([(a,) for a in (None, -3, 0, 17, 18, 24, 25, 39, 40, 59, 60, 75, 101)], "age int")
    clamped = [r[0] for r in rules.clamp_age(df).collect()]
    assert clamped == [None, 18, 18, 18, 18, 24, 25, 39, 40, 59, 60, 75, 75]
    segs = [r["customer_segment"] for r in rules.age_segment(df).collect()]
    assert segs[0] is None and segs[1] == "Young Adults" and segs[5] == "Young Adults"
    assert segs[6:8] == ["Prime Shoppers", "Prime Shoppers"] and segs[8:10] == ["Mature Customers"] * 2
    assert segs[10:] == ["Senior Shoppers"] * 3


def test_anonymous_fill_only_null_and_empty(spark):
    df = spark.createDataFrame([(None,), ("",), (" ",), ("anonymous",), ("C1",)], "customer_id string")
    assert [r[0] for r in rules.anonymous_fill(df).collect()] == ["ANONYMOUS", "ANONYMOUS", " ", "anonymous", "C1"]


def test_standardize_spellings(spark):
    df = _sales(spark, [
        ("a", None, " st0012 ", "  ", 1, 1.0, 0, 1.0, "credit card", " online", T(2023, 1, 1)),
        ("b", None, "ST0012", None, 1, 1.0, 0, 1.0, "CASH ", "In-store", T(2023, 1, 1)),
        ("c", None, "", "c9", 1, 1.0, 0, 1.0, "bitcoin", "Phone", T(2023, 1, 1)),
    ])
    got = {r["transaction_id"]: r for r in rules.standardize_receipts(df).collect()}
    assert got["a"]["store_id"] == "ST0012" and got["a"]["customer_id"] is None
    assert got["a"]["payment_method"] == "Credit Card" and got["a"]["channel"] == "Online"
    assert got["b"]["payment_method"] == "Cash" and got["b"]["channel"] == "In-Store"
    assert got["c"]["store_id"] is None and got["c"]["customer_id"] == "C9"
    assert got["c"]["payment_method"] is None and got["c"]["channel"] is None


def test_calendar_flags_null_date(spark):
    df = spark.createDataFrame([(D(2024, 7, 6),), (D(2024, 3, 4),), (None,)], "transaction_date date")
    got = [(r["is_weekend"], r["is_sale_month"]) for r in rules.calendar_flags(df).collect()]
    assert got == [(True, True), (False, False), (None, None)]


def test_pricing_uses_unrounded_price_for_cost(spark):
    df = spark.createDataFrame([("P1", "Velmont", 19.99), ("P2", "velmont", 19.99), ("P3", "Arcadi", None)],
                               "product_id string, brand string, price double")
    got = {r["product_id"]: (r["price"], r["cost"]) for r in rules.product_pricing(df).collect()}
    assert got["P1"] == (29.99, 17.99)
    assert got["P2"] == (19.99, 11.99)
    assert got["P3"] == (None, None)


def test_dedup_picks_latest_and_breaks_ties_the_same_way(spark):
    df = _sales(spark, [
        ("a", D(2023, 1, 1), "ST1", "C1", 1, 1.0, 0, 1.0, "Cash", "Online", T(2023, 1, 1)),
        ("a", D(2023, 1, 1), "ST1", "C1", 2, 1.0, 0, 2.0, "Cash", "Online", T(2023, 1, 5)),
        ("b", D(2023, 1, 1), "ST1", "C1", 1, 1.0, 0, 1.0, "Cash", "Online", T(2023, 1, 1)),
        ("b", D(2023, 1, 1), "ST1", "C1", 3, 1.0, 0, 3.0, "Cash", "Online", T(2023, 1, 1)),
        ("b", D(2023, 1, 1), "ST1", "C1", 3, 1.0, 0, 3.0, "Cash", "Online", T(2023, 1, 1)),
    ])
    got = {r["transaction_id"]: r["quantity"] for r in dedup.dedup_receipts(df).collect()}
    again = {r["transaction_id"]: r["quantity"] for r in dedup.dedup_receipts(df.repartition(3)).collect()}
    assert got["a"] == 2 and got == again
    report = {r["transaction_id"]: (r["copies"], r["versions"]) for r in dedup.duplicate_receipts(df).collect()}
    assert report == {"a": (2, 2), "b": (3, 2)}


def test_summaries_of_empty_input(spark):
    empty = spark.createDataFrame([], schemas.RECEIPTS)
    s = summaries.sales_summary(empty).first()
    assert s["unique_stores"] == 0 and s["total_revenue"] is None and s["first_transaction"] is None
    r = summaries.revenue_discount_summary(empty).first()
    assert r["transactions"] == 0 and r["discounted"] == 0 and r["discounted_pct"] is None
    assert r["avg_order_value"] is None
    assert quality.null_profile(empty).count() == 0


def test_profiles_count_null_not_nan_and_exact_ids(spark):
    df = spark.createDataFrame([("ST1", float("nan")), (" ST1", None), (None, 1.0), ("ST1", 2.0)],
                               "store_id string, total_amount double")
    nulls = {r["column_name"]: (r["null_count"], r["null_pct"]) for r in quality.null_profile(df).collect()}
    assert nulls == {"store_id": (1, 25.0), "total_amount": (1, 25.0)}
    card = {r["column_name"]: r["distinct_count"] for r in quality.key_cardinality(df).collect()}
    assert card == {"store_id": 3}


def test_percent_rounds_half_up(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 0)], "n long, rows long")
    got = [r[0] for r in df.select(quality.pct_half_up(F.col("n"), F.col("rows"), 2)).collect()]
    assert got == [12.5, 33.33, 66.67, None]


def test_store_area_and_cost_problems(spark):
    stores = spark.createDataFrame([("S1", "Small", 100), ("S2", "small", 150), ("S3", "Large", 399),
                                    ("S4", None, 10), ("S5", "Extra Large", 1000)],
                                   "store_id string, size_category string, size_sqm int")
    got = {r["store_id"]: r["problem"] for r in audits.store_area_problems(stores).collect()}
    assert got == {"S2": "unknown_category", "S3": "out_of_range"}
    products = spark.createDataFrame([("P1", 10.0, 6.01), ("P2", 10.0, 6.02), ("P3", 10.0, 10.01), ("P4", None, 1.0)],
                                     "product_id string, price double, cost double")
    got = {r["product_id"]: r["problem"] for r in audits.product_cost_problems(products).collect()}
    assert got == {"P2": "ratio", "P3": "above_price"}


def _customer(cid, email, age=30):
    return (cid, "Ann", "Bee", email, age, "F", "Town", D(2020, 1, 1), "Prime Shoppers", True, True)


def _change(change_id, cid, email, kind="upsert", age=30):
    return (change_id,) + _customer(cid, email, age) + (kind, T(2024, 1, 1))


def test_change_feed_merge_history_and_households(spark):
    base = spark.createDataFrame([_customer("C1", "a@x"), _customer("C2", "b@x"), _customer("C3", "solo@x")],
                                 schemas.CUSTOMERS)
    changes = spark.createDataFrame([
        _change(5, "C1", "A@X ", age=31),
        _change(5, "C1", "A@X ", age=31),
        _change(7, "C2", None, "delete"),
        _change(9, "C2", "b@x", age=40),
        _change(3, "C4", "b@x"),
        _change(8, "C3", "no-at-sign", "delete"),
    ], schemas.SHOPPER_UPDATES)
    merged = {r["customer_id"]: r["age"] for r in shoppers.merge_changes(base, changes).collect()}
    assert merged == {"C1": 31, "C2": 40, "C4": 30}
    hist = sorted((r["customer_id"], r["from_change"], r["to_change"], r["is_current"])
                  for r in shoppers.version_history(base, changes, block_size=4).collect())
    assert hist == [("C1", 0, 5, False), ("C1", 5, None, True), ("C2", 0, 7, False), ("C2", 9, None, True),
                    ("C3", 0, 8, False), ("C4", 3, None, True)]
    homes = {r["customer_id"]: (r["household_id"], r["household_size"])
             for r in shoppers.households(base, changes).collect()}
    assert homes == {"C1": ("C1", 1), "C2": ("C2", 2), "C4": ("C2", 2), "C3": ("C3", 1)}


def test_pair_counter_carries_customers_across_batches():
    import itertools

    import pandas as pd

    from retail_lake.operators.affinity import partial_pair_counter

    # Invented customers and product codes, sorted by customer as the job sorts them.
    rows = [("c1", 0), ("c1", 1), ("c1", 2), ("c2", 1), ("c2", 2), ("c3", 0), ("c3", 2), ("c3", 3), ("c4", 3)]
    want = {}
    for cust, group in itertools.groupby(rows, key=lambda r: r[0]):
        codes = sorted(c for _, c in group)
        for a, b in itertools.combinations(codes, 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    for size in (1, 2, 4, 9):
        batches = [pd.DataFrame(rows[i:i + size], columns=["customer_id", "code"]).assign(leads=True) for i in range(0, len(rows), size)]
        out = pd.concat(list(partial_pair_counter(width=4, fold_every=2)(iter(batches))))
        assert {(a, b): n for a, b, n in out.itertuples(index=False)} == want
