"""Joins and pair counts on tables in which one key holds most rows."""

from __future__ import annotations

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from retail_lake.operators.affinity import product_affinity
from retail_lake.operators.joins import flagged, most_frequent, split_repeated, spread_join, with_ids, without_ids


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_a_plain_join(spark, how):
    keys = ["a"] * 500 + ["b"] * 40 + ["c", "d", None, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id long, k string")
    table = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("d", 4), (None, 5), ("e", 6)], "k string, v int")
    frequent = most_frequent(rows.groupBy("k").agg(F.count("*").alias("n")), ["k"], "n", 2)
    assert {r.k for r in frequent.collect()} == {"a", "b"}
    found = spread_join(rows, table, ["k"], frequent, ["id"], how)
    assert found.columns == ["k", "id", "v"]
    assert sorted(map(str, found.collect())) == sorted(map(str, rows.join(table, "k", how).collect()))


def test_no_task_gets_most_rows_of_a_frequent_key(spark):
    rows = spark.range(20_000).withColumn("k", F.when(F.col("id") % 10 < 9, 0).otherwise(F.col("id")))
    table = rows.select("k").distinct().withColumn("v", F.col("k"))
    frequent = most_frequent(rows.groupBy("k").agg(F.count("*").alias("n")), ["k"], "n", 1)
    # Without broadcasts of whole tables or tasks joined afterwards, each partition is what one task reads.
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        sizes = [r["count"] for r in spread_join(rows, table, ["k"], frequent, ["id"]).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and max(sizes) < 0.05 * 20_000


def test_rows_without_a_key_are_dealt_too(spark):
    rows = spark.range(20_000).withColumn("k", F.when(F.col("id") % 10 == 0, F.col("id")))
    table = rows.where("k IS NOT NULL").select("k", F.col("k").alias("v"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"}
    before = {k: spark.conf.get(k, None) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        joined = spread_join(rows, table, ["k"], table.limit(0).select("k"), ["id"], "left")
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    assert sum(sizes) == 20_000 and max(sizes) < 0.05 * 20_000


def test_repeated_and_listed_ids_are_told_apart(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)], "k string, v int")
    values = lambda df: sorted(r.v for r in df.collect())
    once, others = split_repeated(rows, "k")
    assert {1, 2} <= set(values(others)) and values(once.union(others)) == [1, 2, 3, 4, 5]
    ids = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    assert values(with_ids(rows, ids, "k")) == [1, 2, 4] and values(without_ids(rows, ids, "k")) == [3, 5]


def test_filter_misses_no_listed_key(spark):
    rows = spark.range(5_000).withColumn("key", F.xxhash64("id"))
    found = flagged(rows, rows.where("id % 50 = 0").select("key")).where("listed")
    ids = {r.id for r in found.collect()}
    assert set(range(0, 5_000, 50)) <= ids and len(ids) < 120
    assert flagged(rows, rows.limit(0).select("key")).where("listed").isEmpty()


@pytest.mark.parametrize("heavy", [2, 7, 10_000])
def test_pairs_of_customers_with_many_products(spark, heavy):
    bought = {"1": range(40), "0:1": range(0, 40, 2), "c": range(0, 40, 3), "d": [5], "ANONYMOUS": range(40)}
    rows = [(c, f"P{p:02}") for c, products in bought.items() for p in products] * 2
    found = product_affinity(spark.createDataFrame(rows, "customer_id string, product_id string"), min_shared=1, heavy=heavy)
    shared = {}
    for customer, products in bought.items():
        for pair in combinations([f"P{p:02}" for p in products], 2) if customer != "ANONYMOUS" else ():
            shared[pair] = shared.get(pair, 0) + 1
    expected = sorted((-n, a, b) for (a, b), n in shared.items())[:1000]
    assert [(r["rank"], -r.shared_customers, r.product_a, r.product_b) for r in found.orderBy("rank").collect()] == [
        (i, *e) for i, e in enumerate(expected, 1)]
