"""Product recommendations against a plain version that scores every product for every customer."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from retail_lake.plans import recommend


def plainly(bought, products, n, personal):
    """{customer: its products, best first}, by scoring all pairs."""
    kind = {p: c or "" for p, c, _ in products}
    buyers = Counter(p for _, p in bought if p is not None)
    own = {}
    for customer, product in bought:
        own.setdefault(customer, set()).update({product} - {None})
    taste = Counter((c, kind[p]) for c, ps in own.items() for p in ps if p in kind)
    total = sum(taste.values())
    share = Counter()
    for (_, category), count in taste.items():
        share[category] += count / total
    found = {}
    for customer, ps in own.items():
        def score(p):
            if not personal:
                return buyers[p]
            mine = taste[customer, kind[p]]
            lift = (mine / share[kind[p]] if mine else 0) + recommend.PRIOR
            return buyers[p] * lift / (len(ps) + recommend.PRIOR)
        new = [p for p, _, active in products if active and p not in ps]
        found[customer] = sorted(new, key=lambda p: (-round(score(p), 9), -buyers[p], p))[:n]
    return {c: ps for c, ps in found.items() if ps}


@pytest.mark.parametrize("personal", [False, True])
def test_equals_scoring_all_pairs(spark, personal):
    draw = random.Random(7)
    products = [(f"P{i:02}", draw.choice(["boots", "heels", "kids", None]), i % 9 > 0) for i in range(40)]
    names = [p for p, _, _ in products] + [None, "unknown"]
    bought = sorted({(f"C{i}", draw.choice(names[i % 5:])) for i in range(30) for _ in range(i)}, key=str)
    bought += [("all", p) for p, _, _ in products]  # has nothing left to buy
    found = recommend.recommend(spark.createDataFrame(bought, "customer_id string, product_id string"),
                                spark.createDataFrame(products, "product_id string, category string, is_active boolean"), 5, personal)
    got = {}
    for row in sorted(found.collect()):
        got.setdefault(row.customer_id, []).append(row.product_id)
        assert row["rank"] == len(got[row.customer_id])
    assert got == plainly(bought, products, 5, personal)


def test_later_sales_change_no_recommendation(spark, small_root):
    receipts, products, customers = (spark.read.parquet(f"{small_root}/{t}.parquet") for t in ("receipts", "products", "shoppers"))
    whole = recommend.recommend_products(receipts, products, customers)
    early = recommend.recommend_products(receipts.where("transaction_date < '2024-10-01'"), products, customers)
    assert whole.count() > 0 and whole.drop("bought_later").exceptAll(early.drop("bought_later")).isEmpty()
    assert early.where("bought_later").isEmpty()


@pytest.mark.parametrize("personal", [False, True])
def test_candidates_are_compared_where_they_are_made(spark, personal):
    bought = spark.createDataFrame([("C1", "P1"), ("C2", "P2")], "customer_id string, product_id string")
    products = spark.createDataFrame([(f"P{i}", "boots", True) for i in range(20)], "product_id string, category string, is_active boolean")
    plan = recommend.recommend(bought, products, 5, personal)._jdf.queryExecution().executedPlan().toString()
    comparing, making = plan.split("BroadcastHashJoin", 1)
    assert "Window" in comparing and "Exchange" not in comparing and "Generate" in making
