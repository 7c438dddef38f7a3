"""Product pairs bought by the same customers.

Counting shared customers per product pair is a sparse matrix product
(customers x products, transposed times itself).  Customers are hash
partitioned and sorted within each partition; each partition streams its
batches through NumPy, counts the pairs of every complete customer in bounded
chunks, and emits one row per pair it saw with its partial count, in parts
if these are too many to keep.  The shuffle therefore carries partial counts,
never one row per customer and pair.

Pairs grow with the square of a customer's products.  Those of a customer with
very many are counted by several tasks, each for its own share of the
products that come first in a pair.
"""

from __future__ import annotations

import sys
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.text import is_known_customer
from retail_lake.operators.lookup import numbered_pool
from retail_lake.sources.workspace import checkpoint_root

PAIRS_PER_CHUNK = 4_000_000
#: Different pairs that a task keeps before it emits their counts: about 16 bytes each.
PAIRS_KEPT = 16_000_000
#: Products of one customer that a single task pairs with all others.
HEAVY = 10_000


def _pairs_in_groups(codes: np.ndarray, leads: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Yield arrays (a, b) of all index pairs i < j inside each group [start, end) whose i leads, in chunks."""
    idx = np.arange(len(codes), dtype=np.int64)
    group_end = np.repeat(ends, ends - starts)
    partners = np.where(leads, group_end - idx - 1, 0)
    lo = 0
    while lo < len(idx):
        total = np.cumsum(partners[lo:])
        hi = lo + int(np.searchsorted(total, PAIRS_PER_CHUNK, side="right"))
        hi = max(hi, lo + 1)
        cnt = partners[lo:hi]
        n = int(cnt.sum())
        if n:
            left = np.repeat(idx[lo:hi], cnt)
            offsets = np.arange(n, dtype=np.int64) - np.repeat(np.cumsum(cnt) - cnt, cnt)
            right = left + 1 + offsets
            yield codes[left], codes[right]
        lo = hi


def _fold(keys, counts):
    """Sum counts of equal pair keys."""
    k, inv = np.unique(np.concatenate(keys), return_inverse=True)
    return k, np.bincount(inv, weights=np.concatenate(counts)).astype(np.int64)


def _pair_counts_of(df: pd.DataFrame, width: int):
    """(pair keys, counts) of all product pairs within each customer of ``df`` (sorted by customer)."""
    cust = df["customer_id"].to_numpy()
    codes = df["code"].to_numpy(dtype=np.int64)
    change = np.flatnonzero(cust[1:] != cust[:-1]) + 1
    starts = np.concatenate(([0], change)).astype(np.int64)
    ends = np.concatenate((change, [len(cust)])).astype(np.int64)
    for a, b in _pairs_in_groups(codes, df["leads"].to_numpy(dtype=bool), starts, ends):
        yield np.unique(np.minimum(a, b) * width + np.maximum(a, b), return_counts=True)


def _as_rows(keys: np.ndarray, counts: np.ndarray, width: int) -> pd.DataFrame:
    return pd.DataFrame({"code_a": keys // width, "code_b": keys % width, "n": counts})


def partial_pair_counter(width: int, fold_every: int = PAIRS_PER_CHUNK, kept: int = PAIRS_KEPT):
    """mapInPandas function: partial pair counts of one partition sorted by customer.

    A product pairs with those after it if its row ``leads``.

    Batches are consumed in order; the rows of the last customer of a batch
    are carried into the next batch, so every customer is complete when its
    pairs are counted.  Memory holds one batch plus at most about ``kept`` pairs and those
    of one batch; a pair may come out several times, each time with a part of its count.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, counts, pending = [], [], 0
        carry = None
        for batch in batches:
            df = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            if not len(df):
                continue
            last = df["customer_id"].iat[-1]
            tail = (df["customer_id"] == last).to_numpy()
            carry, done = df[tail], df[~tail]
            if len(done):
                for k, c in _pair_counts_of(done, width):
                    keys.append(k)
                    counts.append(c)
                    pending += len(k)
            if pending > fold_every:
                k, c = _fold(keys, counts)
                keys, counts, pending = [k], [c], 0
                if len(k) > kept:
                    yield _as_rows(k, c, width)
                    keys, counts = [], []
        if carry is not None and len(carry):
            for k, c in _pair_counts_of(carry, width):
                keys.append(k)
                counts.append(c)
        if keys:
            k, c = _fold(keys, counts)
            yield _as_rows(k, c, width)
    return count


def product_affinity(sales: DataFrame, top: int = 1000, min_shared: int = 2, partitions: int = None,
                     heavy: int = HEAVY) -> DataFrame:
    """The ``top`` product pairs by customers who bought both (at least ``min_shared``).

    Customers are known ones (not NULL, empty or ANONYMOUS); pairs are ordered
    by shared customers descending, then product ids ascending, and ranked.
    Customers with more than ``heavy`` products are shared out among tasks.
    """
    spark = sales.sparkSession
    checkpoint_root(spark)
    # Ship this module's code with the function, so executors need not have
    # the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    bought = (sales.where(is_known_customer(F.col("customer_id")) & F.col("product_id").isNotNull())
              .select("customer_id", "product_id").distinct().checkpoint())
    numbered = numbered_pool(bought, "product_id")
    # Codes run from 0 to the pool size; a pair is encoded as a * width + b.
    first = numbered.select("pool_size").first()
    width = max(1, first["pool_size"] if first else 1)
    pool = numbered.select(F.col("key").alias("product_id"), F.col("pos").alias("code"))
    shares = (bought.groupBy("customer_id").agg(F.count("*").alias("n")).where(F.col("n") > heavy)
              .select("customer_id", F.ceil(F.col("n") / heavy).alias("shares")))
    share = F.explode(F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1))
    coded = (bought.join(pool, "product_id").join(shares, "customer_id", "left").withColumn("share", share)
             .select(F.concat("share", F.lit(":"), "customer_id").alias("customer_id"), "code",
                     (F.pmod("code", F.coalesce("shares", F.lit(1))) == F.col("share")).alias("leads")))
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    partial = (coded.repartition(n_parts, "customer_id").sortWithinPartitions("customer_id", "code")
               .mapInPandas(partial_pair_counter(width), "code_a long, code_b long, n long"))
    counts = (partial.groupBy("code_a", "code_b").agg(F.sum("n").alias("shared_customers"))
              .where(F.col("shared_customers") >= min_shared))
    names_a = pool.select(F.col("code").alias("code_a"), F.col("product_id").alias("pa"))
    names_b = pool.select(F.col("code").alias("code_b"), F.col("product_id").alias("pb"))
    named = counts.join(names_a, "code_a").join(names_b, "code_b").select(
        F.least("pa", "pb").alias("product_a"), F.greatest("pa", "pb").alias("product_b"), "shared_customers")
    order = [F.col("shared_customers").desc(), F.col("product_a").asc(), F.col("product_b").asc()]
    best = named.orderBy(*order).limit(top)
    # The ranking window sees only the ``top`` rows kept by the top-n above.
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "product_a", "product_b", "shared_customers")


AFFINITY_SQL = """WITH d AS (
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY landed_at DESC) AS rn
               FROM receipts WHERE transaction_id IS NOT NULL) AS ranked WHERE rn = 1),
b AS (SELECT DISTINCT customer_id, product_id FROM d
      WHERE customer_id IS NOT NULL AND customer_id <> '' AND customer_id <> 'ANONYMOUS' AND product_id IS NOT NULL),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS shared_customers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT CAST(row_number() OVER (ORDER BY shared_customers DESC, product_a, product_b) AS INTEGER) AS rank,
       product_a, product_b, CAST(shared_customers AS BIGINT) AS shared_customers
FROM p ORDER BY shared_customers DESC, product_a, product_b LIMIT 1000
"""
