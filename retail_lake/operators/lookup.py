"""Lookups and key assignment: list prices for sales, foreign keys drawn from
active pools, and values drawn by weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.functions.draws import hash_bits, uniform, weighted_choice


class DuplicateKeyError(ValueError):
    """A lookup table lists a key more than once."""


def price_lookup(sales: DataFrame, products: DataFrame):
    """Attach each sale's list price by exact product id.

    Returns ``(priced, unmatched)``: ``priced`` holds the sales whose product
    exists, with ``unit_price`` replaced by the product's price; ``unmatched``
    holds sales whose product id is NULL or unknown.  Products listed twice
    make the lookup ambiguous: the check runs as one aggregate over the
    products and raises ``DuplicateKeyError`` before any sale is read.
    """
    dupes = (products.groupBy("product_id").count().where(F.col("count") > 1)
             .agg(F.count(F.lit(1)).alias("n"), F.min("product_id").alias("example")).first())
    if dupes and dupes["n"]:
        raise DuplicateKeyError(f"{dupes['n']} product ids are listed more than once, e.g. {dupes['example']!r}")
    prices = products.select("product_id", F.col("price").alias("_list_price"))
    priced = (sales.join(prices, "product_id", "inner")
              .withColumn("unit_price", F.col("_list_price")).drop("_list_price"))
    unmatched = sales.join(prices, "product_id", "left_anti")
    return priced, unmatched


def numbered_pool(keys: DataFrame, key: str, bucket_size: int = 1_000_000) -> DataFrame:
    """Number the distinct keys of a pool 0..n-1 without a single-task global sort.

    Keys are hashed into buckets of about ``bucket_size`` keys, numbered within
    their bucket, and shifted by the sizes of the buckets before them.  The
    bucket count follows from the pool size alone, so the numbering is the
    same on any cluster layout; bucket sizes are one row per bucket.
    """
    pool = keys.select(F.col(key).alias("key")).where(F.col("key").isNotNull()).distinct()
    n = pool.count()
    buckets = max(1, -(-n // bucket_size))
    pool = pool.withColumn("_bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int"))
    within = pool.withColumn("_pos", F.row_number().over(Window.partitionBy("_bucket").orderBy("key")) - 1)
    sizes = pool.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_size").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    return (within.join(offsets, "_bucket")
            .select("key", (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_pos")).cast("long").alias("pos"),
                    F.lit(n).cast("long").alias("pool_size")))


def assign_foreign_keys(facts: DataFrame, pool: DataFrame, row_key: Column, out: str, seed: int = 42,
                        null_percent: float = 0.0) -> DataFrame:
    """Give each fact row a key drawn uniformly, with replacement, from a numbered pool.

    ``pool`` comes from ``numbered_pool``.  A share ``null_percent`` of the
    rows gets no key.  Draws hash the seed and ``row_key``, so a rerun gives
    the same keys on any layout; the join is an equi-join on the drawn
    position.
    """
    # The pool size is one number; it becomes a literal of the draw.
    size = pool.select("pool_size").first()
    size = size["pool_size"] if size else 0
    if size == 0:
        return facts.withColumn(out, F.lit(None).cast("string"))
    pos = F.pmod(hash_bits(seed, f"fk:{out}", row_key), F.lit(size))
    no_key = uniform(seed, f"fk-null:{out}", row_key) * 100 < F.lit(null_percent)
    drawn = facts.withColumn("_pos", F.when(~no_key, pos))
    keys = pool.select(F.col("pos").alias("_pos"), F.col("key").alias(out))
    return drawn.join(keys, "_pos", "left").drop("_pos")


def weighted_assign(df: DataFrame, out: str, row_key: Column, cases, seed: int = 42) -> DataFrame:
    """Give each row a value drawn by weight; the first case whose condition holds decides.

    ``cases`` is an ordered list of ``(condition, values, weights)``; a
    condition of ``None`` always holds.  The draw hashes the seed, the output
    name and ``row_key``, so it is repeatable on any layout.
    """
    u = uniform(seed, f"weighted:{out}", row_key)
    value = F.lit(None)
    for condition, values, weights in reversed(list(cases)):
        choice = weighted_choice(values, weights, u)
        value = choice if condition is None else F.when(condition, choice).otherwise(value)
    return df.withColumn(out, value)


# Expected result of the price lookup (products listed once), as DuckDB SQL.
PRICE_LOOKUP_SQL = """
SELECT r.transaction_id, r.landed_at, r.product_id, p.price AS unit_price
FROM receipts r JOIN products p ON p.product_id = r.product_id
"""
