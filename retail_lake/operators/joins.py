"""Joins for tables in which a single key may hold a large part of all rows."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys whose rows are spread, and tasks that share the rows of each.  Every key that holds over
#: ``1 / FREQUENT`` of the rows is among so many, and their list is small enough to broadcast.
FREQUENT, PARTS = 1000, 256

#: Words of 64 bits in a filter on keys; bounds what is broadcast.
FILTER_WORDS = 1 << 19


def most_frequent(counts: DataFrame, keys: list[str], often: str, n: int = FREQUENT) -> DataFrame:
    """The ``n`` keys with the highest counts; ties go by key, so every evaluation gives the same ones."""
    return counts.orderBy(F.desc(often), *keys).limit(n).select(*keys)


def spread_join(rows: DataFrame, table: DataFrame, keys: list[str], frequent: DataFrame, by: list[str],
                how: str = "inner", parts: int = PARTS, where: Column | None = None) -> DataFrame:
    """``rows`` joined with ``table`` on ``keys``, the rows of each frequent key dealt over ``parts`` tasks.

    The result is that of a plain join; ``how`` is ``inner`` or ``left``.  ``frequent`` lists keys, each
    once, and should come from ``most_frequent``.  ``by`` names columns that differ among rows of one key, and
    decides where each row goes, so a task that runs again finds the same rows.  The
    entries of ``table`` for frequent keys are repeated for every part, all others stay single.
    Rows with a missing key match nothing and are dealt like those of a frequent one.  ``where`` is a further
    condition for a match, on columns that only one side has.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be inner or left, not {how!r}")
    listed = F.broadcast(frequent.withColumn("_frequent", F.lit(True)))
    missing = reduce(or_, [F.col(k).isNull() for k in keys])
    part = F.when(F.col("_frequent") | missing, F.pmod(F.xxhash64(*by), F.lit(parts)).cast("int")).otherwise(0)
    every = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(F.array(F.lit(0)))
    dealt = rows.join(listed, keys, "left").withColumn("_part", part).drop("_frequent")
    copies = table.join(listed, keys, "left").withColumn("_part", F.explode(every)).drop("_frequent")
    if where is None:
        return dealt.join(copies, [*keys, "_part"], how).drop("_part")
    theirs = {k: f"_their_{k}" for k in [*keys, "_part"]}
    same = reduce(and_, [F.col(ours) == F.col(their) for ours, their in theirs.items()])
    return dealt.join(copies.withColumnsRenamed(theirs), same & where, how).drop("_part", *theirs.values())


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, counted: DataFrame, by: list[str], where: Column | None = None) -> DataFrame:
    """``rows`` with the columns of their entry in ``table``, NULL without one, however often a single ``key`` occurs.

    ``counted`` holds the keys as often as ``rows`` does, or nearly: the frequent ones are taken from it.
    """
    often = counted.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_often"))
    return spread_join(rows, table, [key], most_frequent(often, [key], "_often"), by, "left", where=where)


def flagged(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """``rows`` with ``listed``: true for every row whose ``key`` is in ``keys``, and by chance for some others.

    Keys are hashes.  They are gathered in a bitmap of fixed size, so rows need not be shuffled to find the few that
    matter; with very many keys it lets more of the others pass, and a join afterwards stays exact.
    """
    word, bit = F.pmod(F.shiftright("key", 6), F.lit(FILTER_WORDS)), F.col("key").bitwiseAND(F.lit(63)).cast("int")
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "bit"))
    bitmap = keys.select(word.alias("word"), bit.alias("bit")).groupBy("word").agg(bits.alias("bits"))
    return (rows.withColumn("word", word).join(F.broadcast(bitmap), "word", "left")
            .withColumn("listed", F.coalesce(F.getbit("bits", bit) == 1, F.lit(False))).drop("word", "bits"))


def _marked(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    return flagged(rows.withColumn("key", F.xxhash64(column)), ids.select(F.xxhash64(column).alias("key"))).drop("key")


def with_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` occurs in ``ids``, for ids of few rows: nearly all others are never shuffled."""
    return _marked(rows, ids, column).where("listed").drop("listed").join(ids.select(column), column, "left_semi").select(*rows.columns)


def without_ids(rows: DataFrame, ids: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` does not occur in ``ids``; only the few that may have to go are shuffled."""
    marked = _marked(rows, ids, column)
    doubtful = marked.where("listed").join(ids.select(column), column, "left_anti")
    return marked.where("NOT listed").select(*rows.columns).union(doubtful.select(*rows.columns))


def split_repeated(rows: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``(once, others)``: rows whose value of ``column`` certainly occurs only once, and all the rest.

    Only hashes are shuffled to find out, so wide rows that have nothing to be compared with can stay where they are.
    """
    repeated = rows.groupBy(F.xxhash64(column).alias("key")).agg(F.count("*").alias("n")).where("n > 1").select("key")
    marked = flagged(rows.withColumn("key", F.xxhash64(column)), repeated)
    return marked.where("NOT listed").select(*rows.columns), marked.where("listed").select(*rows.columns)
