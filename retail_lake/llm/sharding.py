"""Shards of near equal size that keep equal texts together.

Equal texts form a group that stays in one shard, unless it is larger than a shard's
fair share: sizes could then not be near equal, so its rows are spread over parts of about
``1 / PARTS`` of a share and marked as ``split``.  Small groups are bundled by hash.  Groups and bundles, whose number
depends on the number of shards alone, are sorted by size and enter the shard with the tightest room
that fits (best-fit decreasing).  ``shards_needed`` finds the fewest shards of a
fixed capacity; for a fixed number of shards the least capacity that suffices is searched.

A missing text has no bytes and is grouped with empty ones.  Repeated rows are
sized and placed each.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retail_lake.llm.capacity import CapacityTree

#: Parts of a shard's fair share above which a group counts as large, and bundles of small groups per shard.
PARTS, BUNDLES = 64, 512
#: Steps in which the room of a shard is counted.
UNITS = 1 << 16


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each size and the number of bins, none filled beyond ``capacity``."""
    unit = max(1, -(-capacity // UNITS))
    tree = CapacityTree(capacity // unit)
    rooms: list[int] = []
    place = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            raise ValueError(f"a group of {sizes[i]} exceeds the capacity of {capacity}")
        found = tree.take_tightest(-(-sizes[i] // unit))
        if found is None:
            found = len(rooms), 0
            rooms.append(capacity)
        number = place[i] = found[0]
        rooms[number] -= sizes[i]
        tree.put(number, rooms[number] // unit)
    return place, len(rooms)


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """Shard of each size such that the fullest shard holds as little as best-fit decreasing allows."""
    low = max([-(-sum(sizes) // shards), *sizes, 1])
    high = low + max(sizes, default=0)
    while best_fit_decreasing(sizes, high)[1] > shards:
        high *= 2
    while low < high:
        middle = (low + high) // 2
        if best_fit_decreasing(sizes, middle)[1] <= shards:
            high = middle
        else:
            low = middle + 1
    return best_fit_decreasing(sizes, high)[0]


def _bundled(sized: DataFrame, share: float, bundles: int) -> DataFrame:
    """Rows with ``bundle``: a group's own, one of its parts, or that of many small groups."""
    groups = sized.groupBy("text_key").agg(F.sum("size").alias("total"))
    large = groups.where(F.col("total") > share / PARTS).withColumn("parts", F.ceil(F.col("total") * PARTS / share))
    # Fewer than PARTS large groups fit into each shard's share, so this side is bounded.
    part = F.pmod(F.xxhash64("doc_id", "row"), F.col("parts"))
    split = F.col("total") > share
    own = F.concat_ws("-", F.lit("g"), "text_key", F.when(split, part).otherwise(0))
    return (sized.join(F.broadcast(large), "text_key", "left")
            .withColumn("bundle", F.when(F.col("parts").isNull(), F.concat(F.lit("b"), F.pmod(F.xxhash64("text_key"), F.lit(bundles)))).otherwise(own))
            .withColumn("split", F.coalesce(split, F.lit(False))).drop("parts", "total"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """Size in bytes plus one, checksum and group key of each document, kept without the texts."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                        F.concat_ws("-", F.xxhash64(text), F.crc32(text), F.octet_length(text)).alias("text_key"))
            .withColumn("row", F.monotonically_increasing_id()).checkpoint())


def shard_by_size(docs: DataFrame, shards: int = 16) -> DataFrame:
    """``doc_id, size, text_crc32, shard``, ``slot`` (the row's gapless number within its shard) and ``split``."""
    sized = sized_documents(docs)
    share = (sized.agg(F.sum("size")).first()[0] or 0) / shards
    placed = _bundled(sized, max(share, 1), shards * BUNDLES)
    bundles = placed.groupBy("bundle").agg(F.sum("size").alias("size")).orderBy("bundle").collect()
    shard_of = fill_shards([b["size"] for b in bundles], shards)
    table = docs.sparkSession.createDataFrame([(b.bundle, s) for b, s in zip(bundles, shard_of)], "bundle string, shard int")
    return numbered(placed.join(F.broadcast(table), "bundle"), "shard", F.col("row")).select(
        "doc_id", "size", "text_crc32", "shard", "slot", "split")


def shards_needed(docs: DataFrame, capacity: int) -> int:
    """The fewest shards of ``capacity`` bytes that best-fit decreasing needs for these documents."""
    sized = sized_documents(docs)
    total = sized.agg(F.sum("size")).first()[0] or 0
    bundles = _bundled(sized, capacity, max(1, total * BUNDLES // capacity)).groupBy("bundle").agg(F.sum("size").alias("size"))
    return best_fit_decreasing([b["size"] for b in bundles.collect()], capacity)[1]


def numbered(df: DataFrame, by: str, row: Column, stride: int = 1 << 33) -> DataFrame:
    """Add ``slot``: gapless numbers from 0 within each value of ``by``.

    ``row`` numbers the rows uniquely; runs of ``stride`` numbers (by default the rows of
    one partition that monotonically_increasing_id numbered) are counted first and
    then numbered apart, so no task gets a whole shard.
    """
    df = df.withColumn("_row", row).withColumn("_run", F.floor(F.col("_row") / stride))
    before = W.partitionBy(by).orderBy("_run").rowsBetween(W.unboundedPreceding, -1)
    runs = (df.groupBy(by, "_run").agg(F.count("*").alias("n"))
            .withColumn("_base", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    inner = F.row_number().over(W.partitionBy(by, "_run").orderBy("_row"))
    return (df.withColumn("_inner", inner).join(runs, [by, "_run"])
            .withColumn("slot", (F.col("_base") + F.col("_inner") - 1).cast("long")).drop("_row", "_run", "_inner", "_base"))
