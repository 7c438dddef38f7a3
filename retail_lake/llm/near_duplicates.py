"""Groups of documents whose sets of word shingles are at least 80% alike.

Every text becomes a sketch of ``BANDS * ROWS`` minima: its shingles are thrown
into bins at random, round after round, and from round number ``BINS`` on each round
fills one given bin, so every bin is filled at the latest after twice as many rounds as bins.  Two texts
agree in a bin with the chance of their similarity.  Those that agree in all rows of a
band become candidates, which finds a pair of 80% similarity with all but
one chance in 300,000, and every link is confirmed on the full sets.

Texts with equal sets are one node.  In each bucket of candidates a few nodes, from the
smallest groups known so far, are compared with all nodes of other groups and then leave; this repeats
with more of them until every bucket is a single group or compared throughout.  So a bucket of
copies takes about one comparison per node, and no link is missed in buckets of any size.
From the second round on, full sets are only fetched for pairs that can be alike enough: shingles
of a single node are never shared, and of each class of the others two nodes
share no more than the smaller of their counts.

Rows are told apart by id and text, so those without an id are linked too.  Missing and empty texts have no shingles and are linked with nothing; a text shorter than a shingle is
one shingle.  Repeated rows are in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from retail_lake.llm.tokens import lists, mix, run_hashes, slices, split_words, windows
from retail_lake.operators.graph import connected_components, fitted
from retail_lake.operators.joins import flagged

BANDS, ROWS = 32, 5
BINS = BANDS * ROWS

#: Shingles that several nodes have are counted in classes: so many for those of up to COMMON nodes, and for the others.
RARE_CLASSES, COMMON_CLASSES, COMMON = 8, 32, 32
CLASSES = RARE_CLASSES + COMMON_CLASSES

#: Full sets that one task handles easily.
TASK_SETS = 5_000


def shingles(texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text and the offsets of the texts' sets."""
    words = split_words(texts, lower=True)
    found, starts = windows(words.hashes, words.offsets, width)
    counts = np.diff(words.offsets)
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = run_hashes(words.hashes, words.offsets[short], words.offsets[short + 1])
    rows = np.concatenate([np.searchsorted(words.offsets, starts, "right") - 1, short])
    hashes = np.concatenate([found, whole])
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    first = np.append(True, (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1]))[:len(rows)]
    return hashes[first], np.searchsorted(rows[first], np.arange(len(counts) + 1))


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """BINS values for each set; sets without elements keep the largest value throughout."""
    n = len(offsets) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full(n * BINS, empty)
    active = np.flatnonzero(np.diff(offsets) > 0)
    rows = np.repeat(np.arange(n), np.diff(offsets))
    for step in range(2 * BINS):
        if not len(active):
            break
        mixed = mix(hashes ^ mix(np.array([step + 1]))[0])
        place = mixed % np.uint64(BINS) if step < BINS else np.uint64(step - BINS)
        value = (np.uint64(step) << np.uint64(54)) | (mix(mixed) >> np.uint64(10))
        np.minimum.at(out, rows * BINS + place.astype(np.int64), value)
        open_rows = (out.reshape(n, BINS)[active] == empty).any(axis=1)
        if not open_rows.all():
            active = active[open_rows]
            still = np.zeros(n, bool)
            still[active] = True
            hashes, rows = hashes[still[rows]], rows[still[rows]]
    return out.reshape(n, BINS)


def _nodes(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One number for each set: equal sets have equal numbers."""
    return pa.array(run_hashes(hashes, offsets[:-1], offsets[1:]).view(np.int64))


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = shingles(batch["text"], width)
            values = sketch(hashes, offsets).reshape(-1)
            cuts = np.arange(0, len(values) + 1, ROWS)
            bands = mix(run_hashes(values, cuts[:-1], cuts[1:]) + np.tile(np.arange(BANDS, dtype=np.uint64), len(batch)))
            yield pa.record_batch(
                [batch["doc_id"], batch["text_key"], pa.array(np.diff(offsets)), _nodes(hashes, offsets),
                 lists(bands, np.arange(0, len(bands) + 1, BANDS))], ["doc_id", "text_key", "n_shingles", "node", "bands"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            hashes, offsets = shingles(batch["text"], width)
            yield pa.record_batch([_nodes(hashes, offsets), lists(hashes, offsets)], ["node", "shingles"])
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are at least ``percent`` alike."""
    left, right = (sets.select(F.col("node").alias(c), F.col("shingles").alias(f"set_{c}")) for c in "ab")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return (pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
            .where(100 * F.col("shared") >= percent * (F.size("set_a") + F.size("set_b") - F.col("shared"))).select("a", "b"))


def _profiles(sets: DataFrame) -> DataFrame:
    """``node``, the ``size`` of its set and how many shingles of each class it shares with any other node."""
    found = sets.select("node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = found.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    place = (F.when(F.col("n") > COMMON, RARE_CLASSES + F.pmod("shingle", F.lit(COMMON_CLASSES)))
             .otherwise(F.pmod("shingle", F.lit(RARE_CLASSES))))
    return (found.join(shared, "shingle").withColumn("place", place).groupBy("node", "size")
            .agg(*[F.count_if(F.col("place") == i).cast("int").alias(f"class_{i}") for i in range(CLASSES)]))


def _can_link(left: str, right: str, percent: int) -> Column:
    """Whether two profiles leave room for a link; true for every pair that has one."""
    most = sum(F.least(f"{left}.class_{i}", f"{right}.class_{i}") for i in range(CLASSES))
    return most * (100 + percent) >= percent * (F.col(f"{left}.size") + F.col(f"{right}.size"))


def link_buckets(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` for the nodes of ``entries`` (bucket, node), joined by all links within buckets."""
    groups = entries.select("node", F.col("node").alias("component")).distinct()
    links = profiles = None
    pivots = 1
    while True:
        grouped = entries.join(groups, "node")
        parts = grouped.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        mixed = parts.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
        # Groups only grow, so buckets of one group are done for good.
        unsettled = fitted(grouped.join(mixed, "bucket").select("bucket", "node", "component").checkpoint())
        if unsettled.isEmpty():
            return groups
        # A limited ranking: Spark keeps only the first few rows of each bucket before it shuffles.
        order = W.partitionBy("bucket").orderBy("size", "node")
        parts = unsettled.groupBy("bucket", "component").agg(F.count("*").alias("size"))
        chosen = fitted(unsettled.join(parts, ["bucket", "component"]).withColumn("rank", F.row_number().over(order))
                        .where(F.col("rank") <= pivots).select("bucket", F.col("node").alias("pivot"), F.col("component").alias("own")).checkpoint())
        one, other, related = chosen, unsettled, F.expr("one.bucket = other.bucket AND own <> component")
        if links is not None:
            if profiles is None:  # Nodes only leave, so these sets suffice and their profiles stay upper bounds.
                sets = fitted(sets.join(unsettled.select("node").distinct(), "node", "left_semi").checkpoint(), TASK_SETS)
                profiles = fitted(_profiles(sets).checkpoint())
            one = one.join(profiles.withColumnRenamed("node", "pivot"), "pivot")
            other = other.join(profiles, "node")
            related &= _can_link("one", "other", percent)
        pairs = (one.alias("one").join(other.alias("other"), related)
                 .select(F.least("pivot", "node").alias("a"), F.greatest("pivot", "node").alias("b")).distinct())
        found = fitted(_confirmed(pairs, sets, percent).checkpoint())
        links = found if links is None else links.union(found)
        own = connected_components(links).withColumnRenamed("component", "joined")
        groups = fitted(groups.select("node").join(own, "node", "left")
                        .select("node", F.coalesce("joined", "node").alias("component")).checkpoint())
        entries = unsettled.select("bucket", "node").join(chosen.select("bucket", F.col("pivot").alias("node")), ["bucket", "node"], "left_anti")
        pivots *= 8


def _text_key() -> Column:
    """Tells rows that share an id apart."""
    return F.xxhash64("text")


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text_key")


def _labelled(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, node`` of each row and the ``component`` of its group."""
    texts = docs.select("doc_id", "text", _text_key().alias("text_key"))
    sketched = texts.mapInArrow(
        _sketched(width), "doc_id long, text_key long, n_shingles long, node long, bands array<long>").checkpoint()
    nodes = sketched.where("n_shingles > 0").groupBy("node").agg(F.first("bands").alias("bands"), F.min(_row_key()).alias("key"))
    entries = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    entries = fitted(entries.join(shared, "bucket").select("bucket", "node").checkpoint())
    # Full sets are made only of one text for each node that shares a bucket, and of few others.
    wanted = nodes.select("node", "key").join(entries.select("node").distinct(), "node").select("key")
    sets = fitted(flagged(texts.withColumn("key", _row_key()), wanted).where("listed").select("text")
                  .mapInArrow(_sets(width), "node long, shingles array<long>").dropDuplicates(["node"]).checkpoint(), TASK_SETS)
    groups = link_buckets(entries, sets, percent)
    return (sketched.drop("bands").join(groups, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` (smallest id of the group) and ``kept`` (whether it is that document)."""
    labelled = _labelled(docs, width, percent)
    smallest = labelled.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return (labelled.join(smallest, "component", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, with its columns unchanged; rows without an id stay.

    Rows that share an id are judged by their own texts.
    """
    # Texts without shingles are alike only under the same id.
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    labelled = (_labelled(docs, width, percent).where("doc_id IS NOT NULL")
                .select("doc_id", "text_key", "component", alone.alias("alone")).checkpoint())
    groups = labelled.groupBy("component", "alone").agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.count("*").alias("n"))
    several = groups.where("n > 1").select(F.col("component").alias("c"), F.col("alone").alias("a"))
    grouped = labelled.join(several, (F.col("component") == F.col("c")) & F.col("alone").eqNullSafe(F.col("a")))
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_key().alias("text_key")).withColumn("key", _row_key())
    marked = flagged(rows, grouped.select(_row_key().alias("key")))
    # Rows that are alone in their group stay where they are; only the others are looked up.
    again = F.row_number().over(W.partitionBy("doc_id", "text_key").orderBy("doc_id"))
    found = (marked.where("listed AND doc_id IS NOT NULL").join(groups.select("first.*").distinct(), ["doc_id", "text_key"])
             .withColumn("again", again).where("again = 1"))
    return found.select("row.*").unionByName(marked.where("NOT listed OR doc_id IS NULL").select("row.*"))
