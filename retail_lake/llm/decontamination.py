"""Passages of benchmark items inside training documents, found in a positional inverted index.

``build_index`` stores, for every block of documents, which words occur and at
which positions.  ``search`` looks up each phrase of the benchmark: it starts
from the phrase's rarest word in the block, shifts the positions to where the
phrase would start and intersects them with the positions of the next rarer words.
``within`` asks for proximity instead: all words at most that many words away from
the rarest one, in any order.

A phrase is ``width`` consecutive words of an item, or the whole item if it is
shorter.  Missing and empty texts have no words and match nothing.  Repeated
documents match alike; each row keeps its own result, also if ids repeat.
Repeated items count once.  Items without an id are searched like all others; only the list of ids leaves them out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tokens import ALPHANUMERIC, lists, slices, split_words

#: Words of benchmark phrases sent to the executors at once; larger benchmarks are searched in several passes.
PASS_WORDS = 20_000_000
#: Candidate positions looked at together in one task.
CANDIDATES = 1 << 20
#: Blocks of the index that are written, and later read, in one piece.
BLOCKS_AT_ONCE = 4

INDEX_SCHEMA = ("block string, doc_ids array<long>, n_words array<int>, terms array<long>, "
                "counts array<int>, positions array<int>")


@dataclass
class Postings:
    """Sorted words of a block, how often each occurs, and all positions word by word."""

    n_words: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    positions: np.ndarray


@dataclass
class Phrases:
    """Phrases of one length: their words and the number of the item that each comes from."""

    words: np.ndarray
    items: np.ndarray


def postings(texts) -> Postings:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    positions = np.argsort(words.hashes, kind="stable")
    terms, counts = np.unique(words.hashes, return_counts=True)
    return Postings(np.diff(words.offsets), terms, counts, positions)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for number, batch in enumerate(slices(batches, "text")):
        found = postings(batch["text"])
        whole = lambda values: lists(values, np.array([0, len(values)]))
        ids = pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch["doc_id"])
        yield pa.record_batch(
            [pa.array([str(number)]), ids, whole(found.n_words.astype(np.int32)), whole(found.terms),
             whole(found.counts.astype(np.int32)), whole(found.positions.astype(np.int32))],
            ["block", "doc_ids", "n_words", "terms", "counts", "positions"])


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``docs`` (doc_id, text), one row per block; store it with ``store_index`` before searching."""
    return (docs.select("doc_id", "text").mapInArrow(_index, INDEX_SCHEMA)
            .withColumn("block", F.concat_ws("-", F.spark_partition_id(), "block")))


def store_index(index: DataFrame, folder: str) -> DataFrame:
    """Write an index to ``folder`` and read it back.

    Spark holds a row group of Parquet in memory as a whole.  An index row is a whole block of documents, so the
    groups are kept to a few rows: a task's memory then does not depend on how many documents it has.
    """
    index.write.option("parquet.block.row.count.limit", BLOCKS_AT_ONCE).parquet(folder)
    return index.sparkSession.read.parquet(folder)


def find(index: Postings, phrases: Phrases, within: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the block where a phrase matches, and the matching phrases' numbers."""
    none = np.zeros(0, np.int64)
    if not len(index.terms) or not len(phrases.words):
        return none, none
    at = np.minimum(np.searchsorted(index.terms, phrases.words), len(index.terms) - 1)
    present = np.flatnonzero((index.terms[at] == phrases.words).all(axis=1))
    at = at[present]
    ends = np.cumsum(index.counts)
    total = int(ends[-1])
    keys = np.repeat(np.arange(len(index.terms)), index.counts) * total + index.positions
    row_ends = np.cumsum(index.n_words)
    order = np.argsort(index.counts[at], axis=1, kind="stable")
    lengths = index.counts[at[np.arange(len(at)), order[:, 0]]] if len(at) else none
    starts, numbers = [none], [none]
    passes = np.cumsum(lengths) // CANDIDATES
    for chosen in np.split(np.arange(len(at)), np.flatnonzero(np.diff(passes)) + 1):
        if not len(chosen):
            continue
        phrase = np.repeat(chosen, lengths[chosen])
        rarest = at[chosen, order[chosen, 0]]
        inner = np.arange(len(phrase)) - np.repeat(np.cumsum(lengths[chosen]) - lengths[chosen], lengths[chosen])
        spot = index.positions[np.repeat(ends[rarest] - index.counts[rarest], lengths[chosen]) + inner].astype(np.int64)
        start = spot - order[phrase, 0] if within is None else spot
        row = np.searchsorted(row_ends, spot, "right")
        first, last = row_ends[row] - index.n_words[row], row_ends[row]
        alive = (start >= first) & (start + phrases.words.shape[1] <= last) if within is None else np.ones(len(spot), bool)
        for rank in range(1, phrases.words.shape[1]):
            phrase, start, first, last = phrase[alive], start[alive], first[alive], last[alive]
            column = order[phrase, rank]
            low = start + column if within is None else np.maximum(start - within, first)
            high = low if within is None else np.minimum(start + within, last - 1)
            base = at[phrase, column] * total
            place = np.minimum(np.searchsorted(keys, base + low), len(keys) - 1)
            alive = (keys[place] >= base + low) & (keys[place] <= base + high)
        starts.append(start[alive])
        numbers.append(present[phrase[alive]])
    return np.concatenate(starts), np.concatenate(numbers)


def phrase_passes(benchmark: DataFrame, width: int) -> Iterator[tuple[list[str], list[Phrases]]]:
    """The benchmark's item ids and phrases, in passes of at most about PASS_WORDS words."""
    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], ALPHANUMERIC, lower=True)
            yield pa.record_batch([batch["item_id"], lists(words.hashes, words.offsets)], ["item_id", "words"])

    items: list[str] = []
    by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
    size = 0
    tokens = (benchmark.select(F.col("item_id").cast("string"), "text").distinct()
              .mapInArrow(words_of, "item_id string, words array<long>"))
    for row in tokens.toLocalIterator(prefetchPartitions=True):
        words = np.array(row.words, dtype=np.int64).view(np.uint64)
        if not len(words):
            continue
        length = min(width, len(words))
        found = np.lib.stride_tricks.sliding_window_view(words, length)
        by_length.setdefault(length, []).append((found, len(items)))
        items.append(row.item_id)
        size += found.size
        if size >= PASS_WORDS:
            yield items, _joined(by_length)
            items, by_length, size = [], {}, 0
    if items:
        yield items, _joined(by_length)


def _joined(by_length: dict[int, list[tuple[np.ndarray, int]]]) -> list[Phrases]:
    return [Phrases(np.concatenate([w for w, _ in found]), np.repeat([i for _, i in found], [len(w) for w, _ in found]))
            for _, found in sorted(by_length.items())]


def matches(index: Postings, phrases: list[Phrases], within: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (item number, first word, end) of all matches in a block."""
    found = []
    for same_length in phrases:
        at, number = find(index, same_length, within)
        found.append(np.stack([same_length.items[number], at, at + (same_length.words.shape[1] if within is None else 1)], axis=1))
    joined = np.unique(np.concatenate([np.zeros((0, 3), np.int64), *found]), axis=0)
    return joined[:, 0], joined[:, 1], joined[:, 2]


def search(index: DataFrame, benchmark: DataFrame, width: int = 10, within: int | None = None) -> DataFrame:
    """Matches as rows ``block, row, item_id, start, end``: words ``start`` to ``end`` of that row of the block."""
    spark = index.sparkSession
    schema = "block string, row int, item_id string, start int, end int"
    out = spark.createDataFrame([], schema)
    for items, phrases in phrase_passes(benchmark, width):
        shared = spark.sparkContext.broadcast((np.array(items, dtype=object), phrases))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items, phrases = shared.value
            for batch in batches:
                for i in range(len(batch)):
                    part = [batch[name][i].values.to_numpy() for name in ("n_words", "terms", "counts", "positions")]
                    block = Postings(part[0], part[1].view(np.uint64), part[2].astype(np.int64), part[3])
                    item, start, end = matches(block, phrases, within)
                    row_ends = np.cumsum(block.n_words)
                    row = np.searchsorted(row_ends, start, "right")
                    base = row_ends[row] - block.n_words[row]
                    yield pa.record_batch(
                        [pa.array([batch["block"][i].as_py()] * len(row), pa.string()), pa.array(row.astype(np.int32)),
                         pa.array(items[item], pa.string()), pa.array((start - base).astype(np.int32)),
                         pa.array((end - base).astype(np.int32))], ["block", "row", "item_id", "start", "end"])

        # Few index rows at a time: each holds a whole block of documents.
        out = out.unionByName(index.mapInArrow(searched, schema))
    return out


def contamination(index: DataFrame, found: DataFrame) -> DataFrame:
    """Per document of the index: ``doc_id, n_words, n_hit`` (words inside matches) and ``items`` (sorted ids)."""
    docs = index.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("row", "doc")).select(
        "block", "row", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").cast("long").alias("n_words"))
    # Matches of one item first merge into its distinct words, then those of all items into the document's.
    hits = (found.select("block", "row", "item_id", F.explode(F.sequence("start", F.col("end") - 1)).alias("word"))
            .groupBy("block", "row").agg(F.count_distinct("word").alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items")))
    return (docs.join(hits, ["block", "row"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """The documents, columns unchanged, in which no benchmark phrase occurs; indexes each block in memory."""
    kept = docs.select(F.struct("*").alias("row"), "text")
    for _, phrases in phrase_passes(benchmark, width):
        shared = docs.sparkSession.sparkContext.broadcast(phrases)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, "text"):
                index = postings(batch["text"])
                _, start, _ = matches(index, shared.value)
                hit = np.zeros(len(batch), bool)
                hit[np.searchsorted(np.cumsum(index.n_words), start, "right")] = True
                yield batch.filter(pa.array(~hit))

        kept = kept.mapInArrow(clean, kept.schema)
    return kept.select("row.*")
