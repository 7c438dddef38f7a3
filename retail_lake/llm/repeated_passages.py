"""Remove passages that already occur earlier in the corpus.

A passage is repeated if a window of ``WIDTH`` words of it also starts earlier, in a
document with a smaller id or further up in the same one.

Windows with the same words have the same anchor, the word run inside them
with the least hash.  Only windows whose anchor occurs more than once can be
repeated.  Their surroundings are sent to the reference shard of the anchor, where a
suffix automaton reads them in corpus order and states for each word how
long a run ending there was seen before.  Every shard thus holds just the text that
its documents are matched against, instead of an automaton of the corpus on every machine.
An anchor that occurs very often would fill one machine's memory, so its windows are
compared one by one instead, by the hash of all their words, which spreads them over all machines.
Equal surroundings, and documents that repeat a whole text, are reduced to
their first occurrence before they are shuffled.

Missing and empty texts, and those shorter than a window, lose nothing.  Rows that
share an id count as one document: equal ones all keep their text, and from different
ones every passage found in one of them is cut at the same place.  Rows without an id lose nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tokens import lists, run_hashes, slices, split_words, windows
from retail_lake.operators.joins import flagged, most_frequent, spread_join

WIDTH = 20
#: Words in an anchor.
ANCHOR = 5
#: Surroundings that one automaton reads at most: some 200 MB of Python objects.
MOST = 10_000


class SuffixAutomaton:
    """All runs of the sequences read so far; extending it tells how much was seen before."""

    def __init__(self) -> None:
        self.following: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.following.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state of exactly the runs that ``word`` after ``state`` ends."""
        following, length, link = self.following, self.length, self.link
        if length[target] == length[state] + 1:
            return target
        clone = self._state(length[state] + 1, dict(following[target]), link[target])
        link[target] = clone
        while state >= 0 and following[state].get(word) == target:
            following[state][word] = clone
            state = link[state]
        return clone

    def seen_before(self, words: list[int]) -> list[int]:
        """Read a sequence; for each word, the length of the longest run ending there that occurred earlier."""
        following, length, link = self.following, self.length, self.link
        last, seen = 0, []
        for word in words:
            target = following[last].get(word)
            if target is not None:
                last = self._split(last, word, target)
                seen.append(length[last])
                continue
            new = self._state(length[last] + 1, {}, 0)
            state = last
            while state >= 0 and word not in following[state]:
                following[state][word] = new
                state = link[state]
            if state >= 0:
                link[new] = self._split(state, word, following[state][word])
            seen.append(length[link[new]])
            last = new
        return seen


def anchors(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of windows that share an anchor."""
    runs = np.zeros(len(hashes), np.uint64)
    found, at = windows(hashes, np.array([0, len(hashes)]), ANCHOR)
    runs[at] = found
    _, starts = windows(hashes, offsets, WIDTH)
    if not len(starts):
        return runs[:0], starts, starts
    least = np.lib.stride_tricks.sliding_window_view(runs, WIDTH - ANCHOR + 1)[starts].argmin(axis=1) + starts
    row = np.searchsorted(offsets, starts, "right")
    first = np.flatnonzero(np.append(True, (np.diff(least) != 0) | (np.diff(row) != 0)))
    return runs[least[first]], starts[first], np.diff(np.append(first, len(starts)))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        hashes, first, n = anchors(words.hashes, words.offsets)
        row = np.searchsorted(words.offsets, first, "right") - 1
        # Anchors of the same text have the same key, unless they recur within it.
        order = np.lexsort((first, hashes, row))
        recurs = np.zeros(len(row), bool)
        recurs[order[1:]] = (np.diff(row[order]) == 0) & (hashes[order[1:]] == hashes[order[:-1]])
        key = run_hashes(words.hashes, words.offsets[:-1], words.offsets[1:])[row] ^ (recurs.astype(np.uint64) << np.uint64(40))
        yield pa.record_batch(
            [pa.array(hashes.view(np.int64)), batch["doc_id"].take(pa.array(row)), pa.array((first - words.offsets[row]).astype(np.int32)),
             pa.array(n.astype(np.int8)), pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32))],
            ["anchor", "doc_id", "first", "n", "words_key"])


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the windows of each listed anchor, as 32-bit numbers.

    Where ``n`` is negative, every window is a part of its own and comes without its words.
    """
    for batch in slices(batches, "text"):
        words = split_words(batch["text"])
        found = batch["found"]
        inner = found.flatten()
        n = inner.field("n").to_numpy().astype(np.int64)
        times = np.maximum(-n, 1)
        chosen = np.repeat(np.arange(len(n)), times)
        row = np.repeat(np.arange(len(batch)), found.value_lengths().to_numpy())[chosen]
        nth = np.arange(len(chosen)) - np.repeat(np.cumsum(times) - times, times)
        first = inner.field("first").to_numpy().astype(np.int64)[chosen] + nth + words.offsets[row]
        length = np.maximum(n, 1)[chosen] + WIDTH - 1
        fits = first + length <= words.offsets[row + 1]
        row, first, length, chosen = row[fits], first[fits], length[fits], chosen[fits]
        given = np.where(n[chosen] > 0, length, 0)
        cuts = np.concatenate([[0], np.cumsum(given)])
        at = np.arange(cuts[-1]) - np.repeat(cuts[:-1] - first, given)
        short = (words.hashes[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        yield pa.record_batch(
            [inner.field("anchor").take(pa.array(chosen)), pa.array(run_hashes(words.hashes, first, first + length).view(np.int64)),
             batch["doc_id"].take(pa.array(row)), pa.array((first - words.offsets[row]).astype(np.int32)), lists(short, cuts)],
            ["anchor", "part", "doc_id", "first", "words"])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read the parts of each anchor, sorted in corpus order, and return the words of repeated windows."""
    anchor, automaton = None, SuffixAutomaton()
    for batch in batches:
        out: list[tuple[int, int, int]] = []
        columns = [batch[c].to_pylist() for c in ("anchor", "doc_id", "first", "words")]
        for now, doc_id, first, words in zip(*columns):
            if now != anchor:
                anchor, automaton = now, SuffixAutomaton()
            start = end = -1
            for i, seen in enumerate(automaton.seen_before(words)):
                if seen >= WIDTH:
                    if end < 0:
                        start = first + i + 1 - WIDTH
                    end = first + i + 1
                elif end >= 0:
                    out.append((doc_id, start, end))
                    end = -1
            if end >= 0:
                out.append((doc_id, start, end))
        ids, starts, ends = zip(*out) if out else ((), (), ())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["doc_id", "start", "end"])


def _with_id(docs: DataFrame) -> DataFrame:
    """Ids and texts; all joins on them start from this same plan, so Spark shuffles the texts once."""
    return docs.select("doc_id", "text").where("doc_id IS NOT NULL")


def surroundings(texts: DataFrame, chosen: DataFrame, most: int = MOST) -> DataFrame:
    """Text around the anchors that several texts share, in the ``chosen`` documents.

    Parts with words are to be matched with all others of their anchor, ``most`` at most.  Those
    without are single windows, which repeat only as equal parts.
    """
    found = texts.mapInArrow(_anchor_rows, "anchor long, doc_id long, first int, n byte, words_key int")
    several = (found.groupBy("anchor").agg(F.min("words_key").alias("a"), F.max("words_key").alias("b"), F.count("*").alias("often"))
               .where("a <> b").select("anchor", "often").checkpoint())
    # Most anchors occur once; they are left out before the others are shuffled.
    shared = flagged(found.select("anchor", "doc_id", "first", "n", F.col("anchor").alias("key")), several.select(F.col("anchor").alias("key")))
    n = F.when(F.col("often") > most, -F.col("n")).otherwise(F.col("n")).alias("n")
    by_document = (spread_join(shared.where("listed").select("anchor", "doc_id", "first", "n"), several, ["anchor"],
                               most_frequent(several, ["anchor"], "often"), ["doc_id", "first"])
                   .select("anchor", "doc_id", "first", n).join(chosen, "doc_id")
                   .groupBy("doc_id").agg(F.collect_set(F.struct("anchor", "first", "n")).alias("found")))
    return texts.join(by_document, "doc_id").mapInArrow(
        _surroundings, "anchor long, part long, doc_id long, first int, words array<int>")


def repeated_spans(docs: DataFrame, most: int = MOST) -> DataFrame:
    """Word spans ``doc_id, start, end`` that repeat earlier text; they may overlap."""
    texts = _with_id(docs)
    # As for the anchors, texts are the same if their words are, whatever white space parts them.
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    keyed = texts.where("text IS NOT NULL").select("doc_id", words.alias("words")).select(
        "doc_id", F.xxhash64("words").alias("key"), F.length("words").alias("size")).checkpoint()
    first = keyed.groupBy("key", "size").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("often"))
    several = first.where("often > 1")
    copies = (spread_join(keyed, several, ["key", "size"], most_frequent(several, ["key", "size"], "often"), ["doc_id"]).where("doc_id <> first_id")
              .select("doc_id", F.lit(0).alias("start"), F.lit(2**31 - 1).alias("end")))

    parts = surroundings(texts, first.select(F.col("first_id").alias("doc_id")).distinct(), most)
    at = F.min(F.struct("doc_id", "first")).alias("at")
    earliest = parts.groupBy("anchor", "part").agg(at, F.first("words").alias("words"))
    again = parts.groupBy("anchor", "part").agg(at, F.count("*").alias("often")).where("often > 1")
    # Ranked by all its columns, the list of frequent parts comes from the same shuffle as the table itself.
    frequent = most_frequent(again, ["anchor", "part", "at"], "often").drop("at")
    places = parts.select("anchor", "part", "doc_id", "first", F.greatest(F.size("words"), F.lit(WIDTH)).alias("n"))
    later = (spread_join(places, again, ["anchor", "part"], frequent, ["doc_id", "first"])
             .where(F.struct("doc_id", "first") != F.col("at"))
             .select("doc_id", F.col("first").alias("start"), (F.col("first") + F.col("n")).alias("end")))
    matched = (earliest.where(F.size("words") > 0).select("anchor", "at.doc_id", "at.first", "words").repartition("anchor")
               .sortWithinPartitions("anchor", "doc_id", "first").mapInArrow(_matched, "doc_id long, start int, end int"))
    return copies.union(later).union(matched)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        total, removed, kept = [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            words = (text.as_py() or "").encode().split()
            n = len(words)
            if spans.is_valid and n >= WIDTH:
                covered = np.zeros(n + 1, np.int64)
                np.add.at(covered, np.minimum(spans.values.field("start").to_numpy(), n), 1)
                np.add.at(covered, np.minimum(spans.values.field("end").to_numpy(), n), -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(covered)[:n] == 0)]
            total.append(n)
            removed.append(n - len(words))
            kept.append(b" ".join(words).decode())
        yield pa.record_batch([batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                              ["doc_id", "n_words", "n_removed", "text"])


def remove_repeated(docs: DataFrame, most: int = MOST) -> DataFrame:
    """``doc_id, n_words, n_removed`` and the ``text`` left, its words joined by single spaces."""
    spans = repeated_spans(docs, most).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    without_id = docs.select("doc_id", "text").where("doc_id IS NULL").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType))
    return (_with_id(docs).join(spans, "doc_id", "left").unionByName(without_id)
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, text string"))
