"""Language of texts, also where one text mixes several.

Letters' scripts first narrow the languages that a word can belong to.  Each word
is then scored for those by the frequencies of its byte triples, and the Viterbi
algorithm labels the words so that a change of language has to be worth a
penalty.  The text's language is the one with the most letters in its spans.

Missing texts, and texts without a letter, are undetermined (``und``, score 0).
Very long texts are read whole.  Repeated rows get equal results; of equally long
languages the alphabetically first is taken.  Training rows without a language or
text are left out, and a model trained on nothing finds every text undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tokens import LETTERS, Words, slices, split_words

UNDETERMINED = "und"
#: Byte triples are hashed to 2**BITS entries.
BITS = 16
#: First code point of each script range; words outside ASCII are of the range of their first such letter.
SCRIPTS = {"Latin": 0x0000, "Greek": 0x0370, "Cyrillic": 0x0400, "Armenian": 0x0530, "Hebrew": 0x0590,
           "Arabic": 0x0600, "Indic": 0x0900, "Thai": 0x0E00, "other": 0x0E80, "Kana": 0x3040, "Han": 0x3100,
           "Hangul": 0xAC00, "rare": 0xD7B0}


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log probability of each byte triple, by language
    scripts: np.ndarray  # whether a language is written in a script


def word_scripts(words: Words) -> np.ndarray:
    """Number of the script range that each word belongs to."""
    data = np.append(words.data, np.zeros(3, np.uint8)).astype(np.int64)
    beyond = np.flatnonzero(words.data >= 0xC0)
    at = np.append(beyond, len(words.data))[np.searchsorted(beyond, words.starts)]
    lead, a, b = data[at], data[at + 1] & 0x3F, data[at + 2] & 0x3F
    code = np.where(lead < 0xE0, (lead & 0x1F) << 6 | a, np.where(lead < 0xF0, (lead & 0x0F) << 12 | a << 6 | b, 0x10000))
    code = np.where(at < words.ends, code, 0)
    return np.searchsorted(np.array(list(SCRIPTS.values())), code, "right") - 1


def triples(words: Words) -> np.ndarray:
    """Hashed entry of the lower-cased bytes before, at and after each byte; other than letters count as spaces."""
    data = words.data.astype(np.uint32)
    data = np.where(LETTERS[words.data], data | np.where(data < 0x80, 0x20, 0).astype(np.uint32), 0x20)
    around = np.concatenate([[0x20], data, [0x20]]).astype(np.uint32)
    joined = (around[:-2] << 16) | (around[1:-1] << 8) | around[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def _word_sums(values: np.ndarray, words: Words) -> np.ndarray:
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return sums[words.ends] - sums[words.starts]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch["text"], LETTERS, hashed=False)
        languages, language_of_row = np.unique(np.asarray(batch["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
        of_word = language_of_row[words.rows()]
        inside = np.zeros(len(words.data) + 1, np.int64)
        np.add.at(inside, words.starts, 1)
        np.add.at(inside, words.ends, -1)
        inside = np.cumsum(inside[:-1]) > 0
        of_byte = np.repeat(language_of_row, np.diff(words.text_offsets))[inside]
        width = (1 << BITS) + len(SCRIPTS)
        total = np.bincount(of_byte * width + triples(words)[inside], minlength=len(languages) * width)
        total += np.bincount(of_word * width + (1 << BITS) + word_scripts(words), minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(languages[found // width]), pa.array((found % width).astype(np.int32)),
                               pa.array(total[found].astype(np.int64))], ["lang", "entry", "n"])


def fit(docs: DataFrame, least_share: float = 0.01) -> Model:
    """Learn from the columns ``text`` and ``lang``, counting all rows in Spark.

    One count per language and entry, at most 65,549 a language, comes back.  A
    language uses a script if ``least_share`` of its words are written in it.
    """
    counts = (docs.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
              .mapInArrow(_counts, "lang string, entry int, n long")
              .groupBy("lang", "entry").agg(F.sum("n").alias("n")).toArrow())
    names = np.asarray(counts["lang"].to_pylist(), dtype=object).astype(str)
    languages, number = np.unique(names, return_inverse=True)
    table = np.zeros((len(languages), (1 << BITS) + len(SCRIPTS)))
    table[number, counts["entry"].to_numpy()] = counts["n"].to_numpy()
    of_triples, of_scripts = table[:, :1 << BITS] + 0.1, table[:, 1 << BITS:]
    return Model(languages.tolist(), np.log(of_triples / of_triples.sum(axis=1, keepdims=True)).astype(np.float32),
                 of_scripts >= least_share * np.maximum(of_scripts.sum(axis=1, keepdims=True), 1))


def word_scores(words: Words, model: Model) -> np.ndarray:
    """Log likelihood of each word by language; languages of another script are ruled out."""
    entries = triples(words)
    scores = np.stack([_word_sums(row[entries], words) for row in model.scores], axis=1)
    possible = model.scripts.T[word_scripts(words)]
    possible |= ~possible.any(axis=1, keepdims=True)
    return np.where(possible, scores, -1e9)


def label_words(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of each word when every change of language costs ``penalty``.

    All texts advance together, one word a step, the longest first, so that those
    that have ended lie behind the ones still running.
    """
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    first, lengths = offsets[:-1][order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    best = np.zeros((len(lengths), scores.shape[1]))
    changed = np.zeros(scores.shape, dtype=bool)
    top = np.zeros(len(scores), dtype=np.int64)
    for step, n in enumerate(running):
        at = first[:n] + step
        highest = best[:n].argmax(axis=1)
        floor = best[np.arange(n), highest][:, None] - penalty
        changed[at], top[at] = best[:n] < floor, highest
        best[:n] = np.maximum(best[:n], floor) + scores[at]
    labels = np.zeros(len(scores), dtype=np.int64)
    current = best.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        at = first[:running[step]] + step
        now = current[:running[step]]
        labels[at] = now
        current[:running[step]] = np.where(changed[at, now], top[at], now)
    return labels


def predict(docs: DataFrame, model: Model, penalty: float = 12.0) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (share of letters in that language) and ``spans``.

    Spans name a language with the bytes of the text that it covers, end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in slices(batches, "text"):
            words = split_words(batch["text"], LETTERS, hashed=False)
            n, rows = len(batch), words.rows()
            if not model.languages:
                labels, rows, size = np.zeros(0, np.int64), rows[:0], np.zeros(0)
            else:
                labels = label_words(word_scores(words, model), words.offsets, penalty)
                size = words.ends - words.starts
            k = max(len(model.languages), 1)
            letters = np.bincount(rows * k + labels, size, n * k).reshape(n, k)
            total = letters.sum(axis=1)
            known = (total > 0) & batch["has_letter"].to_numpy(zero_copy_only=False)
            choice = np.where(known, letters.argmax(axis=1), len(model.languages))
            share = np.where(known, letters.max(axis=1) / np.maximum(total, 1), 0.0)
            opens = np.flatnonzero(np.append(True, (np.diff(rows) != 0) | (np.diff(labels) != 0))[:len(labels)])
            closes = np.append(opens[1:], len(labels)) - 1 if len(opens) else opens
            base = words.text_offsets[rows[opens]]
            spans = pa.StructArray.from_arrays(
                [pa.array(names[labels[opens]], pa.string()), pa.array(words.starts[opens] - base), pa.array(words.ends[closes] - base)],
                ["lang", "start", "end"])
            cuts = pa.array(np.searchsorted(rows[opens], np.arange(n + 1)).astype(np.int32))
            yield pa.record_batch([batch["doc_id"], pa.array(names[choice], pa.string()), pa.array(share),
                                   pa.ListArray.from_arrays(cuts, spans)], ["doc_id", "lang_pred", "score", "spans"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select("doc_id", "text", has_letter).mapInArrow(
        predicted, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>")
