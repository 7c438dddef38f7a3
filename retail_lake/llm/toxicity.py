"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Few toxic texts are ever confirmed, and what is not confirmed need not be clean.
The classifier, logistic regression on the words of a text, therefore minimises
the non-negative positive-unlabelled risk: the loss of unlabelled texts counted as clean, less the
share that toxic ones among them (the class prior) cause, never below zero.

Training takes at most ``max_positive`` confirmed and ``max_unlabelled`` other
texts, those with the smallest hashed ids; scoring covers every whole text.
Missing and empty texts have no words and get the bias's score.  Repeated rows
get equal scores.  Without a confirmed text all scores are 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tokens import LETTERS, lists, slices, split_words

#: Words are hashed to 2**BITS features.
BITS = 20


@dataclass
class Model:
    weights: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        return _sigmoid(np.bincount(rows, self.weights[features], n) + self.bias)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def word_features(texts) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed words of each row, as (row, feature) pairs in row order."""
    words = split_words(texts, LETTERS, lower=True)
    pairs = np.unique((words.rows().astype(np.uint64) << np.uint64(BITS)) | (words.hashes >> np.uint64(64 - BITS)))
    return (pairs >> np.uint64(BITS)).astype(np.int64), (pairs & np.uint64((1 << BITS) - 1)).astype(np.int64)


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
          steps: int = 300, rate: float = 0.05, decay: float = 1e-5, least_excess: float = 5.0) -> Model:
    """Fit by full-batch Adam.

    Only words that differ in how often confirmed and other texts hold them, by
    ``least_excess`` standard errors, get a weight: thousands of rare words would
    let the few confirmed texts be learned by heart.
    """
    if not positive:
        return Model(np.zeros(1 << BITS), -30.0)
    held = np.bincount(np.concatenate(positive), minlength=1 << BITS)
    others = np.bincount(np.concatenate([*unlabelled, np.zeros(0, np.int64)]).astype(np.int64), minlength=1 << BITS)
    expected = others * len(positive) / max(len(unlabelled), 1)
    used = np.flatnonzero(np.abs(held - expected) > least_excess * np.sqrt(expected + 0.25))
    place = np.full(1 << BITS, -1)
    place[used] = np.arange(len(used))
    texts = [place[x][place[x] >= 0] for x in positive + unlabelled]
    rows, columns = np.repeat(np.arange(len(texts)), [len(x) for x in texts]), np.concatenate(texts)
    n, n_positive = len(texts), len(positive)
    is_positive = np.arange(n) < n_positive
    weights, bias = np.zeros(len(used) + 1), -1.0
    mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        p = _sigmoid(np.bincount(rows, weights[columns], n) + bias + weights[-1])
        loss = -np.log(np.clip(1 - p, 1e-12, 1))
        clean_risk = loss[~is_positive].mean() - prior * loss[is_positive].mean() if n > n_positive else 0.0
        # Gradients of the losses "toxic" on confirmed texts and "clean" on all others, by text.
        as_toxic = np.where(is_positive, prior * (p - 1) / n_positive, 0)
        as_clean = np.where(is_positive, -prior * p / n_positive, p / max(n - n_positive, 1))
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        gradient = np.append(np.bincount(columns, slope[rows], len(used)), slope.sum()) + decay * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    out = np.zeros(1 << BITS)
    out[used] = weights[:-1]
    return Model(out, float(bias + weights[-1]))


def _feature_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows, features = word_features(batch["text"])
        offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
        yield pa.record_batch([batch["confirmed"], lists(features.astype(np.int32), offsets)], ["confirmed", "features"])


def fit(docs: DataFrame, labels: DataFrame, prior: float | None = None,
        max_positive: int = 10_000, max_unlabelled: int = 20_000) -> Model:
    """Train on ``docs``; those whose ``labels`` row says toxic are the confirmed ones.

    ``prior`` is the expected share of toxic texts; by default it is taken from the labelled ones.
    """
    known = (labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .join(docs.select("doc_id").distinct(), "doc_id"))
    if prior is None:
        prior = min(max(known.agg(F.avg("toxic")).first()[0] or 0.0, 0.001), 0.5)
    order = [F.xxhash64("doc_id"), "doc_id"]
    confirmed = known.where(F.col("toxic") == 1).select("doc_id").orderBy(*order).limit(max_positive)
    others = (docs.select("doc_id").distinct()
              .join(known.where(F.col("toxic") == 1), "doc_id", "left_anti").orderBy(*order).limit(max_unlabelled))
    chosen = confirmed.withColumn("confirmed", F.lit(True)).unionByName(others.withColumn("confirmed", F.lit(False)))
    # At most max_positive + max_unlabelled ids are broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("confirmed", "text")
    table = sample.mapInArrow(_feature_lists, "confirmed boolean, features array<int>").toArrow()
    features = [x.values.to_numpy() for x in table["features"]]
    is_confirmed = table["confirmed"].to_pylist()
    return train([x for x, c in zip(features, is_confirmed) if c],
                 [x for x, c in zip(features, is_confirmed) if not c], prior)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and toxicity ``score`` (0 to 1) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(Model(model.weights.astype(np.float32), model.bias))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows, features = word_features(batch["text"])
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.scores(rows, features, len(batch)))],
                                  ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
