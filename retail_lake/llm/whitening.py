"""Whitened embeddings: uncorrelated components of unit variance.

Vectors are taken on a grid, where equal ones become one distinct vector with a
weight, the number of its rows (or one, so that copies do not count more).  Each task
multiplies its centred, weighted vectors with themselves, and only these small products are added
up.  Every distinct vector is whitened once, then joined back to its rows, so a
vector that a third of all rows share costs no more than any other.

Unusable vectors are left out (see ``vectors``), as are those of another length than
most.  Directions without variance have no component, so equal vectors alone
give an empty result, as does an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.vectors import grid_points, rows_of, usual_width
from retail_lake.sources.workspace import checkpoint_root

#: Share of the greatest variance below which a direction counts as having none.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """Totals of the fitted vectors and the directions of greatest variance."""

    n: int
    sums: np.ndarray  # exact sum of each entry
    variances: np.ndarray  # of each component, falling
    components: np.ndarray  # unit vectors, one a row
    total_variance: float

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points less the mean; the mean's whole part goes first, so that nothing is rounded away."""
        return _centred(points, self.n, self.sums)

    def apply(self, points: np.ndarray) -> np.ndarray:
        return self.centred(points) @ self.components.T / np.sqrt(self.variances)

    def deviations(self, points: np.ndarray) -> list[int]:
        """Exact squared distance of each point from the mean, times the square of ``n``."""
        whole, rest = np.divmod(self.sums, self.n)
        off = points - whole
        # n * off - rest, squared and summed: three sums of small numbers and one exact combination of them.
        squares, crossed = (off * off).sum(axis=1).tolist(), (off.astype(object) @ rest.astype(object)).tolist()
        constant = sum(int(r) ** 2 for r in rest)
        return [self.n**2 * s - 2 * self.n * int(c) + constant for s, c in zip(squares, crossed)]


def _centred(points: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    if points.dtype.kind != "i":
        return points - sums / n
    whole, rest = np.divmod(sums, n)
    return (points - whole) - rest / n


def _matrix(column: pa.ListArray, width: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, width).astype(np.int64 if values.dtype.kind == "i" else np.float64)


def _totals(weighted: DataFrame, column: str, width: int) -> tuple[int, np.ndarray]:
    """The sum of the weights and the weighted sum of each entry; exact for whole numbers."""
    whole = dict(weighted.dtypes)[column] == "array<int>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = 0, np.zeros(width, np.int64 if whole else np.float64)
        for batch in batches:
            weights = batch["weight"].to_numpy()
            n += int(weights.sum())
            sums += weights @ _matrix(batch[column], width)
        yield pa.record_batch([pa.array(np.arange(width, dtype=np.int32)), pa.array(np.full(width, n)), pa.array(sums)], ["entry", "n", "total"])

    rows = (weighted.select("weight", column).mapInArrow(run, f"entry int, n long, total {'long' if whole else 'double'}")
            .groupBy("entry").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("entry").collect())
    return (rows[0].n, np.array([r.total for r in rows])) if rows else (0, np.zeros(width, np.int64))


def _covariance(weighted: DataFrame, column: str, n: int, sums: np.ndarray) -> np.ndarray:
    """Weighted covariance of a list column: one centred product per task, added up in Spark."""
    width = len(sums)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        product = np.zeros((width, width))
        for batch in batches:
            off = _centred(_matrix(batch[column], width), n, sums)
            product += (off * batch["weight"].to_numpy()[:, None]).T @ off
        yield pa.record_batch([pa.array(np.arange(width * width)), pa.array(product.reshape(-1))], ["cell", "total"])

    cells = (weighted.select("weight", column).mapInArrow(run, "cell long, total double")
             .groupBy("cell").agg(F.sum("total").alias("total")).toPandas().sort_values("cell"))
    return cells["total"].to_numpy().reshape(width, width) / n


def fit(weighted: DataFrame, width: int, components: int = 32) -> Whitening | None:
    """Learn from distinct vectors (``point``, ``weight``); width squared numbers come back to the caller."""
    n, sums = _totals(weighted, "point", width)
    if not n:
        return None
    covariance = _covariance(weighted, "point", n, sums)
    variances, directions = np.linalg.eigh(covariance)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances.max(), 0)]
    return Whitening(n, sums, variances[order], directions[:, order].T, float(np.trace(covariance)))


def _whitened(model: Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch["point"], len(model.sums))
            yield pa.record_batch(
                [batch["point"], batch["weight"], pa.array(model.deviations(points), pa.decimal128(38, 0)), rows_of(model.apply(points))],
                ["point", "weight", "deviation", "whitened"])
    return run


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> tuple[DataFrame, Whitening | None, float]:
    """``(rows, model, error)`` for ``vectors`` (vec_id, embedding).

    ``rows``: vec_id, ``whitened`` (one double per component) and ``deviation``, the exact squared distance
    from the mean times the square of the number of fitted vectors.  ``error`` is the
    largest difference between the covariance of the whitened vectors and the identity.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    nothing = spark.createDataFrame([], "vec_id long, whitened array<double>, deviation decimal(38,0)"), None, 0.0
    width = usual_width(vectors)
    if not width:
        return nothing
    points = grid_points(vectors, width)
    weight = F.count("*") if count_copies else F.lit(1).cast("long")
    distinct = points.groupBy("point").agg(weight.alias("weight")).checkpoint()
    model = fit(distinct, width, components)
    if model is None or not len(model.variances):
        return nothing
    done = distinct.mapInArrow(_whitened(model), "point array<int>, weight long, deviation decimal(38,0), whitened array<double>").checkpoint()
    spread = _covariance(done, "whitened", *_totals(done, "whitened", len(model.variances)))
    error = float(np.abs(spread - np.eye(len(spread))).max())
    return points.join(done.drop("weight"), "point").select("vec_id", "whitened", "deviation"), model, error
