"""Embedding vectors on a grid of whole numbers, so that sums and distances are exact.

Each entry ``c`` becomes ``floor(64 * c)``.  Vectors that are missing, have another
number of entries than asked for, or hold a missing, infinite or extreme entry
(beyond ``LARGEST`` either way) are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.tokens import lists

#: Steps of the grid per unit, and the largest entry: squared distances then fit 64 bits.
STEPS, LARGEST = 64, 2.0**20


def matrix(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of a list column are usable, and those as a matrix of doubles."""
    usable = np.asarray(pc.fill_null(pc.equal(pc.list_value_length(column), width), False))
    entries = pc.list_flatten(column.filter(pa.array(usable))).cast(pa.float64())
    values = pc.fill_null(entries, np.nan).to_numpy(zero_copy_only=False).reshape(-1, width)
    good = (np.abs(values) <= LARGEST).all(axis=1)
    usable[usable] = good
    return usable, values[good]


def on_grid(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows are usable, and those as whole numbers."""
    usable, values = matrix(column, width)
    return usable, np.floor(STEPS * values).astype(np.int64)


def rows_of(values: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """A matrix as an Arrow list column."""
    return lists(values.reshape(-1), np.arange(len(values) + 1) * values.shape[1], kind)


def usual_width(vectors: DataFrame, column: str = "embedding") -> int:
    """The number of entries that most vectors have, the smallest of equally common ones; 0 without vectors."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("width")).agg(F.count("*").alias("n"))
    first = sizes.orderBy(F.desc("n"), "width").first()
    return first["width"] if first else 0


def grid_points(vectors: DataFrame, width: int) -> DataFrame:
    """``vec_id`` and grid ``point`` of every usable row of ``vectors`` (vec_id, embedding)."""
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, points = on_grid(batch["embedding"], width)
            yield pa.record_batch([batch["vec_id"].filter(pa.array(usable)), rows_of(points.astype(np.int32))], ["vec_id", "point"])

    return vectors.select("vec_id", "embedding").mapInArrow(placed, "vec_id long, point array<int>")
