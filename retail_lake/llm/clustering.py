"""K-means on embedding vectors with exact whole-number distances.

The centroids of a round form a vantage-point tree: each node holds one centroid and
parts the others by their distance from it.  The tree is broadcast, and every vector
searches it best branch first, leaving out branches that must lie farther away than the nearest
centroid so far; a branch that may be exactly as near is searched, since of equally near centroids the
one with the smaller number wins.  Only sums per centroid return from a round, so
neither a hot cluster nor repeated vectors burden a single task.

Unusable vectors are left out (see ``vectors``), repeated rows are placed each, and an empty
table gives an empty result.  With fewer vectors than clusters each starts one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.llm.vectors import grid_points, on_grid
from retail_lake.sources.workspace import checkpoint_root

#: Branches times vectors that are searched at once; bounds the working memory.
FRONTIER = 1 << 21
#: Relative margin for the rounding of roots when branches are left out.
MARGIN = 1e-9


@dataclass
class CentroidTree:
    """A vantage-point tree; node ``i`` is centroid ``i``, with two children and the range of their distances from it."""

    centroids: np.ndarray
    children: np.ndarray  # (nodes, 2), -1 for none
    nearest: np.ndarray  # (nodes, 2) least distance from the node to a centroid below the child
    farthest: np.ndarray
    root: int

    @classmethod
    def build(cls, centroids: np.ndarray) -> CentroidTree:
        n = len(centroids)
        tree = cls(centroids, np.full((n, 2), -1), np.zeros((n, 2)), np.zeros((n, 2)), 0)
        branches = [(np.arange(n), None, 0)]
        while branches:
            members, parent, side = branches.pop()
            if not len(members):
                continue
            middle = centroids[members].mean(axis=0)
            # A vantage point at the edge parts the others best.
            node = members[np.argmax(((centroids[members] - middle) ** 2).sum(axis=1))]
            if parent is None:
                tree.root = int(node)
            else:
                tree.children[parent, side] = node
            others = members[members != node]
            distances = np.sqrt(((centroids[others] - centroids[node]) ** 2).sum(axis=1))
            order = np.argsort(distances, kind="stable")
            for side, part in enumerate(np.array_split(order, 2)):
                if len(part):
                    tree.nearest[node, side], tree.farthest[node, side] = distances[part[0]], distances[part[-1]]
                    branches.append((others[part], node, side))
        return tree

    def search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid's number and its squared distance, for each point."""
        step = max(1, FRONTIER // max(len(self.centroids), 1))
        found = [self._search(points[i:i + step]) for i in range(0, len(points), step)]
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate([none, *part]) for part in zip(*found)) if found else (none, none)

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(points)
        best, number = np.full(n, np.iinfo(np.int64).max), np.full(n, len(self.centroids))
        # Least possible distance of each open branch.
        bounds = np.full((n, len(self.centroids)), np.inf)
        bounds[:, self.root] = 0
        open_rows = np.arange(n)
        while len(open_rows):
            node = bounds[open_rows].argmin(axis=1)
            bound = bounds[open_rows, node]
            # Inclusive: an equally near centroid may have a smaller number.
            going_on = (bound < np.inf) & (bound <= np.sqrt(best[open_rows]))
            open_rows, node, bound = open_rows[going_on], node[going_on], bound[going_on]
            squares = ((points[open_rows] - self.centroids[node]) ** 2).sum(axis=1)
            nearer = (squares < best[open_rows]) | ((squares == best[open_rows]) & (node < number[open_rows]))
            best[open_rows[nearer]], number[open_rows[nearer]] = squares[nearer], node[nearer]
            bounds[open_rows, node] = np.inf
            distance = np.sqrt(squares)
            for side in (0, 1):
                child = self.children[node, side]
                there = child >= 0
                gap = np.maximum(distance - self.farthest[node, side], self.nearest[node, side] - distance) - MARGIN * (1 + distance)
                bounds[open_rows[there], child[there]] = np.maximum(gap, bound)[there]
        return number, best


def first_centroids(vectors: DataFrame, k: int, width: int, salt: str = "1") -> np.ndarray:
    """The ``k`` usable vectors with the smallest SHA-256 of ``<salt>:<vec_id>``, in that order."""
    digest = F.sha2(F.concat(F.lit(f"{salt}:"), F.col("vec_id").cast("string")), 256)
    chosen = grid_points(vectors, width).orderBy(digest.asc_nulls_last(), "point").limit(k).collect()
    return np.array([r.point for r in chosen], dtype=np.int64).reshape(-1, width)


def _nearest(vectors: DataFrame, centroids: np.ndarray, each, schema: str) -> DataFrame:
    """Run ``each`` on every batch's ids, points, nearest centroids and squared distances."""
    tree = vectors.sparkSession.sparkContext.broadcast(CentroidTree.build(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def searched():
            for batch in batches:
                usable, points = on_grid(batch["embedding"], tree.value.centroids.shape[1])
                yield batch["vec_id"].filter(pa.array(usable)), points, *tree.value.search(points)
        yield from each(searched())

    return vectors.select("vec_id", "embedding").mapInArrow(run, schema)


def _sums(k: int, width: int):
    """Per partition, size and entry sums of each cluster."""
    def run(searched) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(k, np.int64), np.zeros((k, width), np.int64)
        for _, points, number, _ in searched:
            sizes += np.bincount(number, minlength=k)
            np.add.at(sums, number, points)
        cluster, entry = np.indices((k, width)).reshape(2, -1).astype(np.int32)
        yield pa.record_batch([pa.array(cluster), pa.array(entry), pa.array(np.repeat(sizes, width)), pa.array(sums.reshape(-1))],
                              ["cluster", "entry", "size", "total"])
    return run


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid moved to the rounded-down mean of its vectors; those without any stay.

    One number per centroid and entry comes back to the caller.
    """
    sums = (_nearest(vectors, centroids, _sums(*centroids.shape), "cluster int, entry int, size long, total long")
            .groupBy("cluster", "entry").agg(F.sum("size").alias("size"), F.sum("total").alias("total"))
            .where("size > 0").collect())
    moved = centroids.copy()
    for r in sums:
        moved[r.cluster, r.entry] = r.total // r["size"]
    return moved


def _members(searched) -> Iterator[pa.RecordBatch]:
    for ids, _, number, squares in searched:
        yield pa.record_batch([ids, pa.array(number.astype(np.int32)), pa.array(squares)], ["vec_id", "cluster", "distance"])


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64) -> tuple[DataFrame, DataFrame]:
    """``(members, clusters)`` of ``vectors`` (vec_id, embedding).

    ``members``: vec_id, cluster and squared distance from its centroid.  ``clusters``:
    cluster, centroid, size and inertia (the sum of distances) of each that has members.
    """
    checkpoint_root(vectors.sparkSession)
    centroids = first_centroids(vectors, k, width)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(vectors, centroids)
    spark = vectors.sparkSession
    if not len(centroids):
        return (spark.createDataFrame([], "vec_id long, cluster int, distance long"),
                spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"))
    members = _nearest(vectors, centroids, _members, "vec_id long, cluster int, distance long").checkpoint()
    places = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    found = members.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    return members, places.join(found, "cluster").checkpoint()
