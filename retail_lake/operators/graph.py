"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.sources.workspace import checkpoint_root


#: Rows of a few numbers each that one task handles easily.
TASK_ROWS = 250_000


def fitted(stored: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """A checkpointed table in no more partitions than its size calls for; wide rows need a smaller ``task_rows``.

    Rounds on a small table then take one task and no shuffle instead of hundreds of nearly empty ones.
    """
    return stored.coalesce(stored.count() // task_rows + 1)


def _together(rows: DataFrame, small: bool) -> DataFrame:
    """Rows of a small table in one partition again after a union, so that what follows needs no shuffle."""
    return rows.coalesce(1) if small else rows


def _towards_smallest(edges: DataFrame, larger_only: bool, small: bool) -> DataFrame:
    """One star step: attach neighbours of each node to the smallest of them.

    With ``larger_only`` the node's larger neighbours move (large star), otherwise
    the node itself and its smaller ones do (small star).  Smallest neighbours are
    aggregated before the join, so a node with very many edges is no single task.
    """
    if larger_only:
        both = _together(edges.union(edges.select("b", "a")), small)
    else:
        both = edges  # a > b: each node with its smaller neighbours
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if larger_only:
        moved = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = both.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(smallest.select("a", "m"))
        moved = _together(moved, small)
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``edges``.

    ``edges`` has two columns of one orderable type; direction, repeats and loops do
    not matter, and edges with a missing end are ignored.  Large-star and small-star steps alternate until
    every node hangs on its component's smallest one, which takes about the logarithm of the
    longest path; each round is cut from its lineage by a checkpoint.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    ends = edges.select(F.col(f"`{a}`").alias("a"), F.col(f"`{b}`").alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = fitted(ends.distinct().checkpoint())
    current = ends.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        for larger_only in (True, False):
            tasks = current.count() // TASK_ROWS + 1
            current = _towards_smallest(current.coalesce(tasks), larger_only, tasks == 1).checkpoint()
        # Nodes, edges and a checksum: unchanged means that only stars around smallest nodes are left.
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    return (nodes.join(current.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
