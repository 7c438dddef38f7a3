"""Versioned output folders.

Outputs are never rewritten in place: each write goes to a new run folder
below a base folder, and a one-row manifest under ``<base>/_runs`` records the
run once its write has completed.  Readers take the newest recorded run, so a
failed or stopped write leaves the previous output readable, and nothing
earlier is deleted.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from retail_lake.sources.workspace import run_id

RUN_PREFIX = "run="
MANIFEST = "_runs"


def new_run_folder(base: str) -> str:
    return f"{base.rstrip('/')}/{RUN_PREFIX}{run_id()}"


def try_read(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """The data at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise


def record_run(spark: SparkSession, base: str, path: str) -> None:
    """Record the completed run folder ``path`` as the newest output of ``base``."""
    name = path.rstrip("/").rsplit("/", 1)[-1]
    (spark.createDataFrame([(path,)], "path string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{base.rstrip('/')}/{MANIFEST}/{name}"))


def complete_runs(spark: SparkSession, base: str):
    """Recorded run folders of ``base``, oldest first (one small row per run)."""
    manifest: DataFrame = try_read(spark, f"{base.rstrip('/')}/{MANIFEST}")
    if manifest is None:
        return []
    return sorted(r["path"] for r in manifest.select("path").collect())


def latest_run(spark: SparkSession, base: str) -> str:
    runs = complete_runs(spark, base)
    if not runs:
        raise FileNotFoundError(f"no complete output below {base}")
    return runs[-1]
