"""Readers for the raw tables as Parquet files under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def raw_table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` (``<root>/<name>.parquet``).

    The scan stays lazy, so Catalyst prunes columns and pushes filters into
    the Parquet reader for whatever the caller selects.
    """
    return spark.read.parquet(raw_table_path(root, name))
