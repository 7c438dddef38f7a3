"""Named tables with safe replacement, backed by Parquet folders.

A table's name is a view of its current version.  Each change writes the new rows to a
folder of their own, ``<root>/<name>/v=<run id>``, records below ``<root>/<name>/_versions``
where the files of the new version lie, and only then switches the name to it in one step.
Readers thus see the whole old table or the whole new one, also if a write or the switch fails.

A version may share files with the one before it: ``replace_partitions`` writes some
partitions anew and takes over the folders of all others.  Earlier versions stay readable by
``read_version`` until the owner of the root expires them or ``forget_old_files`` removes what they held.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_lake.sources.folders import try_read
from retail_lake.sources.workspace import run_id, small_tasks

VERSIONS = "_versions"
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"

#: Folders that this process wrote, the only ones that it may remove.
_written: set[str] = set()


@dataclass
class Version:
    """One state of a table: its columns and the folder of each partition (of '' without partitions)."""

    run: str
    schema: StructType
    by: list[str]
    folders: dict[str, str]
    fmt: str = "parquet"
    properties: dict[str, str] = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> Version:
        found = json.loads(text)
        return cls(**found | {"schema": StructType.fromJson(found["schema"])})


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _quoted_column(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _values(spec: str) -> tuple[str | None, ...]:
    """The values, as text, that a partition's folder name stands for."""
    found = (unquote(part.split("=", 1)[1]) for part in spec.split("/"))
    return tuple(None if value == NO_VALUE else value for value in found)


def _base(name: str, root: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _record(name: str, root: str, version: Version) -> str:
    return f"{_base(name, root)}/{VERSIONS}/run={version.run}"


def _version_table(name: str, run: str) -> str:
    *database, own_name = name.split(".")
    return ".".join([*database, f"version_{run.replace('-', '_').lower()}_of_{own_name}"])


def _create(spark: SparkSession, name: str, version: Version, path: str) -> str:
    """Put a table of one version into the catalog, with the partitions that lie in ``path``."""
    table = _version_table(name, version.run)
    fields = [f for f in version.schema.fields if f.name not in version.by] + [version.schema[c] for c in version.by]
    columns = ", ".join(f"{_quoted_column(f.name)} {f.dataType.simpleString()}" for f in fields)
    partitions = f"PARTITIONED BY ({', '.join(map(_quoted_column, version.by))})" if version.by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quoted(table)} ({columns}) USING {version.fmt} {partitions} LOCATION {_text(path)}")
    return table


def _add_partitions(spark: SparkSession, table: str, by: list[str], folders: dict[str, str]) -> None:
    """Let partitions of a table lie in folders of other versions."""
    def clause(spec: str, folder: str) -> str:
        values = ", ".join(f"{_quoted_column(c)} = {'NULL' if v is None else _text(v)}" for c, v in zip(by, _values(spec)))
        return f"PARTITION ({values}) LOCATION {_text(folder)}"

    if folders:
        spark.sql(f"ALTER TABLE {_quoted(table)} ADD IF NOT EXISTS {' '.join(clause(*f) for f in folders.items())}")


def _switch(spark: SparkSession, name: str, table: str, version: Version) -> DataFrame:
    """Let ``name`` show ``table``; a plain table of that name is kept under another one."""
    properties = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in (version.properties | {"version": version.run}).items())
    plain = spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW"
    earlier = _version_table(name, f"before_{version.run}")
    if plain:
        spark.sql(f"ALTER TABLE {_quoted(name)} RENAME TO {_quoted(earlier)}")
    try:
        spark.sql(f"CREATE OR REPLACE VIEW {_quoted(name)} TBLPROPERTIES ({properties}) AS SELECT * FROM {_quoted(table)}")
    except Exception:
        if plain:
            spark.sql(f"ALTER TABLE {_quoted(earlier)} RENAME TO {_quoted(name)}")
        raise
    return spark.table(name)


def _publish(spark: SparkSession, name: str, root: str, version: Version, path: str, kept: dict[str, str]) -> DataFrame:
    """Record and show a version whose rows in ``path`` have been written; ``kept`` are folders of earlier ones."""
    table = _create(spark, name, version, path)
    if version.by:
        spark.catalog.recoverPartitions(table)
        new = {r[0]: f"{path}/{r[0]}" for r in spark.sql(f"SHOW PARTITIONS {_quoted(table)}").collect()}
        _add_partitions(spark, table, version.by, kept)
        version.folders = kept | new
    _written.update(set(version.folders.values()) - set(kept.values()))
    record = _record(name, root, version)
    spark.createDataFrame([(version.to_json(),)], "value string").coalesce(1).write.mode("errorifexists").text(record)
    _written.add(record)
    return _switch(spark, name, table, version)


def table_overwrite(df: DataFrame, name: str, root: str, fmt: str = "parquet", properties: dict | None = None) -> DataFrame:
    """Create or replace table ``name`` with the rows and schema of ``df``; ``properties`` are kept with that version."""
    run = run_id()
    path = f"{_base(name, root)}/v={run}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return _publish(df.sparkSession, name, root, Version(run, df.schema, [], {"": path}, fmt, properties or {}), path, {})


def _write_partitions(df: DataFrame, path: str, by: list[str], fmt: str) -> None:
    """Rows are rebalanced on the partition columns first, so each task writes few folders
    while AQE still splits an oversized day across several tasks."""
    with small_tasks(df.sparkSession):
        df.hint("rebalance", *by).write.mode("errorifexists").format(fmt).partitionBy(*by).save(path)


def table_overwrite_partitioned(df: DataFrame, name: str, root: str, by=("transaction_date",),
                                fmt: str = "parquet", properties: dict | None = None) -> DataFrame:
    """Replace table ``name`` with ``df``, one folder per value of the ``by`` columns.

    The whole table is replaced: values absent from ``df`` disappear.
    """
    run = run_id()
    path = f"{_base(name, root)}/v={run}"
    _write_partitions(df, path, list(by), fmt)
    return _publish(df.sparkSession, name, root, Version(run, df.schema, list(by), {}, fmt, properties or {}), path, {})


def replace_partitions(df: DataFrame, name: str, root: str, values: Iterable, properties: dict | None = None) -> DataFrame:
    """Replace the partitions of ``values`` by the rows of ``df``; all others keep their files.

    ``values`` are those of the partition column, or tuples of several.  A partition for which ``df`` has
    no rows disappears.  ``df`` may hold rows of partitions in ``values`` only.
    """
    spark = df.sparkSession
    current = current_version(spark, name, root)
    replaced = {tuple(None if part is None else str(part) for part in (v if isinstance(v, tuple) else (v,))) for v in values}
    kept = {spec: folder for spec, folder in current.folders.items() if _values(spec) not in replaced}
    run = run_id()
    path = f"{_base(name, root)}/v={run}"
    _write_partitions(df.select(*current.schema.names), path, current.by, current.fmt)
    version = Version(run, current.schema, current.by, {}, current.fmt, current.properties | (properties or {}))
    return _publish(spark, name, root, version, path, kept)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """What was recorded with the current version of ``name``; empty if there is no such table."""
    if not spark.catalog.tableExists(name):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quoted(name)}").collect()}


def versions(spark: SparkSession, name: str, root: str) -> list[Version]:
    """All recorded versions of ``name`` that still have their files, oldest first."""
    recorded = try_read(spark, f"{_base(name, root)}/{VERSIONS}", "text")
    found = [] if recorded is None else [Version.from_json(r["value"]) for r in recorded.select("value").collect()]
    return sorted(found, key=lambda version: version.run)


def current_version(spark: SparkSession, name: str, root: str) -> Version:
    """The version that ``name`` shows."""
    run = table_properties(spark, name).get("version")
    recorded = run and try_read(spark, f"{_base(name, root)}/{VERSIONS}/run={run}", "text")
    if not recorded:
        raise LookupError(f"{name} has no recorded version below {root}")
    return Version.from_json(recorded.first()["value"])


def _shown(spark: SparkSession, name: str, root: str, version: Version) -> str:
    """The catalog's table of a version, created if this session does not know it."""
    table = _create(spark, name, version, version.folders.get("", f"{_base(name, root)}/v={version.run}"))
    if version.by:
        _add_partitions(spark, table, version.by, version.folders)
    return table


def read_version(spark: SparkSession, name: str, root: str, number: int) -> DataFrame:
    """The rows of version ``number`` of a table; 1 is the oldest that is left."""
    return spark.table(_shown(spark, name, root, versions(spark, name, root)[number - 1]))


def open_table(spark: SparkSession, name: str, root: str) -> DataFrame | None:
    """Table ``name``, or None if it was never written.

    A session that does not know the name, as after a restart without a lasting catalog, gets the newest version.
    """
    if not spark.catalog.tableExists(name):
        found = versions(spark, name, root)
        if not found:
            return None
        _switch(spark, name, _shown(spark, name, root, found[-1]), found[-1])
    return spark.table(name)


def _remove(spark: SparkSession, path: str) -> None:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def forget_old_files(spark: SparkSession, name: str, root: str, unwanted: Callable[[DataFrame], DataFrame]) -> list[str]:
    """Remove the folders that only earlier versions of ``name`` use and that hold unwanted rows.

    ``unwanted`` takes a DataFrame and returns those of its rows that have to go.  Versions that used
    such a folder are forgotten as a whole.  Only folders that this process wrote are removed; the others are
    returned, for the owner of the root to remove.
    """
    current = current_version(spark, name, root)
    earlier = [v for v in versions(spark, name, root) if v.run != current.run]
    folders = sorted({f for v in earlier for f in v.folders.values()} - set(current.folders.values()))
    if not folders:
        return []
    stored = StructType([f for f in current.schema if f.name not in current.by])
    rows = spark.read.schema(stored).format(current.fmt).load(folders)
    # Paths come with escaped characters, in which a plus sign stands for itself.
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    place = F.regexp_extract(path, r"/(v=[^/]+(?:/.+)?)/[^/]+\z", 1)
    found = {r["place"] for r in unwanted(rows.withColumn("place", place)).select("place").distinct().collect()}
    gone = {f for f in folders if "v=" + f.rsplit("/v=", 1)[1] in found}
    return _forget(spark, name, root, [v for v in earlier if gone & set(v.folders.values())], gone)


def expire_versions(spark: SparkSession, name: str, root: str, keep: int) -> list[str]:
    """Forget all but the newest ``keep`` versions and remove the folders that only those used.

    Only folders that this process wrote are removed; the others are returned.
    """
    found = versions(spark, name, root)
    in_use = {f for v in found[-keep:] for f in v.folders.values()}
    return _forget(spark, name, root, found[:-keep], {f for v in found[:-keep] for f in v.folders.values()} - in_use)


def _forget(spark: SparkSession, name: str, root: str, unwanted: list[Version], folders: set[str]) -> list[str]:
    for version in unwanted:
        spark.sql(f"DROP TABLE IF EXISTS {_quoted(_version_table(name, version.run))}")
    gone = folders | {_record(name, root, v) for v in unwanted}
    for folder in _written & gone:
        _remove(spark, folder)
    return sorted(gone - _written)


def table_list(spark: SparkSession, like: str = "bronze_%") -> DataFrame:
    """Tables of the current schema whose name matches a SQL LIKE pattern."""
    return spark.sql("SHOW TABLES").where(F.col("tableName").like(like))
