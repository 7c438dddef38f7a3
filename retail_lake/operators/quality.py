"""Advisory data-quality profiles: row counts, missing values and key cardinality.

A profile scans its table once: equal ids and equal patterns of missing values are
counted together, the counts give one wide row, and ``inline`` turns that into
report rows, without collecting anything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_COLUMNS = ("store_id", "product_id", "customer_id")


def id_columns(df: DataFrame):
    """Columns whose lower-cased name contains 'id'."""
    return [c for c in df.columns if "id" in c.lower()]


def pct_half_up(part: Column, whole: Column, decimals: int) -> Column:
    """100 x part / whole rounded half up to ``decimals`` places, exactly, as DOUBLE.

    Computed in integers (part and whole are counts), so no binary fraction
    decides a tie; NULL when ``whole`` is 0.
    """
    scale = 10 ** decimals
    num = part.cast("decimal(38,0)") * F.lit(100 * scale * 2) + whole.cast("decimal(38,0)")
    den = whole.cast("decimal(38,0)") * F.lit(2)
    units = F.floor(F.try_divide(num, den))
    return (units.cast("double") / F.lit(float(scale)))


def _as_text(df: DataFrame, column: str) -> Column:
    """A value as text that no other value of the column shares."""
    c = F.col(f"`{column}`")
    return F.unix_micros(c).cast("string") if df.schema[column].dataType.typeName() == "timestamp" else c.cast("string")


def _profile(df: DataFrame, id_cols) -> DataFrame:
    """One row: ``__rows``, ``__null__<i>`` for each column and the distinct values ``__dist__<i>`` of each id column.

    Every row gives one short entry per id column and one that tells which columns are NULL.  Equal
    entries are counted together, so a task remembers no more than the different ids that it has seen.
    """
    missing = F.concat(*[F.when(F.col(f"`{c}`").isNull(), "1").otherwise("0") for c in df.columns])
    entries = [F.struct(F.lit(-1).alias("kind"), missing.alias("value"))]
    entries += [F.struct(F.lit(i).alias("kind"), _as_text(df, c).alias("value")) for i, c in enumerate(id_cols)]
    groups = df.select(F.inline(F.array(*entries))).groupBy("kind", "value").agg(F.count("*").alias("n"))
    rows = F.when(F.col("kind") == -1, F.col("n"))
    total = lambda n: F.coalesce(F.sum(n), F.lit(0))
    return groups.agg(
        total(rows).alias("__rows"),
        *[total(F.when(F.substring("value", i + 1, 1) == "1", rows)).alias(f"__null__{i}") for i in range(len(df.columns))],
        # NULL is a group, and so a value, of its own.
        *[F.count_if(F.col("kind") == i).alias(f"__dist__{i}") for i in range(len(id_cols))])


def _report_rows(df: DataFrame, table_name: str, id_cols) -> DataFrame:
    """(table_name, metric, column_name, value) rows from one profiling aggregate."""
    prof = _profile(df, id_cols)
    entries = [F.struct(F.lit("row_count").alias("kind"), F.lit(None).cast("string").alias("column_name"),
                        F.col("__rows").alias("n"))]
    entries += [F.struct(F.lit("null").alias("kind"), F.lit(c).alias("column_name"),
                         F.col(f"__null__{i}").alias("n")) for i, c in enumerate(df.columns)]
    entries += [F.struct(F.lit("distinct_count").alias("kind"), F.lit(c).alias("column_name"),
                         F.col(f"__dist__{i}").alias("n")) for i, c in enumerate(id_cols)]
    long = prof.select("__rows", F.inline(F.array(*entries)))
    # Each NULL counter yields a count row and a percentage row; the value
    # expressions are built once over the long form, not once per column.
    metrics = F.when(F.col("kind") == "null", F.array(F.lit("null_count"), F.lit("null_pct"))) \
               .otherwise(F.array(F.col("kind")))
    rows_of = (long.where((F.col("kind") != "null") | (F.col("n") > 0))
               .select("__rows", "column_name", "n", F.explode(metrics).alias("metric")))
    value = F.when(F.col("metric") == "null_pct", pct_half_up(F.col("n"), F.col("__rows"), 2)) \
             .otherwise(F.col("n").cast("double"))
    return rows_of.select(F.lit(table_name).alias("table_name"), "metric", "column_name", value.alias("value"))


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, null_count, null_pct) for columns with at least one NULL; NaN is not NULL."""
    prof = _profile(df, [])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__null__{i}").alias("null_count"))
               for i, c in enumerate(df.columns)]
    return (prof.select("__rows", F.inline(F.array(*entries)))
            .where(F.col("null_count") > 0)
            .select("column_name", "null_count",
                    pct_half_up(F.col("null_count"), F.col("__rows"), 2).alias("null_pct")))


def key_cardinality(df: DataFrame, columns=None) -> DataFrame:
    """(column_name, distinct_count) per id-like column; NULL counts as one value."""
    columns = list(columns) if columns is not None else id_columns(df)
    prof = _profile(df.select(*[F.col(f"`{c}`") for c in columns]), columns)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"__dist__{i}").alias("distinct_count"))
               for i, c in enumerate(columns)]
    return prof.select(F.inline(F.array(*entries)))


def quality_report(df: DataFrame, table_name: str, columns=None) -> DataFrame:
    """Row count, NULL profile and key cardinality of one table as report rows.

    Distinct counts run only when the table carries a store, product or
    customer id, as the report covers sales and master tables.  The report is
    advisory: it never filters or rejects data.
    """
    if columns is None:
        columns = id_columns(df) if any(k in df.columns for k in KEY_COLUMNS) else []
    return _report_rows(df, table_name, list(columns))


def quality_reports(tables: dict) -> DataFrame:
    """One report over several named tables."""
    return reduce(DataFrame.unionByName, [quality_report(df, name) for name, df in tables.items()])


def table_row_counts(tables: dict) -> DataFrame:
    """(table_name, row_count) per named table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _null_union_sql(table: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n, count(*) AS rows FROM {table}"
        for c in columns)


def null_profile_sql(table: str, columns) -> str:
    """Expected result of ``null_profile`` over ``columns`` of ``table``, as DuckDB SQL."""
    return (f"SELECT column_name, CAST(n AS BIGINT) AS null_count, "
            f"floor((n * 20000 + rows) / (2 * rows)) / 100.0 AS null_pct "
            f"FROM ({_null_union_sql(table, columns)}) AS p WHERE n > 0")


def key_cardinality_sql(table: str, columns) -> str:
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, "
        f"CAST(count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_count "
        f"FROM {table}" for c in columns)


def quality_report_sql(tables: dict) -> str:
    """Expected result of ``quality_reports`` as DuckDB SQL; ``tables`` maps name to its columns."""
    parts = []
    for name, columns in tables.items():
        parts.append(f"SELECT '{name}' AS table_name, 'row_count' AS metric, NULL AS column_name, "
                     f"CAST(count(*) AS DOUBLE) AS value FROM {name}")
        parts.append(f"SELECT '{name}', 'null_count', column_name, CAST(null_count AS DOUBLE) "
                     f"FROM ({null_profile_sql(name, columns)}) AS a")
        parts.append(f"SELECT '{name}', 'null_pct', column_name, null_pct "
                     f"FROM ({null_profile_sql(name, columns)}) AS b")
        ids = [c for c in columns if "id" in c.lower()]
        parts.append(f"SELECT '{name}', 'distinct_count', column_name, CAST(distinct_count AS DOUBLE) "
                     f"FROM ({key_cardinality_sql(name, ids)}) AS c")
    return " UNION ALL ".join(parts)


def table_row_counts_sql(names) -> str:
    return " UNION ALL ".join(f"SELECT '{n}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {n}"
                              for n in names)
