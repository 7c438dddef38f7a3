"""Landed sales CSV files, one text line per row of ``upload_lines``.

The files arrive as lines (file name, line number, text, landing time).  This
module checks each file's header and parses the data lines into typed sales
rows, entirely with built-in expressions: a regular expression splits a line
into fields, each of the 13 fields is unquoted, and strict patterns guard each
cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.schemas import SALES, SALES_HEADER

# A comma and one CSV field: a quoted field (quotes doubled inside, possibly unclosed, any
# unquoted tail kept) or a run of non-comma characters.  Each match
# starts where the last one ended, so a comma inside an open quote starts no field.
# Possessive quantifiers keep matching linear on long junk lines.
FIELD_PATTERN = r'\G,("(?:[^"]++|"")*+"?[^,]*+|[^,]*+)'
_QUOTED = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)\z'

BOM = "﻿"

# Strict text forms accepted for typed fields.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
INT_PATTERN = r"^-?[0-9]+\z"
DOUBLE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """ARRAY<STRING> of the line's raw fields (still quoted)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(f: Column) -> Column:
    """A raw field's value: quotes removed and doubled quotes undone; empty becomes NULL."""
    body = F.regexp_extract(f, _QUOTED, 1)
    tail = F.regexp_extract(f, _QUOTED, 2)
    value = F.when(f.startswith('"'), F.concat(F.replace(body, F.lit('""'), F.lit('"')), tail)).otherwise(f)
    return F.nullif(value, F.lit(""))


def field(i: int) -> Column:
    """Value of field ``i`` (1-based), unquoted by ``with_fields``; NULL when the line is shorter."""
    return F.col(f"_f{i}")


def _typed(text: Column, dtype: str) -> Column:
    if dtype == "date":
        return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    if dtype == "int":
        return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))
    if dtype == "double":
        return F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))
    return text


def _field_types():
    return [(f.name, f.dataType.simpleString()) for f in SALES.fields]


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_text`` (line without trailing CR), ``_fields`` (raw fields) and ``_f1``..``_f13`` (values)."""
    parsed = lines.withColumn("_text", strip_cr(F.col("line"))).withColumn("_fields", split_fields(F.col("_text")))
    # One column per field, so each field is unquoted once and the typed
    # columns and checks below stay small enough for generated code.
    return parsed.withColumns({f"_f{i}": unquote(F.try_element_at(F.col("_fields"), F.lit(i)))
                               for i in range(1, len(SALES.fields) + 1)})


def typed_columns():
    """Typed sales columns from ``_fields`` (missing fields NULL, extra dropped)."""
    cols = []
    for i, (name, dtype) in enumerate(_field_types(), start=1):
        cols.append(_typed(field(i), dtype).alias(name))
    return cols


def unparseable(i: int, dtype: str) -> Column:
    """True when field ``i`` is present and non-empty but fails its type."""
    text = field(i)
    return text.isNotNull() & _typed(text, dtype).isNull() if dtype != "string" else F.lit(False)


def any_unparseable() -> Column:
    out = F.lit(False)
    for i, (_, dtype) in enumerate(_field_types(), start=1):
        if dtype != "string":
            out = out | unparseable(i, dtype)
    return out


def header_ok(line: Column) -> Column:
    """True when a header line names the 13 sales columns in order (BOM and one CR ignored)."""
    text = F.regexp_replace(strip_cr(line), "^" + BOM, "")
    return text == F.lit(SALES_HEADER)


def header_check(lines: DataFrame) -> DataFrame:
    """One row per file: header_ok, has_bom and the number of data lines.

    A partial aggregate per file name; each file's row count is summed before
    the shuffle, so one large file costs no more than its share of lines.
    """
    first = F.col("line_no") == 1
    return (lines.groupBy("file_name").agg(
        F.coalesce(F.max(F.when(first, header_ok(F.col("line")))), F.lit(False)).alias("header_ok"),
        F.coalesce(F.max(F.when(first, F.col("line").startswith(BOM))), F.lit(False)).alias("has_bom"),
        F.count_if(F.col("line_no") > 1).alias("data_lines"),
    ))


# Sale day in a landed file's name: ``..._<YYYYMMDD>_<batch>.csv``.
FILE_DAY_PATTERN = r"_([0-9]{8})_[^_/]*\.csv$"


def _utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def late_files(lines: DataFrame, late_after_days: int = 1) -> DataFrame:
    """Landed files whose landing day is more than ``late_after_days`` after the sale day in their name.

    One row per late file: file_name, sale_date, landed_date (UTC), delay_days
    and data_lines.  Files whose name carries no valid day are not reported.
    """
    per_file = lines.groupBy("file_name").agg(F.min("landed_at").alias("landed_at"),
                                              F.count_if(F.col("line_no") > 1).alias("data_lines"))
    day_text = F.regexp_extract(F.col("file_name"), FILE_DAY_PATTERN, 1)
    sale_date = F.when(day_text != "", F.try_to_timestamp(day_text, F.lit("yyyyMMdd")).cast("date"))
    out = per_file.select("file_name", sale_date.alias("sale_date"), _utc_date(F.col("landed_at")).alias("landed_date"),
                          "data_lines")
    out = out.withColumn("delay_days", F.datediff("landed_date", "sale_date"))
    return (out.where(F.col("delay_days") > late_after_days)
            .select("file_name", "sale_date", "landed_date", "delay_days", "data_lines"))


def typed_scan(lines: DataFrame) -> DataFrame:
    """Typed sales rows from every non-empty data line (line_no > 1), with file_name and line_no."""
    parsed = with_fields(lines.where(F.col("line_no") > 1))
    return (parsed.where(F.col("_text") != "")
            .select("file_name", "line_no", *typed_columns()))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with ``reason`` (NULL when clean), its typed columns and landing time.

    Reasons, first that applies: 'header' (the file's header is bad or
    missing), 'empty', 'field_count' (other than 13 fields), 'unparseable'.
    """
    files = header_check(lines).select("file_name", "header_ok")
    parsed = with_fields(lines.where(F.col("line_no") > 1)).join(files, "file_name", "left")
    reason = (F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("header"))
              .when(F.col("_text") == "", F.lit("empty"))
              .when(F.size("_fields") != len(SALES.fields), F.lit("field_count"))
              .when(any_unparseable(), F.lit("unparseable")))
    return parsed.select("file_name", "line_no", "line", "landed_at", reason.alias("reason"),
                         *typed_columns())


def quarantine(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")


def clean_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).drop("reason", "line")


def column_order(header: Column) -> Column:
    """The column names of a header line that names the 13 sales columns in any order, otherwise NULL."""
    names = F.split(F.regexp_replace(strip_cr(header), "^" + BOM, ""), ",")
    return F.when(F.array_sort(names) == F.array(*[F.lit(c) for c in sorted(SALES.names)]), names)


def _strict_form(text: Column, dtype: str) -> Column:
    """A field in the strict form of its type, if it is written in another form with a clear meaning:
    dates as dd.mm.yyyy, decimals with a comma, whole numbers that end in a point and zeros."""
    if dtype == "date":
        return F.regexp_replace(text, r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    if dtype == "double":
        return F.regexp_replace(text, r"^(-?[0-9]+),([0-9]+)\z", "$1.$2")
    if dtype == "int":
        return F.regexp_replace(text, r"^(-?[0-9]+)\.0+\z", "$1")
    return text


def mend_lines(quarantined: DataFrame, headers: DataFrame) -> DataFrame:
    """Quarantined lines read again with fields bound by name and other clear forms of dates and numbers accepted.

    ``headers`` holds the first line of each file.  Adds ``left_reason``, the first of 'header', 'empty', 'field_count'
    and 'unparseable' that still applies, and the typed sales columns, all NULL unless ``left_reason`` is NULL.
    """
    orders = headers.select("file_name", column_order(F.col("line")).alias("_order"))
    parsed = (quarantined.join(orders, "file_name", "left")
              .withColumn("_text", strip_cr(F.col("line"))).withColumn("_fields", split_fields(F.col("_text"))))
    values = {}
    for i, (name, dtype) in enumerate(_field_types(), start=1):
        place = F.array_position("_order", F.lit(name)).cast("int")
        values[f"_f{i}"] = _strict_form(unquote(F.try_element_at("_fields", place)), dtype)
    reason = (F.when(F.col("_order").isNull(), F.lit("header"))
              .when(F.col("_text") == "", F.lit("empty"))
              .when(F.size("_fields") != len(SALES.fields), F.lit("field_count"))
              .when(any_unparseable(), F.lit("unparseable")))
    judged = parsed.withColumns(values).withColumn("left_reason", reason)
    typed = [F.when(F.col("left_reason").isNull(), c).alias(name) for c, name in zip(typed_columns(), SALES.names)]
    return judged.select(*quarantined.columns, "left_reason", *typed)


# Expected result of the late-file report, as DuckDB SQL.
LATE_FILES_SQL = """
SELECT file_name, sale_date, landed_date, CAST(landed_date - sale_date AS INTEGER) AS delay_days, data_lines
FROM (SELECT file_name,
             try_strptime(regexp_extract(file_name, '_([0-9]{8})_[^_/]*\\.csv$', 1), '%Y%m%d')::DATE AS sale_date,
             CAST(timezone('UTC', min(landed_at)) AS DATE) AS landed_date,
             CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS data_lines
      FROM upload_lines GROUP BY file_name) AS f
WHERE landed_date - sale_date > 1
"""

# Expected result of the header check, as DuckDB SQL.
HEADER_CHECK_SQL = f"""
SELECT file_name,
       coalesce(max(CASE WHEN line_no = 1 THEN
         regexp_replace(regexp_replace(line, '\\r$', ''), '^{BOM}', '') = '{SALES_HEADER}' END), false) AS header_ok,
       coalesce(max(CASE WHEN line_no = 1 THEN starts_with(line, '{BOM}') END), false) AS has_bom,
       CAST(count(*) FILTER (WHERE line_no > 1) AS BIGINT) AS data_lines
FROM upload_lines GROUP BY file_name
"""
