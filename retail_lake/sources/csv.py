"""Headered CSV files with the fixed schemas.

Reading binds fields by position to a fixed schema with no inference pass;
fields that do not parse become NULL.  Writing keeps text exactly: no trimming,
quotes doubled inside quoted fields, timestamps with microseconds and offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from retail_lake.sources.folders import latest_run, new_run_folder, record_run

# Options shared by the writer and the reader so that values round-trip.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Rows per written file; bounds the work of one reader task, since files
# read with embedded line breaks allowed cannot be split.
MAX_RECORDS_PER_FILE = 500_000


def csv_typed_scan(spark: SparkSession, path: str, schema: StructType,
                   check_header: bool = False, multiline: bool = False) -> DataFrame:
    """Read headered CSV at ``path`` with a fixed schema (PERMISSIVE: bad fields are NULL).

    ``multiline`` allows line breaks inside quoted fields, at the price of one task per file.
    """
    reader = (spark.read.options(**CSV_OPTIONS)
              .option("enforceSchema", str(not check_header).lower())
              .option("multiLine", str(multiline).lower())
              .option("mode", "PERMISSIVE")
              .schema(schema))
    return reader.csv(path)


def csv_export(df: DataFrame, folder: str, max_records_per_file: int = MAX_RECORDS_PER_FILE) -> str:
    """Write ``df`` as headered UTF-8 CSV files as the new current output of ``folder``.

    The files go to a new run folder below ``folder``; once the write is
    complete it replaces the earlier output for ``read_export``.  Returns the
    run folder.
    """
    path = new_run_folder(folder)
    (df.write.mode("errorifexists").options(**CSV_OPTIONS)
       .option("maxRecordsPerFile", max_records_per_file)
       .csv(path))
    record_run(df.sparkSession, folder, path)
    return path


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The current output of ``folder`` read back with a fixed schema."""
    return csv_typed_scan(spark, latest_run(spark, folder), schema, multiline=True)
