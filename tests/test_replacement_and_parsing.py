"""Table replacement, upload parsing and ranking on small invented rows."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from retail_lake.operators.customers import top_customers_by_spend
from retail_lake.operators.graph import connected_components
from retail_lake.operators.revenue import VALID_TIME
from retail_lake.operators.store_trends import store_rank_in_city
from retail_lake.plans import bronze
from retail_lake.sources import catalog, csv, upload


def test_partition_values_keep_their_type_and_text(spark, tmp_path):
    rows = spark.createDataFrame([(1, "0012", None), (2, "x", None)], "v int, code string, day date")
    stored = catalog.table_overwrite_partitioned(rows, "kept_types", str(tmp_path), ["code", "day"])
    assert {f.name: f.dataType.simpleString() for f in stored.schema} == {"v": "int", "code": "string", "day": "date"}
    assert {tuple(r) for r in stored.select("v", "code", "day").collect()} == {(1, "0012", None), (2, "x", None)}


def test_empty_result_replaces_the_table_by_an_empty_one(spark, tmp_path):
    rows = spark.createDataFrame([(1, date(2024, 1, 1))], "v int, day date")
    catalog.table_overwrite_partitioned(rows, "emptied", str(tmp_path), ["day"])
    catalog.table_overwrite_partitioned(rows.where("false"), "emptied", str(tmp_path), ["day"])
    assert spark.table("emptied").count() == 0 and spark.table("emptied").columns == ["v", "day"]


def test_old_table_stays_readable_when_the_switch_fails(spark, tmp_path, monkeypatch):
    catalog.table_overwrite(spark.range(3), "switched", str(tmp_path))

    def fail(*_):
        raise RuntimeError("stopped before the switch")

    monkeypatch.setattr(type(spark.catalog), "tableExists", fail)
    with pytest.raises(RuntimeError):
        catalog.table_overwrite(spark.range(5), "switched", str(tmp_path))
    assert spark.table("switched").count() == 3


def test_open_quote_runs_to_the_end_of_the_line(spark):
    line = spark.createDataFrame([(',a,"b,c","In-Store,',), ("",)], "line string")
    fields = [r[0] for r in line.select(upload.split_fields(F.col("line"))).collect()]
    assert fields == [["", "a", '"b,c"', '"In-Store,'], [""]]


def test_line_breaks_end_neither_numbers_nor_times(spark):
    row = spark.createDataFrame([("1\n", "10:00:00\n")], "n string, t string")
    assert row.select(F.col("n").rlike(upload.INT_PATTERN), F.col("t").rlike(VALID_TIME)).first() == (False, False)


def test_equal_money_ties_in_any_order_of_summing(spark):
    amounts = [("ST1", "CUST2", a) for a in (0.1, 0.2, 0.3)] + [("ST2", "CUST1", a) for a in (0.3, 0.2, 0.1)]
    sales = spark.createDataFrame(amounts, "store_id string, customer_id string, total_amount double").coalesce(1).withColumn(
        "transaction_date", F.lit("2024-05-01").cast("date"))
    stores = spark.createDataFrame([("ST1", "Aue"), ("ST2", "Aue")], "store_id string, city string")
    assert [r["rank"] for r in store_rank_in_city(sales, stores).collect()] == [1, 1]
    assert [r["customer_id"] for r in top_customers_by_spend(sales).orderBy("rank").collect()] == ["CUST1", "CUST2"]


def test_long_chain_is_one_component(spark):
    chain = spark.range(1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(chain.union(spark.createDataFrame([(2000, 2000), (None, 5)], "a long, b long")))
    assert {(r["component"], r["count"]) for r in found.groupBy("component").count().collect()} == {(0, 1001), (2000, 1)}


def test_csv_files_become_bronze_tables(spark, tmp_path):
    # Rows made up for the test.
    for name, schema in bronze.CSV_SCHEMAS.items():
        lines = [",".join(schema.fieldNames())]
        if name == "stores":
            lines.append('S1," Corner ""A"",\nleft",,"",Small,many,2020-01-01,true')
        if name == "sales":
            lines.append("T1,2024-02-03,10:00:00,S1,P1,C1,1,2.5,0,0.0,2.5,Cash,Online")
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    report = bronze.csv_bronze_ingest(spark, str(tmp_path), str(tmp_path / "tables"), multiline=True)
    values = {(r.table_name, r.metric): r.value for r in report.where("column_name IS NULL").collect()}
    assert values["sales", "total_revenue"] == 2.5 and values["products", "stored_rows"] == 0
    store = spark.table("bronze_stores").first()
    assert (store.store_name, store.city, store.store_type, store.size_sqm) == (' Corner "A",\nleft', None, None, None)
    assert store.source_file == "stores.csv"
    assert store.ingestion_timestamp == spark.table("bronze_sales").first().ingestion_timestamp


def test_a_csv_file_is_read_by_several_tasks(spark, tmp_path):
    file = tmp_path / "sales.csv"
    file.write_text("\n".join([",".join(bronze.CSV_SCHEMAS["sales"].fieldNames()), *["T1,2024-02-03,10:00:00,S1,P1,C1,1,2.5,0,0.0,2.5,Cash,Online"] * 20_000]))
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        rows = csv.csv_typed_scan(spark, str(file), bronze.CSV_SCHEMAS["sales"])
        assert rows.count() == 20_000 and rows.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
