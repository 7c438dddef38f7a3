"""Fixed schemas of the retail tables.

Column order matters: CSV fields bind to these columns by position, so the
order here is the order of the source files.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STORES = StructType([
    StructField("store_id", StringType(), False),
    StructField("store_name", StringType()),
    StructField("city", StringType()),
    StructField("store_type", StringType()),
    StructField("size_category", StringType()),
    StructField("size_sqm", IntegerType()),
    StructField("opening_date", DateType()),
    StructField("is_active", BooleanType()),
])

PRODUCTS = StructType([
    StructField("product_id", StringType(), False),
    StructField("product_name", StringType()),
    StructField("brand", StringType()),
    StructField("category", StringType()),
    StructField("gender", StringType()),
    StructField("season", StringType()),
    StructField("price", DoubleType()),
    StructField("cost", DoubleType()),
    StructField("size_range", StringType()),
    StructField("color_options", IntegerType()),
    StructField("launch_date", DateType()),
    StructField("is_active", BooleanType()),
])

CUSTOMERS = StructType([
    StructField("customer_id", StringType(), False),
    StructField("first_name", StringType()),
    StructField("last_name", StringType()),
    StructField("email", StringType()),
    StructField("age", IntegerType()),
    StructField("gender", StringType()),
    StructField("city", StringType()),
    StructField("registration_date", DateType()),
    StructField("customer_segment", StringType()),
    StructField("loyalty_member", BooleanType()),
    StructField("is_active", BooleanType()),
])

# The 13 columns of a sales file, in file order.
SALES = StructType([
    StructField("transaction_id", StringType(), False),
    StructField("transaction_date", DateType()),
    StructField("transaction_time", StringType()),
    StructField("store_id", StringType()),
    StructField("product_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DoubleType()),
    StructField("discount_percent", IntegerType()),
    StructField("discount_amount", DoubleType()),
    StructField("total_amount", DoubleType()),
    StructField("payment_method", StringType()),
    StructField("channel", StringType()),
])

# Sales rows as stored in the landing zone: the file columns plus landing time.
RECEIPTS = StructType(SALES.fields + [StructField("landed_at", TimestampType(), False)])

SHOPPER_UPDATES = StructType(
    [StructField("change_id", LongType(), False)]
    + CUSTOMERS.fields
    + [
        StructField("change_type", StringType(), False),
        StructField("exported_at", TimestampType(), False),
    ]
)

UPLOAD_LINES = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", IntegerType(), False),
    StructField("line", StringType(), False),
    StructField("landed_at", TimestampType(), False),
])

SALES_COLUMNS = [f.name for f in SALES.fields]
RECEIPT_COLUMNS = [f.name for f in RECEIPTS.fields]
CUSTOMER_COLUMNS = [f.name for f in CUSTOMERS.fields]

# Schema and key of each raw table, by table name.
RAW_TABLES = {
    "stores": (STORES, "store_id"),
    "products": (PRODUCTS, "product_id"),
    "shoppers": (CUSTOMERS, "customer_id"),
    "shopper_updates": (SHOPPER_UPDATES, "change_id"),
    "receipts": (RECEIPTS, "transaction_id"),
    "upload_lines": (UPLOAD_LINES, "file_name"),
}

# Header line every sales file must carry.
SALES_HEADER = ",".join(SALES_COLUMNS)
