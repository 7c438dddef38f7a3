"""Repeatable retail tables of any size, generated on the executors.

Every value is a hash-based draw of (seed, column, row number), so the same
seed and size give the same rows on any cluster layout.  Vocabularies that the
real tables carry (towns, brands, categories, names) are read from them, one
most frequent spelling per normalized value, and drawn by an equi-join on a
hashed position into the numbered vocabulary; documented domains (store
types, size categories, genders, seasons, payment methods) are parameters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lake.functions.draws import choice, normal, uniform, uniform_int, uniform_real, weighted_choice
from retail_lake.functions.segments import clamp, segment_of_age
from retail_lake.functions.text import ANONYMOUS, normalized_email, trim_ws
from retail_lake.operators.lookup import assign_foreign_keys, numbered_pool, price_lookup
from retail_lake.operators.rules import PREMIUM_BRANDS, line_amounts, product_pricing
from retail_lake.schemas import CUSTOMER_COLUMNS, PRODUCTS, SALES_COLUMNS, STORES

STORE_TYPES = ["City Center", "Shopping Mall", "Outlet", "Flagship Store"]
SIZE_CATEGORIES = {"Small": (100, 200), "Medium": (201, 400), "Large": (401, 600), "Extra Large": (601, 1000)}
PRODUCT_GENDERS = ["Men", "Women", "Kids", "Unisex"]
SEASONS = ["Spring/Summer", "Fall/Winter", "All Season"]
STYLES = ["Classic", "Sport", "Comfort", "Style", "Premium"]
CUSTOMER_GENDERS = ["M", "F", "Other"]

# Sales draws: weekend and weekday quantities with their weights, sale-month
# and other-month discount percents, payment methods and channels.
WEEKEND_QUANTITY = ([1, 2, 3, 4], [0.4, 0.3, 0.2, 0.1])
WEEKDAY_QUANTITY = ([1, 2, 3], [0.6, 0.3, 0.1])
SALE_MONTH_DISCOUNT = ([0, 10, 20, 30, 50], [1, 1, 1, 1, 1])
OTHER_MONTH_DISCOUNT = ([0, 10], [0.75, 0.25])
PAYMENT_WEIGHTS = (["Cash", "Credit Card", "Debit Card", "PayPal", "Gift Card"], [0.2, 0.35, 0.3, 0.1, 0.05])
CHANNEL_WEIGHTS = (["In-Store", "Online"], [0.75, 0.25])


def vocabulary(df: DataFrame, column: str) -> DataFrame:
    """One spelling per normalized value of ``column``: its most frequent spelling."""
    v = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
    v = v.withColumn("_norm", F.lower(trim_ws(F.col("value")))).where(F.col("_norm") != "")
    counts = v.groupBy("_norm", "value").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("_norm").agg(F.max(F.struct("_n", F.col("value"))).alias("_b"))
    return best.select(F.col("_b.value").alias("value"))


def draw_value(df: DataFrame, vocab: DataFrame, out: str, seed: int, row_key: Column) -> DataFrame:
    """Add column ``out``: a value drawn uniformly from ``vocab`` (column ``value``)."""
    return assign_foreign_keys(df, numbered_pool(vocab, "value"), row_key, out, seed)


def synth_stores(spark: SparkSession, n: int, towns: DataFrame, seed: int = 42,
                 retailer: str = "Solewalk") -> DataFrame:
    """``n`` stores with floor area tied to size category, towns drawn from ``towns``."""
    rid = F.col("id")
    base = spark.range(n).select("id")
    base = draw_value(base, towns, "city", seed, rid)
    cats = list(SIZE_CATEGORIES)
    size = choice(cats, seed, "size_category", rid)
    area = F.lit(None).cast("int")
    for name, (lo, hi) in SIZE_CATEGORIES.items():
        area = F.when(size == name, uniform_int(lo, hi, seed, "size_sqm", rid)).otherwise(area)
    out = base.select(
        F.format_string("ST%04d", rid + 1).alias("store_id"),
        F.concat_ws(" ", F.lit(retailer), F.col("city")).alias("store_name"),
        "city",
        choice(STORE_TYPES, seed, "store_type", rid).alias("store_type"),
        size.alias("size_category"),
        area.alias("size_sqm"),
        F.date_add(F.lit("2010-01-01").cast("date"), uniform_int(0, 4000, seed, "opening", rid)).alias("opening_date"),
        (uniform(seed, "active", rid) < 0.75).alias("is_active"))
    return out.select(*[f.name for f in STORES.fields])


def synth_products(spark: SparkSession, n: int, brands: DataFrame, categories: DataFrame, seed: int = 42,
                   premium_brands=PREMIUM_BRANDS) -> DataFrame:
    """``n`` products; premium brands are marked up, cost is 60% of the unrounded price."""
    rid = F.col("id")
    base = spark.range(n).select("id")
    base = draw_value(base, brands, "brand", seed, rid)
    base = draw_value(base, categories, "category", seed + 1, rid)
    out = base.select(
        "id",
        F.format_string("PRD%05d", rid + 1).alias("product_id"),
        F.concat_ws(" ", "brand", "category", choice(STYLES, seed, "style", rid)).alias("product_name"),
        "brand", "category",
        choice(PRODUCT_GENDERS, seed, "gender", rid).alias("gender"),
        choice(SEASONS, seed, "season", rid).alias("season"),
        uniform_real(19.99, 149.99, seed, "base_price", rid).alias("price"),
        F.format_string("%d-%d", uniform_int(35, 38, seed, "size_lo", rid),
                        uniform_int(42, 46, seed, "size_hi", rid)).alias("size_range"),
        uniform_int(2, 8, seed, "colors", rid).alias("color_options"),
        F.date_add(F.lit("2020-01-01").cast("date"), uniform_int(0, 1800, seed, "launch", rid)).alias("launch_date"),
        (uniform(seed, "active", rid) < 0.75).alias("is_active"))
    priced = product_pricing(out.withColumn("cost", F.lit(None).cast("double")), "price", premium_brands)
    return priced.select(*[f.name for f in PRODUCTS.fields])


def synth_customers(spark: SparkSession, n: int, first_names: DataFrame, last_names: DataFrame, towns: DataFrame,
                    seed: int = 42) -> DataFrame:
    """``n`` customers with normal ages clamped to 18-75 and the matching segment."""
    rid = F.col("id")
    base = spark.range(n).select("id")
    base = draw_value(base, first_names, "first_name", seed, rid)
    base = draw_value(base, last_names, "last_name", seed + 1, rid)
    base = draw_value(base, towns, "city", seed + 2, rid)
    age = clamp(normal(35.0, 15.0, seed, "age", rid))
    out = base.select(
        F.format_string("CUST%010d", rid + 1).alias("customer_id"),
        "first_name", "last_name",
        normalized_email(F.format_string("%s.%s%d@mail.example", F.col("first_name"), F.col("last_name"),
                                         rid + 1)).alias("email"),
        age.alias("age"),
        choice(CUSTOMER_GENDERS, seed, "gender", rid).alias("gender"),
        "city",
        F.date_add(F.lit("2018-01-01").cast("date"), uniform_int(0, 2000, seed, "registered", rid))
         .alias("registration_date"),
        segment_of_age(age).alias("customer_segment"),
        (uniform(seed, "loyalty", rid) < 0.5).alias("loyalty_member"),
        (uniform(seed, "active", rid) < 0.75).alias("is_active"))
    return out.select(*CUSTOMER_COLUMNS)


def synth_sales(stores: DataFrame, products: DataFrame, customers: DataFrame, n: int, seed: int = 42,
                anonymous_percent: float = 20.0) -> DataFrame:
    """``n`` sales over 2023-2024 at active stores, of active products, by active or anonymous customers.

    Dates are uniform; weekends raise quantities, January and July deepen
    discounts; the unit price is the product's list price and the amounts are
    exact in cents.  Keys are drawn from the active pools by equi-joins on
    hashed positions.
    """
    spark = stores.sparkSession
    rid = F.col("id")
    base = spark.range(n).select("id")
    day = F.date_add(F.lit("2023-01-01").cast("date"), uniform_int(0, 730, seed, "date", rid))
    base = base.withColumn("transaction_date", day)
    weekend = F.weekday("transaction_date") >= 5
    sale_month = F.month("transaction_date").isin(1, 7)
    q_u = uniform(seed, "quantity", rid)
    quantity = F.when(weekend, weighted_choice(*WEEKEND_QUANTITY, q_u)) \
                .otherwise(weighted_choice(*WEEKDAY_QUANTITY, q_u))
    d_u = uniform(seed, "discount", rid)
    discount = F.when(sale_month, weighted_choice(*SALE_MONTH_DISCOUNT, d_u)) \
                .otherwise(weighted_choice(*OTHER_MONTH_DISCOUNT, d_u))
    base = base.select(
        "id", "transaction_date",
        F.format_string("TXN%012d", rid + 1).alias("transaction_id"),
        F.format_string("%02d:%02d:00", uniform_int(9, 20, seed, "hour", rid),
                        uniform_int(0, 59, seed, "minute", rid)).alias("transaction_time"),
        quantity.cast("int").alias("quantity"),
        discount.cast("int").alias("discount_percent"),
        weighted_choice(*PAYMENT_WEIGHTS, uniform(seed, "payment", rid)).alias("payment_method"),
        weighted_choice(*CHANNEL_WEIGHTS, uniform(seed, "channel", rid)).alias("channel"))
    pools = {name: numbered_pool(df.where(F.col("is_active")), key)
             for name, df, key in (("store_id", stores, "store_id"), ("product_id", products, "product_id"),
                                   ("customer_id", customers, "customer_id"))}
    base = assign_foreign_keys(base, pools["store_id"], rid, "store_id", seed)
    base = assign_foreign_keys(base, pools["product_id"], rid, "product_id", seed)
    base = assign_foreign_keys(base, pools["customer_id"], rid, "customer_id", seed, anonymous_percent)
    base = base.withColumn("customer_id", F.coalesce(F.col("customer_id"), F.lit(ANONYMOUS)))
    priced, _ = price_lookup(base.withColumn("unit_price", F.lit(None).cast("double")), products)
    return line_amounts(priced.withColumn("discount_amount", F.lit(None).cast("double"))
                        .withColumn("total_amount", F.lit(None).cast("double"))).select(*SALES_COLUMNS)


