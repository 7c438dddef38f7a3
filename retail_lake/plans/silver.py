"""Silver layer: cleaned sales built from bronze.

Steps: standardize text, keep the latest landing of each transaction, mark
anonymous customers, then check every row against the masters and the value
domains.  Rows that pass form the silver table; the others go to a rejects
table with every reason that applies.  Unknown customers are not a reason to
reject a sale; they are flagged instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.functions import money
from retail_lake.operators.audits import broken_rules
from retail_lake.operators.dedup import dedup_receipts
from retail_lake.operators.joins import spread_lookup
from retail_lake.operators.rules import anonymous_fill, standardize_receipts
from retail_lake.schemas import RECEIPT_COLUMNS


def silver_receipts(receipts: DataFrame, stores: DataFrame, products: DataFrame, customers: DataFrame):
    """``(clean, rejects)`` sales.

    ``clean``: the 14 sales columns plus ``customer_known``.  ``rejects``: the
    14 sales columns plus ``reasons`` (array of broken rules).  Every check is
    a column of one flagged table, computed once and checkpointed, so both
    outputs come from a single pass over the sales.
    """
    standard = anonymous_fill(standardize_receipts(receipts))
    latest = dedup_receipts(standard)
    store_keys = stores.select("store_id", F.lit(True).alias("_store_ok")).dropDuplicates(["store_id"])
    product_keys = products.select("product_id", F.lit(True).alias("_product_ok")).dropDuplicates(["product_id"])
    customer_keys = customers.select("customer_id", F.lit(True).alias("_customer_ok")).dropDuplicates(["customer_id"])
    # Anonymous sales, a large part of all, share one customer id.
    joined = spread_lookup(latest.join(store_keys, "store_id", "left").join(product_keys, "product_id", "left"),
                           customer_keys, "customer_id", standard, ["transaction_id"])
    disc, total = money.line_amount_cents(F.col("unit_price"), F.col("quantity"), F.col("discount_percent"))
    amounts_ok = F.coalesce((money.cents(F.col("discount_amount")) == disc)
                            & (money.cents(F.col("total_amount")) == total), F.lit(False))
    extra = F.array(F.when(~amounts_ok, F.lit("amounts")),
                    F.when(F.col("_store_ok").isNull(), F.lit("store")),
                    F.when(F.col("_product_ok").isNull(), F.lit("product")))
    reasons = F.array_sort(F.array_except(F.concat(broken_rules(), extra),
                                          F.array(F.lit("customer"), F.lit(None).cast("string"))))
    flagged = joined.select(*RECEIPT_COLUMNS, F.col("_customer_ok").isNotNull().alias("customer_known"),
                            reasons.alias("reasons")).checkpoint()
    clean = flagged.where(F.size("reasons") == 0).drop("reasons")
    rejects = flagged.where(F.size("reasons") > 0).drop("customer_known")
    return clean, rejects
