"""How likely each customer is to buy again within the next three months."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_lake.functions.text import is_known_customer
from retail_lake.sources.workspace import checkpoint_root

FEATURES = ["rate", "rate_root", "recent", "recency"]
#: Days that one outcome covers, and by which its window follows the features.
PERIOD = 92


def purchase_days(receipts: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct ``customer_id, day`` on which customers of the master bought."""
    return (receipts.where(is_known_customer(F.col("customer_id")) & F.col("transaction_date").isNotNull())
            .select("customer_id", F.col("transaction_date").alias("day")).distinct()
            .join(customers.select("customer_id"), "customer_id", "left_semi"))


def features_at(days: DataFrame, cutoff: Column, start: Column, end: Column) -> DataFrame:
    """What was known of each customer before ``cutoff``, and whether they bought from then to before ``end``.

    Rates are per 100 days since ``start``, the first day of the history, so that windows of different length compare.
    """
    before, known = F.col("day") < cutoff, F.datediff(cutoff, start)
    return (days.where(F.col("day") < end).groupBy("customer_id").agg(
        F.count_if(before).alias("purchase_days"),
        F.count_if(before & (F.datediff(cutoff, "day") <= PERIOD)).cast("double").alias("recent"),
        F.max(F.when(before, F.col("day"))).alias("last"), F.max(~before).alias("bought_again"))
        .where("purchase_days > 0").select(
            "customer_id", "purchase_days", (100 * F.col("purchase_days") / known).alias("rate"),
            F.sqrt(100 * F.col("purchase_days") / known).alias("rate_root"), "recent",
            (F.datediff(cutoff, "last") / F.lit(float(PERIOD))).alias("recency"), "bought_again"))


def repurchase_scores(receipts: DataFrame, customers: DataFrame, cutoff: str = "2024-10-01", end: str = "2025-01-01") -> DataFrame:
    """``customer_id, purchase_days, score, bought_again`` of each customer who bought before ``cutoff``.

    The model, a logistic regression, learns from the customers as they were one and two periods earlier and from what
    they bought next, all of it before the cutoff.  ``bought_again`` tells what happened from the cutoff to before ``end``.
    """
    checkpoint_root(receipts.sparkSession)
    days = purchase_days(receipts, customers).checkpoint()
    at, until = F.lit(cutoff).cast("date"), F.lit(end).cast("date")
    first = days.where(F.col("day") < at).agg(F.min("day")).first()[0]
    start = F.lit(first).cast("date")
    past = [features_at(days, F.date_sub(at, k * PERIOD), start, F.date_sub(at, (k - 1) * PERIOD)) for k in (1, 2)]
    learned = past[0].unionByName(past[1]).withColumn("label", F.col("bought_again").cast("double")).checkpoint()
    known = features_at(days, at, start, until)
    outcomes = learned.agg(F.count("*").alias("n"), F.avg("label").alias("share")).first()
    if not outcomes.n or outcomes.share in (0.0, 1.0):  # nothing to tell customers apart by
        return known.select("customer_id", "purchase_days", F.lit(outcomes.share or 0.0).alias("score"), "bought_again")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(regParam=1e-4, maxIter=50).fit(assembler.transform(learned))
    scored = model.transform(assembler.transform(known))
    return scored.select("customer_id", "purchase_days", vector_to_array("probability")[1].alias("score"), "bought_again")
