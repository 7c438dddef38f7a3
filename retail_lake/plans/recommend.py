"""Products to recommend to each customer, learned from what customers bought before a cutoff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.sources.workspace import checkpoint_root

#: Days of past sales, right before the cutoff, on which personal recommendations have to prove themselves.
TRIAL = 92
#: Purchases that the average taste weighs as much as in a customer's own.
PRIOR = 5.0


#: Customers whose candidates one task compares.
CUSTOMERS_PER_TASK = 20_000


def _place(*by: str) -> Window:
    return Window.partitionBy(*by).orderBy(F.col("buyers").desc(), "product_id")


def _habits(bought: DataFrame, products: DataFrame, n: int) -> tuple[DataFrame, DataFrame]:
    """``(customers, offers)``: what each customer bought by category, and the active products in order of popularity.

    An offer's ``place`` counts within its category, or overall where ``list`` is NULL.  ``customers`` has for each list
    the places that are ``taken`` by products which the customer bought.
    """
    kind = F.coalesce("category", F.lit("")).alias("category")
    buyers = bought.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("buyers"))
    stock = (products.select("product_id", kind, "is_active").join(buyers, "product_id", "left")
             .withColumn("buyers", F.coalesce("buyers", F.lit(0))).checkpoint())
    active = stock.where("is_active")
    deepest = bought.groupBy("customer_id").agg(F.count("product_id").alias("owned")).agg(F.max("owned")).first()[0] or 0
    # No more products than the busiest customer may need are put in one order.
    first = active.orderBy(F.col("buyers").desc(), "product_id").limit(n + deepest).withColumn("place", F.row_number().over(_place()))
    by_category = active.withColumn("place", F.row_number().over(_place("category"))).where(F.col("place") <= n + deepest)
    offers = (by_category.withColumn("list", F.col("category")).unionByName(first.withColumn("list", F.lit(None).cast("string")))
              .select("list", "place", "product_id", "category", "buyers").checkpoint())
    known = (stock.select("product_id", "category")
             .join(offers.where("list IS NOT NULL").select("product_id", F.col("place").alias("in_category")), "product_id", "left")
             .join(offers.where("list IS NULL").select("product_id", F.col("place").alias("overall")), "product_id", "left"))
    taste = (bought.join(known, "product_id", "left").repartition("customer_id").groupBy("customer_id", "category")
             .agg(F.count("product_id").alias("own"), F.collect_list("in_category").alias("taken"), F.collect_list("overall").alias("overall")))
    liked = F.when(F.col("category").isNotNull(), F.struct(F.col("category").alias("list"), "own", "taken"))
    customers = taste.groupBy("customer_id").agg(F.sum("own").alias("owned"), F.flatten(F.collect_list("overall")).alias("taken"),
                                                 F.collect_list(liked).alias("tastes"))
    return customers.checkpoint(), offers


def _best(customers: DataFrame, offers: DataFrame, n: int, personal: bool) -> DataFrame:
    overall = F.array(F.struct(F.lit(None).cast("string").alias("list"), F.col("owned").alias("own"), "taken"))
    lists = F.concat("tastes", overall) if personal else overall
    free = F.slice(F.array_except(F.sequence(F.lit(1), (F.col("own") + n).cast("int")), "taken"), 1, n)
    # A customer's candidates are made and compared in one task, so only the customers are shuffled.
    candidates = (customers.repartition(1 + customers.count() // CUSTOMERS_PER_TASK, "customer_id")
                  .select("customer_id", "owned", F.col("tastes.list").alias("liked"), F.inline(lists))
                  .select("customer_id", "owned", "liked", "own", F.col("list").alias("_list"), F.explode(free).alias("_place")))
    score = F.col("buyers").cast("double")
    if personal:
        own = customers.select(F.inline("tastes")).groupBy("list").agg(F.sum("own").alias("own")).checkpoint()
        total = own.agg(F.sum("own")).first()[0] or 1
        offers = offers.join(own.select("list", (F.col("own") / total).alias("share")), "list", "left")
        weight = (F.col("own") + PRIOR * F.col("share")) / F.col("share") / (F.col("owned") + PRIOR)
        score = F.when(F.col("list").isNull(), F.col("buyers") * PRIOR / (F.col("owned") + PRIOR)).otherwise(F.col("buyers") * weight)
    found = candidates.join(F.broadcast(offers), F.col("_list").eqNullSafe(F.col("list")) & (F.col("_place") == F.col("place")))
    if personal:
        # Products of a category that the customer bought count by the list of that category.
        found = found.where(F.col("list").isNotNull() | ~F.array_contains("liked", F.col("category")))
    best = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("buyers").desc(), "product_id")
    return (found.select("customer_id", "product_id", "buyers", score.alias("score")).withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= n).select("customer_id", "rank", "product_id"))


def recommend(bought: DataFrame, products: DataFrame, n: int = 10, personal: bool = True) -> DataFrame:
    """``customer_id, rank, product_id``: the ``n`` best products that each customer has not bought, or all there are.

    ``bought`` holds distinct ``customer_id, product_id``.  Products count by their number of buyers; with
    ``personal``, those of categories that a customer prefers more than others do count proportionally more.

    Nobody is paired with all products.  The best ``n`` new ones are among the first ``n`` overall that the customer has not
    bought and the first ``n`` such of each category that they bought from: outside those, preference changes no order.
    """
    return _best(*_habits(bought, products, n), n, personal)


def _hits(recommended: DataFrame, later: DataFrame) -> int:
    return recommended.join(later, ["customer_id", "product_id"], "left_semi").count()


def recommend_products(receipts: DataFrame, products: DataFrame, customers: DataFrame, cutoff: str = "2024-10-01",
                       end: str = "2025-01-01", n: int = 10) -> DataFrame:
    """``customer_id, rank, product_id, bought_later`` for each customer of the master who bought before ``cutoff``.

    Whether tastes are used is decided on the last months before the cutoff: they have to find clearly more of what
    customers bought then than plain popularity does, by more than chance would.  ``bought_later`` tells what
    happened from the cutoff to before ``end``; it has no influence on what is recommended.
    """
    checkpoint_root(receipts.sparkSession)
    sales = (receipts.where("transaction_date IS NOT NULL").join(customers.select("customer_id"), "customer_id", "left_semi")
             .select("customer_id", "product_id", F.col("transaction_date").alias("day")).distinct().checkpoint())
    at = F.lit(cutoff).cast("date")

    def bought(first, before) -> DataFrame:
        within = F.col("day") < before if first is None else (F.col("day") >= first) & (F.col("day") < before)
        return sales.where(within).select("customer_id", "product_id").distinct()

    trial = F.date_sub(at, TRIAL)
    known, next_bought = bought(None, trial), bought(trial, at)
    habits = _habits(known, products, n)
    popular, personal = (_hits(_best(*habits, n, p), next_bought) for p in (False, True))
    chosen = recommend(bought(None, at), products, n, personal=personal > popular + 2 * popular ** 0.5)
    later = bought(at, F.lit(end).cast("date")).withColumn("bought_later", F.lit(True))
    return (chosen.join(later, ["customer_id", "product_id"], "left")
            .select("customer_id", "rank", "product_id", F.coalesce("bought_later", F.lit(False)).alias("bought_later")))
