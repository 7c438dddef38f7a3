"""Models over sales: behavioural customer segments and store revenue forecasts.

Segments use Spark MLlib (feature scaling and k-means run as distributed
jobs).  The forecast fits, per store, a linear trend with a weekday profile
using SQL regression aggregates, so every store's fit is one grouped
aggregation and no per-store Python runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_lake.operators.customers import customer_rfm
from retail_lake.sources.workspace import checkpoint_root

FEATURES = ("recency_days", "frequency", "monetary", "age")


def customer_segments(sales: DataFrame, customers: DataFrame, k: int = 4, seed: int = 42,
                      as_of: str = "2025-01-01") -> DataFrame:
    """Cluster known buyers by recency, frequency, spend and age into ``k`` segments.

    Missing spend or age is imputed with the column mean; features are scaled
    to unit variance before k-means.  Returns customer_id, the four features
    and ``segment`` (0..k-1).
    """
    rfm = customer_rfm(sales, customers, as_of)
    ages = customers.select("customer_id", "age")
    data = rfm.join(ages, "customer_id", "left").select(
        "customer_id", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    # Every step of the fit reads the features again.
    checkpoint_root(sales.sparkSession)
    data = data.checkpoint()
    filled = [f"{c}_f" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=list(FEATURES), outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed, maxIter=40),
    ])
    model = pipeline.fit(data)
    return model.transform(data).select("customer_id", *FEATURES, F.col("segment").cast("int"))


def store_revenue_forecast(sales: DataFrame, stores: DataFrame, horizon: int = 28,
                           first_day: str = "2023-01-01", last_day: str = "2024-12-31") -> DataFrame:
    """Daily revenue forecast per store for ``horizon`` days after the last sale date.

    Sales dated outside ``first_day``..``last_day`` are left out.  Each known
    store's daily revenue (0 on days without sales, from its first
    to the overall last sale day) is fitted as ``a + b * day`` with
    ``regr_intercept``/``regr_slope``; the mean residual per weekday is added
    back.  Forecasts below zero are cut to zero.
    """
    in_range = F.col("transaction_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    daily = (sales.where(in_range & F.col("store_id").isNotNull())
             .join(stores.select("store_id"), "store_id", "left_semi")
             .groupBy("store_id", "transaction_date")
             .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue")))
    # The last sale day is one scalar; it anchors the calendar and the horizon.
    last_day = daily.agg(F.max("transaction_date").alias("d")).first()["d"]
    if last_day is None:
        return sales.sparkSession.createDataFrame(
            [], "store_id string, forecast_date date, revenue_forecast double")
    spans = daily.groupBy("store_id").agg(F.min("transaction_date").alias("_first"))
    calendar = spans.select("store_id", F.explode(F.sequence("_first", F.lit(last_day))).alias("transaction_date"))
    full = (calendar.join(daily, ["store_id", "transaction_date"], "left")
            .select("store_id", "transaction_date", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.unix_date("transaction_date").cast("double").alias("t"),
                    F.weekday("transaction_date").alias("wd")))
    fit = full.groupBy("store_id").agg(F.regr_intercept("revenue", "t").alias("a"),
                                        F.regr_slope("revenue", "t").alias("b"),
                                        F.avg("revenue").alias("mean"))
    resid = (full.join(fit, "store_id")
             .withColumn("r", F.col("revenue") - (F.coalesce("a", "mean") + F.coalesce("b", F.lit(0.0)) * F.col("t")))
             .groupBy("store_id", "wd").agg(F.avg("r").alias("season")))
    future = fit.select("store_id", "a", "b", "mean",
                        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    future = future.withColumn("forecast_date", F.date_add(F.lit(last_day), F.col("h")))
    future = future.withColumn("wd", F.weekday("forecast_date"))
    trend = F.coalesce("a", "mean") + F.coalesce("b", F.lit(0.0)) * F.unix_date("forecast_date").cast("double")
    return (future.join(resid, ["store_id", "wd"], "left")
            .select("store_id", "forecast_date",
                    F.greatest(F.lit(0.0), trend + F.coalesce("season", F.lit(0.0))).alias("revenue_forecast")))


def forecast_backtest(sales: DataFrame, stores: DataFrame, horizon: int = 28, first_day: str = "2023-01-01",
                      last_day: str = "2024-12-31") -> DataFrame:
    """Error of the store forecast on the last ``horizon`` days, held out from the fit.

    The forecast is fitted on sales up to ``horizon`` days before ``last_day``
    and compared, per store and day, with the actual revenue of the held-out
    days (0 on days without sales).  Per store: mean absolute error of the
    forecast and of a flat forecast (the store's mean daily revenue over the
    fitted days), and whether the forecast did better.
    """
    end = F.lit(last_day).cast("date")
    cut_day = (dt.date.fromisoformat(last_day) - dt.timedelta(days=horizon)).isoformat()
    in_range = F.col("transaction_date").between(F.lit(first_day).cast("date"), end)
    known = (sales.where(in_range & F.col("store_id").isNotNull())
             .join(stores.select("store_id"), "store_id", "left_semi"))
    fc = store_revenue_forecast(known, stores, horizon, first_day, cut_day)
    held_out = F.col("transaction_date") > F.lit(cut_day).cast("date")
    actual = (known.where(held_out).groupBy("store_id", "transaction_date")
              .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("actual")))
    flat = (known.where(~held_out).groupBy("store_id")
            .agg((F.coalesce(F.sum("total_amount"), F.lit(0.0))
                  / F.count_distinct("transaction_date")).alias("flat")))
    joined = (fc.join(flat, "store_id")
              .join(actual.withColumnRenamed("transaction_date", "forecast_date"),
                    ["store_id", "forecast_date"], "left")
              .withColumn("actual", F.coalesce("actual", F.lit(0.0))))
    per_store = joined.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs(F.col("revenue_forecast") - F.col("actual"))).alias("mae"),
        F.avg(F.abs(F.col("flat") - F.col("actual"))).alias("flat_mae"))
    return per_store.withColumn("beats_flat", F.col("mae") < F.col("flat_mae"))
