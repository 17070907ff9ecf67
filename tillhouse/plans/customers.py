"""Customers followed across visits by the loyalty card they swipe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.baskets import basket_sets
from tillhouse.plans.context import Warehouse
from tillhouse.sinks import landed


def card_holders(swipes: DataFrame) -> DataFrame:
    """(transaction_id, customer_id) of every transaction with a known customer."""
    return swipes.filter(F.col("customer_id").isNotNull()).select("transaction_id", "customer_id").distinct()


def next_visit_products(sales: DataFrame, scans: DataFrame, swipes: DataFrame) -> DataFrame:
    """Which products in one basket lead to which in the same customer's next one.

    Visits are put in order without their baskets, so even a card that very
    many share sorts only narrow rows; baskets join afterwards.
    """
    baskets = basket_sets(sales)
    starts = scans.groupBy("transaction_id").agg(F.min("scan_ts").alias("start"))
    visits = (card_holders(swipes).join(baskets.select("transaction_id"), "transaction_id", "left_semi")
              .join(starts, "transaction_id"))
    order = Window.partitionBy("customer_id").orderBy("start", "transaction_id")
    steps = (visits.withColumn("next_id", F.lead("transaction_id").over(order))
             .withColumn("days", F.datediff(F.to_date(F.lead("start").over(order)), F.to_date("start")))
             .filter(F.col("next_id").isNotNull()).select("transaction_id", "next_id", "days"))
    steps = (steps.join(baskets.withColumnRenamed("items", "first"), "transaction_id")
             .join(baskets.select(F.col("transaction_id").alias("next_id"), F.col("items").alias("second")), "next_id"))
    n = steps.count()
    first = steps.select(F.explode("first").alias("product_a")).groupBy("product_a").agg(F.count("*").alias("from_steps"))
    second = steps.select(F.explode("second").alias("product_b")).groupBy("product_b").agg(F.count("*").alias("to_steps"))
    pairs = (steps.select("days", "second", F.explode("first").alias("product_a"))
             .select("days", "product_a", F.explode("second").alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("steps"), F.avg("days").alias("mean_days")))
    return pairs.join(first, "product_a").join(second, "product_b").select(
        "product_a", "product_b", "steps", "from_steps", "to_steps", (F.col("steps") / F.col("from_steps")).alias("confidence"),
        (F.col("steps") * F.lit(float(n)) / F.col("from_steps") / F.col("to_steps")).alias("lift"), "mean_days")


def customer_next_visit_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Support, confidence and lift of product pairs bought on consecutive visits."""
    wh = Warehouse(spark, source_dir)
    return next_visit_products(wh.sales, wh.src.pos_scans, wh.src.loyalty_swipes)


def customer_visits(sales: DataFrame, swipes: DataFrame, last_date: dt.date) -> DataFrame:
    """(customer_id, visits, recency_days, net_sales) of every customer with a readable card; repeated swipes count once."""
    baskets = sales.groupBy("transaction_id").agg(F.max("sale_date").alias("sale_date"), F.sum("net_amount").alias("net"))
    return (baskets.join(card_holders(swipes), "transaction_id").groupBy("customer_id")
            .agg(F.count("*").alias("visits"), F.datediff(F.lit(last_date), F.max("sale_date")).alias("recency_days"),
                 F.sum("net").cast("decimal(28,2)").alias("net_sales")))


def segments(customers: DataFrame, k: int = 5, attempts: int = 10) -> DataFrame:
    """`customers` (a stored table) with `segment`: 1 to `k`, highest mean net sales first.

    Customers are clustered by k-means on the logarithms of visits, recency and sales, each
    scaled to mean 0 and deviation 1.  A start that leaves a segment empty is tried again with another seed.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    measures = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_{c}") for c in ("visits", "recency_days", "net_sales")]
    points = VectorAssembler(inputCols=["_visits", "_recency_days", "_net_sales"], outputCol="_raw").transform(customers.select("*", *measures))
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(points).transform(points)
    for seed in range(attempts):
        model = KMeans(k=k, seed=seed, maxIter=40, predictionCol="_cluster").fit(scaled)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    found = landed(model.transform(scaled).select(*customers.columns, "_cluster"))
    by_sales = Window.orderBy(F.desc("_mean"), "_cluster")  # one row a segment
    numbers = (found.groupBy("_cluster").agg(F.avg("net_sales").alias("_mean"))
               .select("_cluster", F.row_number().over(by_sales).cast("int").alias("segment")))
    return found.join(numbers, "_cluster").drop("_cluster")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loyalty customers grouped by how often, how recently and for how much they shop."""
    wh = Warehouse(spark, source_dir)
    return segments(landed(customer_visits(wh.sales, wh.src.loyalty_swipes, wh.sales_range[1])))
