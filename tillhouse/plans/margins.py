"""Gross margin: what sold units brought in, less what buying them cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.plans.context import Warehouse

PAIR = ["store_id", "product_id"]


def receipts(purchases: DataFrame) -> DataFrame:
    """Delivered lines with the units (`before`) and the cost (`cost_before`) received earlier by the same store."""
    earlier = Window.partitionBy(*PAIR).orderBy("delivery_date", "order_id", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    return (purchases.where("delivery_status = 'delivered' AND quantity > 0 AND cost_amount IS NOT NULL")
            .select(*PAIR, F.col("quantity").cast("bigint").alias("got"), "cost_amount",
                    F.coalesce(F.sum(F.col("quantity").cast("bigint")).over(earlier), F.lit(0)).alias("before"),
                    F.coalesce(F.sum("cost_amount").over(earlier), F.lit(0)).cast("decimal(28,2)").alias("cost_before")))


def fifo_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per store, product and month: net sales, the cost of the units sold and the margin.

    Units sold use up deliveries oldest first.  The units sold up to the end of a
    month are a position among the units received: positions and deliveries of
    a store's product are sorted together once, and each position takes the last delivery
    that begins before it.  Sales are added up by month first.
    """
    monthly = (sales.where(F.col("product_id") != UNKNOWN_KEY).groupBy(*PAIR, month_start("sale_date").alias("month"))
               .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"), F.sum("net_amount").cast("decimal(28,2)").alias("net_sales")))
    by_month = Window.partitionBy(*PAIR).orderBy("month")
    ends = monthly.withColumn("before", F.sum("units").over(by_month))
    # A delivery that begins where a month ends is not touched yet, so it sorts behind it.
    both = (ends.withColumn("delivery", F.lit(False))
            .unionByName(receipts(purchases).withColumn("delivery", F.lit(True)), allowMissingColumns=True))
    order = Window.partitionBy(*PAIR).orderBy("before", "delivery").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last(F.when(F.col("delivery"), F.struct("before", "got", "cost_amount", "cost_before")), ignorenulls=True).over(order)
    found = both.withColumn("last", last).where("NOT delivery")
    taken = F.least(F.col("before") - F.col("last.before"), F.col("last.got"))
    part = F.col("last.cost_amount") * taken.cast("decimal(10,0)") / F.col("last.got").cast("decimal(10,0)")
    found = (found.withColumn("used", F.coalesce(F.col("last.before") + taken, F.lit(0)))
             .withColumn("spent", F.coalesce(F.round(F.col("last.cost_before") + part, 2), F.lit(0)).cast("decimal(28,2)")))
    found = (found.withColumn("costed_units", F.col("used") - F.coalesce(F.lag("used").over(by_month), F.lit(0)))
             .withColumn("cost", (F.col("spent") - F.coalesce(F.lag("spent").over(by_month), F.lit(0))).cast("decimal(28,2)")))
    return found.select(*PAIR, "month", "units", "net_sales", "costed_units", "cost",
                        F.when(F.col("costed_units") == F.col("units"), F.col("net_sales") - F.col("cost")).cast("decimal(28,2)").alias("margin"))


def gross_margin_fifo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per store, product and month; null where deliveries don't cover the units sold."""
    wh = Warehouse(spark, source_dir)
    return fifo_margin(wh.sales, wh.purchases)
