"""Checkout devices: replacement frequency, the replacements themselves and the
throughput of each installed device."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import join_as_of
from tillhouse.operators.spine import date_bounds
from tillhouse.plans.context import Warehouse

AS_OF = dt.date(2025, 1, 1)


def replacement_frequency(versions: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    life = F.when(~F.col("is_current"), F.datediff("valid_to", "valid_from"))
    agg = versions.groupBy("channel_id").agg(
        F.max_by("store_id", "valid_from").alias("store_id"), F.count("*").alias("versions"),
        F.min("valid_from").alias("first_installed"), F.avg(life).alias("mean_retired_life_days"))
    span = F.datediff(F.lit(as_of), F.col("first_installed"))
    return agg.select(
        "channel_id", "store_id", "versions", (F.col("versions") - 1).alias("replacements"),
        "first_installed",
        F.when(span > 0, (F.col("versions") - 1) * 365.0 / span).alias("replacements_per_365"),
        "mean_retired_life_days")


def pos_replacement_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: replacements, replacements per year and mean life of retired devices."""
    return replacement_frequency(Warehouse(spark, source_dir).device_versions)


def replacements(versions: DataFrame) -> DataFrame:
    w = Window.partitionBy("channel_id").orderBy("valid_from")
    out = versions.select("*", F.lag("device_serial").over(w).alias("old_serial"),
                          F.lag("valid_from").over(w).alias("prev_from"))
    return out.filter(F.col("version_no") > 1).select(
        "channel_id", "store_id", F.col("valid_from").alias("replaced_on"), "old_serial",
        F.col("device_serial").alias("new_serial"),
        F.datediff("valid_from", "prev_from").cast("int").alias("old_life_days"))


def pos_device_replacements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every device replacement with the old and new device and the old one's service days."""
    return replacements(Warehouse(spark, source_dir).device_versions)


def device_throughput(sales: DataFrame, versions: DataFrame, observed: tuple | None = None) -> DataFrame:
    lo, hi = observed if observed is not None else date_bounds(sales, "sale_date")
    per_tx = (sales.groupBy("channel_id", "sale_date", "transaction_id")
              .agg(F.sum("net_amount").alias("net")))
    keyed = join_as_of(per_tx, versions, "channel_id", "channel_id", "sale_date",
                       ["channel_version_key"])
    agg = (keyed.filter(F.col("channel_version_key").isNotNull()).groupBy("channel_version_key")
           .agg(F.count_distinct("transaction_id").alias("transactions"), F.sum("net").alias("net_sales")))
    if lo is None:
        days = F.lit(0)
    else:
        end = F.lit(hi + dt.timedelta(days=1))
        days = F.greatest(F.datediff(F.least(F.coalesce("valid_to", end), end),
                                     F.greatest("valid_from", F.lit(lo))), F.lit(0))
    out = (versions.withColumn("days", days.cast("bigint"))
           .join(agg, "channel_version_key", "left"))
    t = F.coalesce("transactions", F.lit(0).cast("bigint"))
    return out.select(
        "channel_version_key", "channel_id", "store_id", "device_serial", "days", t.alias("transactions"),
        F.coalesce("net_sales", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("net_sales"),
        F.when(F.col("days") > 0, t / F.col("days")).alias("transactions_per_day"))


def device_sales_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Transactions and sales per day of every installed device over its service."""
    wh = Warehouse(spark, source_dir)
    return device_throughput(wh.sales, wh.device_versions, wh.sales_range)
