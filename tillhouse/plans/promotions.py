"""How strongly each store's customers respond to promotions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.plans.context import Warehouse
from tillhouse.plans.facts import promotion_days


def promotion_calendar(promotions: DataFrame, products: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(product_id, promoted, last_free): each promoted product's days under promotion within [first, last].

    `promoted` lists (promotion_type, day); `last_free` is the last day without a promotion.
    Products that were promoted on all of those days are left out.
    """
    days = promotion_days(promotions).where(F.col("day").between(F.lit(first), F.lit(last))).join(products, "product_id", "left_semi")
    free = F.array_except(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY")), F.col("promoted.day"))
    return (days.groupBy("product_id").agg(F.collect_list(F.struct("promotion_type", "day")).alias("promoted"))
            .withColumn("last_free", F.array_max(free)).where(F.col("last_free").isNotNull()))


def store_response(sales: DataFrame, stores: DataFrame, promotions: DataFrame, products: DataFrame,
                   observed: tuple[dt.date | None, dt.date | None]) -> DataFrame:
    """Per store and promotion type: units sold under promotion against what the
    store sells of the same products on as many days without one.

    A store counts from its opening on.  Sales are first added up per store,
    product and promotion; only products that a store sold without a promotion
    add to what is expected, so no grid of stores, products and days is built.
    """
    first, last = observed
    if first is None:
        return store_response(sales, stores, promotions, products, (dt.date(1970, 1, 1), dt.date(1970, 1, 1))).limit(0)
    calendar = promotion_calendar(promotions, products, first, last)
    opened = stores.select("store_id", F.greatest("opened_date", F.lit(first)).alias("start"))
    types = promotions.select("promotion_id", "promotion_type").distinct()
    sold = (sales.where((F.col("product_id") != UNKNOWN_KEY) & (F.col("quantity") > 0)).join(opened, "store_id")
            .where("sale_date >= start").groupBy("store_id", "start", "product_id", "promotion_id")
            .agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
            .join(types, "promotion_id", "left").join(calendar, "product_id").where("last_free >= start"))
    promoted = (sold.where("promotion_type IS NOT NULL").groupBy("store_id", "promotion_type")
                .agg(F.sum("units").alias("promoted_units")))
    seen = F.filter("promoted", lambda p: p["day"] >= F.col("start"))
    expected = (sold.where("promotion_type IS NULL").withColumn("seen", seen)
                .withColumn("base_rate", F.col("units") / (F.datediff(F.lit(last), "start") + 1 - F.size("seen")))
                .select("store_id", "base_rate", F.explode("seen.promotion_type").alias("promotion_type"))
                .groupBy("store_id", "promotion_type").agg(F.sum("base_rate").alias("expected_units")))
    # The last day on which a type counts for any store: one row a type, matched to stores through their opening day.
    until = (calendar.select("last_free", F.explode("promoted").alias("p"))
             .groupBy("p.promotion_type").agg(F.max(F.least("last_free", "p.day")).alias("until")))
    starts = until.select("promotion_type", F.explode(F.sequence(F.lit(first), "until", F.expr("INTERVAL 1 DAY"))).alias("start"))
    rows = (opened.join(starts, "start").select("store_id", "promotion_type")
            .join(promoted, ["store_id", "promotion_type"], "left").join(expected, ["store_id", "promotion_type"], "left")
            .withColumn("promoted_units", F.coalesce("promoted_units", F.lit(0).cast("bigint")))
            .withColumn("expected_units", F.coalesce("expected_units", F.lit(0.0))))
    chain = rows.groupBy("promotion_type").agg(F.sum("promoted_units").alias("_units"), F.sum("expected_units").alias("_expected"))
    return rows.join(chain, "promotion_type").select(
        "store_id", "promotion_type", "promoted_units", "expected_units",
        F.when(F.col("expected_units") != 0, F.col("promoted_units") / F.col("expected_units")).alias("response"),
        F.when(F.col("_expected") != 0, F.col("_units") / F.col("_expected")).alias("chain_response"))


def store_promotion_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's response to every type of promotion, beside the whole chain's."""
    wh = Warehouse(spark, source_dir)
    return store_response(wh.sales, wh.src.stores, wh.src.promotions, wh.src.product_changes, wh.sales_range)
