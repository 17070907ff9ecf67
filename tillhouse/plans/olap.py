"""Multidimensional reports: rollups along the geography, product and calendar
hierarchies, a cube, and drill-across reports lining facts up on shared
dimensions.

Rollups of sums run on a pre-aggregate of the fact at the finest grain of the
hierarchy, so the grouping-set expansion touches a small table.  A distinct
transaction count cannot be added up across subtotals, so rollups that count
transactions first collapse lines to one row per transaction and group, and
expand that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.keys import NO_PROMOTION, UNKNOWN_KEY
from tillhouse.operators.olap import cube_levels, drill_across, rollup_levels
from tillhouse.operators.spine import date_bounds, months_for
from tillhouse.plans.context import Warehouse


def _units():
    return F.sum(F.col("quantity").cast("bigint"))


def per_transaction(sales: DataFrame, *keys: str) -> DataFrame:
    """Units and net sales per transaction within `keys`: the grain at which a
    distinct transaction count can still be rolled up.  Lines of a basket
    collapse here, so the grouping-set expansion runs on far fewer rows."""
    return sales.groupBy(*keys, "transaction_id").agg(_units().alias("units"), F.sum("net_amount").alias("net"))


def rollup_geography(sales: DataFrame, stores: DataFrame) -> DataFrame:
    states = stores.dropDuplicates(["store_id"]).select("store_id", "state_code")
    s = per_transaction(sales, "store_id").join(states, "store_id", "left")
    return rollup_levels(s, ["state_code", "store_id"], [
        F.sum("units").alias("units"), F.sum("net").cast("decimal(28,2)").alias("net_sales"),
        F.count_distinct("transaction_id").alias("transactions")])


def sales_rollup_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales subtotals by state and store, state totals and a grand total."""
    wh = Warehouse(spark, source_dir)
    return rollup_geography(wh.sales, wh.src.stores)


def rollup_product(sales: DataFrame, departments: DataFrame) -> DataFrame:
    per_product = sales.groupBy("product_id").agg(
        _units().alias("units"), F.sum("net_amount").alias("net"), F.sum("discount_amount").alias("disc"))
    dept = departments
    p = per_product.join(dept, "product_id", "left").withColumn(
        "department_id", F.when(F.col("product_id") != UNKNOWN_KEY, F.col("department_id")))
    return rollup_levels(p, ["department_id", "product_id"], [
        F.sum("units").alias("units"), F.sum("net").cast("decimal(28,2)").alias("net_sales"),
        F.sum("disc").cast("decimal(28,2)").alias("discount")])


def sales_rollup_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales subtotals by department and product, department totals and a grand total."""
    wh = Warehouse(spark, source_dir)
    return rollup_product(wh.sales, wh.product_departments)


def rollup_calendar(sales: DataFrame) -> DataFrame:
    s = per_transaction(sales.withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date")),
                        "year", "month")
    return rollup_levels(s, ["year", "month"], [
        F.sum("units").alias("units"), F.sum("net").cast("decimal(28,2)").alias("net_sales"),
        F.count_distinct("transaction_id").alias("transactions")])


def sales_rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales subtotals by year and month, year totals and a grand total."""
    return rollup_calendar(Warehouse(spark, source_dir).sales)


def cube_department_promotion_year(sales: DataFrame, departments: DataFrame,
                                   promotions: DataFrame) -> DataFrame:
    base = (sales.withColumn("year", F.year("sale_date"))
            .groupBy("product_id", "promotion_id", "year")
            .agg(_units().alias("units"), F.sum("net_amount").alias("net"),
                 F.sum("discount_amount").alias("disc")))
    types = promotions.dropDuplicates(["promotion_id"]).select("promotion_id", "promotion_type")
    b = (base.join(departments, "product_id", "left").join(types, "promotion_id", "left")
         .withColumn("department_id", F.when(F.col("product_id") != UNKNOWN_KEY, F.col("department_id")))
         .withColumn("promotion_type", F.when(F.col("promotion_id") == NO_PROMOTION, F.lit("none"))
                     .otherwise(F.col("promotion_type"))))
    return cube_levels(b, ["department_id", "promotion_type", "year"], [
        F.sum("units").alias("units"), F.sum("net").cast("decimal(28,2)").alias("net_sales"),
        F.sum("disc").cast("decimal(28,2)").alias("discount")])


def sales_cube_department_promotion_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals for every combination of department, promotion type and year."""
    wh = Warehouse(spark, source_dir)
    return cube_department_promotion_year(wh.sales, wh.product_departments, wh.src.promotions)


# Drill across -----------------------------------------------------------------

def bought_vs_sold(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    bought = (purchases.withColumn("month", month_start("order_date")).groupBy("product_id", "month")
              .agg(F.sum(F.col("quantity").cast("bigint")).alias("units_bought"),
                   F.sum("cost_amount").alias("cost")))
    sold = (sales.filter(F.col("product_id") != UNKNOWN_KEY)
            .withColumn("month", month_start("sale_date")).groupBy("product_id", "month")
            .agg(_units().alias("units_sold"), F.sum("net_amount").alias("net_sales")))
    zero = F.lit(0).cast("bigint")
    money = F.lit(0).cast("decimal(28,2)")
    out = drill_across([bought, sold], ["product_id", "month"],
                       {"units_bought": zero, "cost": money, "units_sold": zero, "net_sales": money})
    return out.select("product_id", "month", "units_bought", F.col("cost").cast("decimal(28,2)").alias("cost"),
                      "units_sold", F.col("net_sales").cast("decimal(28,2)").alias("net_sales"))


def bought_vs_sold_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units bought and units sold per product and month, side by side."""
    wh = Warehouse(spark, source_dir)
    return bought_vs_sold(wh.purchases, wh.sales)


def stock_balance(purchases: DataFrame, sales: DataFrame, observed: tuple | None = None) -> DataFrame:
    _, as_of = observed if observed is not None else date_bounds(sales, "sale_date")
    delivered = purchases.filter((F.col("delivery_status") == "delivered") & F.col("quantity").isNotNull())
    known = sales.filter(F.col("product_id") != UNKNOWN_KEY)
    if as_of is not None:
        delivered = delivered.filter(F.col("delivery_date") <= F.lit(as_of))
        known = known.filter(F.col("sale_date") <= F.lit(as_of))
    else:
        delivered = delivered.limit(0)
    received = delivered.groupBy("store_id", "product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("received"))
    sold = known.groupBy("store_id", "product_id").agg(_units().alias("sold"))
    out = received.join(sold, ["store_id", "product_id"], "full_outer")
    zero = F.lit(0).cast("bigint")
    r, s = F.coalesce("received", zero), F.coalesce("sold", zero)
    return out.select("store_id", "product_id", r.alias("received"), s.alias("sold"),
                      (r - s).alias("balance"))


def stock_balance_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units delivered less units sold per store and product, as of the last sale date."""
    wh = Warehouse(spark, source_dir)
    return stock_balance(wh.purchases, wh.sales, wh.sales_range)


def monthly_scorecard(wh: Warehouse) -> DataFrame:
    sales = wh.sales
    lo, hi = wh.sales_range
    stores = wh.src.stores.select("store_id").distinct()
    if lo is None:
        return stores.select("store_id", F.lit(None).cast("date").alias("month"),
                             F.lit(0).cast("decimal(28,2)").alias("net_sales"),
                             *[F.lit(0).cast("bigint").alias(c) for c in
                               ("transactions", "units_received", "absence_days")],
                             F.lit(0.0).alias("overtime_hours"),
                             F.lit(0).cast("bigint").alias("incidents")).limit(0)
    grid = months_for(stores, lo, hi)
    s = (sales.withColumn("month", month_start("sale_date")).groupBy("store_id", "month")
         .agg(F.sum("net_amount").alias("net_sales"), F.count_distinct("transaction_id").alias("transactions")))
    r = (wh.purchases.filter((F.col("delivery_status") == "delivered") & F.col("quantity").isNotNull())
         .withColumn("month", month_start("delivery_date")).groupBy("store_id", "month")
         .agg(F.sum(F.col("quantity").cast("bigint")).alias("units_received")))

    def by_home(df: DataFrame, date_col: str, name: str, agg) -> DataFrame:
        return (df.withColumn("month", month_start(date_col))
                .groupBy(F.col("home_store_id").alias("store_id"), "month").agg(agg.alias(name)))

    a = by_home(wh.absence, "absence_date", "absence_days", F.count("*"))
    o = by_home(wh.overtime, "work_date", "overtime_hours", F.sum("hours"))
    m = by_home(wh.misconduct, "incident_date", "incidents", F.count("*"))
    out = grid
    for part in (s, r, a, o, m):
        out = out.join(part, ["store_id", "month"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "store_id", "month",
        F.coalesce("net_sales", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("net_sales"),
        F.coalesce("transactions", zero).alias("transactions"),
        F.coalesce("units_received", zero).alias("units_received"),
        F.coalesce("absence_days", zero).alias("absence_days"),
        F.coalesce("overtime_hours", F.lit(0.0)).alias("overtime_hours"),
        F.coalesce("incidents", zero).alias("incidents"))


def store_monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per store and month: sales, deliveries, absence, overtime, misconduct."""
    return monthly_scorecard(Warehouse(spark, source_dir))
