"""Sales analytics over the sales fact: daily movement, promotions, rebrands,
demand by time of day and by weekday, cashiers and promotion results.

Every report first reduces the fact with a partial (map-side) aggregate to the
grain it needs; spines, range matches and windows then run on those small
aggregates, never on raw lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import day_part, iso_weekday, month_start, weekday_count
from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.operators.spine import date_bounds, dates_for
from tillhouse.operators.windows import change_windows, per_day, sums_in_windows
from tillhouse.plans.context import Warehouse
from tillhouse.plans.facts import promotion_days, resolve_scans, scan_lines

def zero_money():
    return F.lit(0).cast("decimal(28,2)")


def _units(col: str = "quantity"):
    return F.sum(F.col(col).cast("bigint"))


# Daily movement ---------------------------------------------------------------

def daily_store_product_sales(sales: DataFrame) -> DataFrame:
    """Units, sales and transactions per date, store and product."""
    return sales.groupBy("sale_date", "store_id", "product_id").agg(
        _units().alias("units"), F.sum("gross_amount").alias("gross_sales"),
        F.sum("net_amount").alias("net_sales"),
        F.count_distinct("transaction_id").alias("transactions"), F.count("*").alias("lines"))


def sales_daily_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is selling in each store each day (unknown products included as -1)."""
    return daily_store_product_sales(Warehouse(spark, source_dir).sales)


def product_day_units(wh: Warehouse) -> tuple[DataFrame, tuple]:
    """Every product of the catalogue on every day of the sales range, with units
    (0 on days without sales), and the range itself."""
    sales = wh.sales
    lo, hi = wh.sales_range
    catalogue = wh.src.product_changes.select("product_id").distinct()
    daily = (sales.filter(F.col("product_id") != UNKNOWN_KEY)
             .groupBy("product_id", "sale_date").agg(_units().alias("units")))
    if lo is None:
        empty = daily.limit(0)
        return empty, (lo, hi)
    spine = dates_for(catalogue, lo, hi, "sale_date")
    grid = (spine.join(daily, ["product_id", "sale_date"], "left")
            .withColumn("units", F.coalesce("units", F.lit(0).cast("bigint"))))
    return grid, (lo, hi)


def product_movement(grid: DataFrame) -> DataFrame:
    w = Window.partitionBy("product_id").orderBy("sale_date")
    units_7d = F.sum("units").over(w.rowsBetween(-6, 0))
    out = grid.withColumn("units_7d", units_7d)
    out = out.withColumn("units_prev_7d", F.lag("units_7d", 7).over(w))
    return out.select("product_id", "sale_date", "units", "units_7d", "units_prev_7d",
                      (F.col("units_7d") - F.col("units_prev_7d")).alias("change_7d"))


def sales_product_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and day: units, trailing seven-day units and change on the prior seven."""
    grid, _ = product_day_units(Warehouse(spark, source_dir))
    return product_movement(grid)


# Promotions -------------------------------------------------------------------

def promotion_lift(grid: DataFrame, promo_days: DataFrame) -> DataFrame:
    """Units per promoted day by promotion type against units per unpromoted day."""
    chosen = (promo_days.select(
        "product_id", F.col("day").alias("sale_date"), "promotion_type"))
    days = grid.join(chosen, ["product_id", "sale_date"], "left")
    promoted = (days.filter(F.col("promotion_type").isNotNull())
                .groupBy("product_id", "promotion_type")
                .agg(F.count("*").alias("promoted_days"), F.sum("units").alias("promoted_units")))
    base = (days.groupBy("product_id")
            .agg(F.count_if(F.col("promotion_type").isNull()).alias("base_days"),
                 F.sum(F.when(F.col("promotion_type").isNull(), F.col("units"))).alias("_base_units")))
    out = promoted.join(base, "product_id")
    upd = F.col("promoted_units") / F.col("promoted_days")
    baseline = F.when(F.col("base_days") > 0,
                      F.coalesce(F.col("_base_units"), F.lit(0)) / F.col("base_days"))
    out = out.withColumn("units_per_day", upd.cast("double")).withColumn("baseline_per_day", baseline.cast("double"))
    return out.select(
        "product_id", "promotion_type", F.col("promoted_days").cast("bigint"),
        F.col("promoted_units").cast("bigint"), "units_per_day", F.col("base_days").cast("bigint"),
        "baseline_per_day",
        F.when(F.col("baseline_per_day") != 0,
               F.col("units_per_day") / F.col("baseline_per_day") - 1).alias("lift"))


def sales_promotion_lift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and promotion type: units per promoted day, baseline and lift."""
    wh = Warehouse(spark, source_dir)
    grid, _ = product_day_units(wh)
    return promotion_lift(grid, promotion_days(wh.src.promotions))


def promotion_results(sales: DataFrame, promotions: DataFrame, observed: tuple) -> DataFrame:
    """Per promotion: lines, units and money on the lines it won, per active day."""
    lo, hi = observed
    won = (sales.filter(F.col("promotion_id") >= 0).groupBy("promotion_id").agg(
        F.count("*").alias("lines"), _units().alias("units"),
        F.sum("gross_amount").alias("gross_sales"), F.sum("discount_amount").alias("discount_given"),
        F.sum("net_amount").alias("net_sales")))
    promos = promotions.dropDuplicates(["promotion_id"])
    if lo is None:
        active = F.lit(0)
    else:
        active = F.greatest(F.datediff(F.least("end_date", F.lit(hi + dt.timedelta(days=1))),
                                       F.greatest("start_date", F.lit(lo))), F.lit(0))
    out = promos.join(won, "promotion_id", "left").withColumn("active_days", active.cast("int"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "promotion_id", "promotion_type", "product_id", "active_days",
        F.coalesce("lines", zero).alias("lines"), F.coalesce("units", zero).alias("units"),
        F.coalesce("gross_sales", zero_money()).alias("gross_sales"),
        F.coalesce("discount_given", zero_money()).alias("discount_given"),
        F.coalesce("net_sales", zero_money()).alias("net_sales"),
        per_day(F.coalesce("units", zero), F.col("active_days")).alias("units_per_active_day"))


def promotion_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Results of each promotion over the days it ran within the sales range."""
    wh = Warehouse(spark, source_dir)
    return promotion_results(wh.sales, wh.src.promotions, wh.sales_range)


def scan_promotion_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and day with sales of a known product: the promotion the sales belong to."""
    wh = Warehouse(spark, source_dir)
    days = (wh.sales.filter(F.col("product_id") != UNKNOWN_KEY)
            .select("product_id", "sale_date").distinct())
    promo = promotion_days(wh.src.promotions).withColumnRenamed("day", "sale_date")
    out = days.join(promo, ["product_id", "sale_date"], "left")
    return out.select(
        "product_id", "sale_date", F.coalesce("covering", F.lit(0).cast("bigint")).alias("covering"),
        F.coalesce("promotion_id", F.lit(-2).cast("bigint")).alias("promotion_id"),
        F.coalesce("promotion_type", F.lit("none")).alias("promotion_type"))


def promotion_overlaps(promotions: DataFrame) -> DataFrame:
    """Pairs of promotions of one product sharing at least one day.

    Promotions are expanded to their days and matched on (product, day), so
    only pairs that really overlap are ever formed; the overlap of two
    intervals is itself an interval, given by the shared days."""
    days = (promotions.dropDuplicates(["promotion_id"])
            .filter(F.col("end_date") > F.col("start_date"))
            .select("product_id", "promotion_id",
                    F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day")))
    a = days.select("product_id", "day", F.col("promotion_id").alias("promotion_a"))
    b = days.select("product_id", "day", F.col("promotion_id").alias("promotion_b"))
    pairs = a.join(b, ["product_id", "day"]).filter(F.col("promotion_a") < F.col("promotion_b"))
    out = pairs.groupBy("product_id", "promotion_a", "promotion_b").agg(
        F.min("day").alias("overlap_start"), F.date_add(F.max("day"), 1).alias("overlap_end"))
    return out.withColumn("overlap_days", F.datediff("overlap_end", "overlap_start").cast("int"))


def promotion_overlap_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of promotions of the same product whose running periods overlap."""
    return promotion_overlaps(Warehouse(spark, source_dir).src.promotions)


# Rebranding -------------------------------------------------------------------

def rebrand_effect(sales: DataFrame, versions: DataFrame, days: int = 90, observed: tuple | None = None) -> DataFrame:
    if observed is None:
        observed = date_bounds(sales, "sale_date")
    windows = change_windows(versions, "product_id", ["brand", "product_name"], days, observed)
    daily = (sales.filter(F.col("product_id") != UNKNOWN_KEY)
             .groupBy("product_id", "sale_date")
             .agg(_units().alias("units"), F.sum("net_amount").alias("net")))
    sums = sums_in_windows(windows, "product_version_key", "product_id", daily, "sale_date",
                           {"units": F.col("units"), "net": F.col("net")})
    out = windows.join(sums, "product_version_key", "left")
    zero = F.lit(0).cast("bigint")
    ub = F.coalesce("units_before", zero)
    ua = F.coalesce("units_after", zero)
    return out.select(
        "product_id", "product_version_key", F.col("valid_from").alias("change_date"),
        F.col("old_brand"), F.col("brand").alias("new_brand"),
        F.col("old_product_name").alias("old_name"), F.col("product_name").alias("new_name"),
        "days_before", ub.alias("units_before"),
        F.coalesce("net_before", zero_money()).cast("decimal(28,2)").alias("net_before"),
        per_day(ub, F.col("days_before")).alias("units_per_day_before"),
        "days_after", ua.alias("units_after"),
        F.coalesce("net_after", zero_money()).cast("decimal(28,2)").alias("net_after"),
        per_day(ua, F.col("days_after")).alias("units_per_day_after"))


def sales_rebrand_effect(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Units and sales per day in the 90 days before and after each brand or name change."""
    wh = Warehouse(spark, source_dir)
    return rebrand_effect(wh.sales, wh.product_versions, days, wh.sales_range)


def brand_vs_rebrand(sales: DataFrame, versions: DataFrame) -> DataFrame:
    by_version = (sales.filter(F.col("product_version_key") != UNKNOWN_KEY)
                  .groupBy("product_version_key").agg(F.sum("net_amount").alias("net")))
    original = versions.filter(F.col("version_no") == 1).select(
        "product_id", F.col("brand").alias("original_brand"))
    v = versions.select("product_version_key", "product_id", "version_no").join(original, "product_id")
    per = v.join(by_version, "product_version_key", "left")
    out = per.groupBy("original_brand").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum(F.when(F.col("version_no") == 1, F.col("net"))).alias("original_sales"),
        F.sum(F.when(F.col("version_no") > 1, F.col("net"))).alias("rebranded_sales"))
    orig = F.coalesce("original_sales", zero_money()).cast("decimal(28,2)")
    reb = F.coalesce("rebranded_sales", zero_money()).cast("decimal(28,2)")
    out = out.select("original_brand", "products", orig.alias("original_sales"), reb.alias("rebranded_sales"))
    overall = (F.col("original_sales") + F.col("rebranded_sales")).cast("decimal(28,2)")
    return out.select(
        "original_brand", "products", overall.alias("overall_sales"), "original_sales",
        "rebranded_sales",
        F.when(overall != 0, F.col("rebranded_sales").cast("double") / overall.cast("double"))
        .alias("rebranded_share"))


def sales_brand_vs_rebrand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per original brand: sales under the original version and under later versions."""
    wh = Warehouse(spark, source_dir)
    return brand_vs_rebrand(wh.sales, wh.product_versions)


# Time of day and weekday ------------------------------------------------------

def top_by_day_part(sales: DataFrame, k: int = 3) -> DataFrame:
    units = (sales.filter(F.col("product_id") != UNKNOWN_KEY)
             .withColumn("day_part", day_part(F.floor(F.col("minute_of_day") / 60)))
             .groupBy("day_part", "product_id").agg(_units().alias("units")))
    w = Window.partitionBy("day_part").orderBy(F.desc("units"), F.asc("product_id"))
    ranked = units.withColumn("rank_no", F.row_number().over(w).cast("int")).filter(F.col("rank_no") <= k)
    return ranked.select("day_part", "rank_no", "product_id", "units")


def sales_top_by_day_part(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The three most demanded products in each period of the day."""
    return top_by_day_part(Warehouse(spark, source_dir).sales, k)


def weekday_hour_profile(sales: DataFrame, observed: tuple) -> DataFrame:
    spark = sales.sparkSession
    lo, hi = observed
    agg = (sales.withColumn("iso_weekday", iso_weekday("sale_date"))
           .withColumn("hour", F.floor(F.col("minute_of_day") / 60).cast("int"))
           .groupBy("iso_weekday", "hour").agg(
               F.count_distinct("transaction_id").alias("transactions"), _units().alias("units"),
               F.sum("net_amount").alias("net_sales")))
    grid = spark.range(7 * 24).select((F.col("id") / 24 + 1).cast("int").alias("iso_weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    out = grid.join(agg, ["iso_weekday", "hour"], "left")
    if lo is None:
        days = F.lit(0).cast("bigint")
    else:
        days = weekday_count(F.lit(lo), F.lit(hi), F.col("iso_weekday"))
    zero = F.lit(0).cast("bigint")
    out = out.withColumn("days", days)
    net = F.coalesce("net_sales", zero_money()).cast("decimal(28,2)")
    return out.select(
        "iso_weekday", "hour", F.coalesce("transactions", zero).alias("transactions"),
        F.coalesce("units", zero).alias("units"), net.alias("net_sales"), "days",
        F.when(F.col("days") > 0, net.cast("double") / F.col("days")).alias("net_per_day"))


def sales_weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Demand by weekday and hour as sales per calendar day; all 168 slots."""
    wh = Warehouse(spark, source_dir)
    return weekday_hour_profile(wh.sales, wh.sales_range)


def cashier_month_sales(sales: DataFrame) -> DataFrame:
    return (sales.filter(F.col("employee_id").isNotNull())
            .withColumn("sale_month", month_start("sale_date"))
            .groupBy("employee_id", "sale_month").agg(
                F.count_distinct("transaction_id").alias("transactions"),
                F.count("*").alias("lines"), _units().alias("units"),
                F.sum("net_amount").alias("net_sales"), F.count_distinct("store_id").alias("stores")))


def cashier_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales handled by each cashier per month (self-checkout left out)."""
    return cashier_month_sales(Warehouse(spark, source_dir).sales)


# Promotions and the rest of the department ---------------------------------------

def cannibalisation(grid: DataFrame, promotions: DataFrame, departments: DataFrame) -> DataFrame:
    """Per promotion: units per day of the other products of the promoted
    product's department on the promotion's days, against their units per day
    on the department's days without any promotion.

    Works on product-day units: department-day totals less the promoted
    product's own units give the rest of the department, so no product pairs
    are formed.
    """
    dept = departments
    units = grid.join(dept, "product_id")
    dept_day = units.groupBy("department_id", "sale_date").agg(F.sum("units").alias("dept_units"))
    lo_hi = grid.agg(F.min("sale_date").alias("lo"), F.max("sale_date").alias("hi"))
    promos = (promotions.dropDuplicates(["promotion_id"]).join(dept, "product_id")
              .filter(F.col("end_date") > F.col("start_date")))
    promo_days = promos.select("promotion_id", "product_id", "department_id",
                               F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("sale_date"))
    promo_days = promo_days.join(units.select("product_id", "sale_date", "units"), ["product_id", "sale_date"])
    during = (promo_days.join(dept_day, ["department_id", "sale_date"])
              .groupBy("promotion_id").agg(F.count("*").alias("promoted_days"),
                                           F.sum(F.col("dept_units") - F.col("units")).alias("other_units")))
    covered = promo_days.select("department_id", "sale_date").distinct()
    base_days = dept_day.join(covered, ["department_id", "sale_date"], "left_anti")
    base_product = units.join(base_days.select("department_id", "sale_date"), ["department_id", "sale_date"])
    base_dept = base_days.groupBy("department_id").agg(F.count("*").alias("base_days"),
                                                        F.sum("dept_units").alias("base_dept_units"))
    base_own = base_product.groupBy("product_id").agg(F.sum("units").alias("base_own_units"))
    out = (promos.select("promotion_id", "product_id", "department_id", "promotion_type")
           .join(during, "promotion_id").join(base_dept, "department_id", "left").join(base_own, "product_id", "left"))
    zero = F.lit(0).cast("bigint")
    base_days_c = F.coalesce("base_days", zero)
    other_base = F.coalesce("base_dept_units", zero) - F.coalesce("base_own_units", zero)
    rate_during = F.col("other_units") / F.col("promoted_days")
    rate_base = F.when(base_days_c > 0, other_base / base_days_c)
    return out.select(
        "promotion_id", "product_id", "department_id", "promotion_type", "promoted_days",
        F.col("other_units").cast("bigint").alias("other_units"), rate_during.cast("double").alias("other_per_day"),
        base_days_c.alias("base_days"), rate_base.cast("double").alias("other_per_base_day"),
        F.when(rate_base > 0, rate_during / rate_base - 1).alias("change"))


def promotion_cannibalisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do promotions draw sales from the rest of their department?"""
    wh = Warehouse(spark, source_dir)
    grid, _ = product_day_units(wh)
    return cannibalisation(grid, wh.src.promotions, wh.product_departments)


# New stores ---------------------------------------------------------------------

def opening_ramp(sales: DataFrame, stores: DataFrame, observed: tuple) -> DataFrame:
    """Sales per day of stores opened inside the observed range, by week since
    opening, against the stores that were open all along on the same days."""
    lo, hi = observed
    daily = sales.groupBy("store_id", "sale_date").agg(F.sum("net_amount").alias("net"))
    peers = stores.filter(F.col("opened_date") <= F.lit(lo)).select("store_id")
    n_peers = peers.count()
    peer_daily = daily.join(peers, "store_id").groupBy("sale_date").agg(F.sum("net").alias("peer_net"))
    opened = stores.filter((F.col("opened_date") > F.lit(lo)) & (F.col("opened_date") <= F.lit(hi)))
    days = opened.select("store_id", "opened_date", F.explode(
        F.sequence("opened_date", F.lit(hi), F.expr("INTERVAL 1 DAY"))).alias("sale_date"))
    week = F.floor(F.datediff("sale_date", "opened_date") / 7).cast("int")
    weeks = (days.join(daily, ["store_id", "sale_date"], "left").join(peer_daily, "sale_date", "left")
             .groupBy("store_id", "opened_date", week.alias("week_no"))
             .agg(F.count("*").cast("int").alias("days"), F.coalesce(F.sum("net"), zero_money()).cast("decimal(28,2)").alias("net_sales"),
                  F.coalesce(F.sum("peer_net"), zero_money()).cast("double").alias("peer_net")))
    peer_rate = F.col("peer_net") / F.col("days") / n_peers if n_peers else F.lit(None).cast("double")
    return (weeks.withColumn("sales_per_day", per_day(F.col("net_sales"), F.col("days")))
            .withColumn("peer_sales_per_day", peer_rate).drop("peer_net")
            .withColumn("share_of_peers", F.when(F.col("peer_sales_per_day") != 0, F.col("sales_per_day") / F.col("peer_sales_per_day"))))


def store_opening_ramp(spark: SparkSession, source_dir: str) -> DataFrame:
    """How new stores ramp up, week by week since opening, against established stores."""
    wh = Warehouse(spark, source_dir)
    return opening_ramp(wh.sales, wh.src.stores, wh.sales_range)


# Cashier checks -----------------------------------------------------------------

def irregularities(lines: DataFrame, promotions: DataFrame, misconduct: DataFrame) -> DataFrame:
    """Void lines and discounts that no promotion explains, per cashier, against
    what all cashiers of the same stores show."""
    best = (promotions.filter(F.col("end_date") > F.col("start_date"))
            .select("product_id", "discount_rate", F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("sale_date"))
            .groupBy("product_id", "sale_date").agg(F.max("discount_rate").alias("best_rate")))
    unbacked = ((F.col("product_id") != UNKNOWN_KEY) & (F.col("discount_rate") > 0)
                & (F.col("best_rate").isNull() | (F.col("best_rate") < F.col("discount_rate"))))
    there = (lines.filter(F.col("employee_id").isNotNull()).join(best, ["product_id", "sale_date"], "left")
             .groupBy("store_id", "employee_id").agg(
                 F.count("*").alias("lines"), F.count_if(F.col("quantity") < 0).alias("voids"),
                 F.count_if(unbacked).alias("unbacked")))
    usual = there.groupBy("store_id").agg((F.sum("voids") / F.sum("lines")).alias("void_share"),
                                          (F.sum("unbacked") / F.sum("lines")).alias("unbacked_share"))
    out = there.join(usual, "store_id").groupBy("employee_id").agg(
        F.sum("lines").alias("lines"), F.sum("voids").alias("void_lines"),
        F.sum(F.col("lines") * F.col("void_share")).alias("expected_voids"),
        F.sum("unbacked").alias("unbacked_lines"),
        F.sum(F.col("lines") * F.col("unbacked_share")).alias("expected_unbacked"))
    expected = F.col("expected_voids") + F.col("expected_unbacked")
    incidents = misconduct.groupBy("employee_id").agg(F.count("*").alias("incidents"))
    return (out.withColumn("irregularity", F.when(expected != 0, (F.col("void_lines") + F.col("unbacked_lines")) / expected))
            .join(incidents, "employee_id", "left")
            .withColumn("incidents", F.coalesce("incidents", F.lit(0).cast("bigint"))))


def cashier_irregularities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each cashier's voided lines and unexplained discounts beside their recorded misconduct."""
    wh = Warehouse(spark, source_dir)
    lines = resolve_scans(scan_lines(wh.src.pos_scans), wh.src.product_changes)
    return irregularities(lines, wh.src.promotions, wh.misconduct)
