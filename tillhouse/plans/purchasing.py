"""Purchasing analytics: most ordered products, vendor efficiency, the impact
of vendor changes, certification checks and the vendor scorecard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.operators.ranking import with_dense_rank
from tillhouse.operators.spine import date_bounds
from tillhouse.operators.windows import change_windows, sums_in_windows
from tillhouse.plans.context import Warehouse
from tillhouse.sinks import landed


def top_products(purchases: DataFrame, k: int = 3) -> DataFrame:
    units = purchases.groupBy("vendor_id", "store_id", "product_id").agg(
        F.coalesce(F.sum(F.col("quantity").cast("bigint")), F.lit(0).cast("bigint")).alias("units_ordered"),
        F.count("*").alias("order_lines"))
    w = Window.partitionBy("vendor_id", "store_id").orderBy(F.desc("units_ordered"), F.asc("product_id"))
    return (units.withColumn("rank_no", F.row_number().over(w).cast("int"))
            .filter(F.col("rank_no") <= k)
            .select("vendor_id", "store_id", "rank_no", "product_id", "units_ordered", "order_lines"))


def purchase_top_products(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """The three most ordered products from each vendor in each store."""
    return top_products(Warehouse(spark, source_dir).purchases, k)


def lead_time_stats(purchases: DataFrame) -> DataFrame:
    """Per vendor: line counts by status and lead-time statistics of delivered lines.

    Exact percentiles use Spark's `percentile`, which keeps a count per distinct
    value, so its memory is bounded by the few distinct lead times, not by the
    number of lines of a big vendor.
    """
    delivered = F.col("delivery_status") == "delivered"
    lead = F.when(delivered, F.col("lead_days"))
    stats = purchases.groupBy("vendor_id").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("delivery_status") == "open").alias("open_lines"),
        F.count_if(F.col("delivery_status") == "invalid").alias("invalid_lines"),
        F.count_if(delivered).alias("delivered_lines"),
        F.avg(lead).alias("mean_lead"),
        F.percentile(lead, F.lit(0.5)).alias("median_lead"),
        F.percentile(lead, F.lit(0.9)).alias("p90_lead"),
        F.max(lead).cast("int").alias("max_lead"))
    return with_dense_rank(landed(stats), "mean_lead", "efficiency_rank")


def vendor_efficiency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead-time statistics and efficiency rank per vendor (lowest mean lead first)."""
    return lead_time_stats(Warehouse(spark, source_dir).purchases)


def scorecard(purchases: DataFrame, vendor_changes: DataFrame, versions: DataFrame) -> DataFrame:
    vendors = vendor_changes.select("vendor_id").distinct()
    current = versions.filter("is_current").select("vendor_id", "vendor_name", "state_code", "is_certified")
    counts = versions.groupBy("vendor_id").agg(F.count("*").alias("versions"))
    volume = purchases.groupBy("vendor_id").agg(
        F.count_distinct("store_id").alias("stores"), F.count_distinct("product_id").alias("products"),
        F.count("*").alias("order_lines"), F.sum("cost_amount").alias("total_cost"))
    eff = lead_time_stats(purchases).select("vendor_id", "mean_lead", "efficiency_rank")
    out = (vendors.join(current, "vendor_id", "left").join(counts, "vendor_id", "left")
           .join(volume, "vendor_id", "left").join(eff, "vendor_id", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "vendor_id", "vendor_name", "state_code", "is_certified",
        F.coalesce("versions", zero).alias("versions"), F.coalesce("stores", zero).alias("stores"),
        F.coalesce("products", zero).alias("products"), F.coalesce("order_lines", zero).alias("order_lines"),
        F.coalesce("total_cost", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("total_cost"),
        "mean_lead", "efficiency_rank")


def vendor_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per vendor: current details, versions, purchasing volume, efficiency."""
    wh = Warehouse(spark, source_dir)
    return scorecard(wh.purchases, wh.src.vendor_changes, wh.vendor_versions)


def change_impact(purchases: DataFrame, versions: DataFrame, days: int = 90,
                  observed: tuple | None = None) -> DataFrame:
    attrs = ["vendor_name", "state_code", "is_certified"]
    if observed is None:
        observed = date_bounds(purchases, "order_date")
    windows = change_windows(versions, "vendor_id", attrs, days, observed)
    delivered = F.col("delivery_status") == "delivered"
    daily = purchases.groupBy("vendor_id", "order_date").agg(
        F.count("*").alias("lines"), F.count_if(delivered).alias("delivered"),
        F.sum(F.when(delivered, F.col("lead_days"))).alias("lead_sum"))
    sums = sums_in_windows(windows, "vendor_version_key", "vendor_id", daily, "order_date",
                           {"lines": F.col("lines"), "delivered": F.col("delivered"),
                            "lead": F.col("lead_sum")})
    changed = F.concat_ws(",", *[F.when(~F.col(a).eqNullSafe(F.col(f"old_{a}")), F.lit(a)) for a in attrs])
    out = windows.withColumn("changed", changed).join(sums, "vendor_version_key", "left")
    zero = F.lit(0).cast("bigint")
    cols = ["vendor_id", "vendor_version_key", F.col("valid_from").alias("change_date"), "changed"]
    for side in ("before", "after"):
        d = F.coalesce(f"delivered_{side}", zero)
        cols += [F.coalesce(f"lines_{side}", zero).alias(f"lines_{side}"), d.alias(f"delivered_{side}"),
                 F.when(d > 0, F.col(f"lead_{side}").cast("double") / d).alias(f"mean_lead_{side}")]
    return out.select(*cols)


def vendor_change_impact(spark: SparkSession, source_dir: str, days: int = 90) -> DataFrame:
    """Lines and mean lead days in the 90 days before and after each vendor change."""
    wh = Warehouse(spark, source_dir)
    return change_impact(wh.purchases, wh.vendor_versions, days, wh.order_range)


def uncertified_lines(purchases: DataFrame, versions: DataFrame) -> DataFrame:
    cert = versions.select("vendor_version_key", "is_certified")
    out = purchases.join(cert, "vendor_version_key", "left")
    reason = (F.when(F.col("vendor_version_key") == UNKNOWN_KEY, "no_vendor_version")
              .when(F.col("is_certified").isNull(), "certification_unknown")
              .when(~F.col("is_certified"), "not_certified"))
    return (out.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("order_id", "line_no", "vendor_id", "order_date",
                    F.when(F.col("vendor_version_key") != UNKNOWN_KEY, F.col("is_certified")).alias("is_certified"),
                    "reason"))


def uncertified_vendor_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines ordered from a vendor not certified, or not known to be, on the order date."""
    wh = Warehouse(spark, source_dir)
    return uncertified_lines(wh.purchases, wh.vendor_versions)


def on_time_delivery(purchases: DataFrame, sla_days: int = 7) -> DataFrame:
    """Per vendor and order month: lines, delivered lines, those delivered
    within `sla_days` of the order, their share, and lines still open."""
    delivered = F.col("delivery_status") == "delivered"
    agg = (purchases.withColumn("order_month", F.trunc("order_date", "month"))
           .groupBy("vendor_id", "order_month").agg(
               F.count("*").alias("lines"), F.count_if(delivered).alias("delivered_lines"),
               F.count_if(delivered & (F.col("lead_days") <= sla_days)).alias("on_time_lines"),
               F.count_if(F.col("delivery_status") == "open").alias("open_lines")))
    return agg.withColumn("on_time_share", F.when(F.col("delivered_lines") > 0,
                                                  F.col("on_time_lines") / F.col("delivered_lines")))


def vendor_on_time_delivery(spark: SparkSession, source_dir: str, sla_days: int = 7) -> DataFrame:
    """Share of each vendor's delivered lines arriving within a week of the order, by order month."""
    return on_time_delivery(Warehouse(spark, source_dir).purchases, sla_days)


def promise_keeping(purchases: DataFrame, promises: DataFrame) -> DataFrame:
    """Per vendor, delivered lines against the first date agreed to, and open
    lines whose latest date has passed by the last order date."""
    dates = (promises.filter(F.col("promised_date").isNotNull()).groupBy("order_id", "line_no")
             .agg(F.min_by("promised_date", "confirm_seq").alias("agreed"),
                  F.max_by("promised_date", "confirm_seq").alias("latest")))
    _, last_order = date_bounds(purchases, "order_date")
    judged = F.col("agreed").isNotNull() & (F.col("delivery_status") == "delivered")
    late = F.greatest(F.datediff("delivery_date", "agreed"), F.lit(0))
    out = purchases.join(dates, ["order_id", "line_no"], "left").groupBy("vendor_id").agg(
        F.count("*").alias("lines"), F.count("agreed").alias("promised_lines"),
        F.count_if(F.col("latest") != F.col("agreed")).alias("revised_lines"),
        F.count_if(judged).alias("judged_lines"), F.count_if(judged & (late == 0)).alias("kept_lines"),
        F.avg(F.when(judged, late)).alias("mean_days_late"),
        F.count_if((F.col("delivery_status") == "open") & (F.col("latest") < F.lit(last_order))).alias("overdue_lines"))
    kept_share = F.when(F.col("judged_lines") > 0, F.col("kept_lines") / F.col("judged_lines"))
    return out.select("vendor_id", "lines", "promised_lines", "revised_lines", "judged_lines", "kept_lines",
                      kept_share.alias("kept_share"), "mean_days_late", "overdue_lines")


def vendor_promise_keeping(spark: SparkSession, source_dir: str) -> DataFrame:
    """How well vendors keep the delivery dates they agreed to, and which open lines are overdue."""
    wh = Warehouse(spark, source_dir)
    return promise_keeping(wh.purchases, wh.src.delivery_promises)
