"""Fact loads: sales lines, purchase lines and overtime.

Each load drops repeated extract rows first (copies share their natural key
and agree in every column, so a distinct keeps exactly one), then keys the rows
against the dimensions.  Spark broadcasts dimensions that are small enough, so
the fact is not shuffled for them; beyond that both sides are shuffled and adaptive
execution splits a best-selling bar code over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.calendar import minute_of_day
from tillhouse.functions.keys import NO_PROMOTION, UNKNOWN_KEY
from tillhouse.operators.history import latest_values
from tillhouse.operators.joins import join_as_of, lookup_or_unknown
from tillhouse.plans.dims import product_history, vendor_history

SALES_COLUMNS = ["transaction_id", "line_no", "sale_date", "minute_of_day", "store_id",
                 "channel_id", "employee_id", "product_id", "product_version_key", "promotion_id",
                 "quantity", "gross_amount", "discount_amount", "net_amount"]
PURCHASE_COLUMNS = ["order_id", "line_no", "store_id", "vendor_id", "vendor_version_key",
                    "product_id", "order_date", "delivery_date", "lead_days", "delivery_status",
                    "quantity", "cost_amount"]
OVERTIME_COLUMNS = ["employee_id", "work_date", "home_store_id", "hours", "entries"]


def distinct_lines(df: DataFrame, key: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per natural key, keeping `columns` (all by default).

    Rows repeating a natural key are copies of one record, so a distinct over
    the key and the columns a job uses keeps exactly one per key.  Unlike
    de-duplicating on the key alone (which must carry the other columns
    through `first`, a sort-based aggregate), distinct is a hash aggregate with
    map-side combining.  Projecting first also leaves out delivery metadata
    such as the export time, which a re-delivered copy may not share.
    """
    if columns is not None:
        df = df.select(*dict.fromkeys([*key, *columns]))
    return df.distinct()


def product_barcodes(product_changes: DataFrame) -> DataFrame:
    """Bar code text -> product: the smallest product id carrying exactly that text."""
    return product_changes.groupBy("barcode").agg(F.min("product_id").alias("product_id"))


def promotion_days(promotions: DataFrame) -> DataFrame:
    """Per product and day under promotion: the promotion a sale belongs to.

    Promotions run on [start_date, end_date).  When several cover a day the one
    with the latest start wins, then the highest id.  Expanding promotions to
    their days turns the interval match into an equi-join on (product, day).
    """
    days = (promotions.dropDuplicates(["promotion_id"])
            .filter(F.col("end_date") > F.col("start_date"))
            .select("product_id", "promotion_id", "promotion_type", "start_date",
                    F.explode(F.sequence("start_date", F.date_sub("end_date", 1))).alias("day")))
    return (days.groupBy("product_id", "day")
            .agg(F.max_by(F.struct("promotion_id", "promotion_type"),
                          F.struct("start_date", "promotion_id")).alias("_win"),
                 F.count("*").alias("covering"))
            .select("product_id", "day", F.col("_win.promotion_id").alias("promotion_id"),
                    F.col("_win.promotion_type").alias("promotion_type"), "covering"))


def net_amount(gross: str = "gross_amount", rate: str = "discount_rate"):
    """gross * (1 - rate) rounded to cents, half away from zero, in decimal."""
    return F.round(F.col(gross) * (F.lit(1) - F.col(rate)), 2).cast("decimal(18,2)")


def resolve_scans(scans: DataFrame, product_changes: DataFrame) -> DataFrame:
    """Scan lines with sale_date, minute_of_day and product_id (-1 when unknown)."""
    barcodes = product_barcodes(product_changes)
    lines = (scans.withColumn("sale_date", F.to_date("scan_ts"))
             .withColumn("minute_of_day", minute_of_day("scan_ts")))
    return lookup_or_unknown(lines, barcodes, "barcode", "product_id", UNKNOWN_KEY)


def key_sales(lines: DataFrame, product_changes: DataFrame, promotions: DataFrame,
              products: DataFrame | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Key resolved scan lines: product version as of the sale date, winning
    promotion of the product and day, discount and net amounts; `keep` names
    line columns carried along (such as the bar code for storage)."""
    if products is None:
        products = product_history(product_changes, with_unknown=False)
    versions = products.filter(F.col("product_id") != UNKNOWN_KEY)
    promo = (promotion_days(promotions).select(
        "product_id", F.col("day").alias("sale_date"), "promotion_id"))
    keyed = join_as_of(lines, versions, "product_id", "product_id", "sale_date",
                       ["product_version_key"])
    keyed = keyed.join(promo, ["product_id", "sale_date"], "left")
    net = net_amount()
    return keyed.select(
        "transaction_id", "line_no", "sale_date", "minute_of_day", "store_id", "channel_id",
        "employee_id", "product_id",
        F.coalesce("product_version_key", F.lit(UNKNOWN_KEY).cast("bigint")).alias("product_version_key"),
        F.coalesce("promotion_id", F.lit(NO_PROMOTION).cast("bigint")).alias("promotion_id"),
        "quantity", "gross_amount",
        (F.col("gross_amount") - net).cast("decimal(18,2)").alias("discount_amount"),
        net.alias("net_amount"), *keep)


SCAN_KEY = ["transaction_id", "line_no"]
# Scan columns the sales fact is built from (the export time is delivery metadata).
SCAN_FACT_COLUMNS = ["store_id", "channel_id", "employee_id", "scan_ts", "barcode", "quantity", "gross_amount",
                     "discount_rate"]


def scan_lines(pos_scans: DataFrame) -> DataFrame:
    """Distinct scan lines with the columns the sales fact needs."""
    return distinct_lines(pos_scans, SCAN_KEY, SCAN_FACT_COLUMNS)


def sales_fact(pos_scans: DataFrame, product_changes: DataFrame, promotions: DataFrame,
               products: DataFrame | None = None) -> DataFrame:
    """The sales fact: one row per distinct scan line, keyed and priced."""
    lines = resolve_scans(scan_lines(pos_scans), product_changes)
    return key_sales(lines, product_changes, promotions, products)


def purchase_fact(purchase_lines: DataFrame, vendor_changes: DataFrame,
                  vendors: DataFrame | None = None) -> DataFrame:
    """The purchase fact: lead days, delivery status and vendor version on the order date."""
    if vendors is None:
        vendors = vendor_history(vendor_changes, with_unknown=False)
    versions = vendors.filter(F.col("vendor_id") != UNKNOWN_KEY)
    lines = distinct_lines(purchase_lines, ["order_id", "line_no"])
    lead = F.datediff("delivery_date", "order_date").cast("int")
    lines = (lines.withColumn("lead_days", lead)
             .withColumn("delivery_status",
                         F.when(F.col("delivery_date").isNull(), "open")
                         .when(F.col("lead_days") < 0, "invalid").otherwise("delivered")))
    keyed = join_as_of(lines, versions, "vendor_id", "vendor_id", "order_date", ["vendor_version_key"])
    return keyed.withColumn(
        "vendor_version_key",
        F.coalesce("vendor_version_key", F.lit(UNKNOWN_KEY).cast("bigint"))).select(*PURCHASE_COLUMNS)


def home_stores(staff_changes: DataFrame) -> DataFrame:
    """employee_id -> home_store_id of the employee's latest staff row."""
    return latest_values(staff_changes, "employee_id", ["home_store_id"])


def classify_overtime(overtime_rows: DataFrame, staff_changes: DataFrame) -> DataFrame:
    """Distinct workbook rows with `reject_reason` (null when accepted).

    Reasons, first failing: missing_value (employee, date or hours blank),
    hours_out_of_range (not in (0, 24]), unknown_employee.
    """
    rows = distinct_lines(overtime_rows, ["workbook", "sheet", "row_no"])
    known = staff_changes.select("employee_id").distinct().withColumn("_known", F.lit(True))
    rows = rows.join(known, "employee_id", "left")
    reason = (F.when(F.col("employee_id").isNull() | F.col("work_date").isNull()
                     | F.col("hours").isNull(), "missing_value")
              .when((F.col("hours") <= 0) | (F.col("hours") > 24), "hours_out_of_range")
              .when(F.col("_known").isNull(), "unknown_employee"))
    return rows.withColumn("reject_reason", reason).drop("_known")


def overtime_fact(overtime_rows: DataFrame, staff_changes: DataFrame,
                  classified: DataFrame | None = None) -> DataFrame:
    """Hours per employee and day; split entries of one day add up."""
    if classified is None:
        classified = classify_overtime(overtime_rows, staff_changes)
    accepted = classified.filter(F.col("reject_reason").isNull())
    daily = (accepted.groupBy("employee_id", "work_date")
             .agg(F.sum("hours").alias("hours"), F.count("*").alias("entries")))
    return daily.join(home_stores(staff_changes), "employee_id", "left").select(*OVERTIME_COLUMNS)


def overtime_rejects(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "workbook", "sheet", "row_no", "employee_id", "work_date", "hours", "approved_by",
        "reject_reason")
