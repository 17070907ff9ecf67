"""Warehouse builds and loads that store their targets.

Each job plans its table, writes it under the warehouse folder of its source
folder (facts partitioned by month) and returns the stored rows, read back
with their declared schema.  Full loads replace the whole table, so a rerun on
the same sources leaves the stored table unchanged.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.plans import dims, hr
from tillhouse.plans.context import Warehouse
from tillhouse.plans.stored import SALES_STORED, mark_committed, mark_writing, sales_path, sales_stamp
from tillhouse.plans.facts import (OVERTIME_COLUMNS, PURCHASE_COLUMNS, SALES_COLUMNS,
                                   SCAN_FACT_COLUMNS, SCAN_KEY, key_sales, overtime_rejects, purchase_fact,
                                   resolve_scans)
from tillhouse.session import target_dir
from tillhouse.sinks import read_stored, write_full, write_share

PURCHASE_STORED = (
    "order_id BIGINT, line_no INT, store_id BIGINT, vendor_id BIGINT, vendor_version_key BIGINT, "
    "product_id BIGINT, order_date DATE, delivery_date DATE, lead_days INT, delivery_status STRING, "
    "quantity INT, cost_amount DECIMAL(18,2), order_month DATE")
OVERTIME_STORED = ("employee_id BIGINT, work_date DATE, home_store_id BIGINT, hours DOUBLE, "
                   "entries BIGINT, work_month DATE")


def store(spark: SparkSession, df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as the full table at `path` and return the stored rows."""
    write_full(df, path, partition_by)
    return read_stored(spark, path, df.schema)


# Dimensions -------------------------------------------------------------------

def build_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with brand and name history."""
    wh = Warehouse(spark, source_dir)
    return store(spark, wh.products, target_dir(spark, source_dir, "dim_product"))


def build_vendor_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vendor dimension with name, state and certification history."""
    wh = Warehouse(spark, source_dir)
    return store(spark, wh.vendors, target_dir(spark, source_dir, "dim_vendor"))


def build_staff_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension with marital status history."""
    wh = Warehouse(spark, source_dir)
    return store(spark, wh.staff, target_dir(spark, source_dir, "dim_staff"))


def build_device_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checkout channel dimension with the history of installed devices."""
    wh = Warehouse(spark, source_dir)
    return store(spark, wh.devices, target_dir(spark, source_dir, "dim_device"))


def build_store_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension (state to store hierarchy) with an unknown member."""
    wh = Warehouse(spark, source_dir)
    return store(spark, dims.store_dim(wh.src.stores), target_dir(spark, source_dir, "dim_store"))


def build_promotion_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Promotion dimension with the member for sales under no promotion."""
    wh = Warehouse(spark, source_dir)
    return store(spark, dims.promotion_dim(wh.src.promotions), target_dir(spark, source_dir, "dim_promotion"))


def date_dim_for(wh: Warehouse) -> DataFrame:
    src = wh.src
    rng = dims.calendar_range([
        src.pos_scans.select(F.to_date("scan_ts")), src.purchase_lines.select("order_date"),
        src.purchase_lines.select("delivery_date"), src.overtime_rows.select("work_date")])
    lo, hi = rng if rng else (None, None)
    return dims.date_dim(wh.spark, lo, hi)


def build_date_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free calendar covering whole years of every date the facts carry."""
    wh = Warehouse(spark, source_dir)
    return store(spark, date_dim_for(wh), target_dir(spark, source_dir, "dim_date"))


def build_time_of_day_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """The minutes of the day with hour and period of the day."""
    return store(spark, dims.time_of_day_dim(spark), target_dir(spark, source_dir, "dim_time_of_day"))


def hr_codes(wh: Warehouse) -> DataFrame:
    """Codes used by the loaded HR facts, numbered per kind in binary order."""
    parts = [wh.absence.select(F.lit("absence_category").alias("kind"), F.col("category").alias("code")),
             wh.misconduct.select(F.lit("misconduct_type").alias("kind"), F.col("misconduct_type").alias("code")),
             wh.misconduct.select(F.lit("decision").alias("kind"), F.col("decision").alias("code"))]
    codes = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("code").isNotNull())
    usage = codes.groupBy("kind", "code").agg(F.count("*").alias("usage"))
    w = Window.partitionBy("kind").orderBy("code")
    return usage.select("kind", "code", F.row_number().over(w).cast("int").alias("code_id"), "usage")


def build_hr_code_dim(spark: SparkSession, source_dir: str) -> DataFrame:
    """HR code dimension: absence categories, misconduct types and decisions."""
    wh = Warehouse(spark, source_dir)
    return store(spark, hr_codes(wh), target_dir(spark, source_dir, "dim_hr_code"))


# Facts ------------------------------------------------------------------------

def stored_sales(wh: Warehouse, product_versions: DataFrame | None = None) -> DataFrame:
    """Sales fact rows as stored: with the scanned bar code (a degenerate
    dimension, kept so lines can be re-resolved) and the sale month.

    Scan lines are shuffled once.  They are dealt out by sale month and a hash of
    their key, which both brings copies together and leaves every task with the
    rows of few months to write.
    """
    scans = wh.src.pos_scans.select(*SCAN_KEY, *SCAN_FACT_COLUMNS, month_start(F.to_date("scan_ts")).alias("sale_month"),
                                    write_share(wh.spark, SCAN_KEY).alias("_share"))
    lines = resolve_scans(scans.repartition("sale_month", "_share").distinct().drop("_share"), wh.src.product_changes)
    versions = wh.product_versions if product_versions is None else product_versions
    return key_sales(lines, wh.src.product_changes, wh.src.promotions, versions, keep=("barcode", "sale_month"))


def load_pos_scans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scan lines into the sales fact, partitioned by sale month; the commit
    marker lets later reports over the same extracts read the stored fact."""
    wh = Warehouse(spark, source_dir)
    path = sales_path(spark, source_dir)
    stamp = sales_stamp(spark, source_dir)
    mark_writing(spark, path)
    write_full(stored_sales(wh), path, ["sale_month"], dealt=True)
    mark_committed(spark, path, stamp)
    return read_stored(spark, path, SALES_STORED).select(*SALES_COLUMNS)


def load_purchase_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase lines into the purchase fact, partitioned by order month."""
    wh = Warehouse(spark, source_dir)
    path = target_dir(spark, source_dir, "fact_purchase")
    write_full(wh.purchases.withColumn("order_month", month_start("order_date")), path, ["order_month"])
    return read_stored(spark, path, PURCHASE_STORED).select(*PURCHASE_COLUMNS)


def load_overtime(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overtime workbook rows into the overtime fact; rejected rows are quarantined."""
    wh = Warehouse(spark, source_dir)
    write_full(overtime_rejects(wh.overtime_classified), target_dir(spark, source_dir, "quarantine_overtime"))
    path = target_dir(spark, source_dir, "fact_overtime")
    write_full(wh.overtime.withColumn("work_month", month_start("work_date")), path, ["work_month"])
    return read_stored(spark, path, OVERTIME_STORED).select(*OVERTIME_COLUMNS)


def _load_hr(spark: SparkSession, source_dir: str, which: str) -> DataFrame:
    wh = Warehouse(spark, source_dir)
    spec = hr.absence_export() if which == "absence" else hr.misconduct_export()
    classified = wh.absence_classified if which == "absence" else wh.misconduct_classified
    write_full(hr.quarantine(classified, spec), target_dir(spark, source_dir, f"quarantine_{which}"))
    fact = wh.absence if which == "absence" else wh.misconduct_with_notes
    return store(spark, fact, target_dir(spark, source_dir, f"fact_{which}"))


def load_absence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean absences, keep the first entry per employee-day, quarantine the rest."""
    return _load_hr(spark, source_dir, "absence")


def load_misconduct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean misconduct, keep the last entry per employee-day, quarantine the rest."""
    return _load_hr(spark, source_dir, "misconduct")


# HR rules, quarantine and audit -------------------------------------------------

def absence_first_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stated absence rule alone: the first entry of an employee-day wins."""
    wh = Warehouse(spark, source_dir)
    return hr.chosen_entries(wh.absence_classified, hr.absence_export())


def misconduct_last_entry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stated misconduct rule alone: the last entry of an employee-day wins."""
    wh = Warehouse(spark, source_dir)
    return hr.chosen_entries(wh.misconduct_classified, hr.misconduct_export())


def absence_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected absence line with class, reason and raw text."""
    wh = Warehouse(spark, source_dir)
    return hr.quarantine(wh.absence_classified, hr.absence_export())


def misconduct_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every rejected misconduct line with class, reason and raw text (notes left out)."""
    wh = Warehouse(spark, source_dir)
    return hr.quarantine(wh.misconduct_classified, hr.misconduct_export())


def hr_audit(wh: Warehouse) -> DataFrame:
    return (hr.audit_counts(wh.src.absence_rows, wh.absence_classified, "absence")
            .unionByName(hr.audit_counts(wh.src.misconduct_rows, wh.misconduct_classified, "misconduct")))


def hr_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each HR source; fails when the classes do not add up."""
    audit = hr_audit(Warehouse(spark, source_dir))
    return spark.createDataFrame(hr.check_audit(audit), audit.schema)


# The nightly refresh ----------------------------------------------------------

def nightly_warehouse_refresh(spark: SparkSession, source_dir: str, parallel_writes: int = 4) -> DataFrame:
    """Rebuild every dimension, fact and quarantine table and report rows written.

    The HR audit runs first and stops the refresh on a mismatch.  Dimensions
    are written first, then the facts, keyed against the stored dimensions
    just written, then the quarantines.  Within each stage the targets are
    independent, so their jobs are submitted from several threads and share
    the cluster instead of queueing behind each other.
    """
    wh = Warehouse(spark, source_dir)
    audited = {row["source"]: row["loaded"] for row in hr.check_audit(hr_audit(wh))}

    sales_stamp_now = sales_stamp(spark, source_dir)

    def put(name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> tuple[str, DataFrame, int]:
        path = target_dir(spark, source_dir, name)
        if name == "fact_sales":
            mark_writing(spark, path)
        write_full(df, path, partition_by, dealt=name == "fact_sales")
        if name == "fact_sales":
            mark_committed(spark, path, sales_stamp_now)
        stored = read_stored(spark, path, df.schema)
        return name, stored, stored.count()

    def stage(targets: list[tuple]) -> dict[str, tuple[DataFrame, int]]:
        with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
            done = list(pool.map(lambda t: put(*t), targets))
        return {name: (stored, n) for name, stored, n in done}

    dims_written = stage([
        ("dim_date", date_dim_for(wh)), ("dim_time_of_day", dims.time_of_day_dim(spark)),
        ("dim_store", dims.store_dim(wh.src.stores)), ("dim_promotion", dims.promotion_dim(wh.src.promotions)),
        ("dim_hr_code", hr_codes(wh)), ("dim_product", wh.products), ("dim_vendor", wh.vendors),
        ("dim_staff", wh.staff), ("dim_device", wh.devices)])
    product_versions = dims_written["dim_product"][0].filter(F.col("product_id") != UNKNOWN_KEY)
    vendor_versions = dims_written["dim_vendor"][0].filter(F.col("vendor_id") != UNKNOWN_KEY)
    purchases = purchase_fact(wh.src.purchase_lines, wh.src.vendor_changes, vendor_versions)
    facts_written = stage([
        ("fact_sales", stored_sales(wh, product_versions), ("sale_month",)),
        ("fact_purchase", purchases.withColumn("order_month", month_start("order_date")), ("order_month",)),
        ("fact_overtime", wh.overtime.withColumn("work_month", month_start("work_date")), ("work_month",)),
        ("fact_absence", wh.absence), ("fact_misconduct", wh.misconduct_with_notes)])
    for source, lines in audited.items():
        if (written := facts_written[f"fact_{source}"][1]) != lines:
            raise hr.ReconciliationError(f"HR source {source}: {lines} lines to load, {written} written")
    quarantines = stage([
        ("quarantine_overtime", overtime_rejects(wh.overtime_classified)),
        ("quarantine_absence", hr.quarantine(wh.absence_classified, hr.absence_export())),
        ("quarantine_misconduct", hr.quarantine(wh.misconduct_classified, hr.misconduct_export()))])
    counts = [(name, n) for written in (dims_written, facts_written, quarantines) for name, (_, n) in written.items()]
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")
