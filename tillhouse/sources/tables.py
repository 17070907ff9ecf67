"""Declared schemas of the source extracts and a lazy reader for them.

Extracts are Parquet files named after their table.  They are always read with
the schema below, never inferred, so a changed extract fails loudly instead of
silently retyping a column.
"""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "stores": (
        "store_id BIGINT, store_name STRING, state_code STRING, state_name STRING, "
        "opened_date DATE, checkout_lanes INT, open_24h BOOLEAN"),
    "product_changes": (
        "product_id BIGINT, change_seq INT, effective_date DATE, barcode STRING, "
        "product_name STRING, brand STRING, department_id INT, department_name STRING, "
        "list_price DECIMAL(18,2)"),
    "promotions": (
        "promotion_id BIGINT, promotion_code STRING, product_id BIGINT, promotion_type STRING, "
        "start_date DATE, end_date DATE, discount_rate DECIMAL(4,2)"),
    "device_changes": (
        "channel_id BIGINT, store_id BIGINT, change_seq INT, effective_date DATE, "
        "device_serial STRING, device_model STRING"),
    "staff_changes": (
        "employee_id BIGINT, change_seq INT, effective_date DATE, employee_name STRING, "
        "home_store_id BIGINT, marital_status STRING, hire_date DATE"),
    "vendor_changes": (
        "vendor_id BIGINT, change_seq INT, effective_date DATE, vendor_name STRING, "
        "state_code STRING, is_certified BOOLEAN, contact_email STRING"),
    "pos_scans": (
        "transaction_id BIGINT, line_no INT, store_id BIGINT, channel_id BIGINT, "
        "employee_id BIGINT, scan_ts TIMESTAMP_NTZ, barcode STRING, quantity INT, "
        "unit_price DECIMAL(18,2), gross_amount DECIMAL(18,2), discount_rate DECIMAL(4,2), "
        "exported_at TIMESTAMP_NTZ"),
    "purchase_lines": (
        "order_id BIGINT, line_no INT, store_id BIGINT, vendor_id BIGINT, product_id BIGINT, "
        "order_date DATE, delivery_date DATE, quantity INT, cost_amount DECIMAL(18,2)"),
    "overtime_rows": (
        "workbook STRING, sheet STRING, row_no INT, employee_id BIGINT, work_date DATE, "
        "hours DOUBLE, approved_by STRING"),
    "absence_rows": (
        "source_file STRING, line_no INT, employee_id STRING, absence_date STRING, "
        "hours STRING, category STRING"),
    "misconduct_rows": (
        "source_file STRING, line_no INT, employee_id STRING, incident_date STRING, "
        "misconduct_type STRING, decision STRING, notes STRING"),
    "loyalty_swipes": "transaction_id BIGINT, customer_id BIGINT, swiped_at TIMESTAMP_NTZ",
    "delivery_promises": (
        "order_id BIGINT, line_no INT, confirm_seq INT, confirmed_date DATE, promised_date DATE"),
}

# Extracts that only reports read; all others feed the warehouse.
REPORT_EXTRACTS = ["loyalty_swipes", "delivery_promises"]

# Natural key of each extract: rows repeating it are copies of one record.
NATURAL_KEYS: dict[str, list[str]] = {
    "stores": ["store_id"],
    "product_changes": ["product_id", "change_seq"],
    "promotions": ["promotion_id"],
    "device_changes": ["channel_id", "change_seq"],
    "staff_changes": ["employee_id", "change_seq"],
    "vendor_changes": ["vendor_id", "change_seq"],
    "pos_scans": ["transaction_id", "line_no"],
    "purchase_lines": ["order_id", "line_no"],
    "overtime_rows": ["workbook", "sheet", "row_no"],
    "absence_rows": ["source_file", "line_no"],
    "misconduct_rows": ["source_file", "line_no"],
    "loyalty_swipes": ["transaction_id"],
    "delivery_promises": ["order_id", "line_no", "confirm_seq"],
}


def fingerprint(spark: SparkSession, folder: str, names: list[str]) -> str:
    """Short digest of the files behind the named extracts (path, size and
    modification time, from a file listing; no data is read)."""
    paths = [f"{folder.rstrip('/')}/{n}.parquet" for n in names]
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select("path", "length", "modificationTime").collect())
    digest = hashlib.sha1()
    for row in sorted(files, key=lambda r: r["path"]):
        digest.update(f"{row['path']}|{row['length']}|{row['modificationTime']}\n".encode())
    return digest.hexdigest()[:16]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one extract `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """The extracts of one source folder, each read lazily once per instance.

    Reading is only a plan; Spark scans a file when an action needs it and then
    only the columns and row groups the plan asks for.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def stores(self) -> DataFrame:
        return self.table("stores")

    @cached_property
    def product_changes(self) -> DataFrame:
        return self.table("product_changes")

    @cached_property
    def promotions(self) -> DataFrame:
        return self.table("promotions")

    @cached_property
    def device_changes(self) -> DataFrame:
        return self.table("device_changes")

    @cached_property
    def staff_changes(self) -> DataFrame:
        return self.table("staff_changes")

    @cached_property
    def vendor_changes(self) -> DataFrame:
        return self.table("vendor_changes")

    @cached_property
    def pos_scans(self) -> DataFrame:
        return self.table("pos_scans")

    @cached_property
    def purchase_lines(self) -> DataFrame:
        return self.table("purchase_lines")

    @cached_property
    def overtime_rows(self) -> DataFrame:
        return self.table("overtime_rows")

    @cached_property
    def absence_rows(self) -> DataFrame:
        return self.table("absence_rows")

    @cached_property
    def misconduct_rows(self) -> DataFrame:
        return self.table("misconduct_rows")

    @cached_property
    def loyalty_swipes(self) -> DataFrame:
        return self.table("loyalty_swipes")

    @cached_property
    def delivery_promises(self) -> DataFrame:
        return self.table("delivery_promises")
