"""One job's view of the warehouse: sources plus the dimensions and facts
derived from them, each planned once per job and shared by its steps."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.keys import UNKNOWN_KEY
from tillhouse.operators.history import latest_values
from tillhouse.operators.spine import date_bounds
from tillhouse.plans import dims, facts, hr
from tillhouse.plans.stored import fresh_stored_sales
from tillhouse.sources.tables import Sources


class Warehouse:
    """Lazily planned dimensions and facts over one source folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self.src = Sources(spark, source_dir)

    # Dimensions -----------------------------------------------------------
    @cached_property
    def products(self) -> DataFrame:
        """Product history with the unknown member."""
        return dims.product_history(self.src.product_changes)

    @cached_property
    def product_versions(self) -> DataFrame:
        return self.products.filter(F.col("product_id") != UNKNOWN_KEY)

    @cached_property
    def vendors(self) -> DataFrame:
        return dims.vendor_history(self.src.vendor_changes)

    @cached_property
    def vendor_versions(self) -> DataFrame:
        return self.vendors.filter(F.col("vendor_id") != UNKNOWN_KEY)

    @cached_property
    def staff(self) -> DataFrame:
        return dims.staff_history(self.src.staff_changes)

    @cached_property
    def staff_versions(self) -> DataFrame:
        return self.staff.filter(F.col("employee_id") != UNKNOWN_KEY)

    @cached_property
    def devices(self) -> DataFrame:
        return dims.device_history(self.src.device_changes)

    @cached_property
    def device_versions(self) -> DataFrame:
        return self.devices.filter(F.col("channel_id") != UNKNOWN_KEY)

    @cached_property
    def product_departments(self) -> DataFrame:
        """product_id -> department_id of the product's latest row."""
        return latest_values(self.src.product_changes, "product_id", ["department_id"])

    @cached_property
    def sales_range(self) -> tuple:
        """Earliest and latest sale date.  Every distinct scan line is a fact
        row, so the range comes from the scan dates alone: a pruned scan of
        one column instead of the keyed fact."""
        return date_bounds(self.src.pos_scans, F.to_date("scan_ts"))

    @cached_property
    def order_range(self) -> tuple:
        return date_bounds(self.src.purchase_lines, F.col("order_date"))

    # Facts ----------------------------------------------------------------
    @cached_property
    def sales(self) -> DataFrame:
        """The sales fact: the stored one when it was committed from these
        extracts, else derived from them."""
        stored = fresh_stored_sales(self.spark, self.source_dir)
        if stored is not None:
            return stored.select(*facts.SALES_COLUMNS)
        return facts.sales_fact(self.src.pos_scans, self.src.product_changes, self.src.promotions,
                                self.product_versions)

    @cached_property
    def purchases(self) -> DataFrame:
        return facts.purchase_fact(self.src.purchase_lines, self.src.vendor_changes,
                                   self.vendor_versions)

    @cached_property
    def overtime_classified(self) -> DataFrame:
        return facts.classify_overtime(self.src.overtime_rows, self.src.staff_changes)

    @cached_property
    def overtime(self) -> DataFrame:
        return facts.overtime_fact(self.src.overtime_rows, self.src.staff_changes,
                                   self.overtime_classified)

    @cached_property
    def absence_classified(self) -> DataFrame:
        return hr.classify(self.src.absence_rows, self.src.staff_changes, hr.absence_export())

    @cached_property
    def absence(self) -> DataFrame:
        return hr.loaded_fact(self.absence_classified, self.src.staff_changes, hr.absence_export())

    @cached_property
    def misconduct_classified(self) -> DataFrame:
        return hr.classify(self.src.misconduct_rows, self.src.staff_changes, hr.misconduct_export())

    @cached_property
    def misconduct(self) -> DataFrame:
        """The misconduct fact without its notes, which reports don't need."""
        return hr.loaded_fact(self.misconduct_classified, self.src.staff_changes,
                              hr.misconduct_export())

    @cached_property
    def misconduct_with_notes(self) -> DataFrame:
        return hr.with_notes(self.misconduct, self.src.misconduct_rows)
