"""Dimension builds: versioned master data and the fixed dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import DAY_PARTS, day_part, iso_weekday
from tillhouse.functions.keys import NO_PROMOTION, UNKNOWN_KEY, yyyymmdd
from tillhouse.operators.history import build_history

PRODUCT_COLUMNS = ["product_version_key", "product_id", "version_no", "valid_from", "valid_to",
                   "is_current", "brand", "product_name", "barcode", "department_id",
                   "department_name", "list_price"]
VENDOR_COLUMNS = ["vendor_version_key", "vendor_id", "version_no", "valid_from", "valid_to",
                  "is_current", "vendor_name", "state_code", "is_certified", "contact_email"]
STAFF_COLUMNS = ["staff_version_key", "employee_id", "version_no", "valid_from", "valid_to",
                 "is_current", "marital_status", "employee_name", "home_store_id", "hire_date"]
DEVICE_COLUMNS = ["channel_version_key", "channel_id", "version_no", "valid_from", "valid_to",
                  "is_current", "device_serial", "store_id", "device_model"]


def product_history(product_changes: DataFrame, with_unknown: bool = True) -> DataFrame:
    """Brand and name history of every product; other attributes from its latest row."""
    return build_history(
        product_changes, "product_id", "product_version_key",
        tracked=["brand", "product_name"],
        untracked=["barcode", "department_id", "department_name", "list_price"],
        columns=PRODUCT_COLUMNS,
        unknown={"product_name": "Unknown"} if with_unknown else None)


def vendor_history(vendor_changes: DataFrame, with_unknown: bool = True) -> DataFrame:
    """Name, state and certification history of every vendor."""
    return build_history(
        vendor_changes, "vendor_id", "vendor_version_key",
        tracked=["vendor_name", "state_code", "is_certified"],
        untracked=["contact_email"],
        columns=VENDOR_COLUMNS,
        unknown={"vendor_name": "Unknown"} if with_unknown else None)


def staff_history(staff_changes: DataFrame, with_unknown: bool = True) -> DataFrame:
    """Marital status history of every employee (null is a status of its own)."""
    return build_history(
        staff_changes, "employee_id", "staff_version_key",
        tracked=["marital_status"],
        untracked=["employee_name", "home_store_id", "hire_date"],
        columns=STAFF_COLUMNS,
        unknown={"employee_name": "Unknown"} if with_unknown else None)


def device_history(device_changes: DataFrame, with_unknown: bool = True) -> DataFrame:
    """History of the devices installed on each checkout channel."""
    return build_history(
        device_changes, "channel_id", "channel_version_key",
        tracked=["device_serial"],
        untracked=["store_id", "device_model"],
        columns=DEVICE_COLUMNS,
        unknown={} if with_unknown else None)


def store_dim(stores: DataFrame) -> DataFrame:
    """Stores with their state, plus the unknown store -1."""
    cols = ["store_id", "store_name", "state_code", "state_name", "opened_date",
            "checkout_lanes", "open_24h"]
    base = stores.dropDuplicates(["store_id"]).select(*cols)
    unknown = base.sparkSession.range(1).select(*[
        (F.lit(UNKNOWN_KEY) if f.name == "store_id" else
         F.lit("Unknown") if f.name == "store_name" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in base.schema.fields])
    return base.unionByName(unknown)


def promotion_dim(promotions: DataFrame) -> DataFrame:
    """Promotions with their length in days, plus the member -2 for no promotion."""
    base = promotions.dropDuplicates(["promotion_id"]).select(
        "promotion_id", "promotion_code", "product_id", "promotion_type", "start_date", "end_date",
        F.datediff("end_date", "start_date").cast("int").alias("days"), "discount_rate")
    none = base.sparkSession.range(1).select(*[
        (F.lit(NO_PROMOTION) if f.name == "promotion_id" else
         F.lit("none") if f.name == "promotion_type" else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in base.schema.fields])
    return base.unionByName(none)


def calendar_range(dates: list[DataFrame]) -> tuple[dt.date, dt.date] | None:
    """January 1 of the earliest year to December 31 of the latest year among
    single-column date frames (nulls ignored)."""
    union = None
    for d in dates:
        one = d.toDF("d")
        union = one if union is None else union.unionByName(one)
    row = union.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if row["lo"] is None:
        return None
    return dt.date(row["lo"].year, 1, 1), dt.date(row["hi"].year, 12, 31)


def date_dim(spark: SparkSession, start: dt.date | None, end: dt.date | None) -> DataFrame:
    """Gap-free calendar of [start, end] with ISO 8601 week fields."""
    schema = ("calendar_date DATE, date_key INT, year INT, quarter INT, month INT, day INT, "
              "iso_year INT, iso_week INT, iso_weekday INT, month_start DATE, is_weekend BOOLEAN")
    if start is None:
        return spark.createDataFrame([], schema)
    days = (spark.range(1)
            .select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY")))
                    .alias("calendar_date")))
    d = F.col("calendar_date")
    wd = iso_weekday(d)
    # The ISO year is the year of the week's Thursday.
    thursday = F.date_add(d, (4 - wd).cast("int"))
    return days.select(
        d, yyyymmdd(d).alias("date_key"), F.year(d).alias("year"), F.quarter(d).alias("quarter"),
        F.month(d).alias("month"), F.dayofmonth(d).alias("day"),
        F.year(thursday).alias("iso_year"), F.weekofyear(d).alias("iso_week"),
        wd.alias("iso_weekday"), F.trunc(d, "month").alias("month_start"),
        (wd >= 6).alias("is_weekend"))


def time_of_day_dim(spark: SparkSession) -> DataFrame:
    """The 1,440 minutes of a day with hour and period of the day."""
    m = F.col("id").cast("int")
    return spark.range(0, 24 * 60).select(
        m.alias("minute_of_day"), (m / 60).cast("int").alias("hour"), (m % 60).alias("minute"),
        day_part((m / 60).cast("int")).alias("day_part"))


def day_part_names() -> list[str]:
    return [name for name, _, _ in DAY_PARTS]


__all__ = ["product_history", "vendor_history", "staff_history", "device_history", "store_dim",
           "promotion_dim", "date_dim", "time_of_day_dim", "calendar_range"]
