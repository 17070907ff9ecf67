"""Month-end closing: sales as they were known when each month closed.

A month closes at midnight before the fourth day of the next one.  A line that a
register delivers later is booked to the first month still open, so the
figures of a closed month never change.  They are written once, when the
month closes; a run after that computes only what has been booked since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import month_start
from tillhouse.plans.facts import SCAN_KEY, distinct_lines, net_amount
from tillhouse.session import target_dir
from tillhouse.sinks import read_stored, table_exists, write_full
from tillhouse.sources.tables import Sources

DAYS_TO_CLOSE = 3  # of the next month, in which deliveries still count
BOOKED = "store_id BIGINT, booked_month DATE, sale_month DATE, lines BIGINT, units BIGINT, net_sales DECIMAL(28,2)"


def booked_sales(scans: DataFrame, after: dt.date | None = None) -> DataFrame:
    """Lines, units and net sales per store, month they are booked to and month of sale.

    With `after`, only what is booked to later months: the scan then reads only
    lines sold or delivered since.
    """
    if after is not None:
        opens = (after.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        since = dt.datetime.combine(opens, dt.time())
        scans = scans.where((F.col("scan_ts") >= F.lit(since)) | (F.col("exported_at") >= F.lit(since + dt.timedelta(days=DAYS_TO_CLOSE))))
    lines = distinct_lines(scans, SCAN_KEY, ["store_id", "scan_ts", "exported_at", "quantity", "gross_amount", "discount_rate"])
    open_month = month_start(F.date_sub(F.to_date("exported_at"), DAYS_TO_CLOSE))
    sale_month = month_start(F.to_date("scan_ts"))
    return (lines.groupBy("store_id", F.greatest(sale_month, open_month).alias("booked_month"), sale_month.alias("sale_month"))
            .agg(F.count("*").alias("lines"), F.sum(F.col("quantity").cast("bigint")).alias("units"),
                 F.sum(net_amount()).cast("decimal(28,2)").alias("net_sales")))


class ClosedBooks:
    """The figures of closed months, stored by month, and a record of the last one closed."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.record = spark, path, f"{path}__closed_through"

    def closed_through(self) -> dt.date | None:
        return self.spark.read.parquet(self.record).first()[0] if table_exists(self.spark, self.record) else None

    def figures(self) -> DataFrame:
        """Only months on record: those of a run that stopped while writing are written again."""
        through = self.closed_through()
        if through is None:
            return self.spark.createDataFrame([], BOOKED)
        return read_stored(self.spark, self.path, BOOKED).where(F.col("booked_month") <= F.lit(through))

    def close(self, scans: DataFrame) -> None:
        """Write the months that have closed by the latest delivery in `scans` and are not on record yet."""
        latest = scans.agg(F.max("exported_at")).first()[0]
        if latest is None:
            return
        last = ((latest - dt.timedelta(days=DAYS_TO_CLOSE)).date().replace(day=1) - dt.timedelta(days=1)).replace(day=1)
        through = self.closed_through()
        if through is not None and last <= through:
            return
        new = booked_sales(scans, through).where(F.col("booked_month") <= F.lit(last))
        if through is not None:
            new = new.where(F.col("booked_month") > F.lit(through))
        (new.repartition("booked_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("booked_month").parquet(self.path))
        write_full(self.spark.createDataFrame([(last,)], "closed_through date"), self.record)


def close_months(books: ClosedBooks, scans: DataFrame) -> DataFrame:
    """Close what is due, then return the closed months as stored and the open ones as known now."""
    books.close(scans)
    through = books.closed_through()
    still_open = booked_sales(scans, through)
    if through is not None:
        still_open = still_open.where(F.col("booked_month") > F.lit(through))
    columns = ["store_id", "booked_month", "sale_month", "lines", "units", "net_sales"]
    return books.figures().select(*columns).unionByName(still_open.select(*columns))


def month_end_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each store's sales by the month they are booked to; closed months stay as they were written."""
    return close_months(ClosedBooks(spark, target_dir(spark, source_dir, "closed_months")), Sources(spark, source_dir).pos_scans)
