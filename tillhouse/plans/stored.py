"""The stored sales fact and when reports may read it instead of the extracts.

Reports need the sales fact; deriving it means removing copies of scan lines,
a shuffle of the whole scan table.  Once the fact is stored, reports read it
instead (month partitions, pruned columns).  A stored fact is used only when
its commit marker names the same fingerprint as the current extracts (files,
sizes, modification times) and the same build version, so a changed extract
or a changed build never serves stale rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import target_dir
from tillhouse.sinks import read_stored, table_exists, write_full
from tillhouse.sources.tables import fingerprint

# Bump when the way the sales fact is built changes.
SALES_BUILD = "1"
SALES_INPUTS = ["pos_scans", "product_changes", "promotions"]
REUSE_CONF = "spark.tillhouse.reuse.stored.facts"
SALES_STORED = (
    "transaction_id BIGINT, line_no INT, sale_date DATE, minute_of_day INT, store_id BIGINT, "
    "channel_id BIGINT, employee_id BIGINT, product_id BIGINT, product_version_key BIGINT, "
    "promotion_id BIGINT, quantity INT, gross_amount DECIMAL(18,2), discount_amount DECIMAL(18,2), "
    "net_amount DECIMAL(18,2), barcode STRING, sale_month DATE")


def sales_path(spark: SparkSession, source_dir: str) -> str:
    return target_dir(spark, source_dir, "fact_sales")


def _marker(path: str) -> str:
    return f"{path}__committed"


def sales_stamp(spark: SparkSession, source_dir: str) -> str:
    return f"{SALES_BUILD}-{fingerprint(spark, source_dir, SALES_INPUTS)}"


def mark_writing(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([("writing",)], "stamp string").write.mode("overwrite").parquet(_marker(path))


def mark_committed(spark: SparkSession, path: str, stamp: str) -> None:
    spark.createDataFrame([(stamp,)], "stamp string").write.mode("overwrite").parquet(_marker(path))


def fresh_stored_sales(spark: SparkSession, source_dir: str) -> DataFrame | None:
    """The stored sales fact if it was committed from the current extracts."""
    if spark.conf.get(REUSE_CONF, "true").lower() != "true":
        return None
    path = sales_path(spark, source_dir)
    if not table_exists(spark, _marker(path)):
        return None
    stamp = spark.read.parquet(_marker(path)).first()
    if stamp is None or stamp["stamp"] != sales_stamp(spark, source_dir):
        return None
    return read_stored(spark, path, SALES_STORED)


def shared_table(spark: SparkSession, source_dir: str, name: str, schema: str, build: Callable[[], DataFrame]) -> DataFrame:
    """A table derived from the sales fact that several reports read.

    It is built and stored when it is missing or its extracts have changed.
    """
    path, stamp = target_dir(spark, source_dir, name), sales_stamp(spark, source_dir)
    committed = spark.read.parquet(_marker(path)).first() if table_exists(spark, _marker(path)) else None
    if committed is None or committed["stamp"] != stamp or spark.conf.get(REUSE_CONF, "true").lower() != "true":
        mark_writing(spark, path)
        write_full(build(), path)
        mark_committed(spark, path, stamp)
    return read_stored(spark, path, schema)
