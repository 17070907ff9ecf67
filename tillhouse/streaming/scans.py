"""Scan lines as a stream: exactly-once ingest into the sales fact and hourly
store sales with a 48-hour lateness allowance.

Registers deliver scan lines as files landing in a folder, oldest first.  The
file source takes them in arrival order; progress lives in the checkpoint
folder, so a stopped query resumes with the first unprocessed file, and the
file sink commits each micro-batch once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans import dims
from tillhouse.plans.facts import SALES_COLUMNS, key_sales, net_amount, resolve_scans
from tillhouse.sinks import read_stored
from tillhouse.sources.tables import SCHEMAS

LATENESS = "48 hours"
LATENESS_US = 48 * 3600 * 1_000_000

STORED = (
    "transaction_id BIGINT, line_no INT, sale_date DATE, minute_of_day INT, store_id BIGINT, "
    "channel_id BIGINT, employee_id BIGINT, product_id BIGINT, product_version_key BIGINT, "
    "promotion_id BIGINT, quantity INT, gross_amount DECIMAL(18,2), discount_amount DECIMAL(18,2), "
    "net_amount DECIMAL(18,2), sale_month DATE")


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider:
    de-duplication state grows with every key seen and belongs on disk."""
    current = spark.conf.get(STATE_PROVIDER, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(STATE_PROVIDER, ROCKSDB)


def scan_stream(spark: SparkSession, landing: str, files_per_batch: int = 64) -> DataFrame:
    """Scan lines of the files landing in `landing`, with the declared schema."""
    use_rocksdb_state(spark)
    return (spark.readStream.schema(SCHEMAS["pos_scans"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def keyed_stream(stream: DataFrame, product_changes: DataFrame, promotions: DataFrame) -> DataFrame:
    """Stream of keyed sales lines (master data joined as it stands)."""
    versions = dims.product_history(product_changes, with_unknown=False)
    return key_sales(resolve_scans(stream, product_changes), product_changes, promotions, versions)


def ingest_scans(spark: SparkSession, landing: str, product_changes: DataFrame, promotions: DataFrame,
                 target: str, checkpoint: str, files_per_batch: int = 64) -> DataFrame:
    """Append every landed scan line to the sales fact at `target` exactly once.

    A line whose (transaction_id, line_no) was stored before, however long ago,
    is dropped by the streaming de-duplication, whose key state is kept in the
    checkpoint; runs until the landed files are processed, and may be rerun
    after more files land or after a stop.
    """
    lines = scan_stream(spark, landing, files_per_batch).dropDuplicates(["transaction_id", "line_no"])
    fact = keyed_stream(lines, product_changes, promotions).withColumn("sale_month", F.trunc("sale_date", "month"))
    query = (fact.writeStream.format("parquet").option("path", target)
             .option("checkpointLocation", checkpoint).partitionBy("sale_month")
             .outputMode("append").trigger(availableNow=True).start())
    query.awaitTermination()
    return read_stored(spark, target, STORED).select(*SALES_COLUMNS)


def _delay_us():
    return F.expr("timestampdiff(MICROSECOND, scan_ts, exported_at)")


_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_clock_instant(col: str):
    """A store-local wall-clock time as the instant with the same reading in
    UTC, so event-time windows fall on the store's clock hours whatever the
    session time zone."""
    return F.timestamp_micros(F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, {col})"))


def wall_clock(col):
    """Back from an instant to the store-local wall-clock reading."""
    return F.expr(f"timestampadd(MICROSECOND, unix_micros({col}), {_EPOCH})")


def priced_lines(lines: DataFrame) -> DataFrame:
    """The columns hourly sales need: store, transaction, times, units and net amount."""
    return lines.select("store_id", "transaction_id", "line_no", wall_clock_instant("scan_ts").alias("event_ts"),
                        "scan_ts", "exported_at", "quantity", net_amount().alias("net_amount"))


def hourly(lines: DataFrame) -> DataFrame:
    """Per store and clock hour: units, net sales and distinct transactions.

    Lines first combine per (store, hour, transaction), then per (store, hour);
    both steps are time-window aggregations on scan_ts, so on a stream each
    window is emitted once the watermark has passed it.  A transaction gathers its
    lines as a set, in which copies of a line are one, so a stream keeps one
    entry of state per open transaction and none per line.
    """
    line = F.struct("line_no", "event_ts", F.col("quantity").cast("bigint").alias("quantity"), "net_amount")

    def total(column: str, kind: str) -> Column:
        """Sum over a transaction's lines, leaving out nulls."""
        return F.aggregate("lines", F.lit(None).cast(kind), lambda n, x: F.coalesce(n + x[column], n, x[column]).cast(kind))

    per_tx = (lines.groupBy("store_id", F.window("event_ts", "1 hour").alias("w"), "transaction_id")
              .agg(F.collect_set(line).alias("lines"))
              .select("store_id", "w", total("quantity", "bigint").alias("units"), total("net_amount", "decimal(28,2)").alias("net")))
    return (per_tx.groupBy("store_id", F.window("w", "1 hour").alias("hour"))
            .agg(F.sum("units").alias("units"), F.sum("net").cast("decimal(28,2)").alias("net_sales"),
                 F.count("*").alias("transactions"))
            .select("store_id", wall_clock("hour.start").alias("window_start"),
                    wall_clock("hour.end").alias("window_end"), "units", "net_sales", "transactions"))


HOURLY_STORED = ("store_id BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, units BIGINT, "
                 "net_sales DECIMAL(28,2), transactions BIGINT")
LATE_STORED = "store_id BIGINT, transaction_id BIGINT, line_no INT"


def hourly_store_sales(spark: SparkSession, landing: str, target: str, checkpoint: str,
                       files_per_batch: int = 64, close_open_windows: bool = True) -> DataFrame:
    """Hourly sales per store from the scan stream; too-late lines go to a side table.

    A line counts when it is delivered at most 48 hours after its scan.  The
    stream is read in delivery order, so the watermark (latest scan_ts less 48
    hours) never passes an accepted line, and a window closes only when no
    accepted line can still reach it.  Copies of a line share its scan_ts, so
    they meet in one window and count once there.
    Lines beyond the allowance are stored, once each, in `<target>/too_late`.
    With `close_open_windows` (a bounded input that has ended) the windows
    still open are closed from the tail of the landed lines, as a final
    watermark would; a continuously running stream leaves them to the next run.
    """
    raw = priced_lines(scan_stream(spark, landing, files_per_batch))
    closed_path, late_path = f"{target}/closed", f"{target}/too_late"
    accepted = raw.filter(_delay_us() <= F.lit(LATENESS_US)).withWatermark("event_ts", LATENESS)
    q1 = (hourly(accepted).writeStream.format("parquet").option("path", closed_path)
          .option("checkpointLocation", f"{checkpoint}/closed").outputMode("append")
          .trigger(availableNow=True).start())
    late = (raw.filter(_delay_us() > F.lit(LATENESS_US)).select("store_id", "transaction_id", "line_no")
            .dropDuplicates(["transaction_id", "line_no"]))
    q2 = (late.writeStream.format("parquet").option("path", late_path)
          .option("checkpointLocation", f"{checkpoint}/too_late").outputMode("append")
          .trigger(availableNow=True).start())
    q1.awaitTermination()
    q2.awaitTermination()
    closed = read_stored(spark, closed_path, HOURLY_STORED)
    if not close_open_windows:
        return closed
    # The watermark evicts every store's windows ending at or before it, so a
    # window still open ends after the latest closed one and holds only lines
    # scanned from that end on: the flush reads just that tail of the input.
    last_end = closed.agg(F.max("window_end")).first()[0]
    landed = spark.read.schema(SCHEMAS["pos_scans"]).parquet(landing)
    if last_end is not None:
        landed = landed.filter(F.col("scan_ts") >= F.lit(last_end.isoformat()).cast("timestamp_ntz"))
    tail = priced_lines(landed).filter(_delay_us() <= F.lit(LATENESS_US))
    still_open = hourly(tail).join(closed.select("store_id", "window_start"), ["store_id", "window_start"], "left_anti")
    flushed_path = f"{target}/flushed"
    still_open.write.mode("overwrite").parquet(flushed_path)
    return closed.unionByName(read_stored(spark, flushed_path, HOURLY_STORED))


def too_late_by_store(spark: SparkSession, target: str) -> DataFrame:
    """Lines delivered beyond the allowance, per store."""
    return (read_stored(spark, f"{target}/too_late", LATE_STORED)
            .groupBy("store_id").agg(F.count("*").alias("too_late_lines")))
