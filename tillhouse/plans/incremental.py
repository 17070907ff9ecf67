"""Incremental maintenance of stored tables: change batches folded into
versioned dimensions, untracked attributes upserted, sales lines re-keyed after
back-dated product changes, and scan lines loaded batch by batch.

Stored tables are partitioned (dimensions and their raw change logs by a hash
bucket of the entity id, facts by month) so a batch rewrites only the
partitions it touches.  Every step is idempotent: re-applying a batch, or
rerunning after a stop, converges to the same stored state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from tillhouse.functions.calendar import month_start
from tillhouse.functions.keys import NO_PROMOTION, UNKNOWN_KEY
from tillhouse.operators.history import apply_change_batch
from tillhouse.operators.joins import join_as_of
from tillhouse.plans import dims
from tillhouse.plans.facts import (SALES_COLUMNS, key_sales, product_barcodes, promotion_days,
                                   resolve_scans)
from tillhouse.plans.stored import SALES_STORED
from tillhouse.session import fresh_dir
from tillhouse.sinks import (finish_rewrites, publish_staged, read_stored, rewrite_partitions, staging_path,
                             table_exists, write_full)
from tillhouse.sources.tables import SCHEMAS, Sources

BUCKETS = 64


@dataclass(frozen=True)
class HistoryKind:
    """How one versioned dimension is keyed and rebuilt from its change log."""

    id_col: str
    key_col: str
    natural_key: tuple[str, ...]
    log_schema: str
    rebuild: Callable[[DataFrame, bool], DataFrame]


def staff_kind() -> HistoryKind:
    return HistoryKind("employee_id", "staff_version_key", ("employee_id", "change_seq"),
                       SCHEMAS["staff_changes"], dims.staff_history)


def vendor_kind() -> HistoryKind:
    return HistoryKind("vendor_id", "vendor_version_key", ("vendor_id", "change_seq"),
                       SCHEMAS["vendor_changes"], dims.vendor_history)


def product_kind() -> HistoryKind:
    return HistoryKind("product_id", "product_version_key", ("product_id", "change_seq"),
                       SCHEMAS["product_changes"], dims.product_history)


def _bucket(id_col: str, buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int")


class HistoryStore:
    """A versioned dimension and its raw change log, stored side by side.

    The raw log is kept because history is always derived from it: a row that
    changed nothing may become a change once an earlier row arrives.
    """

    def __init__(self, spark: SparkSession, path: str, kind: HistoryKind, buckets: int = BUCKETS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.kind = kind
        self.buckets = buckets
        self.dim_path = f"{self.path}/dim"
        self.log_path = f"{self.path}/log"

    def _dim_schema(self) -> StructType:
        empty = self.spark.createDataFrame([], self.kind.log_schema)
        return self.kind.rebuild(empty, True).schema.add("bucket", IntegerType())

    def _log_schema(self) -> str:
        return self.kind.log_schema + ", bucket int"

    def initialize(self, log: DataFrame) -> None:
        """Store the full history of `log` (possibly empty) as the starting state."""
        k = self.kind
        log = log.dropDuplicates(list(k.natural_key))
        write_full(log.withColumn("bucket", _bucket(k.id_col, self.buckets)), self.log_path, ["bucket"])
        stored_log = read_stored(self.spark, self.log_path, self._log_schema()).drop("bucket")
        dim = k.rebuild(stored_log, True)
        write_full(dim.withColumn("bucket", _bucket(k.id_col, self.buckets)), self.dim_path, ["bucket"])

    def dimension(self) -> DataFrame:
        return read_stored(self.spark, self.dim_path, self._dim_schema()).drop("bucket")

    def log(self) -> DataFrame:
        return read_stored(self.spark, self.log_path, self._log_schema()).drop("bucket")

    def apply(self, batch: DataFrame) -> None:
        """Fold `batch` in, rewriting only the buckets of the entities it holds."""
        k = self.kind
        tables = [(self.dim_path, self._dim_schema()), (self.log_path, self._log_schema())]
        finish_rewrites(self.spark, tables, ["bucket"])
        batch = batch.withColumn("bucket", _bucket(k.id_col, self.buckets))
        touched = sorted(r["bucket"] for r in batch.select("bucket").distinct().collect())
        if not touched:
            return
        in_touched = F.col("bucket").isin(touched)
        dim_t = read_stored(self.spark, self.dim_path, self._dim_schema()).filter(in_touched)
        log_t = read_stored(self.spark, self.log_path, self._log_schema()).filter(in_touched)
        new_dim, new_log = apply_change_batch(
            dim_t.drop("bucket"), log_t.drop("bucket"), batch.drop("bucket"), k.id_col,
            k.natural_key, lambda lg: k.rebuild(lg, False))
        # Stage both new states before publishing either: the new dimension is
        # derived from the stored log, which the publish step replaces.
        dim_stage, log_stage = staging_path(self.dim_path), staging_path(self.log_path)
        new_dim.withColumn("bucket", _bucket(k.id_col, self.buckets)).write.mode("overwrite") \
            .partitionBy("bucket").parquet(dim_stage)
        new_log.withColumn("bucket", _bucket(k.id_col, self.buckets)).write.mode("overwrite") \
            .partitionBy("bucket").parquet(log_stage)
        publish_staged(self.spark, tables, ["bucket"])


def replay_batches(store: HistoryStore, batches: Sequence[DataFrame],
                   after_each: Callable[[int, DataFrame], None] | None = None) -> DataFrame:
    """Fold batches into the store in order; `after_each(i, dimension)` may
    inspect every intermediate state.  Returns the final dimension."""
    for i, batch in enumerate(batches):
        store.apply(batch)
        if after_each is not None:
            after_each(i, store.dimension())
    return store.dimension()


# Untracked attributes (type 1) ------------------------------------------------

def latest_per_key(rows: DataFrame, key: str, order: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    return (rows.groupBy(key).agg(F.max_by(F.struct(*attrs), F.struct(*order)).alias("_v"))
            .select(key, *[F.col(f"_v.{a}").alias(a) for a in attrs]))


def upsert_members(members: DataFrame, updates: DataFrame, key: str, order: Sequence[str],
                   attrs: Sequence[str]) -> DataFrame:
    """Overwrite attributes of members present in `updates` with their latest
    update and add new members; others are unchanged.  Applying the same
    updates twice gives the same members."""
    latest = latest_per_key(updates, key, order, attrs)
    return members.join(latest.select(key), key, "left_anti").unionByName(latest.select(key, *attrs))


def upsert_stored_members(spark: SparkSession, path: str, updates: DataFrame, key: str,
                          order: Sequence[str], attrs: Sequence[str], buckets: int = BUCKETS) -> DataFrame:
    """Apply `updates` to the member table stored at `path`, rewriting only
    the buckets holding updated members; returns the stored members."""
    schema = updates.select(key, *attrs).schema.add("bucket", IntegerType())
    finish_rewrites(spark, [(path, schema)], ["bucket"])
    stored = spark.read.parquet(path)
    schema = stored.schema
    touched = sorted(r["bucket"] for r in
                     updates.select(_bucket(key, buckets).alias("bucket")).distinct().collect())
    if touched:
        current = stored.filter(F.col("bucket").isin(touched)).drop("bucket")
        merged = upsert_members(current, updates, key, order, attrs)
        rewrite_partitions(spark, merged.withColumn("bucket", _bucket(key, buckets)), path, ["bucket"], schema)
    return read_stored(spark, path, schema).drop("bucket")


def store_members(members: DataFrame, path: str, key: str, buckets: int = BUCKETS) -> None:
    write_full(members.withColumn("bucket", _bucket(key, buckets)), path, ["bucket"])


# Sales fact maintenance -------------------------------------------------------

def keyed_sales(scans: DataFrame, product_changes: DataFrame, promotions: DataFrame,
                versions: DataFrame) -> DataFrame:
    """Scan lines keyed for storage: fact columns, bar code and sale month."""
    lines = resolve_scans(scans, product_changes)
    keyed = key_sales(lines, product_changes, promotions, versions, keep=("barcode",))
    return keyed.withColumn("sale_month", month_start("sale_date"))


def rekey_sales(spark: SparkSession, fact_path: str, products: HistoryStore, batch: DataFrame,
                promotions: DataFrame) -> None:
    """Fold back-dated product changes into the product history and re-key the
    stored sales lines they affect.

    Affected lines are those of a product in the batch or carrying a bar code
    the batch mentions (a new bar code row can move lines between products).
    Only the months holding affected lines are rewritten.
    """
    finish_rewrites(spark, [(fact_path, SALES_STORED)], ["sale_month"])
    products.apply(batch)
    log = products.log()
    versions = products.dimension().filter(F.col("product_id") != UNKNOWN_KEY)
    touched_products = batch.select("product_id").distinct().withColumn("_p", F.lit(True))
    touched_codes = batch.select("barcode").distinct().withColumn("_b", F.lit(True))
    fact = read_stored(spark, fact_path, SALES_STORED)
    marked = (fact.join(touched_products, "product_id", "left").join(touched_codes, "barcode", "left")
              .withColumn("_hit", F.coalesce(F.col("_p") | F.col("_b"), F.lit(False))).drop("_p", "_b"))
    months = sorted(r["sale_month"] for r in marked.filter("_hit").select("sale_month").distinct().collect())
    if not months:
        return
    # Lines that are not affected pass through with null look-up keys, so the months
    # are read and dealt out once.  Amounts do not depend on the product: only the keys are recomputed.
    barcodes = product_barcodes(log).select("barcode", F.col("product_id").alias("_found"))
    lines = (marked.filter(F.col("sale_month").isin(months)).join(barcodes, "barcode", "left")
             .withColumn("_product", F.when(F.col("_hit"), F.coalesce("_found", F.lit(UNKNOWN_KEY).cast("bigint")))))
    versions = versions.withColumnRenamed("product_version_key", "_version")
    promo = (promotion_days(promotions).select(
        F.col("product_id").alias("_product"), F.col("day").alias("sale_date"), F.col("promotion_id").alias("_promotion")))
    found = join_as_of(lines, versions, "_product", "product_id", "sale_date", ["_version"]).join(promo, ["_product", "sale_date"], "left")
    new = {"product_id": F.col("_product"),
           "product_version_key": F.coalesce("_version", F.lit(UNKNOWN_KEY).cast("bigint")),
           "promotion_id": F.coalesce("_promotion", F.lit(NO_PROMOTION).cast("bigint"))}
    rekeyed = found.select(*[F.when(F.col("_hit"), new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in fact.columns])
    rewrite_partitions(spark, rekeyed, fact_path, ["sale_month"], SALES_STORED)


def scan_batches(scans: DataFrame) -> DataFrame:
    """Scan lines with their delivery batch: the calendar day of exported_at."""
    return scans.withColumn("batch_date", F.to_date("exported_at"))


def apply_scan_batches(spark: SparkSession, scans: DataFrame, product_changes: DataFrame,
                       promotions: DataFrame, target: str, batches_per_commit: int = 31,
                       max_batches: int | None = None) -> int:
    """Apply pending delivery batches, in date order, to the stored sales fact.

    A batch holds the lines exported on one day; the fact is partitioned by
    sale month.  Lines not stored yet are appended to the month of their sale
    date, never disturbing other rows.  A line stored before (delivered again,
    or left by an interrupted commit) replaces its earlier copy: only the months
    holding such lines are rewritten, found by reading the key columns of the
    months the batch touches.  Copies of a line share its sale date.

    Consecutive pending batches may be committed together: within a commit a
    later batch's copy of a line wins, which leaves exactly the state applying
    them one at a time would.  Each applied batch is recorded after its rows
    are written, so a stop at any point resumes from the first unrecorded
    batch, and re-applying a batch changes nothing.

    Returns the number of batches applied by this call.
    """
    fact_path = f"{target.rstrip('/')}/fact"
    log_path = f"{target.rstrip('/')}/applied_batches"
    finish_rewrites(spark, [(fact_path, SALES_STORED)], ["sale_month"])
    applied = (spark.read.schema("batch_date DATE").parquet(log_path)
               if table_exists(spark, log_path) else spark.createDataFrame([], "batch_date DATE"))
    lines = scan_batches(scans)
    pending_rows = (lines.select("batch_date").distinct().join(applied, "batch_date", "left_anti")
                    .orderBy("batch_date").collect())
    pending = [r["batch_date"] for r in pending_rows]
    if max_batches is not None:
        pending = pending[:max_batches]
    versions = dims.product_history(product_changes, with_unknown=False)
    key = ["transaction_id", "line_no"]
    payload = [c for c in scans.columns if c not in key]
    done = 0
    for start in range(0, len(pending), batches_per_commit):
        chunk = pending[start:start + batches_per_commit]
        first, after = (F.lit(str(day)).cast("timestamp_ntz") for day in (min(chunk), max(chunk) + dt.timedelta(days=1)))
        batch = lines.filter((F.col("exported_at") >= first) & (F.col("exported_at") < after) & F.col("batch_date").isin(chunk))
        latest = (batch.groupBy(*key).agg(F.max_by(F.struct(*payload), "batch_date").alias("_l"))
                  .select(*key, "_l.*"))
        staged = staging_path(fact_path) + "_batch"
        keyed_sales(latest, product_changes, promotions, versions).write.mode("overwrite").parquet(staged)
        rows = read_stored(spark, staged, SALES_STORED)
        replaced: list = []
        if table_exists(spark, fact_path):
            months = [r["sale_month"] for r in rows.select("sale_month").distinct().collect()]
            stored_keys = (read_stored(spark, fact_path, SALES_STORED).filter(F.col("sale_month").isin(months))
                           .select(*key, "sale_month"))
            replaced = sorted(r["sale_month"] for r in
                              stored_keys.join(rows.select(*key), key, "left_semi").select("sale_month")
                              .distinct().collect())
        if replaced:
            in_replaced = F.col("sale_month").isin(replaced)
            kept = (read_stored(spark, fact_path, SALES_STORED).filter(in_replaced)
                    .join(rows.select(*key), key, "left_anti"))
            rewrite_partitions(spark, kept.unionByName(rows.filter(in_replaced)), fact_path, ["sale_month"],
                               SALES_STORED)
            rows = rows.filter(~in_replaced)
        rows.write.mode("append").partitionBy("sale_month").parquet(fact_path)
        spark.createDataFrame([(d,) for d in chunk], "batch_date DATE").write.mode("append").parquet(log_path)
        done += len(chunk)
    return done


def stored_sales_fact(spark: SparkSession, target: str) -> DataFrame:
    return read_stored(spark, f"{target.rstrip('/')}/fact", SALES_STORED).select(*SALES_COLUMNS)



def incremental_scan_load(spark: SparkSession, source_dir: str, batches_per_commit: int = 92) -> DataFrame:
    """Load scan lines day batch by day batch into a new stored sales fact and
    return it; equals a full load of the same lines."""
    src = Sources(spark, source_dir)
    target = fresh_dir(spark, "incremental_scan_load")
    apply_scan_batches(spark, src.pos_scans, src.product_changes, src.promotions, target,
                       batches_per_commit=batches_per_commit)
    return stored_sales_fact(spark, target)
