"""Session defaults and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Defaults that matter at any scale: adaptive execution re-plans joins from the
# sizes it measures, coalesces small shuffle partitions and splits skewed ones.
_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

WAREHOUSE_CONF = "spark.tillhouse.warehouse.dir"


def get_session(app_name: str = "tillhouse", master: str | None = None,
                shuffle_partitions: int | None = None) -> SparkSession:
    """Return the active session, creating one with the package defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the package's SQL defaults on a session someone else created."""
    for key, value in _DEFAULTS.items():
        if key != "spark.sql.session.timeZone":
            spark.conf.set(key, value)


def _checkpoint_dir(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor "
            "can reach before running warehouse jobs on a cluster")
    local = tempfile.mkdtemp(prefix="tillhouse-checkpoints-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write tables: the configured warehouse folder, or
    a `tillhouse` folder inside the cluster's shared checkpoint folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return _checkpoint_dir(spark) + "/tillhouse"


def source_tag(source_dir: str) -> str:
    """Short stable name for a source folder, so reruns on the same sources
    write to the same place and different sources never collide."""
    base = os.path.basename(os.path.normpath(source_dir)) or "sources"
    place = source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:10]
    return f"{base}-{digest}"


def target_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """Stable folder of a stored table built from `source_dir`."""
    return "/".join([work_root(spark), "warehouse", source_tag(source_dir), *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, empty folder name for a run that must start from nothing."""
    return "/".join([work_root(spark), "runs", *parts, uuid.uuid4().hex[:12]])
