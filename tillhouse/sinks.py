"""Writing warehouse tables: full loads, and rewrites of only the partitions a
batch touches.

Parquet has no MERGE, so a partial update combines the touched partitions'
new contents in a staging folder first and then replaces exactly those
partitions with a dynamic partition overwrite.  Reading a table while
overwriting it would race, hence the staging copy.  A rewrite is not atomic
across partitions: a stop while partitions are being replaced can leave some of
them missing.  A marker beside the table says so, and the next job calls
`finish_rewrites` to publish the staged copy again before it reads the table.
One writer per table is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.session import fresh_dir

# Rows per written file; large partitions split into files of about this many rows.
MAX_RECORDS_PER_FILE = 5_000_000


def write_share(spark: SparkSession, columns: Sequence[str]) -> Column:
    """Which of the tasks that write one table partition a row goes to, by a hash of `columns`."""
    shares = max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")) // 24)
    return F.pmod(F.xxhash64(*columns), F.lit(shares))


def spread(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Shuffle rows so each task writes one table partition, split over a
    number of tasks that grows with the session's shuffle partitions.

    Without it every task writes a file into every partition it holds rows
    of (tasks x months files); with it each month is written by about
    shuffle_partitions / 24 tasks, so file counts stay proportional to the
    work and no single task writes a whole month.
    """
    return df.repartition(*[F.col(c) for c in partition_by], write_share(df.sparkSession, df.columns))


def write_full(df: DataFrame, path: str, partition_by: Sequence[str] = (), dealt: bool = False) -> None:
    """Replace the whole table at `path` (all partitions); `dealt` rows are spread over tasks already."""
    if partition_by and not dealt:
        df = spread(df, partition_by)
    w = (df.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE))
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def landed(df: DataFrame) -> DataFrame:
    """`df` computed once, written to a new folder under the warehouse folder and read back, for steps that read it again."""
    path = fresh_dir(df.sparkSession, "landed")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a stored table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def staging_path(target: str) -> str:
    """The table's staging folder, overwritten by each rewrite (one writer per table)."""
    return f"{target.rstrip('/')}__staging"


def _mark_publishing(spark: SparkSession, target: str, unfinished: bool) -> None:
    """Record whether the table's staged copy is being published; a missing marker means it isn't."""
    (spark.range(1, numPartitions=1).select(F.lit(unfinished).alias("unfinished"))
     .write.mode("overwrite").parquet(f"{target.rstrip('/')}__publishing"))


def finish_rewrites(spark: SparkSession, tables: Sequence[tuple[str, StructType | str]],
                    partition_by: Sequence[str]) -> None:
    """Publish the staged copies of those (path, schema) tables whose publishing has begun but not ended.

    Jobs call this before they read a table that they maintain.
    """
    for target, schema in tables:
        marker = f"{target.rstrip('/')}__publishing"
        if not table_exists(spark, marker) or spark.read.parquet(marker).where("unfinished").isEmpty():
            continue
        (read_stored(spark, staging_path(target), schema).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .partitionBy(*partition_by).parquet(target))
        _mark_publishing(spark, target, False)


def publish_staged(spark: SparkSession, tables: Sequence[tuple[str, StructType | str]],
                   partition_by: Sequence[str]) -> None:
    """Replace the partitions present in each table's complete staged copy with that copy."""
    for target, _ in tables:
        _mark_publishing(spark, target, True)
    finish_rewrites(spark, tables, partition_by)


def rewrite_partitions(spark: SparkSession, contents: DataFrame, target: str,
                       partition_by: Sequence[str], schema: StructType | str) -> None:
    """Replace the partitions present in `contents` with `contents`; leave the rest.

    `contents` must hold the complete new rows of every partition it touches.
    """
    spread(contents, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(staging_path(target))
    publish_staged(spark, [(target, schema)], partition_by)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a readable Parquet table is stored at `path`."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True
