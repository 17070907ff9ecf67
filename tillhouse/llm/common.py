"""Helpers shared by the text operators: tables in the shared folder, row keys, running
totals over hash buckets and distributed connected components."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table `name` of a folder of Parquet extracts."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: the cluster's `spark.checkpoint.dir`.

    Where it is unset, a temporary folder serves sessions whose executors run
    inside this machine's process; a cluster must name one.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared is None:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor reaches")
        shared = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(shared)
    return shared.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """`df` computed once, written as a new Parquet table in the shared folder and read back.

    This cuts the lineage, survives lost executors and gives later joins the
    table's real size to plan with.  The shuffle files behind the table are
    dropped once it is written.
    """
    spark, drop_shuffles = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    path = f"{shared_folder(spark)}/tables/{uuid.uuid4().hex}"
    before = spark.conf.get(drop_shuffles, "false")
    spark.conf.set(drop_shuffles, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(drop_shuffles, before)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def without_collector() -> Iterator[None]:
    """No garbage collection meanwhile: it would walk large caches, which hold no cycles, again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.enable()


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, UPPER, LOWER)


def text_key(text: Column) -> Column:
    """64-bit hash that tells rows with one id but different texts apart."""
    return F.xxhash64(text)


def with_offsets(df: DataFrame, group: str, order: list[str], amount: str, into: str,
                 slices: int = 4096, ties_together: bool = True) -> DataFrame:
    """Add `into`: the sum of `amount` over the rows of the same `group` up to each row.

    `order[0]` must be a long spread evenly over its whole range, such as a
    hash.  Its range is cut into `slices`; a row's total is the sum of the
    slices before its own plus a running sum inside its slice, so no group is
    ever sorted in one task.  Rows equal in all of `order` count together, or
    one after the other without `ties_together`.
    """
    cut = F.floor((F.col(order[0]) / F.lit(2.0 ** 64) + 0.5) * slices).cast("int")
    cut = F.least(cut, F.lit(slices - 1))
    sliced = df.withColumn("_slice", cut)
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(F.col(group).alias("_group"), F.col("_slice").alias("_part"))
              .agg(F.sum(amount).alias("_sum"))
              .withColumn("_start", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum"))
    inside = Window.partitionBy(group, "_slice").orderBy(*order)
    inside = (inside.rangeBetween if ties_together else inside.rowsBetween)(Window.unboundedPreceding, Window.currentRow)
    return (sliced.withColumn("_inside", F.sum(amount).over(inside))
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_slice") == F.col("_part")))
            .withColumn(into, F.col("_start") + F.col("_inside"))
            .drop("_slice", "_part", "_group", "_start", "_inside"))


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph given by links between longs.

    Returns (node, root) for every node that has a link to another node; nodes
    of one component share a root, which is one of them.  Each round every
    node joins the first of itself and its neighbours, and the links are drawn
    anew between the groups, so the graph shrinks by a constant share a round.
    "First" is the smallest value in even rounds, which folds a star around its
    smallest node at once, and a fresh random order in odd rounds, which
    keeps long chains from folding one node at a time.
    """
    left = stored(links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
                        .where("a < b").distinct())
    steps = []
    while not left.isEmpty():
        rank = F.col("v") if len(steps) % 2 == 0 else F.xxhash64("v", F.lit(len(steps)))
        both = F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                                 F.struct(F.col("b").alias("u"), F.col("a").alias("v")),
                                 F.struct(F.col("a").alias("u"), F.col("a").alias("v")),
                                 F.struct(F.col("b").alias("u"), F.col("b").alias("v"))))
        step = stored(left.select(both.alias("e")).select("e.*")
                            .groupBy("u").agg(F.min(F.struct(rank.alias("r"), F.col("v"))).alias("m"))
                            .select(F.col("u").alias("node"), F.col("m.v").alias("root")))
        steps.append(step)
        ends = [step.select(F.col("node").alias(x), F.col("root").alias(f"{x}_root")) for x in "ab"]
        left = stored(left.join(ends[0], "a").join(ends[1], "b")
                            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
                            .where("a < b").distinct())
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps.pop()
    while steps:
        later = found.select(F.col("node").alias("root"), F.col("root").alias("_last"))
        found = steps.pop().join(later, "root", "left").select("node", F.coalesce("_last", "root").alias("root"))
    return stored(found)


def merge_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Join the groups of positions `i[k]` and `j[k]`; a group's label is its first position."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, shorter := labels[labels]):
            labels = shorter
    return labels


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches that are sorted by their first `keys` integer columns so that no group is cut.

    Yields tables of whole groups with the positions where groups start, and
    the length as last position.
    """
    def starts(table: pa.Table) -> np.ndarray:
        new = np.zeros(len(table), bool)
        new[:1] = True
        for k in range(keys):
            column = table.column(k).to_numpy()
            new[1:] |= column[1:] != column[:-1]
        return np.flatnonzero(new)

    held: list[pa.Table] = []
    for batch in batches:
        table = pa.table(batch)
        if not len(table):
            continue
        joint = pa.concat_tables([held[-1].slice(len(held[-1]) - 1), table]) if held else table
        cut = int(starts(joint)[-1]) - (1 if held else 0)  # -1 or less: all rows go on with the held group
        if held and cut >= 0 or not held and cut > 0:
            done = pa.concat_tables([*held, table.slice(0, cut)]).combine_chunks()
            yield done, np.r_[starts(done), len(done)]
            held = []
        held.append(table.slice(max(cut, 0)))
    if held:
        done = pa.concat_tables(held).combine_chunks()
        yield done, np.r_[starts(done), len(done)]
