"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.common import WORD, read_table, stored, text_key, with_offsets


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _draw(id_col: str, text_col: str, seed: int) -> Column:
    """A row's place in the shuffled order of its source: the same in every run."""
    return F.xxhash64(F.lit(seed), F.col(id_col), text_key(F.col(text_col)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, repeats: int) -> DataFrame:
    """(source, source_size, target) of every source of `sizes` (source, size).

    Sources in code point order, null last, take `weights` in turn and split
    `share` times the total size by them.  No target exceeds `repeats` times
    its source's size; what a full source leaves goes to the others by weight.
    The table has one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    total = Window.partitionBy()
    filling = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", turn).withColumn("full", F.col("source_size") * F.lit(float(repeats)))
               .withColumn("ratio", F.col("full") / F.col("weight"))
               .withColumn("budget", F.sum("source_size").over(total) * F.lit(share)))
    # The level per weight if exactly the sources before this one, which fill up sooner, are full.
    given = F.coalesce(F.sum("full").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = F.max(F.when(F.col("ratio") > F.col("level"), F.col("level"))).over(total)
    return (sources.withColumn("level", (F.col("budget") - given) / waiting).withColumn("level", level)
            .select("source", "source_size", F.least("full", F.coalesce(F.col("level") * F.col("weight"), "full")).alias("target")))


def draw_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """How often every row of `docs` enters the mix, and when.

    Each source's rows queue in a shuffled order, up to `repeats` times over.
    A copy's virtual finish time is the number of its source's words up to and
    including it, divided by the source's target, so that all sources reach
    their targets, and the mix its total budget, at time 1.  The mix is the
    global order by finish time, cut at the budget; a copy that straddles the
    cut enters if at least half of it fits.

    Returns (id, source, size, draw, source_size, target, finish, copies), one row
    per input row in the order of first finish times.  Null texts have size 0;
    rows of sources without words enter no mix and have no finish time.
    """
    sizes = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size"), _draw(id_col, text_col, seed).alias("draw")))
    targets = source_targets(sizes, weights, share, repeats).withColumnRenamed("source", "_source")
    queued = (with_offsets(sizes, "source", ["draw"], "size", "served")
              .join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    middle = F.col("served") - F.col("size") / 2
    copies = sum((F.when((F.col("target") > 0) & (middle + F.col("source_size") * k <= F.col("target")), 1).otherwise(0)
                  for k in range(repeats)), F.lit(0))
    finish = F.when(F.col("target") > 0, F.col("served") / F.col("target"))
    return (queued.withColumn("finish", finish).withColumn("copies", copies).drop("served")
            .orderBy(F.col("finish").asc_nulls_last(), "draw"))


def mix_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  weights: Sequence[float] = (5, 2, 1), share: float = 1.5, repeats: int = 2, seed: int = 17) -> DataFrame:
    """The rows of `docs` that the mix takes, each as often as it is taken; all columns stay as they are.

    The copies of a source are all rows up to some place in its shuffled order,
    so one row of places per source decides, and texts are not shuffled.
    """
    drawn = draw_mix(docs, id_col, text_col, source_col, weights, share, repeats, seed)
    last = [F.max(F.when(F.col("copies") > k, F.col("draw"))).alias(f"last{k}") for k in range(repeats)]
    places = stored(drawn.groupBy(F.col("source").alias("place")).agg(*last))
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("from"), _draw(id_col, text_col, seed).alias("draw"))
    times = F.filter(F.array(*[F.when(F.col("draw") <= F.col(f"last{k}"), k) for k in range(repeats)]), F.isnotnull)
    return (rows.join(places, F.col("from").eqNullSafe(F.col("place")))
            .select("row", F.explode(times)).select("row.*"))


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its size in words, its source's target and the words the mix takes of it."""
    drawn = draw_mix(read_table(spark, source_dir, "documents"))
    return drawn.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "finish")
