"""Shards of near equal size that hold similar documents: a k-d tree over metadata."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.common import read_table, stored, text_key, with_offsets

_CELLS = 1024  # steps of a metadata dimension
_TIES = 65_536  # steps of the order among rows in one cell


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text, none for null, plus 1 for the row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def document_dimensions(text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> dict[str, Column]:
    """Metadata of a document as positions from 0 to 1: length, language and source."""
    place = {c: F.pmod(F.xxhash64(F.col(c)), F.lit(_CELLS)) / _CELLS for c in (lang_col, source_col)}
    return {"length": F.log2(text_bytes(F.col(text_col)).cast("double")) / 31} | place


class ShardTree:
    """Splits of the metadata space into shards; `place` puts rows into them."""

    def __init__(self, id_col: str, text_col: str, dimensions: Mapping[str, Column]) -> None:
        self.splits: list[DataFrame] = []
        step = [F.coalesce(F.least(F.floor(x * _CELLS), F.lit(_CELLS - 1)), F.lit(0)).cast("int") for x in dimensions.values()]
        self._cells = F.array(*step)
        self._tie = F.pmod(F.xxhash64(F.lit("tie"), F.col(id_col), text_key(F.col(text_col))), F.lit(_TIES)).cast("int")

    def keyed(self, docs: DataFrame, **more: Column) -> DataFrame:
        """(row, cells, tie, and `more`): all that `place` looks at, apart from the row's own columns."""
        return docs.select(F.struct("*").alias("row"), self._cells.alias("cells"), self._tie.alias("tie"),
                           *[c.alias(name) for name, c in more.items()])

    def place(self, keyed: DataFrame, shards: int) -> DataFrame:
        """Add the range of shards, `low` to before `high`, that each row is in after all splits so far."""
        found = keyed.withColumns({"low": F.lit(0), "high": F.lit(shards)})
        for split in self.splits:
            cell = F.element_at("cells", F.col("dim") + 1)
            left = (cell < F.col("cell")) | ((cell == F.col("cell")) & (F.col("tie") <= F.col("last_tie")))
            at = (F.col("low") == F.col("split_low")) & (F.col("high") == F.col("split_high"))
            found = (found.join(split, at, "left")
                     .withColumns({"low": F.when(~left, F.col("middle")).otherwise(F.col("low")),
                                   "high": F.when(left, F.col("middle")).otherwise(F.col("high"))})
                     .drop(*split.columns))
        return found


def _split_nodes(placed: DataFrame) -> DataFrame:
    """One split of every range of several shards: at the weighted median of its widest dimension.

    Only sums per node and cell, then per node and step of the order inside
    the cell that holds the median, leave the tasks.
    """
    node = ["low", "high"]
    sums = (placed.where("high - low > 1").select(*node, "size", F.posexplode("cells").alias("dim", "cell"))
            .groupBy(*node, "dim", "cell").agg(F.sum("size").alias("held")))
    by_dim, by_node = Window.partitionBy(*node, "dim"), Window.partitionBy(*node)
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    goal = F.sum("held").over(by_dim) * (F.col("middle") - F.col("low")) / (F.col("high") - F.col("low"))
    median = (sums.withColumn("width", F.max("cell").over(by_dim) - F.min("cell").over(by_dim))
              .withColumn("middle", middle).withColumn("goal", goal)
              .withColumn("upto", F.sum("held").over(by_dim.orderBy("cell")))
              .where("upto >= goal")
              .withColumn("first", F.row_number().over(by_node.orderBy(F.desc("width"), "dim", "cell"))).where("first = 1")
              .select(*[F.col(c).alias(f"split_{c}") for c in node], "middle", "dim", "cell", "goal",
                      (F.col("upto") - F.col("held")).alias("before")))
    median = stored(median)
    inside = (placed.join(median, (F.col("low") == F.col("split_low")) & (F.col("high") == F.col("split_high")))
              .where(F.element_at("cells", F.col("dim") + 1) == F.col("cell"))
              .groupBy("split_low", "split_high", "goal", "before", "tie").agg(F.sum("size").alias("held")))
    running = F.col("before") + F.sum("held").over(Window.partitionBy("split_low", "split_high").orderBy("tie"))
    ties = (inside.withColumn("upto", running).where(F.col("upto") - F.col("held") / 2 <= F.col("goal"))
            .groupBy(F.col("split_low").alias("l"), F.col("split_high").alias("h")).agg(F.max("tie").alias("last_tie")))
    return stored(median.join(ties, (F.col("split_low") == F.col("l")) & (F.col("split_high") == F.col("h")), "left")
                  .select("split_low", "split_high", "middle", "dim", "cell", F.coalesce("last_tie", F.lit(-1)).alias("last_tie")))


def grow_tree(docs: DataFrame, id_col: str, text_col: str, dimensions: Mapping[str, Column],
              shards: int | None = None, target_bytes: int = 256 << 20) -> tuple[ShardTree, int]:
    """Fit a tree of `shards` leaves, or of as many as bring leaves to `target_bytes`, to all rows of `docs`."""
    tree = ShardTree(id_col, text_col, dimensions)
    keys = stored(tree.keyed(docs, size=text_bytes(F.col(text_col))).drop("row"))
    if shards is None:
        shards = max(1, math.ceil((keys.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    for _ in range(math.ceil(math.log2(shards))):
        tree.splits.append(_split_nodes(tree.place(keys, shards)))
    return tree, shards


def shard_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    source_col: str = "source", shards: int | None = None, target_bytes: int = 256 << 20) -> DataFrame:
    """(row, shard, size) of every row of `docs`: `row` holds its columns.

    The space of length, language and source is split again and again at the
    median by bytes of its widest dimension until the leaves, which are the
    shards, reach `target_bytes`, or number `shards`.  Where many rows share
    the median's place, a hash of the row's id and text orders them, so shards
    differ by few rows.  Null metadata counts as the lowest place.  Texts are
    not shuffled: a row finds its shard from a few rows of splits.
    """
    tree, shards = grow_tree(docs, id_col, text_col, document_dimensions(text_col, lang_col, source_col), shards, target_bytes)
    placed = tree.place(tree.keyed(docs, size=text_bytes(F.col(text_col))), shards)
    return placed.select("row", F.col("low").alias("shard"), "size")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its shard of 16 of nearly equal bytes and its place in it."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang", "source")
    text = F.coalesce(F.col("row.text"), F.lit(""))
    placed = stored(shard_documents(docs, shards=16).select(
        F.col("row.doc_id").alias("doc_id"), "size", F.crc32(text.cast("binary")).alias("text_crc32"), "shard",
        F.xxhash64("row.doc_id", text_key(F.col("row.text"))).alias("place")).withColumn("one", F.lit(1)))
    numbered = with_offsets(placed, "shard", ["place"], "one", "slot", ties_together=False)
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                           (F.col("slot") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
