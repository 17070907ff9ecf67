"""A Merkle manifest of a dataset: one root digest, and for every row a witness that it belongs to it.

Rows are leaves, in order within their group.  Every `FAN` neighbouring nodes become one by the digest of
their digests, until a group has one node left, its subroot; the subroots give the root
in the same way.  The tree of a group is cut into aligned blocks, so that tasks can build it side by side.
Each block grows leaf by leaf; its digest is then a leaf of the tree of blocks above it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from tillhouse.llm.common import ascii_lower, read_table, stored, whole_groups

FAN = 8
# For each level, what stands left and right of the node among its siblings.
PATH = ArrayType(StructType([StructField("left", StringType()), StructField("right", StringType())]))


def row_digest(*fields: Column) -> Column:
    """SHA-256 of values in order, in hexadecimal; each stands with its length, so no two rows read alike."""
    values = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its witness lead to."""
    return F.aggregate(path, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


class OpenTree:
    """A tree that grows by one leaf at a time.

    Each node of a run that is still open has a partial witness: its siblings so
    far.  A sibling that is completed later extends it.  All leaves under a node share its witness.
    """

    def __init__(self) -> None:
        self.runs: list[list[str]] = [[]]
        self.witnesses: list[list[list[str]]] = [[]]

    def append(self, digest: str, level: int = 0) -> None:
        """Add a completed node after all others of its level."""
        if level == len(self.runs):
            self.runs.append([])
            self.witnesses.append([])
        run, witnesses = self.runs[level], self.witnesses[level]
        for witness in witnesses[len(witnesses) - len(run):]:
            witness[1] += digest
        witnesses.append(["".join(run), ""])
        run.append(digest)
        if len(run) == FAN:
            self._close(level)

    def _close(self, level: int) -> None:
        joint = hashlib.sha256("".join(self.runs[level]).encode()).hexdigest()
        self.runs[level] = []
        self.append(joint, level + 1)

    def finish(self, levels: int | None = None) -> str:
        """Close open runs up to a height of `levels`, or until one node is left, and return that node."""
        height = 0
        while height < levels if levels is not None else len(self.witnesses[height]) > 1:
            if self.runs[height]:
                self._close(height)
            height += 1
        self.witnesses = self.witnesses[:height]
        return self.runs[height][0]

    def path(self, leaf: int) -> list[list[str]]:
        """The finished witness of a leaf, from the lowest level up."""
        return [nodes[leaf // FAN ** level] for level, nodes in enumerate(self.witnesses)]


def _grown(table: pa.Table, levels: int) -> tuple[OpenTree, str]:
    """The tree over the `digest` column of one block's nodes, and its root."""
    tree = OpenTree()
    for digest in table.column("digest").to_pylist():
        tree.append(digest)
    return tree, tree.finish(levels if table.column("size")[0].as_py() > FAN ** levels else None)


def _roots(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """(tree, position, size, digest) of the root of each block."""
    for table, starts in whole_groups(batches, 2):
        blocks = [table.slice(a, b - a) for a, b in zip(starts, starts[1:])]
        trees, numbers, sizes = ([block.column(k)[0].as_py() for block in blocks] for k in ("tree", "block", "size"))
        yield pa.RecordBatch.from_pydict({"tree": trees, "position": numbers, "size": [-(-n // FAN ** levels) for n in sizes],
                                          "digest": [_grown(block, levels)[1] for block in blocks]})


def _witnessed(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[pa.RecordBatch]:
    """The nodes with their `path`: inside the block, then that of the block, which its first node brings along in `above`."""
    for table, starts in whole_groups(batches, 2):
        for first, end in zip(starts, starts[1:]):
            block = table.slice(first, end - first)
            tree, _ = _grown(block, levels)
            above = [[step["left"], step["right"]] for step in block.column("above")[0].as_py() or []]
            steps = [step for leaf in range(len(block)) for step in tree.path(leaf) + above]
            height = len(steps) // len(block)
            sides = pa.StructArray.from_arrays([pa.array([step[k] for step in steps], pa.string()) for k in (0, 1)], ["left", "right"])
            path = pa.ListArray.from_arrays(pa.array([height * leaf for leaf in range(len(block) + 1)], pa.int32()), sides)
            yield from block.drop_columns("above").append_column("path", path).combine_chunks().to_batches()


def _by_block(nodes: DataFrame, levels: int) -> DataFrame:
    """`nodes` with `tree` and `block` first, dealt out by block and in order."""
    block = F.floor(F.col("position") / FAN ** levels).alias("block")
    return (nodes.select("tree", block, *[c for c in nodes.columns if c != "tree"])
            .repartition("tree", "block").sortWithinPartitions("tree", "block", "position"))


def _climb(nodes: DataFrame, most: int, levels: int) -> list[DataFrame]:
    """`nodes`, then the roots of their blocks, and so on up to one node a tree; `most` is the size of the largest tree."""
    tables = [nodes]
    while most > 1 or len(tables) == 1:
        dealt = _by_block(tables[-1].select("tree", "position", "size", "digest"), levels)
        tables.append(stored(dealt.mapInArrow(lambda batches: _roots(batches, levels), "tree long, position long, size long, digest string")))
        most = -(-most // FAN ** levels)
    return tables


def _descend(tables: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The first of `tables` with the `path` of each node; `above` (tree, position, path) continues those of the last."""
    for nodes in tables[-2::-1]:
        above = above.select(F.col("tree").alias("in_tree"), (F.col("position") * FAN ** levels).alias("at"), F.col("path").alias("above"))
        dealt = _by_block(nodes.join(above, (F.col("tree") == F.col("in_tree")) & (F.col("position") == F.col("at")), "left").drop("in_tree", "at"), levels)
        schema = StructType([*[f for f in dealt.schema if f.name != "above"], StructField("path", PATH)])
        above = dealt.mapInArrow(lambda batches: _witnessed(batches, levels), schema)
    return above


def with_ranks(rows: DataFrame, *order: Column) -> DataFrame:
    """`rows`, stored, with `rank`: each row's number, from 0, in the order of all rows."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row a partition
    parts = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (placed.join(parts, part == F.col("_part"))
            .withColumn("rank", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_place", "_part", "_before"))


def with_witnesses(leaves: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
                   levels: int = 4) -> DataFrame:
    """`leaves` with `path`, `subroot` and `root`; columns of these names are replaced.

    `leaf_col` holds digests, see `row_digest`.  Leaves of a group are in the order of their
    ids, those without one first, and equal ids in that of their digests.
    Groups are in the order of their UTF-8 bytes, null first.  A group's only leaf is its
    subroot.  One task at a time builds `levels` levels of the tree.  An empty table gives an empty result.  `folded(leaf, path)` equals `root` for every unchanged row.
    """
    rows = leaves.select(F.struct(*[c for c in leaves.columns if c not in ("path", "subroot", "root")]).alias("row"))
    group, key, digest = (F.col("row")[c] for c in (group_col, id_col, leaf_col))
    ranked = with_ranks(rows, group.asc_nulls_first(), key.asc_nulls_first(), digest)
    groups = ranked.groupBy(group.alias("group")).agg(F.min("rank").alias("first"), F.count("*").alias("size"))
    groups = stored(with_ranks(groups, F.col("group").asc_nulls_first()).withColumnRenamed("rank", "tree"))
    n_groups, most = groups.agg(F.count("*"), F.max("size")).first()
    if not n_groups:
        return rows.select("row.*", F.array().cast(PATH).alias("path"), F.lit("").alias("subroot"), F.lit("").alias("root"))
    nodes = (ranked.join(groups.drop("rank"), group.eqNullSafe(F.col("group")))
             .select("tree", (F.col("rank") - F.col("first")).alias("position"), "size", digest.alias("digest"), "row"))
    tables = _climb(nodes, most, levels)
    subroots = tables[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("position"), F.lit(n_groups).cast("long").alias("size"), "digest")
    tops = _climb(subroots, n_groups, levels)
    root = tops[-1].first()["digest"]
    ends = tops[-1].select("tree", "position", F.array().cast(PATH).alias("path"))
    above = _descend(tops, ends, levels).select(F.col("position").alias("tree"), F.lit(0).cast("long").alias("position"), "path")
    names = tables[-1].select(F.col("tree").alias("of"), F.col("digest").alias("subroot"))
    return (_descend(tables, above, levels).join(names, F.col("tree") == F.col("of"))
            .select("row.*", "path", "subroot", F.lit(root).alias("root")))


def verified_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's digests, and whether its witness holds after a third of the texts have been put in lower case."""
    docs = read_table(spark, source_dir, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    text = F.when(tampered, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "lang", row_digest(*fields, F.col("text")).alias("leaf"), row_digest(*fields, text).alias("found"))
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["left"], level["right"])), "")
    return (with_witnesses(leaves).withColumn("folded_root", folded(F.col("found"), F.col("path")))
            .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))
