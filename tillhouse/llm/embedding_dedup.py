"""Near-duplicate embeddings: sign hashes of random hyperplanes, exact cosines, connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.common import connected_components, merge_labels, read_table, stored, whole_groups

_BLOCK = 4_000  # vectors of a bucket that are compared in one piece


def hash_shape(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Bits of a table's hash and number of tables.

    Bits grow with the logarithm of the rows, so chance buckets keep their
    size; tables are as many as find a pair at the threshold with `recall`.
    """
    bits = min(30, max(8, math.ceil(math.log2(max(rows, 2))) - 4))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def link_vectors(vectors: DataFrame, cosine: float, recall: float, seed: int) -> DataFrame:
    """(node, root, links): per bucket, the vectors that link to others in it.

    `vectors` holds (node, copies, vector) with distinct vectors.  `links` adds up
    to the number of rows a vector links to: a pair is counted only in the first
    table that brings it together.  `root` is the first node of the vector's group in the bucket.
    Buckets larger than a block are compared block by block, in different tasks.
    """
    bits, tables = hash_shape(vectors.count(), cosine, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            vector = batch.column(2)
            sizes = np.diff(vector.offsets.to_numpy())
            hashes = np.zeros((len(batch), tables), np.int64)
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                rows = np.flatnonzero(sizes == size)
                x = vector.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), size)
                side = (x @ planes[size] > 0).reshape(len(rows), tables, bits)
                hashes[rows] = side @ (1 << np.arange(bits)) * 65_536 + size % 65_536
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(hashes), pa.list_(pa.int64()))], ["node", "copies", "vector", "hashes"])

    hashed = stored(vectors.select("node", "copies", "vector").mapInArrow(sign, "node long, copies long, vector array<double>, hashes array<long>"))
    placed = hashed.select("*", F.posexplode("hashes").alias("table", "hash"))
    sizes = (placed.groupBy(F.col("table").alias("t"), F.col("hash").alias("h")).agg(F.ceil(F.count("*") / _BLOCK).cast("int").alias("blocks"), F.count("*").alias("n"))
             .where("n > 1").drop("n"))
    mine = F.pmod(F.xxhash64("node", "table"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (placed.join(sizes, (F.col("table") == F.col("t")) & (F.col("hash") == F.col("h"))).withColumn("mine", mine).withColumn("other", other)
              .select("table", "hash", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), "mine", "node", "copies", "vector", "hashes")
              .repartition("table", "hash", "low", "high").sortWithinPartitions("table", "hash", "low", "high"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, 4):
            number, low, high, mine, node, copies = (table.column(k).to_numpy() for k in (0, 2, 3, 4, 5, 6))
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a < 2:
                    continue
                x = table.column(7).slice(a, b - a).combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(b - a, -1)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                hashes = table.column(8).slice(a, b - a).combine_chunks().flatten().to_numpy().reshape(b - a, -1)[:, :number[a]]
                labels, links, side = np.arange(b - a), np.zeros(b - a, np.int64), mine[a:b]
                for start in range(0, b - a, 512):
                    i, j = np.nonzero(x[start:start + 512] @ x.T >= cosine)
                    i += start
                    right = (i < j) & ((side[i] != side[j]) | (low[a] == high[a]))
                    i, j = i[right], j[right]
                    labels = merge_labels(labels, i, j)
                    new = ~(hashes[i] == hashes[j]).any(axis=1)
                    np.add.at(links, i[new], copies[a:b][j[new]])
                    np.add.at(links, j[new], copies[a:b][i[new]])
                told = np.flatnonzero((links > 0) | (labels != np.arange(b - a)))
                out.append((node[a:b][told], node[a:b][labels[told]], links[told]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["node", "root", "links"])

    return blocks.mapInArrow(link, "node long, root long, links long")


def embedding_components(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                         cosine: float = 0.95, recall: float = 0.998, seed: int = 11) -> DataFrame:
    """(id, n_links, component) of every row.

    Rows link when their vectors' cosine, in double precision, is at least
    `cosine`.  Every link returned is exact; at the threshold itself a pair is
    found with probability `recall`, closer pairs more surely.  `n_links` counts the other
    rows linked directly, `component` is the smallest id reachable.  Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing, nor do vectors of different lengths.  Equal vectors are compared once.
    """
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = stored(with_vector_key(vectors.select(F.col(id_col).alias("id"), value.alias("vector")), finite))
    distinct = stored(rows.where("usable").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("least"), F.first("vector").alias("vector")))
    found = stored(link_vectors(distinct, cosine, recall, seed))
    roots = connected_components(found, "node", "root")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.drop("vector").join(links, "node", "left").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = named.groupBy("root").agg(F.min("least").alias("component"))
    named = named.join(least, "root").select(F.col("node").alias("named"), "component", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (rows.drop("vector").join(named, F.col("usable") & (F.col("node") == F.col("named")), "left")
            .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")))


def with_vector_key(rows: DataFrame, finite: Column) -> DataFrame:
    """Add the key that equal vectors share and whether a vector can link at all."""
    return rows.withColumns({"node": F.xxhash64(F.transform("vector", lambda x: x + 0.0)), "usable": F.coalesce(finite, F.lit(False))})


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the first vector of its group, which is kept."""
    found = embedding_components(read_table(spark, source_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
                        (F.col("id") == F.col("component")).alias("kept"))
