"""Prepares a training corpus: every stage takes all documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import decontamination, mixing, sharding, simhash_dedup, toxicity
from tillhouse.llm.common import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents less those that the toxicity model rejects."""
    return toxicity.without_toxic(docs, read_table(spark, source_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.keep_one_per_component(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents less those that contain an item of the benchmark."""
    return decontamination.without_benchmarks(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The mix of sources: a document that the mix takes twice comes back twice."""
    return mixing.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the shard, of 16 with near equal bytes, that each belongs to.

    Columns that documents already have under the names `shard` and `size` give way to these.
    """
    placed = sharding.shard_documents(docs, shards=16)
    return placed.select(F.col("row").dropFields("shard", "size").alias("row"), "shard", "size").select("row.*", "shard", "size")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of `source_dir`; each stage's result is stored for the next."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, source_dir))
    return STAGES[-1][1](spark, docs, source_dir)
