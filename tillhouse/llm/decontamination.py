"""Benchmark items that stand inside training documents, and the documents without them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.common import read_table, stored, text_key

_BROADCAST_ROWS = 2_000_000  # a sketch table of up to this many rows (32 MB) is sent to every task


def _words(text: Column) -> Column:
    """Words of letters and digits in lower case, so punctuation and case don't hide a copy."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def _shingles(words: Column, size: int, of: object) -> Column:
    """`of` applied to the start of every run of `size` words; empty for fewer words."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1)))
    return F.coalesce(F.transform(starts, of), F.array())


def contaminated_pairs(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text", shingle_words: int = 5,
                       containment: float = 0.8, sketch: int = 16) -> DataFrame:
    """(id, text_key, item_id, shared, shingles, containment): documents that contain an item.

    A document contains an item if it holds at least `containment` of the
    item's distinct runs of `shingle_words` words, anywhere in its text.
    Search: each item is represented by its `sketch` smallest shingle hashes.
    Whatever the document's length, the share of these that it holds estimates
    the share of the item it contains; four standard errors below the
    threshold still pass.  The items are partitioned by size: one with fewer
    shingles than a sketch is represented by all, each size has its own
    least number of hits, and documents too short for an item are never paired
    with it.  Then the shingles themselves are compared for every pair left.

    Items with fewer than `shingle_words` words or a null text match nothing;
    equal rows give equal pairs once.
    """
    def hashed(words: Column) -> Column:
        return _shingles(words, shingle_words, lambda k: F.xxhash64(*[F.element_at(words, k + j) for j in range(shingle_words)]))

    def spelled(words: Column) -> Column:
        return _shingles(words, shingle_words, lambda k: F.concat_ws(" ", F.slice(words, k, shingle_words)))

    tests = stored(items.select(F.col(item_id_col).alias("item_id"), _words(F.col(item_text_col)).alias("words"))
                   .select("item_id", F.array_sort(F.array_distinct(hashed(F.col("words")))).alias("hashes"),
                           F.array_distinct(spelled(F.col("words"))).alias("item_shingles"))
                   .where(F.size("hashes") > 0).distinct())
    drawn = F.least(F.size("hashes"), F.lit(sketch))
    least = F.greatest(F.lit(1), F.ceil(drawn * containment - 4 * F.sqrt(drawn * (containment * (1 - containment)))))
    sketches = stored(tests.select("item_id", F.size("hashes").alias("item_size"), least.alias("least"),
                                   F.explode(F.slice("hashes", 1, sketch)).alias("hash")))
    if sketches.count() <= _BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    keyed = texts.select("id", text_key(F.col("text")).alias("text_key"), _words(F.col("text")).alias("words"))
    hits = (keyed.select("id", "text_key", F.size("words").alias("n"), F.explode(hashed(F.col("words"))).alias("hash"))
            .join(sketches, "hash").where(F.col("n") - (shingle_words - 1) >= F.col("item_size") * containment))
    pairs = stored(hits.groupBy("id", "text_key", "item_id", "least").agg(F.count_distinct("hash").alias("hits"))
                   .where("hits >= least").select(F.col("id").alias("pair_id"), F.col("text_key").alias("pair_key"), "item_id"))
    checked = (keyed.join(pairs, F.col("id").eqNullSafe(F.col("pair_id")) & (F.col("text_key") == F.col("pair_key")))
               .join(tests.drop("hashes"), "item_id")
               .select("id", "text_key", "item_id", F.size("item_shingles").alias("shingles"),
                       F.size(F.array_intersect("item_shingles", spelled(F.col("words")))).alias("shared")))
    return (checked.withColumn("containment", F.col("shared") / F.col("shingles"))
            .where(F.col("containment") >= containment).distinct())


def without_benchmarks(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that contain no benchmark item; all columns stay as they are."""
    found = stored(contaminated_pairs(docs, items, id_col, text_col)
                   .select(F.col("id").alias("bad_id"), F.col("text_key").alias("bad_key")).distinct())
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"))
    bad = F.col("id").eqNullSafe(F.col("bad_id")) & (F.col("text_key") == F.col("bad_key"))
    return rows.join(found, bad, "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    found = contaminated_pairs(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "shared", "shingles", "containment")
