"""Near-duplicate documents by SimHash fingerprints that differ in a few bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.common import connected_components, merge_labels, read_table, stored, text_key

_PAIRWISE = 50_000  # runs up to this length are compared pair by pair, longer ones by looking neighbours up


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A bit is set when it is set in more than half of the shingles' XXH64
    values.  Texts with fewer words than a shingle count as one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII space splits
    n = max(1, len(words) - shingle_words + 1)
    if not words:
        return 0
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 65_536):
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[k:k + shingle_words]), seed)
                  for k in range(start, min(n, start + 65_536))]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 3) -> DataFrame:
    """(id, text_key, print) of every row; `print` holds the fingerprint's bits as a signed long."""
    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        prints = [fingerprint(t, shingle_words) for t in texts]
        return pd.Series(np.array(prints, np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"),
                       simhash(F.col(text_col)).alias("print"))


def _link_run(run: np.ndarray, labels: np.ndarray, free_bits: np.ndarray, max_bits: int, pairwise: int) -> np.ndarray:
    """Join positions of one long run of distinct fingerprints that differ in up to `max_bits` bits.

    The run is sorted by the fingerprints' values as signed longs.
    """
    if len(run) <= pairwise:
        block = max(1, 4_000_000 // len(run))
        for start in range(0, len(run), block):
            near = np.bitwise_count(run[start:start + block, None] ^ run[None, start:]) <= max_bits
            i, j = np.nonzero(near)
            labels = merge_labels(labels, i + start, j + start)
        return labels
    run = run ^ np.uint64(1 << 63)  # ascending as unsigned values; distances stay
    for n in range(1, max_bits + 1):
        for flipped in combinations(free_bits, n):
            other = run ^ np.bitwise_or.reduce(np.array(flipped, np.uint64))
            at = np.minimum(np.searchsorted(run, other), len(run) - 1)
            i = np.flatnonzero(run[at] == other)
            labels = merge_labels(labels, i, at[i])
    return labels


def link_fingerprints(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints within `max_bits` bits of each other.

    Byte-position inverted index with count filtering: fingerprints that
    differ in at most `max_bits` bits agree in at least 8 - `max_bits` of their
    eight positional bytes.  Every posting list is therefore keyed by that
    many positional bytes at once: meeting in one list is reaching the
    guaranteed minimum of shared bytes, and pairs that share fewer are never
    formed.  Pairs that meet are verified bit by bit.  A list holds distinct
    values that differ only in `max_bits` bytes, which bounds its size however
    many documents there are, and yields a spanning set of links, not all pairs.
    """
    kept = list(combinations(range(8), 8 - max_bits))
    masks = [sum(0xFF << 8 * k for k in positions) for positions in kept]
    signed = [m - 2 ** 64 if m >= 2 ** 63 else m for m in masks]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masked = np.array(masks, np.uint64)

        def links(lists: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            keys = values & masked[lists]
            new = np.flatnonzero(np.r_[True, (lists[1:] != lists[:-1]) | (keys[1:] != keys[:-1])])
            sizes = np.diff(np.r_[new, len(lists)])
            labels, ends = np.arange(len(lists)), np.repeat(new + sizes, sizes)
            short = np.repeat(sizes, sizes) <= 64
            for step in range(1, 64):
                i = np.flatnonzero(short & (np.arange(len(lists)) + step < ends))
                if not len(i):
                    break
                near = np.bitwise_count(values[i] ^ values[i + step]) <= max_bits
                labels = merge_labels(labels, i[near], i[near] + step)
            for start, size in zip(new[sizes > 64], sizes[sizes > 64], strict=True):
                free = [np.uint64(1 << b) for b in range(64) if not masks[lists[start]] >> b & 1]
                part = slice(start, start + size)
                labels[part] = start + _link_run(values[part], np.arange(size), free, max_bits, _PAIRWISE)
            moved = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.RecordBatch.from_arrays([pa.array(values[labels[moved]].view(np.int64)),
                                               pa.array(values[moved].view(np.int64))], ["a", "b"])

        pending: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            lists = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            if not len(lists):
                continue
            keys = values & masked[lists]
            last = np.flatnonzero((lists != lists[-1]) | (keys != keys[-1]))
            cut = last[-1] + 1 if len(last) else 0  # the last list may go on in the next batch
            first = (lists[0], keys[0])
            if pending and (cut or first != (pending[0][0][0], pending[0][1][0] & masked[pending[0][0][0]])):
                pending.append((lists[:cut], values[:cut]))
                yield links(*(np.concatenate(x) for x in zip(*pending, strict=True)))
                pending = []
            elif cut:
                yield links(lists[:cut], values[:cut])
            pending.append((lists[cut:], values[cut:]))
        if pending:
            yield links(*(np.concatenate(x) for x in zip(*pending, strict=True)))

    key = F.col("print").bitwiseAND(F.element_at(F.array(*[F.lit(m) for m in signed]), F.col("list") + 1))
    postings = (prints.select("print").distinct()
                .select(F.explode(F.array(*[F.lit(k) for k in range(len(masks))])).alias("list"), "print")
                .repartition("list", key).sortWithinPartitions("list", key, "print"))
    return postings.mapInArrow(link, "a long, b long")


def simhash_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """(id, text_key, print, root, component) of every row.

    `component` is the smallest id among all rows reachable over links between
    fingerprints that differ in at most `max_bits` bits, the row itself
    included; it is null where none of them has an id.  `root` is a fingerprint
    that names the component in any case.
    Null and empty texts share fingerprint 0.  Repeated rows come back repeated.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words))
    roots = connected_components(link_fingerprints(prints, max_bits))
    distinct = (prints.groupBy("print").agg(F.min("id").alias("least"))
                .join(roots.withColumnRenamed("node", "print"), "print", "left")
                .withColumn("root", F.coalesce("root", "print")))
    least = distinct.groupBy("root").agg(F.min("least").alias("component"))
    named = distinct.join(least, "root").select("print", "root", "component")
    return prints.join(named, "print").select("id", "text_key", "print", "root", "component")


def keep_one_per_component(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of `docs` less near duplicates: the row with the smallest id of each component stays.

    Ties are broken by the text's hash, then by a hash of the whole row, and one
    of fully equal rows stays.  All columns come back unchanged, whatever their names.
    """
    found = simhash_components(docs, id_col, text_col, shingle_words, max_bits)
    order = F.struct(F.col("id").isNull().alias("none"), "id", "text_key")
    kept = found.groupBy("root").agg(F.min(order).alias("first")).select(F.col("first.id").alias("keep_id"), F.col("first.text_key").alias("keep_text"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("text_key"))
    chosen = F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("text_key") == F.col("keep_text"))
    return (rows.join(kept, chosen, "left_semi").groupBy("id", "text_key")
            .agg(F.min_by("row", F.xxhash64("row")).alias("row")).select("row.*"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the smallest document it is linked to."""
    found = simhash_components(read_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
