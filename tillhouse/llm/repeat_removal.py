"""Passages that repeat byte for byte anywhere in the corpus, and texts without their later occurrences.

Every string of `LENGTH` bytes is judged.  Sorting all suffixes would move each
byte many times over, so only a cover sample is sorted: the positions whose
following `_GRAM` bytes hash lowest within some string.  Equal strings choose
the same place in them, so they share a sample position at the same offset.
The sample positions are sorted bucket by bucket, a bucket being those that
start with the same bytes.  A longer tie is resolved by the digest of the whole
span of strings that chose the position: where it came up before, all of them did.
Only where a bucket holds different spans, at the edges of repeated passages,
are spans cut into shorter ones and sorted again, down to single strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.common import read_table, stored

LENGTH = 100
_GRAM = 32
_SPAN = LENGTH - _GRAM  # furthest that a sample position is from the start of its string
_WIDTHS = (9, 1)  # strings in a span, after the first round
_BYTE = np.random.default_rng(7).integers(1, 2 ** 63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    x = (a ^ (a >> np.uint64(29))) * _ODD + b
    return x ^ (x >> np.uint64(32))


def gram_hashes(data: bytes) -> np.ndarray:
    """Hash of the `_GRAM` bytes from each position on."""
    found, size = _BYTE[np.frombuffer(data, np.uint8)], 1
    while size < _GRAM:
        found, size = _mix(found[:-size], found[size:]), size * 2
    return found


def sample_positions(grams: np.ndarray) -> np.ndarray:
    """For each string of `LENGTH` bytes, the position in it whose gram hashes lowest, the first of equals."""
    low = np.uint64(24)
    best = (grams >> low << low) + (np.arange(len(grams), dtype=np.uint64) & np.uint64(0xFFFFFF))
    size = 1
    while size * 2 <= _SPAN + 1:
        best, size = np.minimum(best[:-size], best[size:]), size * 2
    rest = _SPAN + 1 - size
    best = np.minimum(best[:len(best) - rest], best[rest:])
    start = np.arange(len(best))
    return start + ((best & np.uint64(0xFFFFFF)).astype(np.int64) - start) % 0x1000000


def spans(grams: np.ndarray) -> np.ndarray:
    """(at, first, last) of every sample position: the first and last start of the strings that chose it."""
    chosen = sample_positions(grams)
    first = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
    return np.stack([chosen[first], first, np.r_[first[1:], len(chosen)] - 1])


def shorter_spans(at: int, first: int, last: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """(first, last, from, to) of a span cut at every `width` strings, counted from its sample position.

    The bytes from `from` to `to` are in all strings that any text can have in this part.
    """
    for part in range((at - last) // width, (at - first) // width + 1):
        near, far = part * width, min(part * width + width - 1, _SPAN)
        yield max(first, at - far), min(last, at - near), at - near, at - far + LENGTH


def _batch(batch: pa.RecordBatch, rows: np.ndarray, places: np.ndarray, core: pa.Array, span: list[bytes]) -> pa.RecordBatch:
    take = pa.array(rows)
    return pa.RecordBatch.from_arrays([batch.column(0).take(take), batch.column(1).take(take), *map(pa.array, places.astype(np.int32)), core,
                                       pa.array(span, pa.binary())], ["id", "text_key", "at", "first", "last", "core", "span"])


def _sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The spans of all sample positions; reads (id, text_key, text)."""
    for batch in batches:
        rows, places, cores, digests = [], [], [], []
        for k, text in enumerate(batch.column(2)):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            if len(data) >= LENGTH:
                grams = gram_hashes(data)
                found = spans(grams)
                rows.append(np.full(found.shape[1], k))
                places.append(found)
                cores.append(grams[found[0]])
                digests += [xxhash.xxh3_128_digest(data[a:b]) for a, b in zip(found[1].tolist(), (found[2] + LENGTH).tolist(), strict=True)]
        if rows:
            yield _batch(batch, np.concatenate(rows), np.concatenate(places, axis=1), pa.array(np.concatenate(cores).view(np.int64)), digests)


def _parts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The spans of `width` strings in those listed; reads (id, text_key, text, spans)."""
    for batch in batches:
        rows, places, cores, digests = [], [], [], []
        for k, (text, listed) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
            data = text.as_py().encode("utf-8", "surrogatepass")
            for span in listed.as_py():
                for first, last, start, end in shorter_spans(**span, width=width):
                    rows.append(k)
                    places.append((span["at"], first, last))
                    cores.append(xxhash.xxh3_64_intdigest(data[start:end]))
                    digests.append(xxhash.xxh3_128_digest(data[first:last + LENGTH]))
        if rows:
            yield _batch(batch, np.array(rows), np.array(places).T, pa.array(np.array(cores, np.uint64).view(np.int64)), digests)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, n_bytes, n_removed, n_spans, kept); reads (id, text, spans)."""
    for batch in batches:
        out = []
        for text, listed in zip(batch.column(1), batch.column(2), strict=True):
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            edges = np.zeros(len(data) + 1, np.int64)
            for span in listed.as_py() or []:
                edges[span["first"]] += 1
                edges[span["last"] + LENGTH] -= 1
            gone = np.cumsum(edges)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if gone.any() else data
            out.append((len(data), len(data) - len(kept), int((gone & ~np.r_[False, gone[:-1]]).sum()), kept))
        if out:
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def _judged(found: DataFrame) -> DataFrame:
    """The spans that came up before (`again`), and those that share a bucket with other spans."""
    place, bucket, same = F.struct("id", "text_key", "first"), Window.partitionBy("core"), Window.partitionBy("core", "span")
    return stored(found.withColumn("again", F.min(place).over(same) < place)
                  .withColumn("edge", F.min("span").over(bucket) < F.max("span").over(bucket))
                  .where("again or edge").select("id", "text_key", "at", "first", "last", "again"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row of `docs`.

    A byte goes if a string of `LENGTH` bytes that covers it also starts
    earlier: in a row with a smaller id, or before it in the same text.
    Strings lie within one text and are judged on the whole input.  `kept` joins the
    remaining UTF-8 bytes.  Null texts are empty; rows without an id come
    first; rows equal in id and text count as one document and get equal results.
    Strings count as equal if 128-bit digests of their bytes agree.  A text needs
    memory of some 50 times its length.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.hash(F.col(text_col)).alias("text_key"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, text_key int, at int, first int, last int, core long, span binary"
    matched = F.col("id").eqNullSafe(F.col("in_id")) & (F.col("text_key") == F.col("in_key"))

    def with_spans(rows: DataFrame, how: str, *columns: str) -> DataFrame:
        """The texts with their `spans` in `rows`."""
        listed = (rows.groupBy(F.col("id").alias("in_id"), F.col("text_key").alias("in_key"))
                  .agg(F.collect_set(F.struct(*columns)).alias("spans")))
        return texts.join(listed, matched, how)

    rounds = [_judged(texts.mapInArrow(_sample, schema))]
    for width in _WIDTHS:
        unsure = with_spans(rounds[-1].where("not again"), "inner", "at", "first", "last").select("id", "text_key", "text", "spans")
        rounds.append(_judged(unsure.mapInArrow(lambda batches, width=width: _parts(batches, width), schema)))
    repeated = reduce(DataFrame.unionByName, rounds).where("again")
    return (with_spans(repeated, "left", "first", "last").select("id", "text", "spans")
            .mapInArrow(_cut, f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the bytes that repeats take from it and a digest of what is left."""
    found = remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
