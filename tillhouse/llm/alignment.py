"""How two tokenizers cut the same texts: where their tokens end together, and which tokens meet there.

The work inside a task is done on whole Arrow columns.  Token lists are flattened, running sums of the
tokens' bytes give the place where each ends, and a hash join on these places
links the tokens of both sides.  Spark adds up how often each two tokens meet.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.byte_pairs import PIECES
from tillhouse.llm.common import read_table, stored

_BYTES = 500_000  # of text that are aligned at once, or one longer text


def read_byte_level(path: str) -> dict[bytes, int]:
    """Id of each token of a byte-level BPE tokenizer in JSON, less its special tokens.

    Such files write printable bytes as the Latin-1 character, and the others, in
    order, as the characters from U+0100 on.  Ids must follow the order of merges.
    """
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    kept = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in kept} | {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in kept)}
    vocabulary, special = told["model"]["vocab"], {token["content"] for token in told["added_tokens"]}
    merged = [vocabulary["".join(pair) if isinstance(pair, list) else pair.replace(" ", "")] for pair in told["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids are not in the order of merges")
    return {bytes(map(byte_of.__getitem__, token)): rank for token, rank in vocabulary.items() if token not in special}


class Tokenizers:
    """A byte-level BPE vocabulary and a SentencePiece model that encode the same texts."""

    def __init__(self, ranks: dict[bytes, int], model: bytes) -> None:
        self.ranks, self.model = ranks, model
        self.first = tiktoken.Encoding("first", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        firsts = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            firsts[rank] = token
        seconds = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(k) else piece.replace("▁", " ").encode()
                   for k, piece in enumerate(map(self.second.id_to_piece, range(self.second.vocab_size())))]
        self.bytes = [pa.array(tokens, pa.large_binary()) for tokens in (firsts, seconds)]
        self.sizes = [pc.binary_length(tokens) for tokens in self.bytes]

    def __reduce__(self) -> tuple:
        return Tokenizers, (self.ranks, self.model)

    def encode(self, texts: list[str]) -> list[pa.ListArray]:
        """Token ids of `texts`, each with a space in front, by both; no tokens if either gives other bytes back."""
        first = [self.first.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int32) if text else np.zeros(0, np.int32) for text in texts]
        second = [np.array(ids, np.int32) for ids in self.second.encode(texts, num_threads=1)]
        want = [f" {text}".encode() if text else b"" for text in texts]
        same = np.ones(len(texts), bool)
        for ids, tokens in zip((first, second), self.bytes, strict=True):
            ends = np.cumsum([0, *map(len, ids)])
            bytes_of = tokens.take(pa.array(np.concatenate(ids)))
            starts = np.frombuffer(bytes_of.buffers()[1], np.int64)[ends + bytes_of.offset]
            data = memoryview(bytes_of.buffers()[2] or b"").cast("B")  # unsigned, as bytes are
            same &= [data[a:b] == text for a, b, text in zip(starts, starts[1:], want)]
        return [pa.array([x if s else x[:0] for x, s in zip(ids, same, strict=True)], pa.list_(pa.int32())) for ids in (first, second)]


def _slices(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose `sizes` add up to about `_BYTES`."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _BYTES, prepend=0))
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > start:
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def links(first: pa.ListArray, second: pa.ListArray, sizes: list[pa.Array]) -> pa.Table:
    """(a, b, text, at_a, at_b): the tokens of both lists that end together, with the text's and the tokens' places.

    `sizes` holds the number of bytes of each token of both sides.
    Both lists of a text have the same bytes.  So the places where tokens end can run on from text to text.
    """
    sides = []
    for lists, size, name in zip((first, second), sizes, "ab", strict=True):
        ids = pc.list_flatten(lists)
        ends = pc.cumulative_sum(size.take(ids).cast(pa.int64()))
        sides.append(pa.table({"end": ends, name: ids, f"at_{name}": np.arange(len(ids))}))
    sides[0] = sides[0].append_column("text", pc.list_parent_indices(first))
    return sides[0].join(sides[1], "end", join_type="inner", use_threads=False)


def _joined_groups(lists: pa.ListArray, last: np.ndarray) -> pa.Array:
    """The token ids of each group as text; `last` holds the places of the tokens that end a group."""
    ids = pc.list_flatten(lists).cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[0, last + 1], pa.int32()), ids), ",")


def _places(at: pa.ChunkedArray, n: int) -> np.ndarray:
    """The distinct values of `at`, all below `n`, in order."""
    found = np.zeros(n, bool)
    found[at.to_numpy()] = True
    return np.flatnonzero(found)


def _pairs(a: pa.Array, b: pa.Array) -> np.ndarray:
    return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()


def align(first: pa.ListArray, second: pa.ListArray, sizes: list[pa.Array], counts: pa.Table) -> dict[str, pa.Array]:
    """The columns of `aligned_texts` for some texts; `counts` (pair, n, best) holds how often tokens meet."""
    met = links(first, second, sizes)
    texts = pa.table({"text": pa.array(np.arange(len(first)), pa.int64())})
    sums = (pa.table({"text": met["text"].cast(pa.int64()), "pair": _pairs(met["a"], met["b"])})
            .join(counts, "pair", use_threads=False).group_by("text", use_threads=False)
            .aggregate([("n", "count"), ("best", "sum"), ("n", "sum")]))
    sums = texts.join(sums, "text", use_threads=False).sort_by("text")
    last = [_places(met[f"at_{name}"], len(lists.flatten())) for name, lists in (("a", first), ("b", second))]
    groups = pc.binary_join_element_wise(_joined_groups(first, last[0]), _joined_groups(second, last[1]), "|")
    ends = np.searchsorted(last[0], np.r_[0, np.cumsum(pc.list_value_length(first).to_numpy())])
    n_links, n_best, count_sum = (pc.fill_null(sums[c].combine_chunks().cast(pa.int64()), 0) for c in ("n_count", "best_sum", "n_sum"))
    return {"n_a": pc.list_value_length(first).cast(pa.int64()), "n_b": pc.list_value_length(second).cast(pa.int64()),
            "n_groups": pa.array(np.diff(ends)), "n_links": n_links, "n_best": n_best, "count_sum": count_sum,
            "groups": pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), groups), ";")}


def aligned_texts(docs: DataFrame, tokenizers: Tokenizers, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every row of `docs`.

    `n_a` and `n_b` count the tokens.  A link is a token of each side that end
    together; a group is what lies between two such places, and `groups` lists the ids of both sides as
    `a1,a2|b1;a3|b2,b3`.  `count_sum` adds up, over the links, how often their two tokens are linked
    in all texts, and `n_best` counts links that no other link of their second token beats.
    Null and empty texts, and those that a tokenizer does not give back byte for byte, have no tokens.
    Repeated rows count and come back repeated.  A text needs memory in proportion to its own length.
    """
    send = docs.sparkSession.sparkContext.broadcast
    sent, sizes = send(tokenizers), send(tokenizers.sizes)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)):
                texts = [text or "" for text in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *sent.value.encode(texts)], ["id", "a", "b"])

    def encoded_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _slices(batch, pc.list_value_length(batch.column(1)).to_numpy() * 4)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in encoded_slices(batches):
            met = links(part.column(1), part.column(2), sizes.value)
            pairs = pa.table({"pair": _pairs(met["a"], met["b"])}).group_by("pair", use_threads=False).aggregate([([], "count_all")])
            yield from pairs.select(["pair", "count_all"]).rename_columns(["pair", "n"]).combine_chunks().to_batches()

    kind = docs.schema[id_col].dataType.simpleString()
    encoded = stored(docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, a array<int>, b array<int>"))
    counts = encoded.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    most = F.max("n").over(Window.partitionBy(F.col("pair").bitwiseAND(0xFFFFFFFF)))
    # Of two tokens that end together, one ends with the other's bytes.  So there are at most as many
    # pairs as the tokens of both vocabularies have bytes, however large the corpus is.
    known = send(counts.select("pair", "n", (F.col("n") == most).cast("int").alias("best")).toArrow())

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in encoded_slices(batches):
            found = align(part.column(1), part.column(2), sizes.value, known.value)
            yield pa.RecordBatch.from_arrays([part.column(0), *found.values()], ["id", *found])

    return encoded.mapInArrow(add_up, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def aligned_documents(spark: SparkSession, source_dir: str, vocabularies: str | None = None) -> DataFrame:
    """Every document's tokens under two public tokenizers, their links, and a digest of how they group."""
    folder = vocabularies or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        tokenizers = Tokenizers(read_byte_level(os.path.join(folder, "byte_bpe_50k.json")), file.read())
    found = aligned_texts(read_table(spark, source_dir, "documents"), tokenizers)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
