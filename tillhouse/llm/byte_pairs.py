"""Byte-level BPE: texts to token ids through a transducer, and ids back to text as a stream.

A text is split into pieces, and each piece is encoded byte by byte.  A sequence
of tokens is the encoding of its bytes exactly if every two neighbours in it are
the encoding of theirs.  So the encoding up to each byte follows from those up to the
bytes before it, and merges need not be replayed on the piece.  The transducer
keeps the encodings that a longer token may still continue, and emits a token
once all of them agree on it, at most one longest token behind the input.  Its
states and moves are worked out when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import os
from array import array
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.common import read_table, without_collector

# How texts are split into pieces; no token crosses the edge of a piece.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_MOVES, _KEPT_PIECES, _KEPT_LENGTH = 500_000, 400_000, 32
_SLICE, _ROWS = 1_000_000, 1000  # characters that are split into pieces, and rows that are encoded, at once


def read_ranks(path: str) -> dict[bytes, int]:
    """Id of each token, in the order of merges, from lines of `<base64 of the bytes> <id>`."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder for the ranks of a vocabulary that holds every single byte.

    A state of the transducer is the last token emitted, and branches: tokens that
    could come next and the bytes after them, which begin some longer token.  The
    last branch has no such bytes and is the encoding of all bytes so far.

    What the encoder works out is kept for later texts, up to a fixed number of
    moves and pieces, and is not sent along when it goes to another process.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.tree: dict[int, int] = {}  # a node and the next byte, to the next node
        self.ends: dict[int, int] = {}  # the token that ends in a node
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                node = self.tree.setdefault(node << 8 | byte, len(self.tree) + 1)
            self.ends[node] = rank
        self.inner = {edge >> 8 for edge in self.tree}
        self.split = regex.compile(PIECES).findall
        self.edge = regex.compile(r"(?<=\S)(?=\s)").search
        self.merges: dict[int, tuple[list[bytes], list[bytes]]] = {}
        self.pieces: dict[str, bytes] = {}
        self.older_pieces: dict[str, bytes] = {}
        self._start_over()

    def __reduce__(self) -> tuple:
        return BytePairs, (self.ranks,)

    def _start_over(self) -> None:
        """Forget all states but the first."""
        self.states: list[tuple] = [(None, (((), 0),))]
        self.numbers = {self.states[0]: 0}
        self.moves: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.neighbours: dict[tuple[int | None, int], bool] = {}

    def _merged(self, token: int) -> tuple[list[bytes], list[bytes]]:
        """What stands first and what stands last while a token's bytes are merged, pair of lowest rank by pair.

        Both lists end in the token itself, unless its bytes merge into something else.
        """
        if token not in self.merges:
            data, unknown = self.tokens[token], len(self.ranks)
            parts = [data[k:k + 1] for k in range(len(data))]
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                rank, k = min([(self.ranks.get(a + b, unknown), k) for k, (a, b) in enumerate(zip(parts, parts[1:]))])
                if rank == unknown:
                    break
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
                if k == 0:
                    first.append(parts[0])
                if k == len(parts) - 1:
                    last.append(parts[-1])
            self.merges[token] = first, last
        return self.merges[token]

    def _may_follow(self, left: int | None, right: int) -> bool:
        """Whether two tokens side by side are the encoding of their bytes.

        They are unless, at some point of merging both, the parts that touch merge with each other first.
        """
        after = self._merged(right)[0]
        if after[-1] != self.tokens[right]:
            return False
        if left is None:
            return True
        ranks, before, i, j = self.ranks, self._merged(left)[1], 0, 0
        while True:
            joint = ranks.get(before[i] + after[j], len(ranks))
            next_before = ranks[before[i + 1]] if i + 1 < len(before) else len(ranks)
            next_after = ranks[after[j + 1]] if j + 1 < len(after) else len(ranks)
            if joint < next_before and joint <= next_after and joint < len(ranks):
                return False
            if next_before == next_after == len(ranks):
                return True
            if next_before <= next_after:
                i += 1
            else:
                j += 1

    def _move(self, number: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """The state after one more byte, and the tokens that this byte settles."""
        last, before = self.states[number]
        branches, complete = [], None
        for tokens, node in before:
            node = self.tree.get(node << 8 | byte)
            if node in self.inner:
                branches.append((tokens, node))
            if complete is None and (token := self.ends.get(node)) is not None:
                pair = tokens[-1] if tokens else last, token
                if pair not in self.neighbours:
                    self.neighbours[pair] = self._may_follow(*pair)
                if self.neighbours[pair]:
                    complete = *tokens, token
        branches.append((complete, 0))
        settled = commonprefix([tokens for tokens, _ in branches]) if branches[0][0] else ()
        if settled:
            last, branches = settled[-1], [(tokens[len(settled):], node) for tokens, node in branches]
        state = last, tuple(branches)
        found = self.numbers.setdefault(state, len(self.states))
        if found == len(self.states):
            self.states.append(state)
        self.moves[number << 8 | byte] = found, settled
        return found, settled

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.moves) > _MOVES:
            self._start_over()
        state, ids, moves = 0, [], self.moves
        for byte in piece:
            state, settled = moves.get(state << 8 | byte) or self._move(state, byte)
            if settled:
                ids += settled
        return ids + [*self.states[state][1][-1][0]]

    def _kept(self, piece: str) -> bytes:
        ids = self.older_pieces.get(piece) or array("I", self.encode_piece(piece.encode())).tobytes()
        if len(piece) <= _KEPT_LENGTH:
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers.

        A long text is split slice by slice; no piece goes on from a character
        into white space, so a slice can end there.
        """
        out, start = [], 0
        while start < len(text):
            if len(self.pieces) > _KEPT_PIECES:
                self.older_pieces, self.pieces = self.pieces, {}
            known = self.pieces
            edge = self.edge(text, start + _SLICE) if len(text) > start + _SLICE else None
            end = edge.start() if edge else len(text)
            out.append(b"".join([known.get(piece) or self._kept(piece) for piece in self.split(text, start, end)]))
            start = end
        return b"".join(out)


class TextStream:
    """Text of token ids that arrive one by one.

    The state between two tokens is the bytes of a character that has not ended
    yet, at most three.  Bytes that are no UTF-8 come out as U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]) -> None:
        self.tokens = tokens
        self.moves: dict[bytes, dict[int, tuple[str, dict]]] = {}
        self.decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def __reduce__(self) -> tuple:
        return TextStream, (self.tokens,)

    def _move(self, open_bytes: bytes, token: int) -> tuple[str, bytes]:
        self.decoder.setstate((open_bytes, 0))
        text = self.decoder.decode(self.tokens[token])
        moved = text, self.decoder.getstate()[0]
        self.moves.setdefault(open_bytes, {})[token] = moved
        return moved

    def decode(self, ids: Iterator[int]) -> Iterator[str]:
        """The characters that each token completes; at the end U+FFFD if one stays open."""
        open_bytes, moves = b"", self.moves
        for token in ids:
            known = moves.get(open_bytes)
            text, open_bytes = known and known.get(token) or self._move(open_bytes, token)
            yield text
        if open_bytes:
            yield "�"


def _encoded(batches: Iterator[pa.RecordBatch], encoder: BytePairs) -> Iterator[pa.RecordBatch]:
    """(id, ids) of batches of (id, text), a few rows at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS):
            part = batch.slice(start, _ROWS)
            ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["id", "ids"])


def _decoded(batches: Iterator[pa.RecordBatch], stream: TextStream) -> Iterator[pa.RecordBatch]:
    """(id, ids, decoded) of batches of (id, ids)."""
    for batch in batches:
        texts = ["".join(stream.decode(np.frombuffer(ids.as_py() or b"", "<u4").tolist())) for ids in batch.column(1)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["id", "ids", "decoded"])


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                 decode: bool = False) -> DataFrame:
    """(id, ids) of every row of `docs`; `ids` packs the token ids as little-endian unsigned 32-bit integers.

    With `decode` a third column `decoded` holds the text that the ids give back.
    Strings that look like special tokens are ordinary text.  Null and empty texts
    have no tokens.  Repeated rows come back repeated.  A text needs memory in
    proportion to its own length only.
    """
    encoder = BytePairs(ranks)
    sent = docs.sparkSession.sparkContext.broadcast((encoder, TextStream(encoder.tokens)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream = sent.value
        found = _encoded(batches, encoder)
        with without_collector():
            yield from _decoded(found, stream) if decode else found

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"id {kind}, ids binary" + ", decoded string" * decode)


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], id_col: str = "id", ids_col: str = "ids") -> DataFrame:
    """(id, ids, decoded) of every row of `encoded`: the text of its packed ids; null ids are an empty text."""
    sent = encoded.sparkSession.sparkContext.broadcast(TextStream({rank: token for token, rank in ranks.items()}))
    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.select(id_col, ids_col).mapInArrow(lambda batches: _decoded(batches, sent.value), f"id {kind}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of tokens, and digests of its ids and of the text they decode to."""
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    found = encode_texts(read_table(spark, source_dir, "documents"), ranks, decode=True)
    return found.select(F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
