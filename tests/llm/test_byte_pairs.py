"""Byte-level BPE against the tiktoken library, and back to the text again."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tillhouse.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_pairs.PIECES, mergeable_ranks=ranks, special_tokens={})


def odd_texts():
    """Made-up texts: words, marks, runs of one character, white space of all kinds."""
    rng = random.Random(2)
    alphabets = ["ab", "abcdefgh ", "aA0 \n.'st", "the ing on er re", "=-_ ", "é漢ü   ", "ÃÂ", "🙂a\x1c\x85 "]
    texts = ["", " ", "it's  <|endoftext|>\n\n x", "\r\n\t ", "a" * 3000]
    return texts + ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 80))) for _ in range(4000)]


def test_encodes_as_the_library_does(ranks, library, monkeypatch):
    monkeypatch.setattr(byte_pairs, "_SLICE", 50)  # most texts take several slices
    monkeypatch.setattr(byte_pairs, "_MOVES", 3000)  # and the encoder starts over now and then
    encoder = byte_pairs.BytePairs(ranks)
    for text in odd_texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode_ordinary(text), text


def test_tokens_leave_before_a_long_piece_ends(ranks):
    encoder = byte_pairs.BytePairs(ranks)
    state, settled = 0, []
    for byte in b"international" * 40:
        state, tokens = encoder.moves.get(state << 8 | byte) or encoder._move(state, byte)
        settled += tokens
    longest = max(map(len, ranks))
    assert sum(len(encoder.tokens[t]) for t in settled) >= 13 * 40 - longest


def test_text_streams_out_character_by_character(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    stream = byte_pairs.TextStream(tokens)
    one_byte = {token[0]: rank for token, rank in ranks.items() if len(token) == 1}
    data = "aé漢🙂".encode()
    assert list(stream.decode(one_byte[b] for b in data)) == ["a", "", "é", "", "", "漢", "", "", "", "🙂"]
    assert "".join(stream.decode(one_byte[b] for b in b"\xe6\xbc")) == "�"
    assert "".join(stream.decode(one_byte[b] for b in b"\xffa\x80")) == "�a�"


def test_documents(spark, library, tmp_path):
    texts = [None, "", *odd_texts()[2:300], "long text, " * 60_000]
    rows = [(k, t, b"x") for k, t in enumerate(texts)] + [(5, texts[5], None)]
    spark.createDataFrame(rows, "doc_id long, text string, ids binary").write.parquet(str(tmp_path / "documents.parquet"))
    found = byte_pairs.encoded_documents(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = texts[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert tuple(row)[1:] == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect() == []


def test_ids_decode_later(spark, ranks):
    docs = spark.createDataFrame([(1, "Äb  c"), (2, None)], "doc_id long, text string")
    found = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, ranks), ranks).collect()
    assert {r.id: r.decoded for r in found} == {1: "Äb  c", 2: ""}
