"""Alignment of two tokenizers against plain loops over the tokens of the public libraries."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from tillhouse.llm import alignment


def slow_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    ranks = {rank: token for token, rank in alignment.read_byte_level(os.path.join(folder, "byte_bpe_50k.json")).items()}
    cut = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled = [[ranks[t] for t in a], [bytes([int(p[3:5], 16)]) if second.is_byte(t) else p.replace("▁", " ").encode()
                                           for t, p in zip(b, map(second.id_to_piece, b), strict=True)]]
        if any(b"".join(s) != f" {text}".encode() for s in spelled):
            a, b, spelled = [], [], [[], []]
        ends = [[sum(map(len, s[:k + 1])) for k in range(len(s))] for s in spelled]
        groups, start = [], [0, 0]
        for end in sorted(set(ends[0]) & set(ends[1])):
            stop = [e.index(end) + 1 for e in ends]
            groups.append((a[start[0]:stop[0]], b[start[1]:stop[1]]))
            start = stop
        cut.append((a, b, groups))
    counts = Counter((x[-1], y[-1]) for _, _, groups in cut for x, y in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    out = []
    for a, b, groups in cut:
        n = [counts[x[-1], y[-1]] for x, y in groups]
        told = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((len(a), len(b), len(groups), len(groups), sum(k == best[y[-1]] for k, (_, y) in zip(n, groups, strict=True)), sum(n),
                    hashlib.sha256(told.encode()).hexdigest() if told else ""))
    return out


def test_documents(spark, tmp_path):
    rng = random.Random(7)
    words = ["the", "Station", "über", "漢字", "tokenization", "a▁b", "<s>", "<|endoftext|>", "  ", "\n", "\t", "42", "don't", "🙂", " "]
    texts = [None, "", " ", "▁", "plain", "plain", *(" ".join(rng.choices(words[:5] + words[6:], k=rng.randrange(1, 40))) for _ in range(200)),
             " ".join(words), "a long text of few words " * 8000]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, groups string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    want = slow_alignment(texts[:-1])
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    long = got[len(texts) - 1]
    assert long[2] == long[3] > 40_000
    # The long text changes the counts, so those are compared on a corpus without it.
    assert [got[k][:4] + got[k][6:] for k in range(len(want))] == [w[:4] + w[6:] for w in want]
    spark.createDataFrame(rows[:-1], "doc_id long, text string, groups string").write.parquet(str(tmp_path / "short" / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in alignment.aligned_documents(spark, str(tmp_path / "short")).collect()}
    assert [got[k] for k in range(len(want))] == want
    assert want[3][0] == want[0][0] == 0 < want[4][0]


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.aligned_documents(spark, str(tmp_path)).collect() == []
