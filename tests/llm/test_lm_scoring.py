"""Language-model scores: single words against plain Python, the suffix tree by its laws and held-out likelihood."""

import math
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillhouse.llm import lm_scoring


@pytest.mark.parametrize("common", [200_000, 10, 0])
def test_scores(spark, common):
    rng = random.Random(8)
    parts = ["ba", "no", "tri", "é", "sto", "lu"]
    vocabulary = ["".join(rng.choices(parts, k=rng.choice([1, 2, 2, 3]))) for _ in range(200)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 50, 300]))) for _ in range(150)] + [None, "", " \t", "Ba  NO\nba", "漢字 3$"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, score string")
    got = {r.id: r for r in lm_scoring.score_texts(docs, lm_scoring.training_row("doc_id"), common_words=common).collect()}

    def tokens(text):
        return "".join(c.lower() if c.isascii() else c for c in text or "").split() + [None]

    held = {k for k in range(len(texts)) if zlib.crc32(str(k).encode()) % 5 == 1}
    seen = Counter(w for k, t in enumerate(texts) if k not in held for w in tokens(t))
    n, v = sum(seen.values()), len(seen)
    for k, t in enumerate(texts):
        words = tokens(t)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(words), sum(w in seen for w in words), n)
        assert got[k].base_score == pytest.approx(sum(math.log10((seen[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words))
        assert got[k].score < 0
    letters = sum(len(texts[k] or "") + 1 for k in held)
    assert sum(got[k].score for k in held) > -0.45 * letters  # random letters of this alphabet cost about 1 each


def slow_tree_scores(texts, least_count):
    """Scores of `texts` under a tree learned from them, with contexts as tuples of symbols."""
    symbol, share = lm_scoring._symbol_table()
    coded = [(0,) * 4 + tuple(lm_scoring.encode(t, symbol).tolist()) for t in texts]
    seen = {}
    for code in coded:
        for k in range(4, len(code)):
            for m in range(5):
                seen.setdefault(code[k - m:k], Counter())[code[k]] += 1
    chance, kept = {}, set()
    for context in sorted(seen, key=len):
        n, total = seen[context], sum(seen[context].values())
        if not context:
            chance[context] = [(n[s] + 0.5) / (total + 32) for s in range(64)]
            kept.add(context)
        elif total >= least_count:
            parent = chance[context[1:]]
            chance[context] = [(n[s] + 4 * parent[s]) / (total + 4) for s in range(64)]
            if sum(c * math.log(chance[context][s] / parent[s]) for s, c in n.items()) > 3 * len(n):
                kept.add(context)
    scores = []
    for code in coded:
        longest = [next(code[k - m:k] for m in range(4, -1, -1) if code[k - m:k] in kept) for k in range(4, len(code))]
        scores.append(sum(math.log10(chance[c][s]) + share[s] for c, s in zip(longest, code[4:], strict=True)))
    return scores, len(kept)


@pytest.mark.parametrize("common", [65_536, 20, 1])
def test_tree_matches_brute_force(spark, common):
    rng = random.Random(3)
    words = ["the", "then", "there", "other", "station", "über", "42", "naïve", "x"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(150)] + ["", None, "the " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want, size = slow_tree_scores(texts, 50)
    got = {r.id: r.score for r in lm_scoring.score_texts(docs, F.lit(True), common_contexts=common).collect()}
    assert size > 40
    for k, score in enumerate(want):
        assert got[k] == pytest.approx(score, rel=1e-4, abs=1e-4)


def test_tree_grows_with_the_corpus(spark):
    rng = random.Random(5)
    texts = [(" ".join("".join(rng.choices("abcdefghijk", k=3)) * 2 for _ in range(30)),) for _ in range(2000)]
    sizes = [lm_scoring.learn_tree(spark.createDataFrame(texts[:n], "text string"), "text").count() for n in (100, 500, 2000)]
    assert sizes[0] * 2 < sizes[1] < sizes[2]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert lm_scoring.score_texts(docs, F.lit(True)).collect() == []
