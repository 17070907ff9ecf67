"""Repeated passages and lines of made-up texts against brute force."""

import random

from tillhouse.llm import repeat_removal


def slow_cut(rows):
    seen, out = set(), {}
    for i, text in sorted(rows):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 99):
            s = data[p:p + 100]
            if s in seen:
                gone[p:p + 100] = [True] * 100
            seen.add(s)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        out[i] = (len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), kept)
    return out


def test_repeats_match_brute_force(spark):
    rng = random.Random(6)

    def fresh(n):
        return "".join(rng.choice("abcé \n") for _ in range(n))

    passages = [fresh(n) for n in (80, 99, 101, 130, 400)]
    texts = [None, "", "a" * 99, "a" * 100, "a" * 350, "ab" * 300, fresh(99)]
    for _ in range(60):
        text = fresh(rng.choice([5, 60, 700]))
        for _ in range(rng.randrange(4)):
            p = rng.choice(passages)
            cut = rng.randrange(40)
            text = text[:300] + p[cut:] + text[300:]
        texts.append(text)
    texts += [texts[20], texts[20][:250] + "x" + texts[20][250:]]
    ids = rng.sample(range(1000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, at int").repartition(5)
    got = {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeat_removal.remove_repeats(docs).collect()}
    assert got == slow_cut(rows)


def word_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]
