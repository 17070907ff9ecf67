"""Mixing, sharding and benchmark decontamination on small made-up rows, against plain Python."""

import random
from collections import Counter, defaultdict

import pytest

from tillhouse.llm import decontamination, mixing, sharding

SCHEMA = "doc_id long, text string, lang string, source string, size string, draw string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sizes = {"a": 300, "b": 40, "c": 40, None: 20, "z": 3}
    found = [(k, " ".join(f"w{rng.randrange(99)}" for _ in range(rng.choice([1, 9, 60]))), rng.choice(["en", "de", None]), s, "x", "y")
             for k, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    return [*found, (900, None, "en", "a", None, None), (901, "", None, "b", None, None), (None, "q r", "en", "a", "", ""), found[0]]


def plain_targets(sizes, weights, share, repeats):
    budget, order = share * sum(sizes.values()), sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full = {}
    while True:
        rest = [s for s in order if s not in full]
        left = budget - sum(full.values())
        got = {s: left * weight[s] / sum(weight[x] for x in rest) for s in rest}
        over = [s for s in rest if got[s] > repeats * sizes[s]]
        if not over:
            return full | got
        full |= {s: repeats * sizes[s] for s in over}


def test_mix_reaches_its_targets(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.draw_mix(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        longest[r.source] = max(longest[r.source], r["size"])
        assert 0 <= r.copies <= 2
    want = plain_targets(sizes, (5, 2, 1), 1.5, 2)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= longest[s] + 1 for s in want)  # equal rows enter together
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter()
    for r in mixed.collect():
        copies[r.source] += len((r.text or "").split())
    assert copies == Counter({s: n for s, n in taken.items() if n})
    assert sorted(map(str, got)) == sorted(map(str, mixing.draw_mix(docs.repartition(7)).collect()))


def test_mix_without_words(spark):
    docs = spark.createDataFrame([(1, None, None, None, "", ""), (2, " ", "", "s", "", "")], SCHEMA)
    assert [r.copies for r in mixing.draw_mix(docs).collect()] == [0, 0]
    assert mixing.mix_documents(docs).count() == 0 == mixing.draw_mix(docs.limit(0)).count()


def test_shards_have_near_equal_bytes(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    found = sharding.shard_documents(docs, shards=5).collect()
    held = Counter()
    for r in found:
        held[r.shard] += r["size"]
    assert sorted(map(str, (tuple(r.row) for r in found))) == sorted(map(str, rows))
    assert sorted(held) == list(range(5))
    assert max(held.values()) - min(held.values()) <= 3 * max(r["size"] for r in found)


def test_shards_follow_the_target_size(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    total = sum(len((r[1] or "").encode()) + 1 for r in rows)
    assert sharding.shard_documents(docs, target_bytes=total // 4 + 1).select("shard").distinct().count() == 4
    assert sharding.shard_documents(docs, target_bytes=2 * total).select("shard").distinct().count() == 1
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_leaks_match_brute_force(spark):
    rng = random.Random(2)
    words = [f"t{k}" for k in range(200)]
    items = [(k, " ".join(rng.choices(words, k=n))) for k, n in enumerate([4, 5, 8, 30, 60, 60])] + [(9, None), (None, "a b c d e f"), (3, "")]
    docs = []
    for k in range(60):
        text = rng.choices(words, k=rng.choice([3, 50, 900]))
        planted = (items[k % 6][1]).split()
        for _ in range(k % 4 * len(planted) // 20):
            planted[rng.randrange(len(planted))] = "zz"
        at = rng.randrange(len(text))
        docs.append((k, (" ".join(text[:at] + [w.upper() + "," for w in planted] + text[at:])), "", "", "", ""))
    docs += [(100, None, "", "", "", ""), (101, "", "", "", "", ""), docs[3], (None, docs[3][1], "", "", "", "")]

    def shingles(text):
        w = [x.strip(",") for x in (text or "").lower().split()]
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    want = {(d[0], i[0]) for d in docs for i in items if shingles(i[1]) and len(shingles(i[1]) & shingles(d[1])) >= 0.8 * len(shingles(i[1]))}
    table, tests = spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contaminated_pairs(table, tests).collect()
    assert {(r.id, r.item_id) for r in found} == want and len(want) > 20
    bad = {d for d, _ in want}
    clean = decontamination.without_benchmarks(table, tests)
    assert clean.columns == table.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter(d[0] for d in docs if d[0] not in bad)
    assert decontamination.without_benchmarks(table, tests.limit(0)).count() == len(docs)
