"""SimHash near-duplicates against a brute-force comparison of all pairs."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tillhouse.llm import simhash_dedup as sd
from tillhouse.llm.common import connected_components

SCHEMA = "doc_id long, text string, root string, print string"


def slow_fingerprint(text, k=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    parts = [words[i:i + k] for i in range(len(words) - k + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(p), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(ids, linked):
    parent = {i: i for i in ids}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {i: top(i) for i in ids}


def near_texts(rng, groups=12, copies=9):
    """Made-up texts: groups of copies with a few words changed."""
    texts = [None, "", " \n", "One", "one", "Éa b"]
    for _ in range(groups):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([4, 40, 400]))]
        for _ in range(copies):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"w{rng.randrange(500)}"
            texts.append(" ".join(copy))
    return texts


def test_components_match_brute_force(spark):
    texts = near_texts(random.Random(3))
    rows = [(k * 7 % len(texts) if len(texts) % 7 else k, t, "x", "y") for k, t in enumerate(texts)]
    prints = {i: slow_fingerprint(t) for i, t, *_ in rows}
    ids = sorted(prints)
    want = slow_components(ids, [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    got = sd.simhash_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: r.print % 2 ** 64 for r in got} == prints
    assert {r.id: r.component for r in got} == want


def test_long_posting_lists_find_the_same_links(spark, monkeypatch):
    monkeypatch.setattr(sd, "_PAIRWISE", 70)  # neighbours are looked up in longer lists
    rng = random.Random(5)
    base = rng.getrandbits(64)
    values = {base ^ sum(1 << b for b in rng.sample(range(24), rng.randrange(5))) for _ in range(400)}
    values |= {v ^ (1 << 63) for v in list(values)[:90]}
    df = spark.createDataFrame([(v - 2 ** 64 if v >= 2 ** 63 else v,) for v in values], "print long").coalesce(1)
    ids = sorted(values)
    want = slow_components(ids, [(a, b) for a in ids for b in ids if a < b and (a ^ b).bit_count() <= 3])
    for r in connected_components(sd.link_fingerprints(df)).groupBy("root").agg(F.collect_set("node").alias("n")).collect():
        assert len({want[n % 2 ** 64] for n in r.n}) == 1
        assert len(r.n) == sum(x == want[r.n[0] % 2 ** 64] for x in want.values())


def test_looking_neighbours_up_links_as_comparing_pairs_does():
    rng = np.random.default_rng(1)
    some = rng.integers(0, 1 << 23, 500, np.uint64) << np.uint64(40)
    run = np.unique(np.r_[some, some[:100] ^ np.uint64(1 << 63)].view(np.int64)).view(np.uint64)
    free = [np.uint64(1 << b) for b in range(40, 64)]
    by_pairs, looked_up = (sd._link_run(run, np.arange(len(run)), free, 1, most) for most in (len(run), 0))
    assert len(set(by_pairs.tolist())) <= 500
    assert np.array_equal(by_pairs, looked_up)


def test_one_row_of_each_component_stays(spark):
    same = "a b c d e f g"
    rows = [(5, same, "r", "p"), (2, same, "r2", "p"), (2, same, "r2", "p"), (None, same, "r", "p"), (None, "q r s", "r", "p"),
            (None, "x y z", "r", "p"), (7, None, "r", "p"), (8, "", "r", "p"), (9, "other words here", None, None)]
    kept = sd.keep_one_per_component(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "root", "print"]
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(2, same), (None, "q r s"), (None, "x y z"), (7, None), (9, "other words here")], key=str)


def test_empty_table(spark):
    assert sd.keep_one_per_component(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_chain_is_one_component(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(links)
    assert found.count() == 301 and found.select("root").distinct().count() == 1
