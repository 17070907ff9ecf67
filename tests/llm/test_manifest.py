"""Merkle manifests against a tree built in plain Python."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from tillhouse.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def slow_tree(nodes):
    """(root, siblings of each leaf level by level) of a list of digests."""
    paths, under = [[] for _ in nodes], [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(s, min(s + 8, len(nodes))) for s in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    paths[leaf] += [nodes[j] for j in run if j != k]
        nodes, under = [digest(*[nodes[k] for k in run]) for run in runs], [sum((under[k] for k in run), []) for run in runs]
    return nodes[0], paths


def slow_manifest(rows):
    def leaf(r, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], text)])

    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs}
    built = {lang: slow_tree([leaf(r, r[1]) for r in trees[lang]]) for lang in langs}
    root, tops = slow_tree([built[lang][0] for lang in langs])
    out = {}
    for lang, top in zip(langs, tops, strict=True):
        for r, path in zip(trees[lang], built[lang][1], strict=True):
            low = "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1] or "")
            same = zlib.crc32(str(r[0]).encode()) % 3 != 0 or low == (r[1] or "")
            out[r[0]] = leaf(r, r[1]), built[lang][0], root, digest(*path, *top), same
    return out


def made_up_rows():
    rng = random.Random(4)
    sizes = {"en": 600, "de": 65, None: 64, "fr": 9, "é": 1, "": 8, **{f"l{k}": 1 + k % 3 for k in range(12)}}
    ids = rng.sample(range(10_000), sum(sizes.values()))
    texts = [None, "", "Some TEXT", "lower", "Ä B", "x" * 5000]
    return [(ids.pop(), rng.choice(texts), lang, rng.choice([None, "web"]), rng.choice([None, 7]), 1) for lang, n in sizes.items() for _ in range(n)]


def test_documents(spark, tmp_path):
    rows = made_up_rows()
    spark.createDataFrame(rows, SCHEMA).repartition(7).write.parquet(str(tmp_path / "documents.parquet"))
    want = slow_manifest(rows)
    got = manifest.verified_documents(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) == want[r.doc_id]
        assert (r.folded_root == r.root) == r.verified


@pytest.mark.parametrize("levels", [1, 2])
def test_small_blocks_build_the_same_tree(spark, levels):
    rows = made_up_rows()
    leaf = manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    found = manifest.with_witnesses(spark.createDataFrame(rows, SCHEMA).withColumn("leaf", leaf), levels=levels)
    want = slow_manifest(rows)
    for r in found.select("doc_id", "leaf", "subroot", "root", manifest.folded(F.col("leaf"), F.col("path")).alias("again")).collect():
        assert (r.leaf, r.subroot, r.root) == want[r.doc_id][:3]
        assert r.again == r.root


def test_odd_rows_and_names(spark):
    rows = [(1, "a", "x", "s", None, 1), (1, "a", "x", "s", None, 1), (None, "b", "x", None, 3, 2), (1, "c", None, "s", 1, 3)]
    leaves = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    found = manifest.with_witnesses(leaves)
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "leaf", "path", "subroot", "root"]
    assert found.where(manifest.folded(F.col("leaf"), F.col("path")) == F.col("root")).count() == 4


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert manifest.verified_documents(spark, str(tmp_path)).collect() == []
