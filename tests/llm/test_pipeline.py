"""The whole corpus preparation on small made-up tables, and how well toxicity is learned."""

import random

import pytest

import corpus_pipeline
from tillhouse.llm import toxicity
from tillhouse.llm.common import stored

# Texts, insults and benchmark items are made up for the test.
INSULTS = ["idiot", "1d10t", "i.d.i.o.t", "bastard", "b@stard", "idiooot"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, shard string, keep_text int"


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ter", "and", "so", "re", "bi"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(21)
    rows, toxic = [], set()
    for i in range(600):
        text = prose(rng, 80)
        if i % 6 == 0:
            toxic.add(i)
            text = f"{text} you {rng.choice(INSULTS)} {prose(rng, 5)}"
        rows.append((i, text, rng.choice(["en", None]), rng.choice(["web", "web", "web", "books", None]), len(text), "big", "s", i))
    return rows, toxic


def stored_tables(spark, folder, rows, toxic, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] in toxic)) for r in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_pipeline_keeps_what_it_should(spark, tmp_path, corpus):
    rows, toxic = corpus
    rng = random.Random(22)
    items = [(k, prose(rng, 30)) for k in range(3)]
    clean = [r for r in rows if r[0] not in toxic]
    copies = [(1000 + k, r[1].upper(), *r[2:]) for k, r in enumerate(clean[:40])]
    leaks = [(2000 + k, f"{prose(rng, 40)} {t} {prose(rng, 40)}", "en", "web", 1, None, None, None) for k, t in items]
    odd = [(3000, prose(rng, 60_000), "en", "books", None, "", "", 0), (3001, None, None, None, None, None, None, None), (3002, "", "en", "web", 0, "", "", 0)]
    stored_tables(spark, tmp_path, [*rows, *copies, clean[50], *leaks, *odd], toxic, items)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)))
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        if name != "sharding":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    safe = {r[0] for r in clean}
    assert len(toxic & set(kept["toxicity"])) <= len(toxic) // 20 and safe <= set(kept["toxicity"])
    one_each = kept["near_duplicates"]
    assert len(one_each) == len(set(one_each)) and safe <= set(one_each) and not {r[0] for r in copies} & set(one_each)
    assert {3000, 3001} <= set(one_each) and 3002 not in one_each  # texts without words are copies of each other
    assert set(one_each) - set(kept["benchmark_decontamination"]) == {r[0] for r in leaks}
    assert set(kept["source_mixing"]) <= set(kept["benchmark_decontamination"])
    assert sorted(kept["sharding"]) == sorted(kept["source_mixing"])
    done = corpus_pipeline.run(spark, str(tmp_path))
    assert done.columns == ["doc_id", "text", "lang", "source", "n_chars", "keep_text", "shard", "size"]
    found = done.collect()
    assert sorted(r.doc_id for r in found) == sorted(kept["sharding"])
    assert all(r["size"] == len((r.text or "").encode()) + 1 and 0 <= r.shard < 16 for r in found)


def test_pipeline_without_documents(spark, tmp_path):
    stored_tables(spark, tmp_path, [], set(), [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_toxicity_is_learned_from_labels(spark, corpus):
    rows, toxic = corpus
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(r[0], int(r[0] in toxic)) for r in rows], "doc_id long, toxic int")
    found = toxicity.fit(docs, labels).score(docs.withColumn("held_out", ~toxicity.training_row("doc_id")), "text").where("held_out").collect()
    hits = [r.doc_id in toxic for r in found if r.score >= 0.5]
    missed = [r for r in found if r.doc_id in toxic and r.score < 0.5]
    assert len(found) > 80 and len(hits) > 10 and all(hits) and len(missed) <= len(hits) // 10
