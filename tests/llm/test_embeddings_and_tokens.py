"""Embedding near-duplicates against all pairs; token counts against a tokenizer library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer, models

from tests.llm.test_simhash_dedup import slow_components
from tillhouse.llm import embedding_dedup, token_counts


@pytest.mark.parametrize("block", [4000, 20])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "_BLOCK", block)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((12, 16))
    x = np.concatenate([c + rng.standard_normal((25, 16)) * 0.12 for c in centres] + [np.repeat(centres[:1], 9, 0), centres[:3] * 4]).astype(np.float32)
    rows = [(int(k), v.tolist(), 0, "x") for k, v in enumerate(x)]
    odd = [None, [0.0] * 16, [], [float("nan")] * 16, [None] + [1.0] * 15, [1.0, 2.0]]
    rows += [(1000 + k, v, 0, "x") for k, v in enumerate(odd)]
    got = {r.id: r for r in embedding_dedup.embedding_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>, node int, root string")).collect()}
    y = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = (y @ y.T >= 0.95) & ~np.eye(len(y), dtype=bool)
    found, want = sum(got[k].n_links for k in range(len(y))), near.sum()
    assert 0.99 * want <= found <= want
    parts = slow_components(range(len(y)), zip(*map(np.ndarray.tolist, np.nonzero(np.triu(near))), strict=True))
    assert sum(got[k].component == parts[k] for k in parts) >= 0.99 * len(parts)
    assert all(got[1000 + k].n_links == 0 and got[1000 + k].component == 1000 + k for k in range(len(odd)))
    assert len(got) == len(rows)


def test_counts_match_a_tokenizer(spark):
    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    vocabulary = [("<unk>", 0.0), *scores.items()]
    tokenizer = Tokenizer(models.Unigram(vocabulary, 0, False))
    words = "The theory thereof then theatre Überraschung été l'eau $$$ x " + "internationalisation " + "ab" * 200
    texts = [words, None, "", " \n", "the the The"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, count int")
    got = {r.doc_id: r.n_tokens for r in token_counts.with_token_counts(docs, scores).collect()}
    want = [sum(len(tokenizer.encode(token_counts.WORD_START + w).ids) for w in (t or "").split()) for t in texts]
    assert [got[k] for k in range(len(texts))] == want


def test_characters_without_a_piece_count_as_bytes():
    assert token_counts.count_tokens(["a", "aé", "b"], {"▁a": -1.0, "▁": -2.0}) == {"a": 1, "aé": 3, "b": 2}
