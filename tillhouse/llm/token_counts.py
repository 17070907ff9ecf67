"""Token counts of texts under a unigram vocabulary."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping

import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.common import read_table

WORD_START = "▁"
_CACHED_WORDS = 400_000


def piece_scores(model_file: str) -> dict[str, float]:
    """Log scores of a vocabulary file's pieces by Zipf's law over their order of frequency.

    The file orders pieces by how early they were merged but holds no unigram probabilities.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [i for i in range(model.vocab_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return {model.id_to_piece(i): -math.log(rank + 2.7) for rank, i in enumerate(pieces)}


def count_tokens(words: Iterable[str], scores: Mapping[str, float]) -> dict[str, int]:
    """Tokens of each distinct word in its best segmentation, which has the greatest sum of scores.

    Sorted words visit the trie of all words depth first, so the forward
    scores of a shared prefix are computed once and kept while words go on
    from it.  A character without a piece costs more than any piece and counts as its UTF-8 bytes.
    """
    longest, unknown = max(map(len, scores), default=1), min(scores.values(), default=0.0) - 10
    best, tokens, before, counts = [0.0], [0], "", {}
    for word in sorted(set(words)):
        text = WORD_START + word
        shared = len(os.path.commonprefix((before, text)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(text) + 1):
            top, n = best[end - 1] + unknown, tokens[end - 1] + len(text[end - 1].encode("utf-8", "replace"))
            for start in range(max(0, end - longest), end):
                score = scores.get(text[start:end])
                if score is not None and best[start] + score > top:
                    top, n = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(n)
        counts[word], before = tokens[-1], text
    return counts


def with_token_counts(docs: DataFrame, scores: Mapping[str, float], text_col: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add `into`: tokens of the whole text, the sum over its words; 0 for null and blank texts."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for texts in batches:
            words = [(t or "").split() for t in texts]
            fresh = {w for ws in words for w in ws if w not in known}
            if len(known) + len(fresh) > _CACHED_WORDS:
                known, fresh = {}, {w for ws in words for w in ws}
            known |= count_tokens(fresh, scores)
            yield pd.Series([sum(map(known.__getitem__, ws)) for ws in words], dtype="int64")

    return docs.withColumn(into, count(F.col(text_col)))


def document_token_counts(spark: SparkSession, source_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document with its number of tokens; `model_file` defaults to a vocabulary in TOKENIZER_DIR."""
    scores = piece_scores(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return with_token_counts(read_table(spark, source_dir, "documents").select("doc_id", "text"), scores).select("doc_id", "n_tokens")
