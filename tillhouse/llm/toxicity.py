"""Toxicity of whole texts, with disguised words restored before they are scored."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.common import read_table

# Letters that digits and symbols commonly stand for.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
_SEPARATORS = frozenset(" \t\n.-_*~'")
# A lookalike, a separator or a repeated letter, but not in plain numbers such as 4.55 or $455.
_DISGUISED = re.compile(r"(?![\d.\-_*~'$+!]*\d[\d.\-_*~'$+!]*$)(?=.*(?:[0-57-9@$!|+.\-_*~']|([^\W\d_])\1))", re.DOTALL)
_SPACED = re.compile(r"(?<!\S)(?:[^\W_] ){3,}[^\W_](?!\S)")
_SYMBOLS = 28  # word end, a to z, any other letter
_PREFIXES = (4, 5, 6)
_CACHED_WORDS = 300_000


def letter_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(code, n): how often each three symbols follow each other in the words of all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = np.zeros(0x250, np.int64)
        for c in range(0x250):
            symbol[c] = (ord(chr(c).lower()[0]) - 96 if chr(c).lower()[0] in "abcdefghijklmnopqrstuvwxyz" else 27) if chr(c).isalpha() else 0
        total = np.zeros(_SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                s = symbol[np.minimum(np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32), 0x24F)]
                s = np.concatenate([[0, 0], s, [0]])
                total += np.bincount((s[:-2] * _SYMBOLS + s[1:-1]) * _SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    return docs.select(text_col).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def _repeats(word: str) -> bool:
    """Whether a character follows itself, separators aside."""
    spelled = [c for c in word if c not in _SEPARATORS]
    return any(a == b for a, b in zip(spelled, spelled[1:], strict=False))


class Restorer:
    """Restores disguised words: the likeliest path through the letters each character may stand for."""

    def __init__(self, counts: dict[int, int]) -> None:
        seen = np.zeros(_SYMBOLS ** 3)
        seen[list(counts)] = list(counts.values())
        seen = seen.reshape(_SYMBOLS, _SYMBOLS, _SYMBOLS)
        pairs = seen.sum(0) + 0.1
        chance = pairs / pairs.sum(1, keepdims=True)
        self.cost = (-np.log((seen + 5 * chance[None]) / (seen.sum(2, keepdims=True) + 5))).tolist()

    def restore(self, word: str, merge: bool = True) -> str:
        """Viterbi decoding of one disguised word in lower case.

        A digit or symbol may stand for the letters it looks like, separators
        between letters vanish, and with `merge` a repeated letter may count once.
        """
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
        before = ""
        for char in word:
            if char in _SEPARATORS:
                continue
            reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            letters = LOOKALIKES.get(char, char)
            for (a, b), (cost, path) in paths.items():
                steps = [((b, s), cost + self.cost[a][b][s], (path, c)) for c in letters
                         for s in [ord(c) - 96 if "a" <= c <= "z" else 27]]
                if merge and char == before:
                    steps.append(((a, b), cost + 1.0, path))
                for state, price, way in steps:
                    if state not in reached or price < reached[state][0]:
                        reached[state] = price, way
            paths, before = reached, char
        _, path = min(((cost + self.cost[a][b][0], path) for (a, b), (cost, path) in paths.items()), key=lambda x: x[0])
        found = []
        while path:
            path, char = path
            found.append(char)
        return "".join(reversed(found))

    def features(self, word: str) -> list[str]:
        """The word as written and as restored, each marked as whole, and their beginnings, which carry stems.

        Marks of exclamation at the end may be letters or not, so both are tried,
        and so are repeated letters.
        """
        core = word.strip(".,;:?\"'()[]{}#%&*=<>/\\~`^-_")
        forms = {core, core.rstrip("!")}
        forms |= {self.restore(f, merge) for f in forms if _DISGUISED.match(f) for merge in {False, _repeats(f)}}
        return [*(f + "$" for f in forms), *{f[:k] for f in forms for k in _PREFIXES if len(f) >= k}]


def words_of(text: str | None) -> set[str]:
    """Distinct words in lower case; letters spelled out with spaces between them also count as one word."""
    low = (text or "").lower()
    return {*low.split(), *(m.group().replace(" ", "-") for m in _SPACED.finditer(low))}


def training_row(id_col: str) -> Column:
    """True for the rows that models may learn from; the rest is held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0


class ToxicityModel:
    """Telling words and stems with the share of toxic texts among those that hold them."""

    def __init__(self, restorer: Restorer, shares: dict[str, float], base: float) -> None:
        self.restorer, self.shares, self.base = restorer, shares, base

    def score(self, docs: DataFrame, text_col: str, into: str = "score") -> DataFrame:
        """Add `into`: the share of toxic texts among those that hold the text's most telling word, 0 to 1."""
        model = self

        @F.pandas_udf("double")
        def most_telling(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, float] = {}

            def share(word: str) -> float:
                found = known.get(word)
                if found is None:
                    if len(known) >= _CACHED_WORDS:
                        known.clear()
                    found = known[word] = max(model.shares.get(f, model.base) for f in model.restorer.features(word))
                return found

            for texts in batches:
                yield pd.Series([max(map(share, words_of(t)), default=model.base) for t in texts], dtype="float64")

        return docs.withColumn(into, most_telling(F.col(text_col)))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", labelled_rows: int = 20_000, prior_rows: float = 8.0) -> ToxicityModel:
    """Learn a model from labelled texts.

    The letter statistics come from all of `docs`.  The labels come from at
    most `labelled_rows` rows of `labels`, drawn by a hash of the id among those
    that may be learned from, which bounds the model.  A word's share of toxic
    texts is drawn towards the overall share as if `prior_rows` more texts held
    it, so rare words decide nothing.
    """
    restorer = Restorer({r.code: r.n for r in letter_counts(docs, text_col).collect()})
    drawn = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & training_row(id_col))
             .select(F.col(id_col).alias("labelled"), F.col(label_col).cast("int").alias("label"))
             .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(labelled_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(held: Counter) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([f for f, _ in held], pa.string()), pa.array([t for _, t in held], pa.int32()),
                                               pa.array(list(held.values()), pa.int64())], ["feature", "label", "n"])

        held: Counter = Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held.update((f, label) for f in {"", *(f for w in words_of(text) for f in restorer.features(w))})
                if len(held) >= _CACHED_WORDS:
                    yield table(held)
                    held = Counter()
        yield table(held)

    counts = (docs.select(id_col, text_col).join(F.broadcast(drawn), F.col(id_col) == F.col("labelled")).select(text_col, "label")
              .mapInArrow(count, "feature string, label int, n long").groupBy("feature")
              .agg(F.sum(F.when(F.col("label") == 1, F.col("n")).otherwise(0)).alias("toxic"), F.sum("n").alias("texts"))
              .where("feature = '' or toxic >= 4 and toxic * 3 >= texts").collect())
    whole = next(((r.toxic, r.texts) for r in counts if not r.feature), (0, 0))
    base = (whole[0] + 0.1) / (whole[1] + 1)
    shares = {r.feature: (r.toxic + prior_rows * base) / (r.texts + prior_rows) for r in counts if r.feature}
    return ToxicityModel(restorer, shares, min(base, 0.49))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """The rows of `docs` that score below `limit`; null and empty texts stay; columns stay as they are."""
    rows = docs.select(F.struct("*").alias("row"), F.col("text").alias("text"))
    return fit(docs, labels).score(rows, "text").where(F.col("score") < limit).select("row.*")


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of the rows that are not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = fit(docs, read_table(spark, source_dir, "labels")).score(docs, "text")
    return scored.select("doc_id", (~training_row("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
