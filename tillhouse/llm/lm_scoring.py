"""Log probabilities of whole texts under a probabilistic suffix tree and under single words."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.common import WORD, ascii_lower, read_table, stored

# Symbols of the tree: 0 the text's edge, 1 a gap between words, then these letters and marks
# one by one; last digits, other ASCII marks and all other characters, each as one symbol.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâäæçèéêëíîïñòóôöœßùúûü.,'-"
_SYMBOLS = 64
_DIGIT, _MARK, _OTHER = len(LETTERS) + 2, len(LETTERS) + 3, len(LETTERS) + 4
_DEPTH = 4


def _symbol_table() -> tuple[np.ndarray, np.ndarray]:
    """Symbol of each code point up to 0x2FF, and log10 of a character's share of its symbol."""
    symbol = np.full(0x300, _OTHER, np.uint32)
    symbol[:128] = _MARK
    symbol[[ord(c) for c in "0123456789"]] = _DIGIT
    for k, c in enumerate(LETTERS):
        symbol[ord(c)] = k + 2
    symbol[[ord(c) for c in " \t\n\v\f\r"]] = 1
    share = np.zeros(_SYMBOLS)
    share[[_DIGIT, _MARK, _OTHER]] = -np.log10([10, 128, 0x110000])
    return symbol, share


def encode(text: str | None, symbol: np.ndarray) -> np.ndarray:
    """Symbols of a text: lower-case A-Z, gaps of white space as one, none at the edges, then the edge."""
    low = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    low = np.where((low >= 65) & (low <= 90), low + 32, low)
    found = symbol[np.minimum(low, len(symbol) - 1)]
    gap = found == 1
    found = found[~(gap & np.r_[True, gap[:-1]])]
    return np.r_[found[:-1] if len(found) and found[-1] == 1 else found, np.uint32(0)].astype(np.uint32)


def contexts(symbols: np.ndarray) -> np.ndarray:
    """Code of the `_DEPTH` symbols before each position; the text's edge fills the start."""
    padded = np.r_[np.zeros(_DEPTH, np.uint32), symbols]
    code = np.zeros(len(symbols), np.uint32)
    for k in range(_DEPTH):
        code = code * _SYMBOLS + padded[k:k + len(symbols)]
    return code


def training_row(id_col: str) -> Column:
    """True for the rows that the model learns from; the rest is held out."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 1, F.lit(True))


class SuffixTree:
    """What the tasks know of the tree: the chances after its commonest contexts, and which other contexts it has."""

    def __init__(self, common: pa.Table, others: pa.Table) -> None:
        """`common` (depth, context, chance), the root first; `others` (depth, context)."""
        self.common, self.others = ([t.column(c).to_numpy() for c in ("depth", "context")] for t in (common, others))
        found = common.column("chance").combine_chunks().flatten().to_numpy() if len(common) else np.full(_SYMBOLS, 1 / _SYMBOLS)
        self.chances = np.log10(found).astype(np.float32).reshape(-1, _SYMBOLS)

    def state_table(self) -> np.ndarray:
        """For every code of `_DEPTH` symbols, the longest context of the tree that it ends in.

        That is its place among the common ones, or less than zero its depth if it is one of the others.
        """
        table = np.zeros(_SYMBOLS ** _DEPTH, np.int32)
        for m in range(1, _DEPTH + 1):
            by_end = table.reshape(-1, _SYMBOLS ** m)
            at = np.flatnonzero(self.common[0] == m)
            by_end[:, self.common[1][at]] = at
            by_end[:, self.others[1][self.others[0] == m]] = -m
        return table


def learn_tree(docs: DataFrame, text_col: str, least_count: int = 50, least_gain: float = 3.0, smoothing: float = 4.0) -> DataFrame:
    """(depth, context, held, chance) of the tree's contexts: how often each was seen, and the chance of each next symbol.

    A context is kept if it was seen `least_count` times and if coding what followed it by
    its own distribution instead of its parent's, the context less its first symbol, saves
    `least_gain` nats for every symbol that it has seen follow.  Each distribution is smoothed by its
    parent's with the weight of `smoothing` symbols.  So the tree grows with the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol, _ = _symbol_table()
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(n)], ["code", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                symbols = encode(text, symbol)
                held.append(contexts(symbols) * np.uint32(_SYMBOLS) + symbols)
                size += len(symbols)
                if size >= 16_000_000:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    grams = stored(docs.select(text_col).mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
    levels: list[DataFrame] = []
    for m in range(_DEPTH + 1):
        code = F.col("code") % _SYMBOLS ** (m + 1)
        seen = F.map_from_entries(F.collect_list(F.struct((F.col("code") % _SYMBOLS).cast("int"), F.col("n").cast("double"))))
        level = (grams.groupBy(code.alias("code")).agg(F.sum("n").alias("n"))
                 .groupBy(F.floor(F.col("code") / _SYMBOLS).alias("context")).agg(F.sum("n").alias("held"), seen.alias("seen"))
                 .withColumn("seen", F.transform(F.sequence(F.lit(0), F.lit(_SYMBOLS - 1)), lambda k: F.coalesce(F.try_element_at("seen", k), F.lit(0.0)))))
        if m == 0:
            level = level.withColumn("chance", F.transform("seen", lambda n: (n + 0.5) / (F.col("held") + 0.5 * _SYMBOLS))).withColumn("kept", F.lit(True))
        else:
            parents = levels[-1].select(F.col("context").alias("end"), F.col("chance").alias("parent"))
            saved = F.zip_with("seen", F.zip_with("chance", "parent", lambda own, parent: F.ln(own / parent)), lambda n, gain: n * gain)
            level = (level.where(F.col("held") >= least_count).join(parents, F.col("context") % _SYMBOLS ** (m - 1) == F.col("end"))
                     .withColumn("chance", F.zip_with("seen", "parent", lambda n, parent: (n + smoothing * parent) / (F.col("held") + smoothing)))
                     .withColumn("kept", F.aggregate(saved, F.lit(0.0), lambda a, x: a + x) > least_gain * F.size(F.filter("seen", lambda n: n > 0))))
        levels.append(stored(level.select(F.lit(m).alias("depth"), "context", "held", "chance", "kept")))
    return reduce(DataFrame.unionByName, levels).where("kept").drop("kept")


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, c): how often each word occurs in all texts."""
    words = F.regexp_extract_all(ascii_lower(F.col(text_col)), F.lit(WORD), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("c"))


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text", common_words: int = 200_000,
                common_contexts: int = 65_536) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score) of every row of `docs`, learned from the rows where `train` holds.

    `score` is the tree's log10 probability of the text: its characters in
    lower case, gaps between words as one, and its end.  `base_score` takes
    every word, and the end, by its own frequency.  The `common_words` most
    frequent words and the `common_contexts` most frequent contexts of the tree are sent to
    every task; the rest is looked up by joins.
    Null texts count as empty; repeated rows come back repeated.
    """
    training = docs.where(train).select(text_col)
    tree = learn_tree(training, text_col)
    rank = F.array(-F.col("held"), F.col("depth").cast("long"), F.col("context"))
    sent_contexts = tree.orderBy(rank).limit(common_contexts).toArrow()
    others = tree.where(F.lit(False))
    if len(sent_contexts) == common_contexts:
        last = sent_contexts.slice(common_contexts - 1).to_pylist()[0]
        others = stored(tree.where(rank > F.array(*[F.lit(v).cast("long") for v in (-last["held"], last["depth"], last["context"])])))
    model = SuffixTree(sent_contexts, others.select("depth", "context").toArrow())  # contexts have at most four symbols, which bounds their number
    words = stored(word_counts(training, text_col))
    ends = training.count()
    tokens, kinds = words.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    room, least = common_words, None
    for r in words.groupBy("c").count().orderBy(F.desc("c")).toLocalIterator():
        room -= r["count"]
        if room < 0:
            break
        least = r.c
    common = words.where(F.col("c") >= least).toArrow() if least else pa.table({"word": [], "c": []})
    known = dict(zip(common.column("word").to_pylist(), common.column("c").to_pylist(), strict=True))
    sent = docs.sparkSession.sparkContext.broadcast((known, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = sent.value
        weight = {w.encode(): float(np.log10(c + 0.5)) for w, c in counts.items()}
        state, (symbol, share) = model.state_table(), _symbol_table()
        for batch in batches:
            out: list[tuple] = []
            for text in batch.column(1).to_pylist():
                found = (text or "").encode("utf-8", "surrogatepass").lower().split()
                sums = [weight.get(w) for w in found]
                rare = [w.decode("utf-8", "surrogatepass") for w, s in zip(found, sums, strict=True) if s is None]
                symbols = encode(text, symbol)
                before = contexts(symbols)
                states = state[before]
                here = states >= 0
                tree_score = model.chances[states[here], symbols[here]].sum(dtype=np.float64) + share[symbols].sum()
                depth = -states[~here].astype(np.int64)
                looked_up = (depth << 24 | before[~here] & (1 << 6 * depth) - 1) << 6 | symbols[~here]
                out.append((len(found) + 1, len(found) - len(rare), sum(s for s in sums if s is not None), float(tree_score), rare, looked_up))
            if out:
                types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.int64()))
                columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_tokens", "n_common", "common_sum", "tree_sum", "rare", "looked_up"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = stored(docs.select(id_col, text_col).mapInArrow(score, f"id {id_type}, n_tokens long, n_common long, common_sum double, tree_sum double, rare array<string>, looked_up array<long>")
                    .withColumn("row", F.monotonically_increasing_id()))
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("n"))
            .join(words.where(F.col("c") < least) if least else words, "word")
            .groupBy(F.col("row").alias("at")).agg(F.sum("n").alias("n_rare"), F.sum(F.col("n") * (F.log10(F.col("c") + 0.5) - F.log10(F.lit(0.5)))).alias("rare_sum")))
    state = F.shiftleft("depth", 24).cast("long").bitwiseOR(F.col("context"))
    next_chance = F.element_at("chance", F.col("code").bitwiseAND(63).cast("int") + 1)
    far = (scored.select("row", F.explode("looked_up").alias("code")).join(others.select(state.alias("state"), "chance"), F.shiftright("code", 6) == F.col("state"))
           .groupBy(F.col("row").alias("of")).agg(F.sum(F.log10(next_chance)).alias("far_sum")))
    floor, scale = float(np.log10(0.5)), float(np.log10(tokens + 0.5 * (kinds + 1)))
    unseen = (F.col("n_tokens") - 1 - F.col("n_common")) * floor
    base = F.col("common_sum") + unseen + F.coalesce("rare_sum", F.lit(0.0)) + float(np.log10(ends + 0.5)) - F.col("n_tokens") * scale
    n_known = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + (1 if ends else 0)
    return (scored.join(rare, F.col("row") == F.col("at"), "left").join(far, F.col("row") == F.col("of"), "left")
            .select("id", "n_tokens", n_known.cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (F.col("tree_sum") + F.coalesce("far_sum", F.lit(0.0))).alias("score")))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability under the suffix tree and under single words."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = score_texts(docs, training_row("doc_id"))
    return found.select(F.col("id").alias("doc_id"), (~training_row("id")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
