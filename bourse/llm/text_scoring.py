"""Score texts by how likely a language model finds them, beside a word-frequency baseline.

Everything is learned from all training documents, words and attention model alike. The model's texts are dealt to
learners of bounded size, which train side by side from common weights, and their weights are averaged. More text means
more learners, not longer ones.

To look up the counts of a document's words, frequent words are sent to all tasks, as many as fit a fixed bound; only
the others are joined by a shuffle, and no such word is frequent.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain
from math import ceil, log10

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.attention_model import Scorer, Vocabulary, Weights, new_weights, train, vocabulary_of
from bourse.llm.saving import saved

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"  # the published pattern of the vocabulary
FREQUENT_WORDS = 100_000   # sent to all tasks
KEPT_WORDS = 200_000       # a task's memory of counted or split words
LONGEST_PART = 500         # characters; longer words are split into subwords part by part
LEARNER_BYTES = 4 << 20    # text of one learner
LEARNER_SYMBOLS = 1_500_000  # seen by a learner at least; few texts are gone over again
END_WORD = b""             # no word is empty


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case; none for null."""
    return (text or "").encode("utf-8", "replace").lower().split()


class Subwords(dict):
    """Subword ids of words; each word is split by itself, as if a space preceded it. Holds the words seen lately."""

    def __init__(self, ranks: bytes):
        import tiktoken
        merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.size = max(merges.values()) + 1
        self.encode = tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={}).encode_ordinary

    def split(self, word: bytes) -> list[int]:
        text = f" {word.decode('utf-8', 'replace')}"
        return [i for at in range(0, len(text), LONGEST_PART) for i in self.encode(text[at:at + LONGEST_PART])]

    def __missing__(self, word: bytes) -> list[int]:
        self[word] = found = self.split(word)
        return found

    def ids(self, words: list[bytes]) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        return np.fromiter(chain.from_iterable(map(self.__getitem__, words)), np.int64)


@cache
def subwords(ranks: bytes) -> Subwords:
    """One per Python worker."""
    return Subwords(ranks)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often all ``texts`` hold each word, with one ``END_WORD`` for each text: word, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            found[END_WORD] += batch.num_rows
            for text in batch.column("text"):
                found.update(words_of(text.as_py()))
                if len(found) > KEPT_WORDS:
                    yield counted()
                    found.clear()
        yield counted()
    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(words: DataFrame) -> DataFrame:
    """All words above a number of occurrences that leaves at most ``FREQUENT_WORDS``."""
    level = F.floor(F.log2("n") * 16)  # under a thousand levels on any corpus
    kept, lowest = 0, 1 << 30
    for at, n in sorted(words.groupBy(level).count().collect(), reverse=True):
        kept += n
        if kept > FREQUENT_WORDS:
            break
        lowest = at
    return words.where(level >= lowest)


def subword_counts(words: DataFrame, ranks: bytes) -> np.ndarray:
    """How often each subword occurs, from the counts of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = subwords(ranks)
        totals = np.zeros(pieces.size, np.int64)
        for batch in batches:
            split = [pieces.split(w) for w in batch.column("word").to_pylist()]
            times = np.repeat(batch.column("n").to_numpy(), [len(s) for s in split])
            np.add.at(totals, np.fromiter(chain.from_iterable(split), np.int64), times)
        present = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"id": present, "n": totals[present]})
    totals = np.zeros(subwords(ranks).size, np.int64)
    for i, n in words.where(F.length("word") > 0).mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n")).collect():
        totals[i] = n
    return totals


def fit_together(texts: DataFrame, size: int, weights: Weights, rounds: int, symbols_seen: int) -> Weights:
    """Train on all ``texts`` (doc_id, symbols), which hold ``size`` bytes of text, split among learners.

    Each round averages the weights of its learners, from which the next one starts. The learners are split among the
    rounds, so each text is learned from in one of them; fewer learners than rounds take part in every round.
    """
    learners = ceil(size / LEARNER_BYTES)
    turns = rounds if learners >= rounds else 1
    dealt = texts.withColumn("learner", F.pmod(F.xxhash64("doc_id", "symbols", F.lit(29)), F.lit(max(learners, 1))))
    names = sorted(weights)
    shapes, edges = [weights[n].shape for n in names], np.cumsum([weights[n].size for n in names])[:-1]
    part = 1 << 10  # numbers of one row; all learners' rows of one part are averaged by one task

    def learner(start: Weights, seed: int):
        def learn(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("doc_id", "ascending"), ("symbols", "ascending")])
            learned = train(start, [np.frombuffer(t.as_py(), np.int16) for t in rows["symbols"]], symbols_seen, seed=seed)
            flat = np.concatenate([learned[n].ravel() for n in names])
            parts = [flat[at:at + part] for at in range(0, len(flat), part)]
            return pa.table({"part": pa.array(range(len(parts)), pa.int32()), "numbers": pa.array(parts, pa.list_(pa.float32()))})
        return learn

    def average(rows: pa.Table) -> pa.Table:
        mean = np.mean([r.values.to_numpy() for r in rows["numbers"]], axis=0, dtype=np.float32)
        return pa.table({"part": rows["part"][:1], "numbers": pa.array([mean], pa.list_(pa.float32()))})

    kinds = "part int, numbers array<float>"
    for turn in range(rounds if size else 0):
        learned = dealt.where(F.col("learner") % turns == turn % turns).groupBy("learner").applyInArrow(learner(weights, turn), kinds)
        parts = learned.groupBy("part").applyInArrow(average, kinds).orderBy("part").collect()
        if parts:
            flat = np.concatenate([np.array(p.numbers, np.float32) for p in parts])
            weights = {n: w.reshape(s) for n, w, s in zip(names, np.split(flat, edges), shapes, strict=True)}
    return weights


def score_texts(documents: DataFrame, training: Column, ranks: bytes, rounds: int = 2,
                symbols_seen: int = LEARNER_SYMBOLS) -> DataFrame:
    """One row per document: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are words between ASCII white space, with A to Z in lower case, and one end for each text. The model learns
    from the documents for which ``training`` holds. ``n_known`` counts the tokens that occur in them. ``base_score``
    adds up the logarithms (base 10) of the tokens' smoothed frequencies there; ``score`` is the logarithm of the text's
    probability by the attention model, for the same sequence of words. Null and empty texts hold their end alone.
    Repeated rows and missing ids are scored like any other row. ``ranks`` is a file of byte-pair ranks.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = rows.withColumn("training", F.coalesce(training, F.lit(False)))
    learned_from = rows.where("training")
    words = saved(word_counts(learned_from), "word_counts")
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    texts = words.where(F.length("word") == 0).agg(F.sum("n")).first()[0] or 0
    vocabulary, occurrences = vocabulary_of(subword_counts(words, ranks), texts)
    frequent = {bytes(w): n for w, n in frequent_words(words).collect()}
    smoothed = total + different + 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = subwords(ranks)
        logs = {w: log10((n + 1) / smoothed) for w, n in frequent.items()}
        kinds = {"n_tokens": pa.int64(), "known": pa.int64(), "base": pa.float64(), "rare": pa.list_(pa.binary()),
                 "times": pa.list_(pa.int64()), "symbols": pa.binary(), "shares": pa.float64()}
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                columns = {n: [] for n in kinds}
                for text in part.column("text"):
                    found = words_of(text.as_py())
                    ids = pieces.ids(found)
                    found.append(END_WORD)
                    values = list(map(logs.get, found))
                    rare = Counter(w for w, v in zip(found, values, strict=True) if v is None)
                    known = len(found) - rare.total()
                    base = sum(filter(None, values))  # no logarithm is 0
                    symbols, shares = vocabulary.symbol[ids].astype(np.int16).tobytes(), vocabulary.log_share[ids].sum()
                    for column, value in zip(columns.values(), (len(found), known, base, list(rare), list(rare.values()), symbols, shares), strict=True):
                        column.append(value)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), *[pa.array(columns[n], kind) for n, kind in kinds.items()]],
                    names=["doc_id", "training", *kinds])
    described = saved(rows.mapInArrow(
        describe, "doc_id long, training boolean, n_tokens long, known long, base double, rare array<binary>, times array<long>, "
        "symbols binary, shares double").withColumn("row", F.monotonically_increasing_id()), "described_texts")
    size = learned_from.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    weights = fit_together(described.where("training").select("doc_id", "symbols"), size, new_weights(occurrences), rounds, symbols_seen)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(weights)
        for batch in batches:
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                found = scorer.log_probabilities([np.frombuffer(t.as_py(), np.int16) for t in part.column("symbols")])
                scores = (found + part.column("shares").to_numpy()) / np.log(10)
                yield pa.RecordBatch.from_arrays([*part.columns[:5], pa.array(scores)], names=[*part.schema.names[:5], "score"])
    scored = saved(described.select("row", "doc_id", "n_tokens", "known", "base", "symbols", "shares").mapInArrow(
        score, "row long, doc_id long, n_tokens long, known long, base double, score double"), "scored_texts")
    looked_up = described.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.rare", "r.times")
    n = F.coalesce("n", F.lit(0))
    others = looked_up.join(words, F.col("rare") == F.col("word"), "left").groupBy("row").agg(
        F.sum(F.when(n > 0, F.col("times")).otherwise(0)).alias("also_known"),
        F.sum(F.col("times") * F.log10((n + 1) / F.lit(smoothed))).alias("also_base"))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("also_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("also_base", F.lit(0.0))).alias("base_score"), "score")
