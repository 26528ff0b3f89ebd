"""Boilerplate lines found with a log-template tree.

The tree has a fixed depth: a line goes down by its number of words, then by
its leading words. What follows is generalised to templates with variable
fields: words with a digit always count as variable, and in lines of some
length one span of neighbouring words may vary too. A template that occurs in
two documents or more recurs; its lines stay in the document with the smallest
id and are dropped from the others.

The templates of a line are hashes, so finding those that recur is one
aggregation that Spark reduces before the shuffle, however common a line is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.chosen_path_join import shingles
from bourse.llm.saving import saved
from bourse.llm.word_hashes import FACTOR, SPACES, bytes_of, mixed, words_in

LEADING = 3        # words below the word count that are part of the tree
SPANS = 4          # the rest of a long line; one of these may vary
LONG_LINE = 10     # words
FIELD = np.uint64(7)
BINS = 128         # of a text's signature
DIGIT = np.isin(np.arange(256), np.arange(48, 58))


def line_templates(text: str, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Line numbers (from 0) and template hashes of a text; long lines have several templates."""
    data = bytes_of(text)
    starts, words = words_in(data, ~SPACES)
    if not len(words):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    words = np.where(np.bitwise_or.reduceat(DIGIT[data], starts), FIELD, words)
    line = np.cumsum(data == 10)[starts]
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]]))
    count = np.diff(np.append(first, len(words)))
    place = np.arange(len(words)) - np.repeat(first, count)
    powers = np.multiply.accumulate(np.full(count.max(), FACTOR))
    parts = mixed(words) * powers[place]
    whole = np.add.reduceat(parts, first) + count.astype(np.uint64)
    span = (place - LEADING) * SPANS // np.maximum(np.repeat(count, count) - LEADING, 1)
    usable, long = count >= least_words, count >= LONG_LINE
    lines, found = [line[first][usable]], [mixed(whole[usable])]
    for s in range(SPANS):
        varying = np.add.reduceat(np.where((span == s) & (place >= LEADING), parts, np.uint64(0)), first)
        lines.append(line[first][long])
        found.append(mixed(mixed(whole - varying)[long] + np.uint64(s + 1)))
    return np.concatenate(lines), np.concatenate(found)


def signature(text: str) -> bytes | None:
    """The smallest shingle hash in each of ``BINS`` equal ranges, 16 bits of each; 0 where a range has none.

    Two texts agree in a share of the ranges that estimates the Jaccard similarity of their shingle sets, whatever
    their lengths: within 0.035 (standard deviation) at 0.8, and exactly for equal sets.
    """
    found = shingles(text)
    if not len(found):
        return None
    place = (found >> np.uint64(57)).astype(np.int64)  # shingles are sorted, so a range's first one is its smallest
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    values = np.zeros(BINS, np.uint16)
    values[place[first]] = np.maximum(found[first] & np.uint64(0xFFFF), np.uint64(1))
    return values.tobytes()


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of texts by their signatures, row by row."""
    return ((a == b) & (a > 0)).sum(1) / ((a > 0) | (b > 0)).sum(1)


def _templates(least_words: int):
    """One row per template of a line, and one per text with its signature (line -1)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts, ids = part.column("text").to_pylist(), part.column("id").to_numpy()
                found = [line_templates(t, least_words) for t in texts]
                lengths = [np.array([len(x) for x in t.split("\n")]) for t in texts]
                each = [len(f[0]) for f in found]
                total, own = sum(each), np.full(len(texts), -1)
                yield pa.RecordBatch.from_pydict({
                    "id": np.concatenate([np.repeat(ids, each), ids]),
                    "line": np.concatenate([*(f[0] for f in found), own]).astype(np.int32),
                    "line_chars": np.concatenate([*(x[f[0]] for x, f in zip(lengths, found, strict=True)), own]).astype(np.int32),
                    "template": np.concatenate([*(f[1] for f in found), own.astype(np.uint64)]).view(np.int64),
                    "signature": pa.array([None] * total + [signature(t) for t in texts], pa.binary())})
    return run


def _near_duplicates_of_first(pairs: DataFrame, signatures: DataFrame, threshold: float) -> DataFrame:
    """Ids of those pairs (id, first) whose texts are near-duplicates by their signatures; no text is moved."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BINS) for c in ("own", "other"))
                yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(similarity(a, b) >= threshold))], names=["id"])
    both = pairs.join(signatures.toDF("id", "own"), "id").join(signatures.toDF("first", "other"), "first")
    return both.select("id", "own", "other").mapInArrow(run, "id long")


def drop_recurring_lines(documents: DataFrame, least_words: int = 4, copy_similarity: float = 0.8) -> DataFrame:
    """``documents`` with recurring lines taken out of ``text``, and the column ``dropped_lines``.

    Lines of fewer than ``least_words`` words are left alone: such lines are equal by chance. A document is
    compared with the one earlier document that had most of its recurring lines first. If the two are
    near-duplicates (Jaccard similarity of their shingles at least ``copy_similarity``, estimated from signatures of
    fixed size), it is a copy rather than a page with boilerplate and stays whole, for near-duplicate detection to judge.
    All others lose their
    recurring lines, however much of the text these are. ``doc_id`` identifies a document; rows without id or
    text stay as they are. ``n_chars``, where present, follows the text.
    """
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    written = saved(texts.mapInArrow(_templates(least_words), "id long, line int, line_chars int, template long, signature binary"),
                    "line_templates")
    lines = written.where("line >= 0").drop("signature")
    recurring = lines.groupBy("template").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first <> last")
    # One shuffle by document serves the three aggregations.
    found = saved(
        lines.join(recurring.drop("last"), "template").where("id <> first").repartition("id")
        .groupBy("id", "line").agg(F.min("first").alias("first"), F.first("line_chars").alias("line_chars"))
        .groupBy("id", "first").agg(F.collect_list("line").alias("lines"), F.sum("line_chars").alias("shared"))
        .groupBy("id").agg(F.flatten(F.collect_list("lines")).alias("__lines"),
                           F.max_by("first", F.struct("shared", -F.col("first"))).alias("first")), "recurring_lines")
    signatures = written.where("signature is not null").select("id", "signature")
    copies = _near_duplicates_of_first(found.select("id", "first"), signatures, copy_similarity)
    dropped = found.select("id", "__lines").join(copies, "id", "left_anti")
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("__lines", i))
    out = (documents.join(dropped.withColumnRenamed("id", "__id"), F.col("doc_id") == F.col("__id"), "left")
           .withColumn("__changed", F.col("__lines").isNotNull())
           .withColumn("text", F.when(F.col("__changed"), F.array_join(kept, "\n")).otherwise(F.col("text")))
           .withColumn("dropped_lines", F.when(F.col("__changed"), F.size("__lines")).otherwise(0)))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("__changed"), F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return out.drop("__id", "__lines", "__changed")
