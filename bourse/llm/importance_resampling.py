"""Draw the documents that resemble a target most, by importance resampling on hashed word runs.

Every run of words falls into one of a fixed number of buckets. A bucket's gain is the logarithm of how much more often
the target has it than the corpus, and a document's weight is the mean gain of its runs. Random noise from the
document's id turns the weights into a sample: the highest sums are the draw.

The gains of a document are added up bit by bit: its bucket counts are cut into planes of one bit per bucket, and so are
the signed gains. Each pair of planes is joined by AND, its common bits are counted, and the counts are summed with
their powers of two. All of it is whole numbers, so weights are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.saving import saved

BUCKETS = 10_000
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")  # ASCII letters and digits, and all characters beyond ASCII


def words_of(text: str | None) -> list[bytes]:
    """Words in UTF-8, with A to Z in lower case; none for null."""
    return WORD.findall((text or "").encode("utf-8", "replace").lower())


def run_buckets(words: list[bytes], longest_run: int, buckets: int) -> np.ndarray:
    """Bucket of every run of 1 to ``longest_run`` words, repeats included."""
    found = [np.fromiter(map(crc32, words), np.int64, len(words))]
    for n in range(2, longest_run + 1):
        found.append(np.array([crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)], np.int64))
    return np.concatenate(found) % buckets


def bucket_totals(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How often all ``texts`` together have each bucket: one number per bucket, whatever the size of the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                totals += np.bincount(run_buckets(words_of(text.as_py()), longest_run, buckets), minlength=buckets)
        present = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pydict({"bucket": present, "n": totals[present]})
    totals = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def gains_of(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of the ratio of smoothed shares in target and corpus, rounded down."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1.0) * all_corpus / ((s + 1.0) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """One row of packed bits per binary digit, lowest first; negative values in two's complement."""
    digits = (values >> np.arange(bits)[:, None] & 1).astype(np.uint8)
    digits = np.pad(digits, ((0, 0), (0, -len(values) % 64)))
    return np.packbits(digits, axis=1).view(np.uint64)


class GainPlanes:
    """Gains cut into bit planes, ready to be summed over documents."""

    def __init__(self, gains: np.ndarray):
        bits = int(np.abs(gains).max()).bit_length() + 1
        self.buckets, self.planes = len(gains), bit_planes(gains, bits)
        self.values = 1 << np.arange(bits)
        self.values[-1] *= -1  # the sign

    def total(self, buckets: np.ndarray) -> int:
        """Sum of the gains of all ``buckets``."""
        if not len(buckets):
            return 0
        counts = np.bincount(buckets, minlength=self.buckets)
        total = 0
        for power, plane in enumerate(bit_planes(counts, int(counts.max()).bit_length())):
            common = np.bitwise_count(plane & self.planes).sum(1, dtype=np.int64)
            total += int(common @ self.values) << power
        return total


def weigh(documents: DataFrame, gains: np.ndarray, longest_run: int) -> DataFrame:
    """doc_id, words, n_features and weight of each document."""
    planes = GainPlanes(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                runs = run_buckets(words, longest_run, planes.buckets)
                found.append((len(words), len(runs), planes.total(runs) // max(len(runs), 1)))
            columns = np.array(found, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns)],
                                             names=["doc_id", "words", "n_features", "weight"])
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1,
             buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank; ``rank`` is null for those not drawn.

    Drawn are ``percent`` of the documents with at least ``least_words`` words, by highest score, ties to the smaller
    doc_id. A text without words weighs 0. A missing doc_id gets the noise of an empty one; repeated rows are drawn each
    for itself. Scores are whole numbers within a range that doesn't grow with the corpus, so counting the documents per
    score places them all without sorting the corpus in one task.
    """
    gains = gains_of(bucket_totals(documents, longest_run, buckets), bucket_totals(target, longest_run, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = saved(weigh(documents, gains, longest_run).withColumn("score", score.cast("long")), "importance_scores")

    eligible = scored.where(F.col("words") >= least_words)
    drawn = eligible.count() * percent // 100
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    starts = (eligible.groupBy("score").count().select(F.col("score").alias("at"), F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("start"))
              .where(F.col("start") < drawn))
    placed = scored.join(starts, (F.col("words") >= least_words) & (F.col("score") == F.col("at")), "left")
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    columns = ["doc_id", "n_features", "weight", "score"]
    top = placed.where("start is not null").withColumn("rank", F.col("start") + within)
    return top.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")).union(
        placed.where("start is null").select(*columns, F.lit(None).cast("long").alias("rank")))
