"""Near-duplicate documents by a chosen-path similarity join on word n-grams.

A document is the set of its five-word shingles. Every run draws a path of
tokens for each set: at each level the shingle that a seeded hash ranks lowest,
so that two sets with Jaccard similarity J choose the same token with
probability J. Sets that share a path meet in a bucket. Buckets start at two
tokens; those that are still large are split again by the next token of the
path, down to the last level, and the members of every bucket are then
compared by brute force on their whole shingle sets. Runs are repeated until a
pair at the threshold is found with the wanted probability, also where all its
buckets are split down to the last level.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.saving import saved
from bourse.llm.similar_groups import classes, components, distinct_buckets, find_links
from bourse.llm.word_hashes import FACTOR, LETTERS, bytes_of, mixed, word_hashes

FIRST_LEVEL, LAST_LEVEL = 2, 4


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words, without case and punctuation.

    A shorter text is one shingle; a text of punctuation alone is one shingle of its own;
    null, empty and blank texts have none.
    """
    if not text or text.isspace():
        return np.zeros(0, np.uint64)
    found = word_hashes(bytes_of(text.lower()), LETTERS)
    if not len(found):
        return word_hashes(bytes_of(text.strip()), np.ones(256, bool))
    count = max(1, len(found) - words + 1)
    total = np.zeros(count, np.uint64)
    for i in range(min(words, len(found))):
        total = total * FACTOR + found[i:i + count]
    return np.unique(mixed(total))


def _describe(runs: int, words: int):
    """Per document: a digest of its set, and for each run the tokens of its path."""
    seeds = mixed(np.arange(1, runs * LAST_LEVEL + 1, dtype=np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, paths = [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), words)
                if len(found):
                    digests.append(blake2b(found.tobytes(), digest_size=16).digest())
                    paths.append(np.array([mixed(found ^ s).min() for s in seeds]).view(np.int64))
                else:
                    digests.append(None)
                    paths.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(digests, pa.binary()), pa.array(paths, pa.list_(pa.int64()))],
                names=["id", "digest", "path"])
    return describe


def _buckets(sets: DataFrame, runs: int, rows: int) -> DataFrame:
    """(bucket, id): split by two tokens, and further while a bucket holds more than ``rows`` sets.

    Most sets are alone in their buckets, so these rows are left out before any further step.
    """
    tokens = sets.select("id", "path", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
    keys = [F.xxhash64("run", F.slice("path", F.col("run") * LAST_LEVEL + 1, level)).alias(f"level{level}")
            for level in range(FIRST_LEVEL, LAST_LEVEL + 1)]
    found = tokens.select("id", *keys).withColumnRenamed(f"level{FIRST_LEVEL}", "bucket")
    shared = found.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    found = saved(found.join(shared, "bucket", "left_semi"), "shared_buckets")
    for level in range(FIRST_LEVEL + 1, LAST_LEVEL + 1):
        large = found.groupBy("bucket").agg(F.count("*").alias("size")).where(F.col("size") > rows)
        found = (found.join(large, "bucket", "left")
                 .withColumn("bucket", F.when(F.col("size").isNotNull(), F.col(f"level{level}")).otherwise(F.col("bucket")))
                 .drop("size"))
    return found.select("bucket", "id")


def _comparer(threshold: float, words: int):
    """Exact Jaccard similarity of one set with all others of a cell."""
    def compare(table: pa.Table):
        sets = [shingles(t.as_py(), words) for t in table["text"]]
        sizes = np.array([len(s) for s in sets])
        tokens, flat = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        marked = np.zeros(len(tokens), np.int32)

        def similar(i: int) -> np.ndarray:
            own = flat[starts[i]:starts[i] + sizes[i]]
            marked[own] = 1
            shared = np.add.reduceat(marked[flat], starts)
            marked[own] = 0
            return shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
        return similar
    return compare


def near_duplicates(documents: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.9995,
                    bucket_rows: int = 256, count: bool = True) -> DataFrame:
    """One row per document: doc_id, class_id (smallest doc_id of its class) and n_links (documents
    at or above the threshold with it). Without ``count``, n_links is left out, which saves comparing whole classes.

    Documents with equal shingle sets are joined as one and counted as links of each other. Documents
    without text are in no pair: their class is their own. ``recall`` is the probability that a pair
    just at the threshold shares a bucket in some run, however large the buckets are; more similar pairs are found more surely.
    """
    runs = ceil(log(1 - recall) / log(1 - threshold ** LAST_LEVEL))
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    described = saved(texts.mapInArrow(_describe(runs, words), "id long, digest binary, path array<long>"),
                      "shingle_paths")
    sets = saved(described.where("digest is not null").groupBy("digest")
                 .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("path").alias("path")), "shingle_sets")
    members = distinct_buckets(_buckets(sets, runs, bucket_rows))
    compare = _comparer(threshold, words)
    links = find_links(members, texts, compare)
    found = classes(links, sets.select("id", "copies").join(texts, "id"), compare) if count else components(links)
    groups = sets.select("digest", "copies", "id").join(found, "id", "left")
    n_links = [(F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links")] if count else []
    return described.select("id", "digest").join(groups.withColumnRenamed("id", "first"), "digest", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "first", "id").alias("class_id"), *n_links)
