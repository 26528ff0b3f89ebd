"""Near-duplicate embeddings by E8 lattice hashing.

Unit vectors are projected at random to two times eight dimensions, and each
half is decoded to the nearest point of the E8 lattice; the two points together
are the vector's cell in one of several tables. E8 is the union of the lattice
D8 and D8 shifted by one half, so decoding yields a nearest point in either:
the better one is the vector's own cell, and the other is the neighbouring cell
that is probed too. Vectors that meet in a cell are verified by their cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.saving import saved
from bourse.llm.similar_groups import classes, distinct_buckets, find_links
from bourse.llm.word_hashes import mixed

HALVES = 2


def usable(vector: str):
    """True for vectors that are not null, not zero and hold finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_in_d8(points: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum: rounding, then one coordinate rounded the other way."""
    rounded = np.rint(points)
    odd = np.flatnonzero(rounded.sum(1) % 2)
    off = points[odd] - rounded[odd]
    worst = np.abs(off).argmax(1)
    rows = np.arange(len(odd))
    rounded[odd, worst] += np.where(off[rows, worst] < 0, -1, 1)
    return rounded


def decode_e8(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest E8 points, doubled to integers, and the nearest points of the other half of the lattice."""
    whole, shifted = nearest_in_d8(points), nearest_in_d8(points - 0.5) + 0.5
    first = (np.square(points - whole).sum(1) <= np.square(points - shifted).sum(1))[:, None]
    return (2 * np.where(first, whole, shifted)).astype(np.int64), (2 * np.where(first, shifted, whole)).astype(np.int64)


def lattice_cells(vectors: np.ndarray, tables: int, scale: float, seed: int = 11) -> np.ndarray:
    """Cell numbers of unit vectors, by row: for each table the own cell and the probed neighbours."""
    size = vectors.shape[1]
    random = np.random.default_rng([seed, size])
    found = []
    for table in range(tables):
        projected = vectors @ random.normal(0, scale, (size, 8 * HALVES))
        halves = [decode_e8(projected[:, 8 * h:8 * h + 8]) for h in range(HALVES)]
        for choice in ((0, 0), (0, 1), (1, 0)):
            cell = np.full(len(vectors), table, np.uint64)
            for half, pick in zip(halves, choice, strict=True):
                for column in half[pick].T:
                    cell = mixed(cell + column.astype(np.uint64) + np.uint64(1))
            found.append(cell)
    return np.stack(found, 1).view(np.int64)


def rows_of(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as the rows of a matrix of doubles, scaled to length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    matrix = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.sqrt(np.square(matrix).sum(1, keepdims=True))


def _comparer(threshold: float):
    def compare(table: pa.Table):
        rows = rows_of(table["vector"])
        cosines = rows @ rows.T
        return lambda i: cosines[i] >= threshold - 1e-12
    return compare


def near_vectors(vectors: DataFrame, threshold: float = 0.93, tables: int = 12, scale: float = 0.5) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept (it is its component's smallest id).

    Only vectors of equal label and length are compared. Vectors that are null, zero or hold null or
    non-finite numbers, and those without a label, link with nothing. Equal vectors are compared once
    and count as links of each other.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                          "label").withColumn("usable", usable("vector") & F.col("label").isNotNull())
    keyed = rows.withColumn("key", F.when(F.col("usable"), F.struct(
        "label", F.size("vector"), F.xxhash64("vector"), F.xxhash64(F.reverse("vector")))))
    distinct = saved(keyed.where("usable").groupBy("key").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct_vectors")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                cells = lattice_cells(rows_of(part.column("vector")), tables, scale)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(list(cells), pa.list_(pa.int64()))], names=["id", "cells"])

    cells = distinct.select("id", "vector").mapInArrow(hashed, "id long, cells array<long>")
    members = (cells.select("id", F.explode("cells").alias("cell")).join(distinct.select("id", "key"), "id")
               .select(F.xxhash64("cell", "key.label", F.col("key.col2")).alias("bucket"), "id"))
    compare = _comparer(threshold)
    links = find_links(distinct_buckets(saved(members, "lattice_cells")), distinct.select("id", "vector"), compare)
    found = classes(links, distinct.select("id", "copies", "vector"), compare)
    groups = distinct.select("key", "copies", F.col("id").alias("first")).join(
        found.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first", "id")
    return keyed.select("id", "key").join(groups, "key", "left").select(
        F.col("id").alias("vec_id"), (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
