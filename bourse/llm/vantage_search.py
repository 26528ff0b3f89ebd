"""Nearest neighbours by inner product with one vantage-point tree per shard.

The vectors of a shard get one more coordinate that makes them equally long;
the largest inner product is then the smallest distance, and a vantage-point
tree can search them. Each node splits its vectors by their distance to one of
them; the triangle inequality tells which side can still hold a nearer vector
than those already found. ``pruning`` scales the distance bound: one keeps the
search exact, larger values skip more of the tree and may miss neighbours.

Queries are searched in blocks. Every block meets every shard once, in a task
whose size is fixed, and the shards' finds are merged per query.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.lattice_neighbours import usable

LEAF = 256
SLACK = 1e-9  # keeps ties and rounding differences in; exact scores decide


@dataclass
class Node:
    rows: np.ndarray | None = None  # of a leaf
    centre: np.ndarray | None = None
    radius: float = 0.0
    inner: Node | None = None
    outer: Node | None = None


def build(points: np.ndarray, rows: np.ndarray, random: np.random.Generator) -> Node:
    if len(rows) <= LEAF:
        return Node(rows)
    centre = points[random.choice(rows)]
    distances = np.sqrt(np.square(points[rows] - centre).sum(1))
    order = np.argsort(distances, kind="stable")
    half = len(rows) // 2
    return Node(None, centre, float(distances[order[half]]),
                build(points, rows[order[:half]], random), build(points, rows[order[half:]], random))


class ShardSearch:
    """Searches one shard for a block of queries, which pass the tree together."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int, pruning: float):
        # Of equal vectors no more than k + 1 can be among any query's k nearest (itself left out).
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        new = np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(1)])
        first = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
        # A repeated row is one vector; it counts once.
        again = ~new & np.concatenate([[False], ids[1:] == ids[:-1]])
        first += np.cumsum(again) - np.cumsum(again)[first]
        keep = ~again & (np.arange(len(ids)) - first <= k)
        self.ids, self.vectors, self.k, self.pruning = ids[keep], vectors[keep], k, pruning
        squares = np.square(self.vectors).sum(1)
        self.longest = squares.max()
        points = np.column_stack([self.vectors, np.sqrt(self.longest - squares)])
        self.root = build(points, np.arange(len(points)), np.random.default_rng(3))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row of the query, id and score of its k best vectors of this shard."""
        self.query_ids, self.queries = query_ids, queries
        self.points = np.column_stack([queries, np.zeros(len(queries))])
        self.squares = np.square(queries).sum(1)
        self.scores = np.full((len(queries), self.k), -np.inf)
        self.found = np.full((len(queries), self.k), np.iinfo(np.int64).max)
        self.visit(self.root, np.arange(len(queries)))
        rows, place = np.nonzero(np.isfinite(self.scores))
        return rows, self.found[rows, place], self.scores[rows, place]

    def visit(self, node: Node, active: np.ndarray) -> None:
        if not len(active):
            return
        if node.rows is not None:
            self.compare(node.rows, active)
            return
        distance = np.sqrt(np.square(self.points[active] - node.centre).sum(1))
        inside = distance < node.radius
        for near, side in ((inside, node.inner), (~inside, node.outer)):
            self.visit(side, active[near])
        for far, side in ((inside, node.outer), (~inside, node.inner)):
            rows, gap = active[far], np.abs(distance[far] - node.radius)
            reach = np.sqrt(np.maximum(self.squares[rows] + self.longest - 2 * self.scores[rows, -1], 0))
            self.visit(side, rows[gap * self.pruning <= reach * (1 + SLACK) + SLACK])

    def compare(self, leaf: np.ndarray, active: np.ndarray) -> None:
        rough = self.queries[active] @ self.vectors[leaf].T
        rough[self.query_ids[active][:, None] == self.ids[leaf]] = -np.inf
        floor = self.scores[active, -1]
        if len(leaf) > self.k:
            floor = np.maximum(floor, np.partition(rough, -self.k, axis=1)[:, -self.k])
        margin = SLACK * np.sqrt(self.squares[active] * self.longest)
        row, column = np.nonzero((rough >= (floor - margin)[:, None]) & np.isfinite(rough))
        if not len(row):
            return
        score = np.einsum("ij,ij->i", self.queries[active[row]], self.vectors[leaf[column]])
        touched = np.unique(row)
        row = np.concatenate([row, np.repeat(touched, self.k)])
        score = np.concatenate([score, self.scores[active[touched]].ravel()])
        ids = np.concatenate([self.ids[leaf[column]], self.found[active[touched]].ravel()])
        order = np.lexsort((ids, -score, row))
        row, score, ids = row[order], score[order], ids[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        best = place < self.k
        self.scores[active[row[best]], place[best]] = score[best]
        self.found[active[row[best]], place[best]] = ids[best]


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20, pruning: float = 1.0,
            shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query's own vec_id is no candidate, equal scores go to the
    smaller vec_id, and a query with fewer candidates than ``k`` gets all of them. Vectors that are
    null, zero or hold null or non-finite numbers take no part; only vectors of equal length are compared.
    Repeated rows count once, in both tables.
    """
    def prepared(table: DataFrame) -> DataFrame:
        return table.select(F.col("vec_id").cast("long").alias("id"),
                            F.col("embedding").cast("array<double>").alias("vector")).where(usable("vector"))

    shards = max(1, ceil(vectors.count() / shard_rows))
    blocks = max(1, ceil(queries.count() / block_rows))

    def dealt(table: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return (prepared(table).withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
                .select("id", "vector", F.size("vector").alias("length"),
                        F.col("shard").cast("int").alias("shard"), F.col("block").cast("int").alias("block")))

    def search(block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(shard):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        block = block.drop_duplicates("id")
        asked = block["id"].to_numpy()
        tree = ShardSearch(shard["id"].to_numpy(), np.stack(shard["vector"]).astype(float), k, pruning)
        rows, ids, scores = tree.search(asked, np.stack(block["vector"]).astype(float))
        return pd.DataFrame({"query_id": asked[rows], "vec_id": ids, "score": scores})

    cell = ["length", "shard", "block"]
    found = (dealt(queries, "block", blocks, "shard", shards).groupBy(*cell)
             .cogroup(dealt(vectors, "shard", shards, "block", blocks).groupBy(*cell))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
