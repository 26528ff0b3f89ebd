"""Hard negatives by an inverted multi-index with certified score windows.

Vectors are cut in half, each half-space has a codebook, and a pair of codewords is a cell. A query's score with any
vector of a cell is at most the sum of two half-scores: with the codeword, plus the codeword's radius times the length
of the query's half. A multi-sequence heap visits the cells in the order of these sums. Once the next sum falls below
everything that is still wanted, no unvisited vector can matter and the result is exact.

On a cluster the visits take two rounds. The first one visits the best cells of each query and so learns how high its
results lie; the second visits the other cells that can still hold something as high. Cells are groups of a shuffle:
large ones are split, and a query goes only to the cells it visits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.saving import saved

CELL_ROWS = 512         # wanted number of vectors per cell
MOST_CODEWORDS = 64     # per half
SAMPLE_ROWS = 4096      # vectors that the codebooks are fitted on
GROUP_ROWS = 8192       # vectors per task group
QUERY_ROWS = 4096       # queries per task group
PROBED_ROWS = 4096      # vectors that the first round visits for each query
FOUND = "query long, place int, id long, score long"


def fit_codebook(points: np.ndarray, codewords: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """K-means; codewords that lose all their points stay where they are."""
    centres = np.random.default_rng(seed).permutation(np.unique(points, axis=0))[:codewords]
    for _ in range(rounds):
        nearest = nearest_codeword(points, centres)[0]
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(0)
    return centres


def nearest_codeword(points: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's codeword, and its distance."""
    nearest = (np.square(codebook).sum(1) - 2 * points @ codebook.T).argmin(1)
    return nearest, np.sqrt(np.square(points - codebook[nearest]).sum(1))


@dataclass
class MultiIndex:
    """The two codebooks with the radius of each codeword, and how many vectors each cell holds."""

    codebooks: list[np.ndarray]
    radii: list[np.ndarray]
    sizes: np.ndarray

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, float, int]]:
        """All cells with vectors: highest and lowest possible score and number, the highest first."""
        highs, lows, order = [], [], []
        for half, codebook, radii in zip(np.split(query, 2), self.codebooks, self.radii, strict=True):
            middle, reach = codebook @ half, radii * np.sqrt(half @ half)
            by_bound = np.argsort(-(middle + reach), kind="stable")
            highs.append((middle + reach)[by_bound].tolist())
            lows.append((middle - reach)[by_bound].tolist())
            order.append(by_bound.tolist())
        heap, columns = [(-highs[0][0] - highs[1][0], 0, 0)], len(order[1])
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < columns:
                heappush(heap, (-highs[0][i] - highs[1][j + 1], i, j + 1))
            if j == 0 and i + 1 < len(order[0]):
                heappush(heap, (-highs[0][i + 1] - highs[1][0], i + 1, 0))
            cell = order[0][i] * columns + order[1][j]
            if self.sizes[cell]:
                yield -bound, lows[0][i] + lows[1][j], cell


def build_index(rows: DataFrame) -> tuple[DataFrame, MultiIndex]:
    """``rows`` (id, label, vector) with their cells, and the index. The driver holds codebooks, radii and cell sizes."""
    count = rows.count()
    codewords = int(np.clip(round((count / CELL_ROWS) ** 0.5), 1, MOST_CODEWORDS))
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").select("vector").limit(SAMPLE_ROWS).collect()], float)
    codebooks = [fit_codebook(half, codewords) for half in np.split(sample, 2, axis=1)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                halves = np.split(np.stack(batch["vector"]).astype(float), 2, axis=1)
                (a, far_a), (b, far_b) = (nearest_codeword(h, c) for h, c in zip(halves, codebooks, strict=True))
                yield batch.assign(a=a, b=b, far_a=far_a, far_b=far_b)
    placed = saved(rows.mapInPandas(place, "id long, label long, vector array<double>, a long, b long, far_a double, far_b double"),
                   "indexed_vectors")
    radii, sizes = [np.zeros(len(c)) for c in codebooks], np.zeros(len(codebooks[0]) * len(codebooks[1]), np.int64)
    for a, b, n, far_a, far_b in placed.groupBy("a", "b").agg(F.count("*"), F.max("far_a"), F.max("far_b")).collect():
        sizes[a * len(codebooks[1]) + b] = n
        radii[0][a], radii[1][b] = max(radii[0][a], far_a), max(radii[1][b], far_b)
    cell = (F.col("a") * len(codebooks[1]) + F.col("b")).cast("int").alias("cell")
    return placed.select("id", "label", "vector", cell), MultiIndex(codebooks, radii, sizes)


def best_in_windows(queries: pd.DataFrame, rows: pd.DataFrame, k: int, same_label: bool) -> pd.DataFrame:
    """For each query and window (lows, highs), the ``k`` first rows with a score within it."""
    found = [pd.DataFrame({"query": [], "place": [], "id": [], "score": []})]
    if not len(queries) or not len(rows):
        return found[0]
    rows = rows.sort_values("id")
    ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), np.stack(rows["vector"])
    for at in range(0, len(queries), 256):
        part = queries.iloc[at:at + 256]
        scores = np.stack(part["vector"]) @ vectors.T
        usable = (part["label"].to_numpy()[:, None] == labels) == same_label
        usable &= part["query"].to_numpy()[:, None] != ids
        windows = part["lows"].map(len).to_numpy()
        for place in range(windows.max(initial=0)):
            asked = np.flatnonzero(windows > place)
            low, high = (np.array([part[c].iat[i][place] for i in asked])[:, None] for c in ("lows", "highs"))
            inside = usable[asked] & (scores[asked] >= low) & (scores[asked] <= high)
            # Rows are in the order of their ids, so their places settle ties.
            keys = np.where(inside, scores[asked] * len(ids) - np.arange(len(ids)), -np.inf)
            best = np.argpartition(-keys, k - 1, axis=1)[:, :k] if len(ids) > k else np.tile(np.arange(len(ids)), (len(asked), 1))
            row, column = np.nonzero(np.take_along_axis(inside, best, 1))
            chosen = best[row, column]
            found.append(pd.DataFrame({"query": part["query"].to_numpy()[asked[row]], "place": place, "id": ids[chosen],
                                       "score": scores[asked[row], chosen].astype(np.int64)}))
    return pd.concat(found[1:] or found)


def first_in_windows(queries: DataFrame, rows: DataFrame, index: MultiIndex, k: int, same_label: bool) -> DataFrame:
    """(query, place, id, score, rank): the first ``k`` rows of each query and window, exactly.

    ``queries`` has query, label, vector, and the windows' bounds as arrays ``lows`` and ``highs``.
    """
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    salts = F.array(*[F.lit(int(-(-n // GROUP_ROWS) or 1)) for n in index.sizes])
    group = ["cell", "salt", "block"]
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int"))

    def visit(asked: DataFrame, cells_of: Callable) -> DataFrame:
        """Compare queries with the cells that ``cells_of`` picks from their visiting order."""
        def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                cells = [cells_of(index.cells(np.asarray(q.vector, float)), q) for q in batch.itertuples()]
                yield batch.assign(cells=cells)
        kinds = ", ".join(f"{n} {t}" for n, t in asked.dtypes) + ", cells array<int>"
        visits = asked.mapInPandas(plan, kinds).withColumn("cell", F.explode("cells")).drop("cells")
        visits = visits.withColumn("salt", F.explode(F.sequence(F.lit(0), F.element_at(salts, F.col("cell") + 1) - 1)))
        held = (rows.withColumn("salt", F.pmod(F.xxhash64("id"), F.element_at(salts, F.col("cell") + 1)).cast("int"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

        def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
            return best_in_windows(left, right, k, same_label)
        return saved(visits.groupBy(*group).cogroup(held.groupBy(*group)).applyInPandas(compare, FOUND), "window_candidates")

    def ranked(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def first_cells(cells: Iterator, query) -> list[int]:
        chosen, visited, highest = [], 0, max(query.highs, default=-np.inf)
        for _, lowest, cell in cells:
            if lowest <= highest:
                chosen.append(cell)
                visited += index.sizes[cell]
                if visited >= PROBED_ROWS:
                    break
        return chosen

    def other_cells(cells: Iterator, query) -> list[int]:
        """Cells after the first ones, down to the lowest score that is still wanted."""
        before, chosen, highest = set(first_cells(index.cells(np.asarray(query.vector, float)), query)), [], max(query.highs, default=-np.inf)
        for most, lowest, cell in cells:
            if most < query.wanted - 1:  # scores are whole numbers; one covers rounding
                break
            if lowest <= highest and cell not in before:
                chosen.append(cell)
        return chosen

    first = visit(queries, first_cells)
    # A full window wants nothing below its last result, others everything down to their lower end.
    full = ranked(first).where(F.col("rank") == k).select("query", "place", F.col("score").cast("double").alias("last"))
    windows = queries.select("query", F.posexplode(F.arrays_zip("lows", "highs")).alias("place", "w")).join(full, ["query", "place"], "left")
    low = F.greatest("w.lows", F.coalesce("last", "w.lows"))
    raised = windows.groupBy("query").agg(
        F.min(F.when(low <= F.col("w.highs"), low)).alias("wanted"),  # null: all windows are empty
        F.sort_array(F.collect_list(F.struct("place", low.alias("low")))).getField("low").alias("lows"))
    queries = queries.drop("lows").join(raised.where("wanted is not null"), "query")
    return ranked(first.union(visit(queries, other_cells)))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30,
                   most: int = 90) -> DataFrame:
    """Negatives that score between ``least`` and ``most`` percent of a positive, the highest first.

    ``vectors`` has id, label and vector (whole numbers of equal count; an odd count gets a zero more), ``anchors`` the
    ids to mine for. Scores are inner products, exact below 2^53. An anchor's positives are the ``positives`` other rows
    of its label that score highest with it; its negatives have other labels. Ties go to the smaller id. Returns
    anchor_id, positive_id, rank, negative_id, positive_score and negative_score; positives without a negative in their
    window have no row. Ids are expected to be unique; an empty table gives an empty result.
    """
    even = F.when(F.size("vector") % 2 == 1, F.array_append("vector", F.lit(0.0))).otherwise(F.col("vector"))
    rows = vectors.select(F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                          F.col("vector").cast("array<double>").alias("vector")).withColumn("vector", even)
    if rows.isEmpty():
        return rows.where("false").selectExpr("id anchor_id", "id positive_id", "0 rank", "id negative_id", "id positive_score",
                                              "id negative_score")
    rows, index = build_index(rows)
    asked = rows.join(anchors.select("id"), "id", "left_semi").select(F.col("id").alias("query"), "label", "vector")
    anything = asked.withColumns({"lows": F.array(F.lit(float("-inf"))), "highs": F.array(F.lit(float("inf")))})
    best = first_in_windows(anything, rows, index, positives, same_label=True)
    found = saved(best.select("query", F.col("rank").alias("place"), F.col("id").alias("positive_id"),
                              F.col("score").alias("positive_score")), "positives")
    bounds = found.groupBy("query").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "positive_score"))),
                                                    lambda p: p.positive_score).alias("scores"))
    windows = asked.join(bounds, "query").select(
        "query", "label", "vector",
        F.transform("scores", lambda s: F.ceil(s * least / 100).cast("double")).alias("lows"),
        F.transform("scores", lambda s: F.floor(s * most / 100).cast("double")).alias("highs"))
    mined = first_in_windows(windows, rows, index, negatives, same_label=False)
    return mined.withColumn("place", F.col("place") + 1).join(found, ["query", "place"]).select(
        F.col("query").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
