"""From buckets of candidates to verified links, classes and link counts.

Shared by the similarity joins. A join puts ids that may be similar into
buckets; this module compares the members of each bucket, connects what is
linked, and counts each member's links. Buckets and classes of any size are
handled in pairs of bounded blocks, and no step writes all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.saving import saved

# Given the rows of one cell, returns a function from a row's number to which rows are similar to it.
Comparer = Callable[[pa.Table], Callable[[int], np.ndarray]]


def distinct_buckets(members: DataFrame) -> DataFrame:
    """Rows (bucket, id) of buckets with two ids or more; of buckets with equal ids, one is kept. They are written, as they are read twice."""
    members = members.distinct()
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"),
        F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")).where("n > 1")
    chosen = sizes.groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket")
    return saved(members.join(chosen, "bucket"), "buckets")


def in_cells(members: DataFrame, group: str, rows: int) -> DataFrame:
    """Deal every group's rows into cells of at most about two blocks of ``rows`` rows.

    Each block meets itself and each other block in exactly one cell. Adds ``cell``, ``half`` (0 or 1:
    which of the two blocks) and ``whole`` (the cell holds one block only).
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / F.lit(rows)).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.col("_blocks")).cast("int")
    dealt = (members.join(sizes, group).withColumn("_block", block)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))))
    low, high = F.least("_block", "_other"), F.greatest("_block", "_other")
    return dealt.select("*", F.xxhash64(group, low, high).alias("cell"), (F.col("_block") == high).cast("int").alias("half"),
                        (low == high).alias("whole")).drop("_blocks", "_block", "_other")


def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one cell after the other, from batches sorted by ``cell``."""
    held: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        cells = batch.column("cell").to_numpy()
        edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
        if held and held[0]["cell"][0].as_py() != cells[0]:
            yield pa.concat_tables(held)
            held = []
        for start, end in zip(edges[:-2], edges[1:-1], strict=True):
            yield pa.concat_tables([*held, table.slice(start, end - start)])
            held = []
        held.append(table.slice(edges[-2]))
    if held:
        yield pa.concat_tables(held)


def _per_cell(cells: DataFrame, work: Callable[[pa.Table], dict], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in by_cell(batches):
            found = work(table)
            if len(next(iter(found.values()))):
                yield pa.RecordBatch.from_pydict(found)
    return cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, schema)


def spanning_links(n: int, similar: Callable[[int], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect the rows which all similar pairs together would connect."""
    part, left, right = np.arange(n), [], []
    for i in range(n):
        if (part == part[i]).all():
            break
        others = np.flatnonzero(similar(i) & (part != part[i]))
        for j in others:
            if part[j] != part[i]:
                left.append(i)
                right.append(int(j))
                part[part == part[j]] = part[i]
    return left, right


def find_links(members: DataFrame, items: DataFrame, compare: Comparer, rows: int = 512) -> DataFrame:
    """Verified links (a, b) within the buckets; ``members`` has bucket and id, ``items`` has id and what ``compare`` reads.

    Only ids are dealt into cells; the items, which are much larger, join them there.
    """
    def work(table: pa.Table) -> dict:
        ids = table["id"].to_numpy()
        if table.num_rows < 2:
            return {"a": ids[:0], "b": ids[:0]}
        left, right = spanning_links(len(ids), compare(table))
        return {"a": ids[left], "b": ids[right]} if left else {"a": ids[:0], "b": ids[:0]}
    return _per_cell(in_cells(members, "bucket", rows).join(items, "id"), work, "a long, b long")


def count_links(members: DataFrame, items: DataFrame, compare: Comparer, rows: int = 512) -> DataFrame:
    """Per id, how many rows its class holds that are similar to it: (id, links).

    ``members`` has component and id, ``items`` has id, copies (how many rows the id stands for) and what ``compare`` reads.
    """
    def work(table: pa.Table) -> dict:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        half, similar = table["half"].to_numpy(), compare(table)
        counted = np.ones((2, len(ids)), bool) if table["whole"][0].as_py() else np.stack([half == 1, half == 0])
        links = []
        for i in range(len(ids)):
            found = similar(i) & counted[half[i]]
            found[i] = False
            links.append(int(copies[found].sum()))
        return {"id": ids, "links": np.array(links, np.int64)}
    counted = _per_cell(in_cells(members, "component", rows).join(items, "id"), work, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Connected components of links (a, b): (id, component) for every linked id, where the component
    is its smallest id.

    Alternates large-star and small-star steps: a node's neighbours are hung on the smallest of them
    until every node hangs on the smallest of its component. Only aggregations and joins; the tables
    stay distributed, and each step is written to the shared folder.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = _fingerprint(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
                 .where("a <> b").distinct())
        edges = saved(small, "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def classes(links: DataFrame, items: DataFrame, compare: Comparer) -> DataFrame:
    """Class and number of similar rows of every linked id: (id, component, links).

    ``items`` has id, copies and what ``compare`` reads, for all ids that may be linked.
    """
    found = saved(components(links), "components")
    return found.join(count_links(found, items, compare), "id")
