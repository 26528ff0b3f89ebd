"""Shuffle a table of any size into shards in two passes.

The first pass scatters the rows: a seeded hash of ``doc_id`` picks the shard,
a second one picks one of the shard's buckets, and there are as many buckets as
keep each within the wanted size. The second pass gathers each bucket, puts its
rows into random order by a Fisher-Yates shuffle and writes it.

Shards follow from ``doc_id`` and the number of shards alone. When shard number
n opens, it takes each row with probability 1 / (n + 1), so one more shard
takes rows from all others and moves none between them.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.saving import saved

ROW_BYTES = 16


def shard_of(doc_id: Column | str, shards: int, seed: int) -> Column:
    """The last shard that claimed the row; shard 0 claims every row."""
    claims = [F.when(F.pmod(F.xxhash64(doc_id, F.lit(seed), F.lit(n)), F.lit(n + 1)) == 0, F.lit(n))
              for n in range(1, shards)]
    return F.greatest(F.lit(0), F.lit(0), *claims).cast("int")


def row_size(text: Column | str = "text") -> Column:
    """Bytes of the text in UTF-8 (null: none), plus a fixed share per row."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_into_shards(documents: DataFrame, shards: int = 40, bucket_bytes: int = 32 << 20, seed: int = 5) -> DataFrame:
    """Write ``documents`` as shards in random order; returns them with ``shard`` and ``slot``.

    ``slot`` numbers the rows of a shard from 0 without gaps. Every row is written once; rows with equal
    or null ``doc_id`` fall into the same shard, over whose buckets their texts spread them. Columns of
    ``documents`` named shard or slot are replaced. An empty table gives an empty table.
    """
    documents = documents.drop("shard", "slot")
    total = documents.agg(F.sum(row_size())).first()[0] or 0
    buckets = max(1, ceil(total / shards / bucket_bytes))
    row = F.struct(*[F.col(c) for c in documents.columns])
    scattered = documents.select(
        shard_of("doc_id", shards, seed).alias("shard"),
        F.pmod(F.xxhash64("doc_id", "text", F.lit(seed + 1)), F.lit(buckets)).cast("int").alias("bucket"), row.alias("row"),
        F.xxhash64("doc_id", "text").alias("order"))
    # Sorted rows make the seeded shuffle the same when a lost task is run again.
    gathered = (scattered.repartition(shards * buckets, "shard", "bucket").sortWithinPartitions("shard", "bucket", "order")
                .groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows")))
    shuffled = gathered.select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    written = saved(shuffled, "shards", partition_by=["shard"], compression="zstd")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (written.groupBy("shard", "bucket").agg(F.count("*").alias("size"))
              .select("shard", "bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    return written.join(starts, ["shard", "bucket"]).select(
        "row.*", F.col("shard").alias("shard"), (F.col("start") + F.col("place")).alias("slot"))
