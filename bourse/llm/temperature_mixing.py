"""Mix sources by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
and 1, normalised: 1 keeps the natural shares, 0 weighs all sources alike. The
exponent is found by bisection: the most even weights that repeat no source
more often than allowed, or those whose entropy meets a target.

The weights are realised as passes over each source. A pass is a random
permutation in blocks: rows are dealt into blocks of bounded size, and each
block is ordered by itself. The last pass stops where the source's token budget
is used up.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.saving import saved


def bisect_exponent(too_even: Callable[[float], bool], steps: int = 40) -> float:
    """The smallest exponent from 0 to 1 that isn't too even, or 1."""
    low, high = 0.0, 1.0
    if not too_even(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if too_even(middle) else (low, middle)
    return high


def weigh(sizes: DataFrame, most_passes: float | None = 2.0, entropy: float | None = None,
          budget: int | None = None) -> DataFrame:
    """Add ``weight`` and the number of ``passes`` to a table of sources and their ``size`` in tokens, all above 0.

    The exponent is the smallest within the repetition limit, or the one that meets ``entropy`` (in nats); a target
    beyond what exponents 0 to 1 can reach gives the nearer end. Repetition is measured while every source is seen at
    least once. Without ``budget``, the mixture is the smallest one that shows every row once. Only sums and extremes
    over the sources leave the cluster.
    """
    smallest, largest = sizes.agg(F.min("size"), F.max("size")).first()
    if largest is None:
        return sizes.withColumns({"weight": F.lit(0.0), "passes": F.lit(0.0)})

    def raised(exponent: float) -> Column:
        return F.pow(F.col("size") / F.lit(largest), F.lit(exponent))

    def too_even(exponent: float) -> bool:
        if entropy is None:  # the smallest source repeats most, the largest least
            return (largest / smallest) ** (1 - exponent) > most_passes
        total, logs = sizes.agg(F.sum(raised(exponent)), F.sum(raised(exponent) * F.ln(raised(exponent)))).first()
        return log(total) - logs / total > entropy
    exponent = bisect_exponent(too_even)
    weight = raised(exponent) / F.lit(sizes.agg(F.sum(raised(exponent))).first()[0])
    total = budget if budget is not None else sizes.agg(F.max(F.col("size") / weight)).first()[0]
    return sizes.withColumns({"weight": weight, "passes": F.round(F.lit(float(total)) * weight / F.col("size"), 9)})


def mix(documents: DataFrame, most_passes: float | None = 2.0, entropy: float | None = None, budget: int | None = None,
        block_tokens: int = 2_000_000, seed: int = 13) -> DataFrame:
    """The mixture, one row per use of a document: doc_id, source, tokens, weight, pass, at.

    ``pass`` counts the passes over the source from 0. ``at`` is how far the source's stream has come,
    from 0 to 1; in the order of ``at`` all sources run side by side at their weights. Tokens are words
    between white space. Null is a source like any other. Documents without words cost nothing and
    appear in each pass of their source that reaches their place; a source without any words is left
    out.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long")
    rows = documents.select("doc_id", "source", words.alias("tokens"))
    sizes = rows.groupBy(F.col("source").alias("name")).agg(F.sum("tokens").alias("size")).where("size > 0")
    sources = weigh(saved(sizes, "source_sizes"), most_passes, entropy, budget).withColumn(
        "blocks", F.ceil(F.col("size") / F.lit(block_tokens)))
    used = (rows.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("pass", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("passes").cast("int") - 1, F.lit(0)))))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "pass", F.lit(seed)), F.col("blocks"))))
    block = ["source", "pass", "block"]
    earlier = Window.partitionBy("source", "pass").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = used.groupBy(*block).agg(F.sum("tokens").alias("size_")).select(
        F.col("source").alias("source_"), F.col("pass").alias("pass_"), F.col("block").alias("block_"),
        F.coalesce(F.sum("size_").over(earlier), F.lit(0)).alias("start"))
    within = (Window.partitionBy(*block).orderBy(F.xxhash64("doc_id", "pass", F.lit(seed + 1)), "doc_id")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = used.withColumn("done", F.sum("tokens").over(within) - F.col("tokens")).join(
        starts, F.col("source").eqNullSafe(F.col("source_")) & (F.col("pass") == F.col("pass_")) & (F.col("block") == F.col("block_")))
    at = (F.col("pass") + (F.col("start") + F.col("done")) / F.col("size")) / F.col("passes")
    # Rows without words can lie at the very end of a whole first pass, which shows every row.
    whole = (F.col("pass") == 0) & (F.col("passes") >= 1)
    return placed.withColumn("at", at).where(whole | (F.col("at") < 1 - 1e-9)).select(
        "doc_id", "source", "tokens", "weight", "pass", F.least("at", F.lit(1 - 1e-9)).alias("at"))
