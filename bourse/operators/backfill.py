"""Fill the days that no fetch ever delivered from the market-data service's answers.

An answer holds all bars of one ticker as seven lists of equal length. Answers that can't be read are set apart
with a reason, and never keep other tickers from being filled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.operators.current import in_date_range, listed_tickers

# The answer's lists and the bar's columns that they hold.
LISTS = {"trade_dates": "trade_date", "opens": "open", "highs": "high", "lows": "low", "closes": "close",
         "adj_closes": "adj_close", "volumes": "volume"}


def checked_answers(answers: DataFrame, universe: DataFrame) -> DataFrame:
    """The answers for listed tickers, with the ``reason`` why one can't be used (NULL: it can).

    A listed ticker that the service didn't answer for has the reason 'no answer'.
    """
    sizes = [F.size(name) for name in LISTS]
    reason = (F.when(F.col("answered").isNull(), "no answer").when(F.col("status").isNull(), "timeout")
              .when(F.col("status") != 200, "refused")
              .when(F.greatest(*[F.col(name).isNull().cast("int") for name in LISTS]) == 1, "missing list")
              .when(F.greatest(*sizes) != F.least(*sizes), "lists of unequal length"))
    return (listed_tickers(universe).join(answers.withColumn("answered", F.lit(True)), "ticker", "left")
            .withColumn("reason", reason).drop("answered"))


def missing_bars(checked: DataFrame, bars: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Answered bars in ``[start, end)`` for whose ticker and date no row has landed, values as sent.

    Suspended days, which have no close, are left out; of bars with one date, the last in the answer counts. A landed
    row is never replaced, even a bad one.
    """
    fields = F.arrays_zip(*[F.col(name).alias(name) for name in LISTS])
    sent = (checked.where("reason is null").select("ticker", F.posexplode(fields).alias("place", "bar"))
            .select("ticker", "place", *[F.col(f"bar.{name}").alias(column) for name, column in LISTS.items()])
            .where(F.col("close").isNotNull() & ~F.isnan("close")))
    last = in_date_range(sent, start, end).groupBy("ticker", "trade_date").agg(
        F.max(F.struct("place", *list(LISTS.values())[1:])).alias("bar"))
    # Distinct keys first: a ticker that is fetched often has many rows a day.
    landed = in_date_range(bars, start, end).select("ticker", "trade_date").distinct()
    return last.join(landed, ["ticker", "trade_date"], "left_anti").select(
        "ticker", "trade_date", *[f"bar.{column}" for column in list(LISTS.values())[1:]])
