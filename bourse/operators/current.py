"""Current bars: the newest delivery of every (ticker, trade_date).

A fetch repeats recent days, so one ticker-day can land many times. The
current bar is the row with the latest ``fetched_at``, then the largest
``fetch_id``. It is computed with one aggregation keyed on
``(ticker, trade_date)``: Spark reduces each map partition before the shuffle
(partial aggregation), so a heavily polled ticker costs no more than its
distinct days. The newest row is a maximum over structs, for which Spark sorts
each partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import listed_ticker

_VALUES = ["open", "high", "low", "close", "adj_close", "volume"]


def latest_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, trade_date): the newest delivery, all columns as landed.

    Merging is associative, commutative and idempotent: merging any split of
    the input, in any order and with any part repeated, gives the same rows.
    """
    newest = F.max(F.struct("fetched_at", "fetch_id", *_VALUES)).alias("newest")
    return (
        bars.groupBy("ticker", "trade_date")
        .agg(newest)
        .select(
            "ticker", "trade_date",
            *[F.col(f"newest.{c}").alias(c) for c in _VALUES],
            F.col("newest.fetch_id").alias("fetch_id"),
            F.col("newest.fetched_at").alias("fetched_at"),
        )
    )


def listed_tickers(universe: DataFrame) -> DataFrame:
    """Distinct tickers to process, normalised (trimmed, upper-cased)."""
    return universe.select(listed_ticker("ticker").alias("ticker")).distinct()


def restrict_to_listed(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Keep the bars of listed tickers (exact match on the normalised symbol).

    A left-semi join: the universe is a small dimension that Spark broadcasts
    when its measured size is under the broadcast threshold, and joins by
    sort-merge otherwise.
    """
    return bars.join(listed_tickers(universe), "ticker", "left_semi")


def in_date_range(df: DataFrame, start: date | str | None, end: date | str | None,
                  column: str = "trade_date") -> DataFrame:
    """Rows with ``start <= column < end``; a bound of None is open.

    Written as a range on the raw column so the filter reaches the Parquet scan.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) < F.lit(end).cast("date"))
    return df.where(cond)


def price_history(bars: DataFrame, universe: DataFrame,
                  start: date | str | None = "2000-01-01",
                  end: date | str | None = "2024-12-15") -> DataFrame:
    """Current bars of listed tickers in ``[start, end)``, values as landed."""
    ranged = in_date_range(bars, start, end)
    current = latest_bars(restrict_to_listed(ranged, universe))
    return current.select("ticker", "trade_date", *_VALUES)
