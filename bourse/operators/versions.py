"""Every version of each bar with its period of validity, for backtests without hindsight."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.schema import BAR_VALUE_COLUMNS


def bar_versions(bars: DataFrame) -> DataFrame:
    """One row per version of a (ticker, trade_date), valid from ``valid_from`` until before ``valid_to``.

    Of deliveries at the same time the one with the largest fetch_id counts. Deliveries in a row with equal
    values are one version, where NaN equals NaN and NULL equals NULL. The last version has no ``valid_to``.
    All windows share one shuffle and one sort, and none holds more than one ticker-day's deliveries.
    """
    in_order = Window.partitionBy("ticker", "trade_date").orderBy("fetched_at", "fetch_id")
    values = F.struct(*BAR_VALUE_COLUMNS)
    newest = bars.withColumn("_next", F.lead("fetched_at").over(in_order)).where(
        F.col("_next").isNull() | (F.col("_next") != F.col("fetched_at")))
    changed = newest.withColumn("_before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("_before")))
    return changed.select("ticker", "trade_date", F.col("fetched_at").alias("valid_from"),
                          F.lead("fetched_at").over(in_order).alias("valid_to"), *BAR_VALUE_COLUMNS)


def bars_known_at(versions: DataFrame, moment: datetime | str) -> DataFrame:
    """The bars as they were known at ``moment``: at most one per (ticker, trade_date)."""
    at = F.lit(moment).cast("timestamp")
    return versions.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).drop(
        "valid_from", "valid_to")
