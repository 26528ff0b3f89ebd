"""Trading signals on the silver panel: exponential averages, trailing returns, runs and outliers.

All of them partition by company like the silver panel itself, so they add no shuffle to it, and a company's
rows are bounded by the trading calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse import schema
from bourse.functions.columns import percent_of


def by_date() -> Window:
    return Window.partitionBy("company").orderBy("trade_date")


def exponential_average(values: pd.Series, rows: int) -> pd.Series:
    """Starts at the first value and moves by 2 / (rows + 1) of the way to each further one."""
    return values.ewm(span=rows, adjust=False).mean()


def macd_series(silver: DataFrame, fast: int = 12, slow: int = 26, smooth: int = 9) -> DataFrame:
    """Fast and slow exponential averages of close, their difference (MACD) and its own average, the signal.

    Each value depends on the one before, back to the company's first close, which no window frame can express;
    each company's closes are therefore averaged in one piece. A row without close repeats the values before it.
    """
    averages = [f"ema_{fast}", f"ema_{slow}", "macd", "signal"]

    def average(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("trade_date")
        closes = pc.cast(rows["close"], pa.float64()).to_pandas()
        known = closes.dropna()
        found = pd.DataFrame({n: exponential_average(known, s) for n, s in zip(averages, (fast, slow), strict=False)})
        found["macd"] = found[averages[0]] - found[averages[1]]
        found["signal"] = exponential_average(found["macd"], smooth)
        found = found.reindex(closes.index).ffill()
        for name in averages:
            rows = rows.append_column(name, pa.array(found[name], pa.float64(), from_pandas=True))
        return rows

    rows = silver.select("company", "trade_date", F.col("close").cast(schema.PRICE).alias("close"))
    return rows.groupBy("company").applyInArrow(
        average, "company string, trade_date date, close decimal(38,2), " + ", ".join(f"{n} double" for n in averages))


def trailing_returns(silver: DataFrame, days: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Each close's change in percent on the newest close at least that many calendar days earlier.

    NULL where either close is missing or the earlier one is 0.
    """
    by_day = Window.partitionBy("company").orderBy(F.unix_date("trade_date"))

    def earned(n: int) -> Column:
        earlier = F.last("close", ignorenulls=True).over(by_day.rangeBetween(Window.unboundedPreceding, -n))
        return percent_of(F.col("close") - earlier, earlier).alias(f"return_{n}")
    return silver.select("company", "trade_date", F.col("close").cast(schema.PRICE).alias("close"), *[earned(n) for n in days])


def price_runs(silver: DataFrame) -> DataFrame:
    """Longest unbroken rise and fall of each company's close; the earliest of equally long ones.

    A run starts with the row before its first step. An equal close ends it, rows without close are passed over.
    """
    before, two_before = (F.lag("close", n).over(by_date()) for n in (1, 2))
    steps = silver.where("close is not null").select(
        "company", "trade_date", "close", F.row_number().over(by_date()).cast("long").alias("place"),
        F.lag("trade_date").over(by_date()).alias("start_date"), before.alias("start_close"),
        F.signum((F.col("close") - before).cast("double")).alias("way"), F.signum((before - two_before).cast("double")).alias("way_before"))
    so_far = by_date().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begins = F.coalesce(F.col("way") != F.col("way_before"), F.lit(True))

    def at_begin(name: str) -> Column:
        return F.last(F.when(begins, F.col(name)), ignorenulls=True).over(so_far)
    runs = steps.select("company", "trade_date", "close", "way", (F.col("place") - at_begin("place") + 1).alias("steps"),
                        at_begin("start_date").alias("start_date"), at_begin("start_close").alias("start_close")).where("way <> 0")
    # The longest run's last row comes first by this number. Picked by a number, plain values need no further sort of all rows.
    order = F.shiftleft("steps", 32) - F.unix_date("start_date")
    longest = runs.groupBy("company", "way").agg(F.max("steps").alias("steps"), *[
        F.max_by(c, order).alias(c) for c in ("start_date", "start_close", "trade_date", "close")])
    return longest.select(
        "company", F.when(F.col("way") > 0, "rising").otherwise("falling").alias("direction"), "steps",
        "start_date", F.col("start_close").cast(schema.PRICE).alias("start_close"),
        F.col("trade_date").alias("end_date"), F.col("close").cast(schema.PRICE).alias("end_close"))


def median_of(values: Column) -> Column:
    """Median of an array of doubles."""
    ordered, half = F.sort_array(values), F.size(values) / 2
    low, high = (F.element_at(ordered, f(half + shift).cast("int")) for f, shift in ((F.ceil, 0), (F.floor, 1)))
    return (low + high) / 2


def usual_moves(moves: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Median of each ``n`` moves in a row, and their median absolute deviation from it."""
    medians, deviations = np.empty((2, max(len(moves) - n + 1, 0)))
    for at in range(0, len(medians), 4096):  # keeps the copied frames small
        frames = np.lib.stride_tricks.sliding_window_view(moves[at:at + 4095 + n], n)
        medians[at:at + 4096] = middle = np.median(frames, axis=1)
        deviations[at:at + 4096] = np.median(np.abs(frames - middle[:, None]), axis=1)
    return medians, deviations


def price_outliers(silver: DataFrame, moves: int = 50, factor: float = 5.0) -> DataFrame:
    """Closes whose move on the row before lies further from the median of the ``moves`` moves before it than
    ``factor`` times their median absolute deviation from that median.

    Only rows with a close above 0 count. With a deviation of 0, any other move is an outlier. A single wrong close
    usually appears twice, on the way there and back. Each company's medians are worked out in one piece.
    """
    def outliers(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("trade_date")
        close = pc.cast(rows["close"], pa.float64()).to_numpy()
        move = 100 * (close[1:] / close[:-1] - 1)
        median, mad = usual_moves(move[:-1], moves)
        rows, move = rows.slice(moves + 1), move[moves:]
        for name, values in (("move", move), ("median_move", median), ("mad", mad)):
            rows = rows.append_column(name, pa.array(values, pa.float64()))
        return rows.filter(pa.array(np.abs(move - median) > factor * mad))

    prices = silver.where("close > 0").select("company", "trade_date", F.col("close").cast(schema.PRICE).alias("close"))
    return prices.groupBy("company").applyInArrow(
        outliers, "company string, trade_date date, close decimal(38,2), move double, median_move double, mad double")
