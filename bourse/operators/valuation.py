"""Prices as of a moment and on a common basis.

* :func:`month_end_values` carries the newest price known at each month's end forward until a newer one is known;
* :func:`adjusted_history` chains the adjustments of single fetches into one history on today's basis.

Both reduce the deliveries per ticker and month or day before any window runs, so a window holds a
calendar-bounded number of rows however often a ticker is fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse import schema
from bourse.functions.columns import to_decimal, utc_date
from bourse.operators.current import restrict_to_listed
from bourse.operators.enrich import market_cap, with_metadata


def positive(price: str) -> Column:
    """True for prices above 0; NaN, which sorts above all numbers, is none."""
    return (F.col(price) > 0) & ~F.isnan(price)


def month_end_values(bars: DataFrame, universe: DataFrame, company_info: DataFrame) -> DataFrame:
    """Close and market capitalisation of each listed ticker at every month's end, without hindsight.

    A delivery counts from the first month at whose end both its trade date and its fetch have passed. At each
    month's end the newest known trade date wins, then the latest fetch. The price stays until a newer one is
    known, up to the month of the last fetch in ``bars``. Market capitalisation uses the current share count.
    """
    fetched = utc_date("fetched_at")
    last_month = bars.agg(F.trunc(F.max(fetched), "month")).scalar()
    known_from = F.trunc(F.greatest("trade_date", fetched), "month")
    newest = (restrict_to_listed(bars.where(positive("close")), universe).groupBy("ticker", known_from.alias("month"))
              .agg(F.max(F.struct("trade_date", "fetched_at", "fetch_id", "close")).alias("price"))
              .where(F.col("month") <= last_month))
    by_month = Window.partitionBy("ticker").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = newest.select("ticker", F.max("price").over(so_far).alias("price"),
                           F.sequence("month", until, F.expr("interval 1 month")).alias("months"))
    close = to_decimal(F.col("price.close"), schema.PRICE)
    valued = with_metadata(months.select("ticker", F.explode("months").alias("month"), "price"), company_info)
    return valued.select("ticker", F.last_day("month").alias("month_end"), F.col("price.trade_date").alias("price_date"),
                         close.alias("close"), market_cap(close, F.col("shares_outstanding")).alias("market_cap"))


def adjusted_history(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Every listed ticker's closes restated on the basis of its last trade date: ticker, trade_date, close, adjusted_close.

    ``adj_close`` knows only the splits and dividends up to its fetch, so values of different fetches don't compare,
    but within one fetch their ratio does. From each date back to the one before, the price changes by that ratio in the
    latest fetch that delivered both dates; where none did, by the ratio of the closes. The ratios are then multiplied up
    from the last date backwards. Rows whose close or adjusted close isn't above 0 are left out.
    """
    usable = restrict_to_listed(bars.where(positive("close") & positive("adj_close")), universe)
    in_fetch = Window.partitionBy("ticker", "fetch_id").orderBy("trade_date")
    before, factor = F.lag("trade_date").over(in_fetch), F.lag("adj_close").over(in_fetch) / F.col("adj_close")
    steps = usable.select("ticker", "trade_date", "fetched_at", "fetch_id", "close", before.alias("before"), factor.alias("factor"))
    # The second of two equal rows of a fetch has itself as the date before.
    step = F.when(F.col("before") < F.col("trade_date"), F.struct("before", "fetched_at", "fetch_id", "factor"))
    days = steps.groupBy("ticker", "trade_date").agg(F.max(F.struct("fetched_at", "fetch_id", "close")).alias("newest"),
                                                     F.max(step).alias("step"))
    forwards, backwards = (Window.partitionBy("ticker").orderBy(o) for o in (F.asc("trade_date"), F.desc("trade_date")))
    close, close_before = F.col("close"), F.lag("close").over(forwards)
    same_fetch = F.col("step.before") == F.lag("trade_date").over(forwards)
    back = (days.select("ticker", "trade_date", "step", F.col("newest.close").alias("close"))
            .withColumn("back", F.when(same_fetch, F.col("step.factor")).otherwise(close_before / close)))
    later = backwards.rowsBetween(Window.unboundedPreceding, -1)
    last = F.first("close").over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return back.select("ticker", "trade_date", "close", (last * F.coalesce(F.product("back").over(later), F.lit(1.0))).alias("adjusted_close"))
