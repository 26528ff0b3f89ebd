"""Forecast each company's intraday volatility for its next trading day.

Several simple estimates compete: means and medians of the company's last rows. On every date the forecast is the
estimate that has been nearest, over all companies and all earlier dates. What is learned is thus one running total of
errors per estimate and date, however many companies there are, and no forecast knows anything of its own day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.operators.signals import by_date, median_of

NAIVE_ROWS = 20
MEDIAN_ROWS = (10, 20, 40, 80)


def volatility_estimates(silver: DataFrame) -> DataFrame:
    """Every row with enough earlier rows of its company: actual and naive volatility, and an array of estimates.

    NULL volatilities hold a place in the frames but are ignored. An estimate without values is that of the longest
    frame, or 0 where that has none either.
    """
    value = F.col("volatility_pct").cast("double")

    def frame(rows: int) -> Window:
        return by_date().rowsBetween(-rows, -1)
    rows = silver.select(
        "company", "trade_date", F.col("volatility_pct").alias("actual"), F.row_number().over(by_date()).alias("place"),
        F.avg(value).over(frame(NAIVE_ROWS)).alias("naive"),
        *[F.collect_list(value).over(frame(n)).alias(f"last_{n}") for n in MEDIAN_ROWS])
    medians = [F.when(F.size(f"last_{n}") > 0, median_of(F.col(f"last_{n}"))) for n in MEDIAN_ROWS]
    between = [(m + F.col("naive")) / 2 for m in medians[1:]]
    estimates = [F.greatest(F.coalesce(e, medians[-1], F.lit(0.0)), F.lit(0.0)) for e in (F.col("naive"), *medians, *between)]
    return rows.where(F.col("place") > NAIVE_ROWS).select("company", "trade_date", "actual", "naive", F.array(*estimates).alias("estimates"))


def volatility_forecast(estimates: DataFrame, year: int) -> DataFrame:
    """One year's forecasts: company, trade_date, actual, naive, forecast.

    Errors are summed as decimals, so that the order of rows can't tip the choice between two estimates.
    """
    size = 1 + 2 * len(MEDIAN_ROWS) - 1
    errors = [F.sum(F.abs(F.col("estimates")[i] - F.col("actual")).cast("decimal(28,6)")).alias(f"error_{i}") for i in range(size)]
    dates = estimates.groupBy("trade_date").agg(*errors)
    # One row per date: bounded by the calendar.
    earlier = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    totals = F.array(*[F.coalesce(F.sum(f"error_{i}").over(earlier), F.lit(0)) for i in range(size)])
    best = dates.select("trade_date", totals.alias("totals")).select(
        "trade_date", (F.array_position("totals", F.array_min("totals")) - 1).cast("int").alias("best"))
    return estimates.where(F.year("trade_date") == year).join(best, "trade_date").select(
        "company", "trade_date", "actual", "naive", F.col("estimates")[F.col("best")].alias("forecast"))
