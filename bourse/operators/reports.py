"""Gold reports over the silver panel.

Per-company reports aggregate with ``groupBy`` (Spark combines map-side
before the shuffle, so one large company costs one partial row per map task),
and per-date reports do the same keyed on ``trade_date``. Ranking uses a
window per company, which a company's calendar-bounded history keeps small;
a ``rank == 1`` filter next to the window lets Spark cut each partition to its
top row before the shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse import schema
from bourse.functions.columns import percent_of

INITIAL_INVESTMENT = 1
BENCHMARK_RATE = 0.10
BENCHMARK_YEARS = 24


def growth(silver: DataFrame, investment: int = INITIAL_INVESTMENT,
           by: tuple[str, ...] = ("company", "industry")) -> DataFrame:
    """Buy-and-hold growth per company.

    ``starting_price`` is the open on the earliest trade date and
    ``final_price`` the close on the latest, even when it is NULL (``min_by``
    and ``max_by`` keep a NULL endpoint). ``pct_growth`` is the quotient
    rounded to 6 places, times 100, rounded to 2; ``present_value`` is
    ``investment × (1 + pct_growth / 100)`` rounded to 2.
    """
    agg = silver.groupBy(*by).agg(
        F.min_by("open", "trade_date").alias("starting_price"),
        F.max_by("close", "trade_date").alias("final_price"),
    )
    start, final = F.col("starting_price"), F.col("final_price")
    pct = F.round(percent_of(final - start, start), 2).cast(schema.PRICE)
    return agg.select(
        *by,
        start.cast(schema.PRICE).alias("starting_price"),
        final.cast(schema.PRICE).alias("final_price"),
        pct.alias("pct_growth"),
    ).withColumn(
        "present_value",
        F.round(F.lit(investment) * (F.lit(1) + F.col("pct_growth") / F.lit(100)), 2)
        .cast(schema.PRICE),
    )


def portfolio_total(growth_df: DataFrame) -> DataFrame:
    """Sum of the already rounded present values, and how many there are."""
    return growth_df.agg(
        F.sum("present_value").cast(schema.PRICE).alias("total_present_value"),
        F.count("present_value").alias("holdings"),
    )


def with_portfolio_share(growth_df: DataFrame) -> DataFrame:
    """Each present value as a percentage of the portfolio total, rounded to 1 place.

    The total is a scalar subquery: Spark computes the one-row aggregate once
    and inlines it, so no join is needed.
    """
    total = growth_df.agg(F.sum("present_value").alias("t")).scalar()
    # Tenths of a percent, half-up, by whole division: the quotient is rounded only once.
    doubled = F.abs(F.nullif(total, F.lit(0))) * 2
    tenths = F.call_function("div", F.abs("present_value") * 2000 + F.abs(total), doubled)
    share = F.signum(F.col("present_value").cast("double")) * F.signum(total.cast("double")) * tenths
    return growth_df.withColumn("share_pct", (share.cast("decimal(20,0)") / 10).cast(schema.SHARE))



def growth_report(silver: DataFrame, investment: int = INITIAL_INVESTMENT) -> DataFrame:
    """Growth per company with its industry and its share of the portfolio."""
    return with_portfolio_share(growth(silver, investment))


def growth_between(silver: DataFrame, from_date: date | str, to_date: date | str,
                   investment: int = INITIAL_INVESTMENT) -> DataFrame:
    """Growth over trade dates in ``[from_date, to_date)``.

    Only the range's rows count, and the rolling columns are not used, so the
    date filter reaches the scan.
    """
    ranged = silver.where((F.col("trade_date") >= F.lit(from_date).cast("date"))
                          & (F.col("trade_date") < F.lit(to_date).cast("date")))
    return growth(ranged, investment)


def compound_benchmark(growth_df: DataFrame, rate: float = BENCHMARK_RATE,
                       years: int = BENCHMARK_YEARS) -> DataFrame:
    """Value of one unit per company grown at ``rate`` a year for ``years`` years.

    Summed first, then rounded half-up to 2 places: twenty holdings at 10% for
    24 years give 196.99.
    """
    holdings = F.count(F.lit(1))
    value = holdings.cast("double") * F.pow(F.lit(1.0 + rate), F.lit(float(years)))
    return growth_df.agg(
        holdings.alias("holdings"),
        F.round(value.cast("decimal(38,12)"), 2).cast(schema.PRICE).alias("benchmark_value"),
    )


def day_rank(silver: DataFrame) -> DataFrame:
    """Rank each company's days by percentage change, highest first.

    NULL changes rank last; ties go to the earlier trade date, so ranks are
    distinct within a company.
    """
    order = Window.partitionBy("company").orderBy(
        F.col("daily_pct_change").desc_nulls_last(), F.col("trade_date").asc())
    return silver.select(
        "company", "trade_date", "daily_pct_change",
        F.row_number().over(order).alias("day_rank"),
    )


def best_days(silver: DataFrame) -> DataFrame:
    """Each company's day with the highest percentage change, rounded to 2 places."""
    order = Window.partitionBy("company").orderBy(
        F.col("daily_pct_change").desc_nulls_last(), F.col("trade_date").asc())
    top = silver.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == 1)
    return top.select(
        "company", "trade_date", "industry",
        F.round("daily_pct_change", 2).cast(schema.PRICE).alias("daily_pct_change"),
    )


def market_daily(silver: DataFrame, year: int | None = None) -> DataFrame:
    """Unweighted means of volatility and percentage change across companies per date.

    Means ignore NULL and round half-up to 10 places. With ``year`` only that
    calendar year's dates are reported; the filter is a half-open date range
    so it reaches the scan, and it is exact because both inputs are row-level.
    """
    df = silver
    if year is not None:
        df = df.where((F.col("trade_date") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                      & (F.col("trade_date") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    return df.groupBy("trade_date").agg(
        F.avg("volatility_pct").cast(schema.DAILY_MEAN).alias("avg_volatility_pct"),
        F.avg("daily_pct_change").cast(schema.DAILY_MEAN).alias("avg_daily_pct_change"),
    )


def companies(silver: DataFrame) -> DataFrame:
    """Distinct companies in the panel."""
    return silver.select("company").distinct()


def band_series(silver: DataFrame, companies_wanted: list[str] | None = None) -> DataFrame:
    """Close and band series of the chosen companies (all by default), for charts."""
    df = silver
    if companies_wanted is not None:
        df = df.where(F.col("company").isin(list(companies_wanted)))
    return df.select("company", "trade_date", "close", "band_sma", "upper_band", "lower_band")


def preview(silver: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest (company, trade_date): a stable top-n."""
    return (silver.select("company", "trade_date", "open", "close")
            .orderBy("company", "trade_date").limit(n))


def pct_change_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of each company's daily change.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large
    company is summarised map-side; the rank error is at most ``n / accuracy``.
    Every reported value is one of the company's own values.
    """
    pct = F.col("daily_pct_change")
    q = F.percentile_approx(pct, [0.05, 0.5, 0.95], accuracy)
    return (
        silver.where(pct.isNotNull())
        .groupBy("company")
        .agg(F.count(pct).alias("n"), q.alias("q"))
        .select(
            "company", "n",
            *[F.col("q")[i].cast(schema.RATIO).alias(name)
              for i, name in enumerate(("p05", "p50", "p95"))],
        )
    )


def approx_daily_tickers(bars: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct tickers landed per trade date.

    Uses a mergeable HyperLogLog sketch per date. While a sketch holds few
    values it keeps them exactly, so small counts are exact; larger ones have
    a relative standard error of about ``1.04 / sqrt(2 ** lg_config_k)``.
    """
    return bars.groupBy("trade_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ticker", lg_config_k)).alias("tickers"))
