"""Bronze: current bars of listed tickers, typed, with company metadata and rolling metrics.

This is the content of a per-company export: industry, market cap, 52-week
close range and the 50- and 200-day moving averages of close.

All four rolling metrics share one window specification, so Spark plans one
shuffle (by company) and one sort for them. A company's history holds at most
one row per trading day, so a window partition is bounded by the calendar
however often a ticker is re-fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse import schema
from bourse.functions.columns import EXCHANGE_SUFFIX, company_of, to_decimal

DEFAULT_INDUSTRY = "N/A"
DEFAULT_SHARES = 1
# Trailing frame lengths in rows: 52-week range, then the two moving averages.
YEAR_ROWS = 252
SHORT_AVERAGE_ROWS = 50
LONG_AVERAGE_ROWS = 200
# Closes below this sum up in 64-bit cents over any history; larger ones are summed as decimals.
LARGE_PRICE = 10 ** 12


def trailing(rows: int, by: str = "company", order: str = "trade_date") -> Window:
    """The last ``rows`` rows of a partition in date order, current row included."""
    return Window.partitionBy(by).orderBy(order).rowsBetween(-(rows - 1), Window.currentRow)


def with_metadata(bars: DataFrame, company_info: DataFrame,
                  default_industry: str = DEFAULT_INDUSTRY,
                  default_shares: int = DEFAULT_SHARES) -> DataFrame:
    """Attach industry and share count by exact ticker, with defaults for NULL or no row.

    ``company_info`` holds one row per ticker, so the left join keeps the bar count.
    """
    meta = company_info.select("ticker", "industry", "shares_outstanding")
    return (
        bars.join(meta, "ticker", "left")
        .withColumns({
            "industry": F.coalesce(F.col("industry"), F.lit(default_industry)),
            "shares_outstanding": F.coalesce(F.col("shares_outstanding"), F.lit(default_shares)),
        })
    )


def typed_bars(bars: DataFrame, suffix: str = EXCHANGE_SUFFIX) -> DataFrame:
    """Company tag and decimal prices; NaN becomes NULL, values round half-up."""
    return typed_values(bars.withColumn("company", company_of("ticker", suffix)))


def typed_values(bars: DataFrame) -> DataFrame:
    """Prices and volume as decimals; those that are decimals already stay as they are."""
    return bars.withColumns({
        **{c: to_decimal(c, schema.PRICE) for c in schema.PRICE_COLUMNS},
        "volume": F.col("volume").cast(schema.WHOLE),
    })


def market_cap(close: Column, shares: Column) -> Column:
    """Close times the current share count, rounded half-up to a whole number."""
    return F.round(close * shares, 0).cast(schema.WHOLE)


def cents(price: Column) -> Column:
    """A decimal(38,2) price as exact integer cents (``bigint``); NULL from ``LARGE_PRICE`` on.

    Window frames over ``bigint`` run on primitive values; over
    ``decimal(38,2)`` every step allocates a big decimal.
    """
    return F.when(F.abs(price) < LARGE_PRICE, (price * F.lit(100)).cast("bigint"))


def beyond_cents(price: Column) -> Column:
    """The rare prices that ``cents`` leaves out, as decimals; NULL for all others."""
    return F.when(F.abs(price) >= LARGE_PRICE, price)


def mean_of_closes(total: Column, large: Column, n: Column, data_type) -> Column:
    """Mean of ``n`` closes, rounded half-up into ``data_type``.

    ``total`` sums their cents and ``large`` the closes beyond cents; either is
    NULL when there are none. Decimal division rounds the quotient half-up to
    6 places first; for frames shorter than a million rows that cannot move a
    later half-up rounding. NULL when the frame holds no value.
    """
    usual = total.cast("decimal(20,0)") / (n * F.lit(100)).cast("decimal(20,0)")
    exact = (large + F.coalesce(total, F.lit(0)).cast("decimal(20,0)") / F.lit(100)) / n
    return F.when(n > 0, F.when(F.coalesce(large, F.lit(0)) == 0, usual.cast(data_type)).otherwise(exact.cast(data_type)))


def rolling_metrics(df: DataFrame, year_rows: int = YEAR_ROWS,
                    short_rows: int = SHORT_AVERAGE_ROWS,
                    long_rows: int = LONG_AVERAGE_ROWS) -> DataFrame:
    """52-week close range and moving averages per company over trailing row frames.

    A NULL close holds a slot in a frame but is ignored by the aggregate; a
    frame without closes gives NULL. Averages round half-up to 2 places.

    Every metric costs O(1) per row whatever the frame length:

    * averages are running totals of exact integer cents minus the running totals
      ``rows`` rows back;
    * extremes use blocks of ``year_rows`` rows per company: the frame ending
      at row ``i`` starts at ``j = i - year_rows + 1`` and spans at most two
      blocks, so its maximum is the larger of the suffix maximum of ``j``'s
      block (taken from row ``j``) and the prefix maximum of ``i``'s block.

    All windows partition by company, so the plan keeps the single shuffle.
    """
    c, price = F.col("close_cents"), F.col("_price")
    by_date = Window.partitionBy("company").orderBy("trade_date")
    running = by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Prefix and suffix extremes are both running aggregates (the suffix one
    # in descending date order), which Spark updates incrementally per row.
    prefix = (Window.partitionBy("company", "_block").orderBy("trade_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    suffix = (Window.partitionBy("company", "_block").orderBy(F.col("trade_date").desc())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))

    # Rows are numbered first: the shuffle comes with the first window and needn't carry the columns derived after it.
    staged = (
        df.withColumn("_block", F.floor((F.row_number().over(by_date) - 1) / F.lit(year_rows)))
        .withColumns({"close_cents": cents(F.col("close")), "_large": beyond_cents(F.col("close")),
                      "_price": F.col("close").cast("double")})
        .withColumns({
            "_running_sum": F.sum(c).over(running),
            "_running_large": F.sum("_large").over(running),
            "_running_n": F.count("close").over(running),
        })
        .withColumns({
            "_prefix_hi": F.max(price).over(prefix), "_suffix_hi": F.max(price).over(suffix),
            "_prefix_lo": F.min(price).over(prefix), "_suffix_lo": F.min(price).over(suffix),
        })
    )
    sums = [F.col("_running_sum"), F.col("_running_large"), F.col("_running_n")]

    def frame_mean(rows: int) -> Column:
        totals = [s - F.coalesce(F.lag(s, rows).over(by_date), F.lit(0)) for s in sums]
        return mean_of_closes(*totals, schema.PRICE)

    def extreme(prefix_col: str, suffix_col: str, pick) -> Column:
        earlier = F.lag(F.col(suffix_col), year_rows - 1).over(by_date)
        return pick(F.col(prefix_col), earlier)

    return staged.withColumns({
        "high_52w": extreme("_prefix_hi", "_suffix_hi", F.greatest).cast(schema.PRICE),
        "low_52w": extreme("_prefix_lo", "_suffix_lo", F.least).cast(schema.PRICE),
        "sma_50": frame_mean(short_rows),
        "sma_200": frame_mean(long_rows),
    }).drop("_block", "_running_sum", "_running_n", "_prefix_hi", "_suffix_hi",
            "_prefix_lo", "_suffix_lo", "_running_large", "_large", "_price", "close_cents")


def bronze_from_current(current: DataFrame, company_info: DataFrame,
                        suffix: str = EXCHANGE_SUFFIX,
                        default_industry: str = DEFAULT_INDUSTRY,
                        default_shares: int = DEFAULT_SHARES) -> DataFrame:
    """Enrich current bars (already restricted to listed tickers) into the bronze table.

    The rolling metrics shuffle the rows by company and need the typed close only. The other columns
    are typed after them, as decimals take about three times the room of the landed values.
    """
    rows = current.withColumns({"company": company_of("ticker", suffix), "close": to_decimal("close", schema.PRICE)})
    rolled = rolling_metrics(with_metadata(rows, company_info, default_industry, default_shares))
    enriched = typed_values(rolled).withColumn(
        "market_cap", market_cap(F.col("close"), F.col("shares_outstanding")))
    return enriched.select(*[F.col(c).cast(schema.BRONZE_TYPES[c]).alias(c)
                             for c in schema.BRONZE_COLUMNS])
