"""Column names, Spark types and CSV labels of the bronze and silver tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(38, 2)
WHOLE = T.DecimalType(38, 0)
RATIO = T.DecimalType(38, 6)
DAILY_MEAN = T.DecimalType(38, 10)
SHARE = T.DecimalType(38, 1)

# The 13 CSV labels of a per-company export, in the order the exports are written.
EXPORT_LABELS = [
    "Date", "Open", "High", "Low", "Close", "Adj Close", "Volume",
    "Industry", "Market Cap", "52-Week High", "52-Week Low", "SMA_50", "SMA_200",
]
# Label of the trailing column of the combined export.
COMPANY_LABEL = "Company"

# Our column name for each export label, in the same order.
EXPORT_COLUMNS = [
    "trade_date", "open", "high", "low", "close", "adj_close", "volume",
    "industry", "market_cap", "high_52w", "low_52w", "sma_50", "sma_200",
]
LABEL_OF = dict(zip(EXPORT_COLUMNS, EXPORT_LABELS))

EXPORT_TYPES = {
    "trade_date": T.DateType(),
    "open": PRICE,
    "high": PRICE,
    "low": PRICE,
    "close": PRICE,
    "adj_close": PRICE,
    "volume": WHOLE,
    "industry": T.StringType(),
    "market_cap": WHOLE,
    "high_52w": PRICE,
    "low_52w": PRICE,
    "sma_50": PRICE,
    "sma_200": PRICE,
}

BRONZE_COLUMNS = ["company"] + EXPORT_COLUMNS
BRONZE_TYPES = {"company": T.StringType(), **EXPORT_TYPES}

SILVER_EXTRA_TYPES = {
    "daily_change": PRICE,
    "daily_pct_change": RATIO,
    "band_sma": RATIO,
    "band_stddev": T.DoubleType(),
    "upper_band": T.DoubleType(),
    "lower_band": T.DoubleType(),
    "daily_range": PRICE,
    "volatility_pct": RATIO,
}
SILVER_COLUMNS = BRONZE_COLUMNS + list(SILVER_EXTRA_TYPES)
SILVER_TYPES = {**BRONZE_TYPES, **SILVER_EXTRA_TYPES}

DECIMAL_COLUMNS = [c for c in BRONZE_COLUMNS if isinstance(BRONZE_TYPES[c], T.DecimalType)]

# Raw landed bar columns and their Spark types.
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "adj_close", "volume"]
PRICE_COLUMNS = ["open", "high", "low", "close", "adj_close"]
CURRENT_BAR_COLUMNS = [
    "ticker", "trade_date", "open", "high", "low", "close", "adj_close", "volume",
    "fetch_id", "fetched_at",
]

BAR_FETCHES_SCHEMA = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
])

FETCH_LOG_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("requested_start", T.DateType()),
    T.StructField("requested_end", T.DateType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_sent", T.LongType()),
    T.StructField("error", T.StringType()),
])


def struct_of(columns: list[str], types: dict[str, T.DataType]) -> T.StructType:
    """A nullable StructType for ``columns`` with the given types."""
    return T.StructType([T.StructField(c, types[c], True) for c in columns])


BRONZE_SCHEMA = struct_of(BRONZE_COLUMNS, BRONZE_TYPES)
SILVER_SCHEMA = struct_of(SILVER_COLUMNS, SILVER_TYPES)
