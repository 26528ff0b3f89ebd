"""Data-quality profiles and checks on bronze, silver and the landed bars.

Each profile is a single aggregation pass over its input (one ``agg`` with
one expression per column), reshaped into one row per column with
``unpivot``; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse import schema
from bourse.functions.columns import is_missing, weekend

# Price rules for landed bars, in the order they are checked; a bar is
# quarantined with the first rule it breaks.
BAR_RULES = (
    "missing_price",
    "zero_open",
    "high_below_low",
    "negative_adj_close",
    "missing_volume",
    "weekend_date",
)


def _per_column(df: DataFrame, exprs: dict[str, F.Column], value: str) -> DataFrame:
    wide = df.agg(*[e.alias(c) for c, e in exprs.items()])
    return wide.unpivot([], list(exprs), "column_name", value)


def missing_counts(df: DataFrame) -> DataFrame:
    """Rows per column that are NULL, or NaN for floating-point columns."""
    exprs = {f.name: F.count_if(is_missing(f.name, f.dataType)) for f in df.schema.fields}
    return _per_column(df, exprs, "missing")


def present_counts(df: DataFrame) -> DataFrame:
    """Rows per column that are not NULL."""
    return _per_column(df, {c: F.count(F.col(c)) for c in df.columns}, "present")


def numeric_range(df: DataFrame, value_type=schema.PRICE) -> DataFrame:
    """Exact minimum and maximum of every decimal column, one row per column."""
    cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "decimal"]
    wide = df.agg(*[F.struct(F.min(c).cast(value_type).alias("min_value"),
                             F.max(c).cast(value_type).alias("max_value")).alias(c)
                    for c in cols])
    long = wide.unpivot([], cols, "column_name", "r")
    return long.select("column_name", "r.min_value", "r.max_value")


def negative_rows(bronze: DataFrame, column: str = "adj_close") -> DataFrame:
    """Rows with a negative value in ``column``; zero and NULL do not match."""
    return bronze.where(F.col(column) < 0).select("company", "trade_date", "close", column)


def negative_count(before: DataFrame, after: DataFrame, column: str = "adj_close") -> DataFrame:
    """Negative values of ``column`` before and after the repair, as one row."""
    after_count = after.agg(F.count_if(F.col(column) < 0)).scalar()
    return before.agg(F.count_if(F.col(column) < 0).alias("before")).select(
        "before", after_count.alias("after"))


def table_shape(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of named tables, one row each."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count",
            F.lit(len(df.columns)).alias("column_count"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bar_violation(bars: DataFrame) -> F.Column:
    """The first price rule a landed bar breaks, or NULL when it breaks none."""
    prices = [F.col(c) for c in schema.PRICE_COLUMNS]
    missing_price = F.lit(False)
    for p in prices:
        missing_price = missing_price | p.isNull() | F.isnan(p)
    checks = [
        missing_price,
        F.col("open") == 0,
        F.col("high") < F.col("low"),
        F.col("adj_close") < 0,
        F.col("volume").isNull(),
        weekend("trade_date"),
    ]
    out = F.lit(None).cast("string")
    for rule, cond in reversed(list(zip(BAR_RULES, checks))):
        out = F.when(cond, F.lit(rule)).otherwise(out)
    return out


def checked_bars(bars: DataFrame) -> DataFrame:
    """Every landed row with ``reason`` (NULL when valid)."""
    return bars.withColumn("reason", bar_violation(bars))


def quarantine(checked: DataFrame) -> DataFrame:
    """Distinct failing rows (exact repeats once) with the first rule broken."""
    return (checked.where(F.col("reason").isNotNull())
            .select("fetch_id", "ticker", "trade_date", "reason").distinct())


def exact_duplicates(bars: DataFrame) -> DataFrame:
    """Landed rows that occur more than once, identical in every column.

    Grouping compares NaN equal to NaN and NULL equal to NULL.
    """
    return (bars.groupBy(*bars.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("fetch_id", "ticker", "trade_date", "copies"))


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Ticker-days whose delivered values changed between fetches.

    The landed rows are shuffled once by (ticker, trade_date); the three
    aggregation levels that follow (exact rows, versions, ticker-days) all
    group on supersets of that key, so Spark adds no further exchange.
    """
    values = schema.BAR_VALUE_COLUMNS
    key = ["ticker", "trade_date"]
    rows = (bars.repartition(*key)
            .select(*key, *values, "fetch_id", "fetched_at").distinct())
    versions = rows.groupBy(*key, *values).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.min(F.struct("fetched_at", "fetch_id", "close")).alias("first"),
        F.max(F.struct("fetched_at", "fetch_id", "close")).alias("last"),
    )
    per_day = versions.groupBy(*key).agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first"),
        F.max("last").alias("last"),
    )
    return per_day.where(F.col("versions") >= 2).select(
        *key, "deliveries", "versions",
        F.col("first.close").alias("first_close"),
        F.col("last.close").alias("current_close"),
    )
