"""Small column expressions used across the operators.

They are plain ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage code generation and Catalyst can fold and push them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import schema

# Exchange suffix that is dropped from a ticker to name its company.
EXCHANGE_SUFFIX = ".BO"


def listed_ticker(ticker: Column | str) -> Column:
    """A ticker as a person typed it, trimmed of any white space and upper-cased."""
    c = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def company_of(ticker: Column | str, suffix: str = EXCHANGE_SUFFIX) -> Column:
    """The company tag of a ticker: the ticker with every ``suffix`` removed."""
    c = F.col(ticker) if isinstance(ticker, str) else ticker
    return F.replace(c, F.lit(suffix), F.lit(""))


def is_missing(c: Column | str, data_type: T.DataType | None = None) -> Column:
    """NULL, or NaN for floating-point columns."""
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def to_decimal(c: Column | str, data_type: T.DecimalType) -> Column:
    """Round a double half-up into ``data_type``; NaN and infinities become NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(data_type)


def percent_of(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up to 6 places, then times 100.

    Decimal division in Spark keeps six places for these operand types, so the
    quotient is rounded before it is scaled. A zero or NULL denominator gives
    NULL instead of an error.
    """
    return (F.try_divide(numerator, denominator) * F.lit(100)).cast(schema.RATIO)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def trade_month(d: Column | str = "trade_date") -> Column:
    """Year and month of a date as one number, e.g. 202403."""
    return (F.year(d) * 100 + F.month(d)).cast("int")


def weekend(d: Column | str) -> Column:
    """True for Saturdays and Sundays."""
    col = F.col(d) if isinstance(d, str) else d
    return F.dayofweek(col).isin(1, 7)
