"""Silver: repair and daily indicators on top of bronze.

* negative adjusted closes are clamped to 0 (NULL stays NULL, no row dropped);
* daily change, range, percentage change and volatility are row-level;
* Bollinger bands use a trailing 10-row frame per company.

Per-company bands reuse bronze's partitioning (by company), so the silver
panel adds no shuffle. The pooled variant runs one frame across all
companies; see :func:`pooled_bollinger` for how it avoids a single-partition
window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse import schema
from bourse.functions.columns import percent_of, trade_month
from bourse.operators.enrich import beyond_cents, cents, mean_of_closes, trailing

BAND_ROWS = 10
BAND_WIDTH = 1.5


def clamp_negative(df: DataFrame, column: str = "adj_close") -> DataFrame:
    """Negative values become 0; NULL stays NULL. Idempotent."""
    c = F.col(column)
    return df.withColumn(column, F.when(c < 0, F.lit(0)).otherwise(c).cast(df.schema[column].dataType))


def daily_metrics(df: DataFrame) -> DataFrame:
    """Open-to-close change, intraday range and both as a percentage of open."""
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return df.withColumns({
        "daily_change": (c - o).cast(schema.PRICE),
        "daily_pct_change": percent_of(c - o, o),
        "daily_range": (h - lo).cast(schema.PRICE),
        "volatility_pct": percent_of(h - lo, o),
    })


def _bands(close: Column, frame: Window, width: float, fill: float | None) -> dict[str, Column]:
    centre = mean_of_closes(F.sum(cents(close)).over(frame), F.sum(beyond_cents(close)).over(frame),
                            F.count(close).over(frame), schema.RATIO)
    spread = F.stddev_samp(close.cast("double")).over(frame)
    upper = centre + F.lit(width) * spread
    lower = centre - F.lit(width) * spread
    if fill is not None:
        spread, upper, lower = (F.coalesce(x, F.lit(float(fill))) for x in (spread, upper, lower))
    return {"band_sma": centre, "band_stddev": spread, "upper_band": upper, "lower_band": lower}


def bollinger(df: DataFrame, rows: int = BAND_ROWS, width: float = BAND_WIDTH,
              by: str = "company", fill: float | None = 0.0) -> DataFrame:
    """Bollinger bands over each ``by`` partition's trailing ``rows`` rows by date.

    ``band_sma`` is the mean close rounded half-up to 6 places, ``band_stddev``
    the sample deviation, and the bands are ``band_sma ± width × band_stddev``.
    With fewer than two closes in the frame the deviation and both bands are
    ``fill`` (0 by default, None keeps them NULL).
    """
    return df.withColumns(_bands(F.col("close"), trailing(rows, by=by), width, fill))


def silver_from_bronze(bronze: DataFrame, rows: int = BAND_ROWS,
                       width: float = BAND_WIDTH) -> DataFrame:
    """The 22-column silver panel: per-company bands, then clamp and daily metrics.

    The bands come first, so a shuffle by company doesn't carry the daily metrics.
    """
    return silver_from_bands(bollinger(bronze, rows=rows, width=width))


def silver_from_bands(banded: DataFrame) -> DataFrame:
    """Silver columns of bronze rows with bands; each row is worked out by itself."""
    silver = daily_metrics(clamp_negative(banded))
    return silver.select(*[F.col(c).cast(schema.SILVER_TYPES[c]).alias(c)
                           for c in schema.SILVER_COLUMNS])


def _total_before(order: Window) -> Column:
    return F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def pooled_bollinger(silver: DataFrame, rows: int = BAND_ROWS, width: float = BAND_WIDTH,
                     bucket_rows: int = 1 << 16) -> DataFrame:
    """Bands over one frame running across all companies, ordered by (trade_date, company).

    A window without a partition key would pull the whole panel into one
    task. Instead every row gets its global position in the sequence:

    1. rows are counted per trade date and first letters of the company;
       running totals of these counts, taken month by month, give each such
       group's offset. The counts are bounded by the calendar and the alphabet;
    2. ``row_number`` within the group, by company, adds the position inside it.

    Positions are cut into buckets of ``bucket_rows``; the last ``rows - 1``
    rows of each bucket are copied into the next one, so every frame lies
    inside one bucket. The window then runs per bucket and the copies are
    dropped. Each task holds at most ``bucket_rows + rows - 1`` rows.
    """
    if bucket_rows < rows:
        raise ValueError("bucket_rows must be at least the frame length")
    group = ["trade_date", "letters"]
    panel = silver.select("company", "trade_date", "close", F.substring("company", 1, 2).alias("letters"))
    counts = panel.groupBy(*group).agg(F.count("*").alias("n")).withColumn("month", trade_month())
    months = counts.groupBy("month").agg(F.sum("n").alias("n")).select(
        "month", _total_before(Window.orderBy("month")).alias("month_offset"))
    offsets = counts.withColumn(
        "within_month", _total_before(Window.partitionBy("month").orderBy(*group))).join(months, "month").select(
        *group, (F.col("month_offset") + F.col("within_month")).alias("offset"))
    numbered = panel.join(offsets, group).withColumn(
        "pos", F.col("offset") + F.row_number().over(Window.partitionBy(*group).orderBy("company")) - 1)
    bucket = F.floor(F.col("pos") / F.lit(bucket_rows))
    halo = (F.col("pos") % F.lit(bucket_rows)) >= F.lit(bucket_rows - (rows - 1))
    copies = numbered.where(halo).withColumns({"bucket": bucket + 1, "copy": F.lit(True)})
    originals = numbered.withColumns({"bucket": bucket, "copy": F.lit(False)})
    frame = (Window.partitionBy("bucket").orderBy("pos")
             .rowsBetween(-(rows - 1), Window.currentRow))
    banded = originals.unionByName(copies).withColumns(_bands(F.col("close"), frame, width, 0.0))
    return banded.where(~F.col("copy")).select(
        "company", "trade_date",
        F.col("close").cast(schema.PRICE).alias("close"),
        F.col("band_sma").cast(schema.RATIO).alias("band_sma"),
        *[F.col(c).cast("double").alias(c) for c in ("band_stddev", "upper_band", "lower_band")],
    )
