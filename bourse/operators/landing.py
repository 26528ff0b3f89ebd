"""Audits of the landing: fetch outcomes, late and missing bars, coverage.

Interval conditions (a bar inside a fetch's requested range, a market day
inside a ticker's history) are turned into equi-joins on
``(ticker, trade_date)`` by expanding each range into its days with
``sequence`` + ``explode``. The expansion is as large as the days spanned,
which is the size of the data those ranges describe, so no ticker's bars are
ever paired with all of its fetches. Requested ranges overlap, so they are
expanded into whole months and only at their ends into days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.functions.columns import company_of, utc_date, weekend
from bourse.operators.current import latest_bars, listed_tickers

COMPLETED = ("ok", "empty")
# Attempts of one task while ranges are expanded: one attempt can span hundreds of months.
EXPANDED_ATTEMPTS = 20_000


def ingest_status(universe: DataFrame, fetch_log: DataFrame, bars: DataFrame) -> DataFrame:
    """Per listed ticker: attempts, failures, landed rows, a status and the last error.

    status is 'ok' with landed rows, else 'failed' with failed attempts, else
    'empty' with any attempt, else 'never'. last_error is the error text of
    the latest 'error' attempt by (started_at, fetch_id).
    """
    is_error = F.col("status") == "error"
    attempts = fetch_log.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(is_error).alias("failed"),
        F.max(F.when(is_error, F.struct("started_at", "fetch_id", "error"))).alias("last"),
    )
    landed = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("landed_rows"))
    out = (listed_tickers(universe)
           .join(attempts, "ticker", "left")
           .join(landed, "ticker", "left")
           .fillna(0, subset=["attempts", "failed", "landed_rows"]))
    status = (F.when(F.col("landed_rows") > 0, "ok")
              .when(F.col("failed") > 0, "failed")
              .when(F.col("attempts") > 0, "empty")
              .otherwise("never"))
    return out.select("ticker", "attempts", "failed", "landed_rows",
                      status.alias("status"), F.col("last.error").alias("last_error"))


def resume_pending(universe: DataFrame, fetch_log: DataFrame,
                   start: date | str = "2000-01-01", end: date | str = "2024-12-15") -> DataFrame:
    """Per listed ticker, the date range still to fetch after a stop.

    resume_from is the latest requested_end of a completed ('ok' or 'empty')
    attempt, not before ``start``; tickers already fetched up to ``end`` are
    left out. 'running' and 'error' attempts never advance it.
    """
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    per_ticker = fetch_log.groupBy("ticker").agg(
        F.max(F.when(F.col("status").isin(*COMPLETED), F.col("requested_end"))).alias("done_to"),
        F.max(F.struct("started_at", "fetch_id", "status")).alias("latest"),
    )
    out = listed_tickers(universe).join(per_ticker, "ticker", "left")
    resume_from = F.greatest(F.coalesce(F.col("done_to"), start_d), start_d)
    return out.select(
        "ticker", resume_from.alias("resume_from"), end_d.alias("resume_end"),
        F.col("latest.status").alias("last_status"),
    ).where(F.col("resume_from") < F.col("resume_end"))


def fetch_reconciliation(bars: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Completed fetches whose landed rows disagree with rows_sent, and unlogged fetches.

    rows_landed counts a fetch's landed rows, exact repeats included. A NULL
    rows_sent always disagrees. 'running' and 'error' attempts are not checked.
    """
    landed = bars.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows_landed"), F.min("ticker").alias("bar_ticker"))
    log = fetch_log.select("fetch_id", "ticker", "status", "rows_sent", F.lit(True).alias("logged"))
    j = log.join(landed, "fetch_id", "full_outer")
    n = F.coalesce(F.col("rows_landed"), F.lit(0))
    logged = F.col("logged").isNotNull()
    disagrees = (logged & F.col("status").isin(*COMPLETED)
                 & (F.col("rows_sent").isNull() | (F.col("rows_sent") != n)))
    return j.where(disagrees | ~logged).select(
        "fetch_id",
        F.when(logged, F.col("ticker")).otherwise(F.col("bar_ticker")).alias("ticker"),
        "status", "rows_sent", n.alias("rows_landed"),
    )


def earliest_starts(attempts: DataFrame) -> DataFrame:
    """Per ticker and month (its first day), the earliest start of attempts for all of it, and by day of those for a part."""
    month, last = F.col("month"), F.date_sub("requested_end", 1)
    asked = attempts.where(F.col("requested_start") < F.col("requested_end")).select(
        "ticker", "started_at", "requested_start", "requested_end")
    months = asked.repartition(asked.count() // EXPANDED_ATTEMPTS + 1).select(
        "ticker", "started_at", "requested_start", last.alias("last"),
        F.explode(F.sequence(F.trunc("requested_start", "month"), last, F.expr("interval 1 month"))).alias("month"))
    whole = (F.col("requested_start") <= month) & (F.col("last") >= F.last_day(month))
    days = F.sequence(F.greatest("requested_start", month), F.least("last", F.last_day(month)))
    starts = (months.select("ticker", "month", "started_at", F.explode(F.when(whole, F.array(F.lit(None).cast("date"))).otherwise(days)).alias("day"))
              .groupBy("ticker", "month", "day").agg(F.min("started_at").alias("started_at")))
    is_day = F.col("day").isNotNull()
    return starts.groupBy("ticker", "month").agg(
        F.min(F.when(~is_day, F.col("started_at"))).alias("whole_month"),
        F.collect_list(F.when(is_day, F.struct("day", "started_at"))).alias("by_day"))


def late_arrivals(bars: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Ticker-days that a successful earlier fetch asked for but did not deliver.

    For each landed (ticker, trade_date), first_fetched_at is its earliest
    delivery. It is late when an 'ok' attempt for the ticker covering that
    date started before first_fetched_at; first_missed_at is the earliest
    such start. The earliest start is worked out per ticker and month for the
    attempts that cover the whole month, and per day for the others, then
    looked up for the landed ticker-days of that month.
    """
    first = bars.groupBy("ticker", "trade_date").agg(F.min("fetched_at").alias("first_fetched_at"))
    late = first.withColumn("month", F.trunc("trade_date", "month")).join(
        earliest_starts(fetch_log.where(F.col("status") == "ok")), ["ticker", "month"])
    of_day = F.get(F.filter("by_day", lambda d: d["day"] == F.col("trade_date")), 0)["started_at"]
    late = late.withColumn("first_missed_at", F.least("whole_month", of_day)).where(
        F.col("first_missed_at") < F.col("first_fetched_at"))
    return late.select(
        "ticker", "trade_date", "first_missed_at", "first_fetched_at",
        F.datediff(utc_date("first_fetched_at"), F.col("trade_date")).alias("lag_days"),
    )


def history_gaps(bars: DataFrame) -> DataFrame:
    """Market days strictly inside a ticker's current history on which it has no bar.

    Market days are the Monday-to-Friday dates on which any ticker has a
    current bar. Each ticker's span is expanded into its calendar days, joined
    to the market days (one row per date, a table bounded by the calendar) and
    anti-joined with its own bars.
    """
    current = latest_bars(bars).select("ticker", "trade_date")
    market_days = current.where(~weekend("trade_date")).select("trade_date").distinct()
    spans = current.groupBy("ticker").agg(F.min("trade_date").alias("first"),
                                          F.max("trade_date").alias("last"))
    inside = (spans.where(F.datediff("last", "first") > 1)
              .select("ticker", F.explode(F.sequence(F.date_add("first", 1),
                                                     F.date_sub("last", 1))).alias("trade_date")))
    return (inside.join(market_days, "trade_date", "left_semi")
            .join(current, ["ticker", "trade_date"], "left_anti")
            .select("ticker", "trade_date"))


def missing_tickers(universe: DataFrame, bars: DataFrame) -> DataFrame:
    """Listed tickers with no landed bar."""
    landed = bars.select("ticker").distinct()
    return listed_tickers(universe).join(landed, "ticker", "left_anti")


def listed_companies(universe: DataFrame) -> DataFrame:
    """Distinct company tags of the listed tickers."""
    return listed_tickers(universe).select(company_of("ticker").alias("company")).distinct()


def missing_exports(universe: DataFrame, export_lines: DataFrame,
                    file_suffix: str = "_data.csv") -> DataFrame:
    """Listed companies whose export file is absent (a header-only file is present)."""
    files = export_lines.select("file_name").distinct()
    wanted = listed_companies(universe).withColumn(
        "file_name", F.concat(F.col("company"), F.lit(file_suffix)))
    return wanted.join(files, "file_name", "left_anti").select("company")


def stale_exports(universe: DataFrame, exported: DataFrame, current: DataFrame) -> DataFrame:
    """Per listed company, whether its written export still holds its current rows.

    ``exported`` is what the export folder holds and ``current`` what an export written now would hold, both
    as bronze rows. status is 'missing' without an export, 'stale' when current days are absent from it or
    differ in any column, else 'current'. Rows are compared by their hashes, so only these are shuffled.
    """
    values = [c for c in current.columns if c not in ("company", "trade_date")]
    # A hash passes over nulls, hence their places.
    state = F.xxhash64(*values, F.array(*[F.isnull(c) for c in values]))
    written = exported.select("company", "trade_date", state.alias("written"))
    both = current.select("company", "trade_date", state.alias("now")).join(
        written, ["company", "trade_date"], "full_outer")
    in_export, is_now = F.col("written").isNotNull(), F.col("now").isNotNull()
    counts = both.groupBy("company").agg(
        F.count_if(in_export).alias("export_rows"), F.count_if(is_now & ~in_export).alias("missing_rows"),
        F.count_if(is_now & in_export & (F.col("now") != F.col("written"))).alias("changed_rows"))
    found = listed_companies(universe).join(counts, "company", "left").fillna(0)
    status = (F.when(F.col("export_rows") == 0, "missing")
              .when(F.col("missing_rows") + F.col("changed_rows") > 0, "stale").otherwise("current"))
    return found.select("company", status.alias("status"), "export_rows", "missing_rows", "changed_rows")
