"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

Jobs that publish a table write it under the shared folder the session names
(``spark.checkpoint.dir``) and return the table read back, so the caller's
later actions start from the written data instead of recomputing the plan.
Read-only jobs return their lazy DataFrame.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bourse import schema
from bourse.operators import (
    backfill, current, forecast, indicators, landing, peers, performance, quality, reports, signals, valuation, versions)
from bourse.functions.columns import company_of
from bourse.operators.enrich import typed_bars
from bourse.plans import panel
from bourse.plans.workspace import exists, new_run_dir, write_parquet
from bourse.sources import csv_files, exports, tables

# The history the pipeline covers: trade dates in [START, END).
START = date(2000, 1, 1)
END = date(2024, 12, 15)


def _landed(spark: SparkSession, tables_dir: str):
    """Landed bars, universe and company snapshot."""
    return (tables.bar_fetches(spark, tables_dir), tables.universe(spark, tables_dir),
            tables.company_info(spark, tables_dir))


def _publish(spark: SparkSession, df: DataFrame, path: str,
             partition_by: list[str] | None = None) -> DataFrame:
    write_parquet(df, path, partition_by)
    return spark.read.parquet(path)


# ---- landing -------------------------------------------------------------

def price_history(spark: SparkSession, tables_dir: str,
                  start: date | str = START, end: date | str = END) -> DataFrame:
    """Current bars of listed tickers in ``[start, end)``, values as landed."""
    bars, uni, _ = _landed(spark, tables_dir)
    return current.price_history(bars, uni, start, end)


def latest_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest delivery of every ticker-day, all tickers, values as landed."""
    return current.latest_bars(tables.bar_fetches(spark, tables_dir))


def missing_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars, uni, _ = _landed(spark, tables_dir)
    return landing.missing_tickers(uni, bars)


def missing_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.missing_exports(tables.universe(spark, tables_dir),
                                   tables.export_lines(spark, tables_dir))


def ingest_status(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per listed ticker fetch summary, written as a status table."""
    out_dir = out_dir or new_run_dir(spark, "ingest_status")
    status = landing.ingest_status(tables.universe(spark, tables_dir),
                                   tables.fetch_log(spark, tables_dir),
                                   tables.bar_fetches(spark, tables_dir))
    return _publish(spark, status, f"{out_dir}/ingest_status")


def resume_pending_fetches(spark: SparkSession, tables_dir: str,
                           start: date | str = START, end: date | str = END) -> DataFrame:
    return landing.resume_pending(tables.universe(spark, tables_dir),
                                  tables.fetch_log(spark, tables_dir), start, end)


def fetch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.fetch_reconciliation(tables.bar_fetches(spark, tables_dir),
                                        tables.fetch_log(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.late_arrivals(tables.bar_fetches(spark, tables_dir),
                                 tables.fetch_log(spark, tables_dir))


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.history_gaps(tables.bar_fetches(spark, tables_dir))


def service_backfill(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     start: date | str = START, end: date | str = END) -> DataFrame:
    """Land the days missing from the histories beside the landed bars; returns the bars that this run adds.

    ``out_dir`` keeps the filled bars of all runs, so a further run adds only what is still missing, and per run the
    answers that couldn't be used, each with its reason.
    """
    out_dir = out_dir or new_run_dir(spark, "service_backfill")
    filled, run = f"{out_dir}/filled_bars", uuid.uuid4().hex
    landed = tables.bar_fetches(spark, tables_dir).select("ticker", "trade_date")
    if exists(spark, filled):
        landed = landed.unionByName(spark.read.parquet(filled).select("ticker", "trade_date"))
    checked = backfill.checked_answers(tables.read_table(spark, tables_dir, "service_answers"), tables.universe(spark, tables_dir))
    write_parquet(checked.where("reason is not null").select("ticker", "reason", "status", "error"), f"{out_dir}/unusable_answers/run={run}")
    found = backfill.missing_bars(checked, landed, start, end)
    as_fetched = found.withColumns({"fetch_id": F.xxhash64(F.lit(run), "ticker"), "fetched_at": F.current_timestamp()})
    write_parquet(as_fetched, f"{filled}/run={run}")
    return spark.read.schema(as_fetched.schema).parquet(f"{filled}/run={run}").select(*found.columns)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.exact_duplicates(tables.bar_fetches(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bar_revisions(tables.bar_fetches(spark, tables_dir))


def bar_validation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every landed row; write valid and quarantined rows apart.

    The two folders are the ``outcome`` partitions of one table and together
    hold every landed row. Each is written by itself: a write to both at once
    would sort every task's rows by outcome. Returns the quarantine.
    """
    out_dir = out_dir or new_run_dir(spark, "bar_validation")
    checked = quality.checked_bars(tables.bar_fetches(spark, tables_dir))
    write_parquet(checked.where("reason is null"), f"{out_dir}/checked_bars/outcome=valid")
    return quality.quarantine(_publish(spark, checked.where("reason is not null"), f"{out_dir}/checked_bars/outcome=quarantined"))


def bar_version_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every version of each landed bar with its period of validity."""
    out_dir = out_dir or new_run_dir(spark, "bar_version_history")
    return _publish(spark, versions.bar_versions(tables.bar_fetches(spark, tables_dir)), f"{out_dir}/bar_versions")


def approx_daily_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_daily_tickers(tables.bar_fetches(spark, tables_dir))


# ---- bronze ----------------------------------------------------------------

def extract_company_exports(spark: SparkSession, tables_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Enrich current bars of listed companies and write one CSV export per company.

    Also writes the per-ticker ingest status, which reports tickers that have
    no bars (failed or never fetched); they are skipped and the others
    continue. Returns the enriched rows.

    The exports are written first, while the enriched rows still lie together
    by company; the bronze table is read back from them without a shuffle.
    """
    out_dir = out_dir or new_run_dir(spark, "extract_company_exports")
    bars, uni, info = _landed(spark, tables_dir)
    csv_files.write_company_exports(panel.bronze(bars, uni, info), f"{out_dir}/exports")
    status = _publish(spark, landing.ingest_status(uni, tables.fetch_log(spark, tables_dir), bars),
                      f"{out_dir}/ingest_status")
    # The folder can hold exports of earlier runs, also of companies that have no listed bars any more.
    exported = status.where("landed_rows > 0").select(company_of("ticker").alias("company"))
    written = csv_files.read_company_exports(spark, f"{out_dir}/exports").join(exported, "company", "left_semi")
    return _publish(spark, written.select(*schema.BRONZE_COLUMNS), f"{out_dir}/bronze")


def bronze_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the listed companies' export files into bronze.

    Writes the combined CSV (nothing when no file was read), the listed
    companies without a file, and the bronze row and column counts.
    """
    out_dir = out_dir or new_run_dir(spark, "bronze_load")
    lines, uni = tables.export_lines(spark, tables_dir), tables.universe(spark, tables_dir)
    loaded = _publish(spark, exports.bronze_load(lines, uni), f"{out_dir}/bronze")
    csv_files.write_combined_export(loaded, f"{out_dir}/combined_csv")
    write_parquet(landing.missing_exports(uni, lines), f"{out_dir}/missing_exports")
    write_parquet(quality.table_shape({"bronze_exports": loaded}), f"{out_dir}/shape")
    return loaded


def csv_line_quarantine(spark: SparkSession, tables_dir: str,
                        out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "csv_line_quarantine")
    bad = exports.line_problems(tables.export_lines(spark, tables_dir),
                                tables.universe(spark, tables_dir))
    return _publish(spark, bad, f"{out_dir}/quarantine")


def combined_csv_roundtrip(spark: SparkSession, tables_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Write the export-read bronze rows as one combined CSV and read it back."""
    out_dir = out_dir or new_run_dir(spark, "combined_csv_roundtrip")
    loaded = exports.bronze_load(tables.export_lines(spark, tables_dir),
                                 tables.universe(spark, tables_dir))
    path = f"{out_dir}/combined_csv"
    if not csv_files.write_combined_export(loaded, path):
        return spark.createDataFrame([], schema.BRONZE_SCHEMA)
    return csv_files.read_combined_export(spark, path)


def company_csv_roundtrip(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Write the enriched bars as per-company CSV exports and read the folder back."""
    out_dir = out_dir or new_run_dir(spark, "company_csv_roundtrip")
    bars, uni, info = _landed(spark, tables_dir)
    csv_files.write_company_exports(panel.bronze(bars, uni, info), f"{out_dir}/exports")
    return csv_files.read_company_exports(spark, f"{out_dir}/exports")


def union_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export-read bronze rows stacked with current fetched bars, matched by name."""
    loaded = exports.bronze_load(tables.export_lines(spark, tables_dir),
                                 tables.universe(spark, tables_dir))
    fetched = typed_bars(price_history(spark, tables_dir)).drop("ticker")
    out = (loaded.withColumn("feed", F.lit("exports"))
           .unionByName(fetched.withColumn("feed", F.lit("fetches")), allowMissingColumns=True))
    return out.select(*[F.col(c).cast(schema.BRONZE_TYPES[c]).alias(c)
                        for c in schema.BRONZE_COLUMNS], "feed")


# ---- silver and profiles ----------------------------------------------------

def silver_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and write the silver panel, with the negative adj_close count before and after.

    The landed tables are read once: both counts are taken while silver is written.
    """
    out_dir = out_dir or new_run_dir(spark, "silver_panel")
    bars, uni, info = _landed(spark, tables_dir)
    before, after = Observation("before"), Observation("after")
    negative = F.count_if(F.col("adj_close") < 0).alias("rows")
    bronze = panel.bronze(bars, uni, info).observe(before, negative)
    silver = _publish(spark, indicators.silver_from_bronze(bronze).observe(after, negative), f"{out_dir}/silver")
    counts = spark.range(1).select(F.lit(before.get["rows"]).alias("before"), F.lit(after.get["rows"]).alias("after"))
    write_parquet(counts, f"{out_dir}/negative_count")
    return silver


def _bronze(spark, tables_dir):
    return panel.bronze_from_tables(spark, tables_dir)


def _silver(spark, tables_dir):
    return panel.silver_from_tables(spark, tables_dir)


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    loaded = exports.bronze_load(tables.export_lines(spark, tables_dir),
                                 tables.universe(spark, tables_dir))
    return quality.table_shape({
        "bronze_exports": loaded,
        "bronze_fetches": _bronze(spark, tables_dir),
        "silver": _silver(spark, tables_dir),
    })


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_counts(_bronze(spark, tables_dir))


def non_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.present_counts(_bronze(spark, tables_dir))


def silver_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.missing_counts(_silver(spark, tables_dir))


def numeric_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.numeric_range(_bronze(spark, tables_dir))


def negative_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.negative_rows(_bronze(spark, tables_dir))


def negative_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _bronze(spark, tables_dir)
    return quality.negative_count(bronze, indicators.clamp_negative(bronze))


# ---- gold ------------------------------------------------------------------

def growth_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the growth table with the portfolio total and benchmark beside it."""
    out_dir = out_dir or new_run_dir(spark, "growth_report")
    growth = _publish(spark, reports.growth_report(_silver(spark, tables_dir)),
                      f"{out_dir}/growth")
    write_parquet(reports.portfolio_total(growth), f"{out_dir}/portfolio_total")
    write_parquet(reports.compound_benchmark(growth), f"{out_dir}/compound_benchmark")
    return growth


def growth_between_dates(spark: SparkSession, tables_dir: str,
                         from_date: date | str = date(2020, 1, 1),
                         to_date: date | str = date(2024, 1, 1)) -> DataFrame:
    return reports.growth_between(_silver(spark, tables_dir), from_date, to_date)


def portfolio_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.portfolio_total(reports.growth_report(_silver(spark, tables_dir)))


def compound_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.compound_benchmark(reports.growth(_silver(spark, tables_dir)))


def best_days(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "best_days")
    return _publish(spark, reports.best_days(_silver(spark, tables_dir)), f"{out_dir}/best_days")


def day_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.day_rank(_silver(spark, tables_dir))


def market_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, "market_daily")
    daily = reports.market_daily(_silver(spark, tables_dir)).orderBy("trade_date")
    return _publish(spark, daily, f"{out_dir}/market_daily").orderBy("trade_date")


def market_daily_year(spark: SparkSession, tables_dir: str, year: int = 2024) -> DataFrame:
    return reports.market_daily(_silver(spark, tables_dir), year).orderBy("trade_date")


def band_series(spark: SparkSession, tables_dir: str,
                companies: list[str] | None = None) -> DataFrame:
    return reports.band_series(_silver(spark, tables_dir), companies)


def company_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.companies(_silver(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.preview(_silver(spark, tables_dir))


def approx_pct_change_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.pct_change_quantiles(_silver(spark, tables_dir))


def bollinger_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return indicators.pooled_bollinger(_silver(spark, tables_dir))


# ---- risk and return ----------------------------------------------------------

def growth_by_industry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.growth_by_industry(growth_report(spark, tables_dir))


def rolling_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.rolling_volatility(_silver(spark, tables_dir))


def drawdown_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.drawdown_report(_silver(spark, tables_dir))


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.monthly_bars(_silver(spark, tables_dir))


def investment_vs_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.investment_vs_benchmark(_silver(spark, tables_dir))


def savings_plan_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.savings_plan_report(_silver(spark, tables_dir))


def volatility_forecast(spark: SparkSession, tables_dir: str, year: int = 2024, out_dir: str | None = None) -> DataFrame:
    """Forecast a year's volatilities; the estimates are written first, as they are read twice."""
    out_dir = out_dir or new_run_dir(spark, "volatility_forecast")
    estimates = _publish(spark, forecast.volatility_estimates(_silver(spark, tables_dir)), f"{out_dir}/estimates")
    return forecast.volatility_forecast(estimates, year)


def market_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.market_beta(_silver(spark, tables_dir))


def crossover_backtest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backtest the 50/200-day rule; writes its list of trades."""
    out_dir = out_dir or new_run_dir(spark, "crossover_backtest")
    steps = _publish(spark, performance.crossover_steps(_silver(spark, tables_dir)), f"{out_dir}/steps")
    write_parquet(performance.crossover_trades(steps), f"{out_dir}/trades")
    return performance.crossover_backtest(steps)


def sector_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return performance.sector_calendar(_silver(spark, tables_dir))


# ---- valuation and signals ------------------------------------------------------

def month_end_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valuation.month_end_values(*_landed(spark, tables_dir))


def adjusted_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every listed ticker's history on today's basis."""
    out_dir = out_dir or new_run_dir(spark, "adjusted_history")
    bars, uni, _ = _landed(spark, tables_dir)
    return _publish(spark, valuation.adjusted_history(bars, uni), f"{out_dir}/adjusted_history")


def closest_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return peers.closest_peers(_silver(spark, tables_dir))


def macd_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.macd_series(_silver(spark, tables_dir))


def trailing_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.trailing_returns(_silver(spark, tables_dir))


def price_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.price_runs(_silver(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return signals.price_outliers(_silver(spark, tables_dir))
