"""DuckDB reference SQL for the queries, read from the ``.sql`` files in ``reference_sql``.

Each statement runs over views named after the landed tables (``bar_fetches``,
``fetch_log``, ``universe``, ``company_info``, ``export_lines``) and states
what its query returns. Panel queries share one prefix of common table
expressions that carries prices as integer cents, so that every half-up
rounding is exact; the test suite compares each query with its statement.
"""

from __future__ import annotations

from importlib import resources

_PKG = "bourse.plans.reference_sql"


def _read(name: str) -> str:
    return resources.files(_PKG).joinpath(name).read_text()


def _date_range(column: str, start: str, end: str) -> str:
    return f"{column} >= DATE '{start}' AND {column} < DATE '{end}'"


def panel_sql(body: str, *, fetch_range: tuple[str, str] | None = None,
              growth: bool = False, growth_range: tuple[str, str] | None = None,
              year: int | None = None) -> str:
    """The panel prefix, optionally the growth CTEs, then ``body``."""
    prefix = _read("silver_panel_cents.sql")
    if fetch_range:
        prefix = prefix.replace("/*RANGE*/", "AND " + _date_range("b.trade_date", *fetch_range))
    sql = prefix
    if growth:
        g = _read("growth_by_company.sql")
        if growth_range:
            g = g.replace("/*GROWTH_RANGE*/", "WHERE " + _date_range("trade_date", *growth_range))
        sql += g
    body_sql = _read(body)
    if year is not None:
        body_sql = body_sql.replace(
            "/*YEAR*/", "WHERE " + _date_range("trade_date", f"{year}-01-01", f"{year + 1}-01-01"))
    return sql + "\n" + body_sql


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement."""
    full_range = ("2000-01-01", "2024-12-15")
    silver = panel_sql("silver_panel.sql")
    latest = _read("latest_bars.sql")
    market = panel_sql("market_daily.sql")
    return {
        "price_history": _read("listed_price_history.sql"),
        "stream_latest_bars": latest,
        "missing_tickers": _read("missing_tickers.sql"),
        "missing_exports": _read("missing_exports.sql"),
        "ingest_status": _read("ingest_status.sql"),
        "resume_pending_fetches": _read("resume_pending_fetches.sql"),
        "fetch_reconciliation": _read("fetch_reconciliation.sql"),
        "late_arrivals": _read("late_arrivals.sql"),
        "exact_duplicates": _read("exact_duplicates.sql"),
        "bar_revisions": _read("bar_revisions.sql"),
        "bar_validation": _read("bar_quarantine.sql"),
        "history_gaps": _read("history_gaps.sql"),
        "stream_fetch_status": _read("fetch_status_counts.sql"),
        "extract_company_exports": panel_sql("bronze_exports.sql"),
        "company_csv_roundtrip": panel_sql("bronze_exports.sql"),
        "silver_panel": silver,
        "stream_silver_panel": silver,
        "null_counts": panel_sql("bronze_missing_counts.sql"),
        "non_null_counts": panel_sql("bronze_present_counts.sql"),
        "numeric_range": panel_sql("bronze_numeric_range.sql"),
        "negative_rows": panel_sql("negative_rows.sql"),
        "negative_count": panel_sql("negative_count.sql"),
        "growth_report": panel_sql("growth_report.sql", growth=True),
        "growth_between_dates": panel_sql("growth_between_dates.sql", growth=True,
                                          growth_range=("2020-01-01", "2024-01-01")),
        "portfolio_total": panel_sql("portfolio_total.sql", growth=True),
        "compound_benchmark": panel_sql("compound_benchmark.sql", growth=True),
        "best_days": panel_sql("best_days.sql"),
        "day_rank": panel_sql("day_rank.sql"),
        "market_daily": market,
        "stream_market_daily": market,
        "market_daily_year": panel_sql("market_daily.sql", year=2024),
        "band_series": panel_sql("band_series.sql"),
        "company_list": panel_sql("company_list.sql"),
        "preview": panel_sql("preview.sql"),
        "bollinger_pooled": panel_sql("pooled_bollinger.sql"),
        "bar_version_history": _read("bar_versions.sql"),
        "market_beta": panel_sql("market_beta.sql"),
        "crossover_backtest": panel_sql("crossover_backtest.sql"),
        "rolling_volatility": panel_sql("rolling_volatility.sql"),
        "month_end_values": _read("month_end_values.sql"),
        "adjusted_history": _read("adjusted_history.sql"),
        "trailing_returns": panel_sql("trailing_returns.sql"),
        "price_runs": panel_sql("price_runs.sql"),
        "price_outliers": panel_sql("price_outliers.sql"),
        "sector_calendar": panel_sql("sector_calendar.sql"),
        "stream_breakout_alerts": _read("breakout_alerts.sql"),
        "stream_fetch_outages": _read("fetch_outages.sql"),
    }
