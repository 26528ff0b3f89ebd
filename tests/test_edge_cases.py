"""Hand-derived answers on a seven-bar panel with NaN, NULL, zero open and negative values."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bourse import schema
from bourse.operators import indicators, landing, quality, reports
from bourse.plans import panel

NAN = float("nan")
FETCHED = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)
BARS = [
    ("AAA.BO", dt.date(2023, 12, 28), 10.00, 12.00, 9.00, 11.00, -1.50, 100),
    ("AAA.BO", dt.date(2023, 12, 29), 11.00, 13.00, 11.00, 12.10, 12.10, 200),
    ("AAA.BO", dt.date(2024, 1, 2), 12.00, 12.50, 9.00, 9.00, 0.00, 0),
    ("BBB.BO", dt.date(2023, 12, 28), 3.00, 4.00, 3.00, 4.00, 4.00, 50),
    ("BBB.BO", dt.date(2023, 12, 29), 0.00, 5.00, 0.00, 5.00, -0.004, 60),
    ("BBB.BO", dt.date(2024, 1, 2), 5.00, 6.00, 5.00, NAN, None, None),
    ("CCC.BO", dt.date(2024, 1, 2), 100.00, 100.00, 100.00, 100.00, 100.00, 1),
]


@pytest.fixture(scope="module")
def tables(spark):
    bars = spark.createDataFrame(
        [(*b, i + 1, FETCHED) for i, b in enumerate(BARS)], schema.BAR_FETCHES_SCHEMA)
    info = spark.createDataFrame(
        [("AAA.BO", "Energy", 1000, FETCHED), ("BBB.BO", None, None, FETCHED)],
        "ticker string, industry string, shares_outstanding bigint, updated_at timestamp")
    universe = spark.createDataFrame(
        [(t, dt.date(2020, 1, 1)) for t in ("AAA.BO", "BBB.BO", "CCC.BO", "DDD.BO")],
        "ticker string, added_on date")
    return bars, universe, info


@pytest.fixture(scope="module")
def silver(tables):
    return panel.silver(*tables)


def _r4(v):
    return None if v is None else round(float(v), 4)


def test_silver_values(silver):
    rows = {(r.company, r.trade_date.isoformat()): r for r in silver.collect()}
    expected = {
        ("AAA", "2023-12-28"): (11000, "11.00", "11.00", 10.0, 30.0, 11.00, 0, 0, 0),
        ("AAA", "2023-12-29"): (12100, "12.10", "11.00", 10.0, 18.1818, 11.55, 0.7778, 12.7167, 10.3833),
        ("AAA", "2024-01-02"): (9000, "12.10", "9.00", -25.0, 29.1667, 10.70, 1.5716, 13.0574, 8.3426),
        ("BBB", "2023-12-28"): (4, "4.00", "4.00", 33.3333, 33.3333, 4.00, 0, 0, 0),
        ("BBB", "2023-12-29"): (5, "5.00", "4.00", None, None, 4.50, 0.7071, 5.5607, 3.4393),
        ("BBB", "2024-01-02"): (None, "5.00", "4.00", None, 20.0, 4.50, 0.7071, 5.5607, 3.4393),
        ("CCC", "2024-01-02"): (100, "100.00", "100.00", 0.0, 0.0, 100.00, 0, 0, 0),
    }
    assert set(rows) == set(expected)
    for key, (cap, hi, lo, pct, vol, sma, sd, up, low) in expected.items():
        r = rows[key]
        assert r.market_cap == (None if cap is None else Decimal(cap)), key
        assert r.high_52w == Decimal(hi) and r.low_52w == Decimal(lo), key
        assert _r4(r.daily_pct_change) == pct and _r4(r.volatility_pct) == vol, key
        assert _r4(r.band_sma) == sma, key
        assert (_r4(r.band_stddev), _r4(r.upper_band), _r4(r.lower_band)) == (sd, up, low), key


def test_types(silver):
    assert [f.name for f in silver.schema.fields] == schema.SILVER_COLUMNS
    for f in silver.schema.fields:
        assert f.dataType == schema.SILVER_TYPES[f.name], f.name


def test_negative_repair(tables, silver):
    bronze = panel.bronze(*tables)
    counts = quality.negative_count(bronze, silver).collect()[0]
    assert (counts.before, counts.after) == (1, 0)
    neg = quality.negative_rows(bronze).collect()
    assert [(r.company, r.adj_close) for r in neg] == [("AAA", Decimal("-1.50"))]
    # Repair is idempotent and keeps NULL.
    twice = indicators.clamp_negative(indicators.clamp_negative(bronze))
    assert twice.where(F.col("adj_close").isNull()).count() == 1


def test_industry_defaults(silver):
    got = {r.company: r.industry for r in silver.select("company", "industry").distinct().collect()}
    assert got == {"AAA": "Energy", "BBB": "N/A", "CCC": "N/A"}


def test_missing_tickers(tables):
    bars, universe, _ = tables
    assert [r.ticker for r in landing.missing_tickers(universe, bars).collect()] == ["DDD.BO"]


def test_growth_and_portfolio(silver):
    g = {r.company: r for r in reports.growth_report(silver).collect()}
    assert (g["AAA"].pct_growth, g["AAA"].present_value) == (Decimal("-10.00"), Decimal("0.90"))
    assert (g["BBB"].pct_growth, g["BBB"].present_value) == (None, None)
    assert (g["CCC"].pct_growth, g["CCC"].present_value) == (Decimal("0.00"), Decimal("1.00"))
    assert (g["AAA"].share_pct, g["BBB"].share_pct, g["CCC"].share_pct) == (
        Decimal("47.4"), None, Decimal("52.6"))
    total = reports.portfolio_total(reports.growth(silver)).collect()[0]
    assert (total.total_present_value, total.holdings) == (Decimal("1.90"), 2)


def test_best_days(silver):
    got = {r.company: r.trade_date.isoformat() for r in reports.best_days(silver).collect()}
    assert got == {"AAA": "2023-12-28", "BBB": "2023-12-28", "CCC": "2024-01-02"}


def test_day_rank_is_distinct_with_nulls_last(silver):
    ranks = reports.day_rank(silver).where(F.col("company") == "BBB").orderBy("day_rank").collect()
    assert [r.day_rank for r in ranks] == [1, 2, 3]
    assert ranks[0].trade_date == dt.date(2023, 12, 28)
    assert ranks[1].daily_pct_change is None and ranks[1].trade_date == dt.date(2023, 12, 29)


def test_market_averages_for_2024(silver):
    rows = reports.market_daily(silver, 2024).collect()
    assert len(rows) == 1
    assert round(float(rows[0].avg_volatility_pct), 4) == 16.3889
    assert float(rows[0].avg_daily_pct_change) == -12.5


def test_frame_boundary(spark):
    bars = spark.createDataFrame(
        [("ZZZ.BO", dt.date(2000, 1, 1) + dt.timedelta(days=i), float(i + 1), float(i + 1),
          float(i + 1), float(i + 1), float(i + 1), 1, 1, FETCHED) for i in range(300)],
        schema.BAR_FETCHES_SCHEMA)
    universe = spark.createDataFrame([("ZZZ.BO", dt.date(2000, 1, 1))], "ticker string, added_on date")
    info = spark.createDataFrame([], "ticker string, industry string, shares_outstanding bigint, "
                                     "updated_at timestamp")
    last = panel.silver(bars, universe, info).orderBy(F.desc("trade_date")).first()
    assert (last.high_52w, last.low_52w) == (Decimal("300.00"), Decimal("49.00"))
    assert (last.sma_50, last.sma_200) == (Decimal("275.50"), Decimal("200.50"))
    assert last.band_sma == Decimal("295.500000")


def test_compound_benchmark(spark):
    growth = spark.createDataFrame([(f"C{i}",) for i in range(20)], "company string")
    row = reports.compound_benchmark(growth).collect()[0]
    assert (row.holdings, row.benchmark_value) == (20, Decimal("196.99"))


def test_nan_close_is_null_in_bronze(silver):
    row = silver.where((F.col("company") == "BBB") & (F.col("trade_date") == "2024-01-02")).first()
    assert row.close is None and not (isinstance(row.close, float) and math.isnan(row.close))
