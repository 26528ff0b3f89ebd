"""Valuation, peers and trading signals against answers worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal as D
from statistics import median

import numpy as np
import pytest
from frames import mismatches, spark_rows

from bourse import schema
from bourse.operators import  signals, valuation
from bourse.plans import jobs

NAN = float("nan")
SILVER = "company string, industry string, trade_date date, close decimal(38,2), volume decimal(38,0), daily_pct_change decimal(38,6)"


def bar(ticker, date, close, adjusted, fetch, fetched):
    return (ticker, date, 1.0, 2.0, 1.0, close, adjusted, 5, fetch, fetched)


def silver_rows(spark, closes, first=dt.date(2024, 1, 1), company="A", step=1):
    rows = [(company, "Steel", first + dt.timedelta(days=i * step), None if c is None else D(str(c)), D(1), D("1.5"))
            for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, SILVER)


@pytest.fixture(scope="module")
def listed(spark):
    return spark.createDataFrame([(" a.bo",), ("B.BO",)], "ticker string")


def test_month_end_values(spark, listed):
    at = dt.datetime
    rows = [
        bar("A.BO", dt.date(2024, 1, 30), 10.0, 1.0, 1, at(2024, 1, 30, 20)),
        bar("A.BO", dt.date(2024, 1, 31), 11.0, 1.0, 2, at(2024, 2, 1, 0)),    # fetched just after January's end
        bar("A.BO", dt.date(2024, 1, 30), 99.0, 1.0, 3, at(2024, 2, 2, 0)),    # a revision of an older day
        bar("A.BO", dt.date(2024, 4, 2), NAN, 1.0, 4, at(2024, 4, 2, 9)),
        bar("A.BO", dt.date(2024, 4, 3), 12.005, 1.0, 4, at(2024, 4, 3, 9)),
        bar("B.BO", dt.date(2024, 4, 3), 0.0, 1.0, 5, at(2024, 4, 3, 9)),
        bar("OTHER", dt.date(2024, 5, 1), 5.0, 1.0, 6, at(2024, 5, 31, 23, 59)),
    ]
    info = spark.createDataFrame([("A.BO", "Steel", 3)], "ticker string, industry string, shares_outstanding long")
    found = valuation.month_end_values(spark.createDataFrame(rows, schema.BAR_FETCHES_SCHEMA), listed, info)
    assert [tuple(r)[1:] for r in found.orderBy("month_end").collect()] == [
        (dt.date(2024, 1, 31), dt.date(2024, 1, 30), D("10.00"), D(30)),
        (dt.date(2024, 2, 29), dt.date(2024, 1, 31), D("11.00"), D(33)),
        (dt.date(2024, 3, 31), dt.date(2024, 1, 31), D("11.00"), D(33)),
        (dt.date(2024, 4, 30), dt.date(2024, 4, 3), D("12.01"), D(36)),
        (dt.date(2024, 5, 31), dt.date(2024, 4, 3), D("12.01"), D(36))]


def test_adjusted_history_crosses_a_split(spark, listed):
    """Two for one between the 2nd and the 3rd. The first fetch doesn't know it; nothing delivered both the 3rd and the 4th."""
    def day(n):
        return dt.date(2024, 1, n)
    early, late, last = (dt.datetime(2024, 1, n) for n in (3, 4, 5))
    rows = [bar("A.BO", day(1), 100.0, 90.0, 1, early), bar("A.BO", day(2), 110.0, 99.0, 1, early),
            bar("A.BO", day(2), 110.0, 27.5, 2, late), bar("A.BO", day(3), 60.0, 30.0, 2, late),
            bar("A.BO", day(3), 60.0, 30.0, 2, late), bar("A.BO", day(4), 66.0, 66.0, 3, last)]
    found = valuation.adjusted_history(spark.createDataFrame(rows, schema.BAR_FETCHES_SCHEMA), listed)
    assert [(r.close, r.adjusted_close) for r in found.orderBy("trade_date").collect()] == [
        (100.0, pytest.approx(50.0)), (110.0, pytest.approx(55.0)), (60.0, pytest.approx(60.0)), (66.0, 66.0)]


def averaged(closes):
    """The definition, step by step."""
    fast = slow = signal = None
    for c in closes:
        if c is not None:
            fast = c if fast is None else fast + 2 / 13 * (c - fast)
            slow = c if slow is None else slow + 2 / 27 * (c - slow)
            signal = fast - slow if signal is None else signal + 2 / 10 * (fast - slow - signal)
        yield (fast, slow, None if fast is None else fast - slow, signal)


def test_macd_follows_its_recurrence(spark):
    closes = [None, 10.0, 12.5, None, 11.0, 9.25, 9.25, 14.0]
    found = signals.macd_series(silver_rows(spark, closes)).orderBy("trade_date").collect()
    for row, want in zip(found, averaged(closes), strict=True):
        assert tuple(row)[3:] == (tuple(pytest.approx(w) for w in want) if want[0] is not None else want)


def test_macd_on_whole_histories(spark, data_root):
    silver = jobs.silver_panel(spark, f"{data_root}/odd")
    by_company = {}
    for r in silver.select("company", "trade_date", "close").orderBy("company", "trade_date").collect():
        by_company.setdefault(r.company, []).append((r.trade_date, None if r.close is None else float(r.close)))
    want = [(c, d, *w) for c, rows in by_company.items() for (d, _), w in zip(rows, averaged([p for _, p in rows]), strict=True)]
    assert mismatches(spark_rows(signals.macd_series(silver).drop("close"))[1], want) == []


def test_returns_over_calendar_days(spark):
    closes = ["10", "12", None, "15", "0", "6"]  # five days apart
    found = signals.trailing_returns(silver_rows(spark, closes, step=5), (5, 7)).orderBy("trade_date").collect()
    assert [(r.return_5, r.return_7) for r in found] == [
        (None, None), (D("20"), None), (None, None), (D("25"), D("25")), (D("-100"), D("-100")), (None, D("-60"))]


def test_longest_runs(spark):
    def day(n):
        return dt.date(2024, 1, 1 + n)
    closes = ["5", "6", "7", None, "7", "8", "9", "3", "2", "2"]
    found = {r.direction: tuple(r)[2:] for r in signals.price_runs(silver_rows(spark, closes)).collect()}
    assert found == {"rising": (2, day(0), D("5.00"), day(2), D("7.00")), "falling": (2, day(6), D("9.00"), day(8), D("2.00"))}
    assert signals.price_runs(silver_rows(spark, ["1", "1"])).count() == 0


def test_outliers_by_sliding_median(spark):
    random = np.random.default_rng(2)
    closes = np.round(100 + np.cumsum(random.normal(0, 1, 60)), 2).tolist()
    closes[40] = 300.0
    moves = [None] + [100 * (b / a - 1) for a, b in zip(closes, closes[1:], strict=False)]
    want = []
    for i in range(8, 60):
        usual = median(moves[i - 7:i])
        spread = median(abs(m - usual) for m in moves[i - 7:i])
        if abs(moves[i] - usual) > 5 * spread:
            want.append((pytest.approx(moves[i]), pytest.approx(usual), pytest.approx(spread)))
    found = signals.price_outliers(silver_rows(spark, closes), moves=7).orderBy("trade_date").collect()
    assert len(want) >= 2 and [tuple(r)[3:] for r in found] == want


def test_outliers_of_long_histories_take_seconds(spark):
    """A frame's median is worked out once, not again for each move that is compared with it."""
    silver = spark.range(100_000).selectExpr(
        "'A' AS company", "date_add(date'1800-01-01', int(id)) AS trade_date", "cast(100 + id * 7919 % 101 AS decimal(38,2)) AS close")
    signals.price_outliers(silver.limit(100)).count()
    start = time.monotonic()
    signals.price_outliers(silver).agg({"mad": "sum"}).collect()
    assert time.monotonic() - start < 8
