"""Backfill, savings plans and volatility forecasts against answers worked out by hand or by plain Python."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D
from statistics import mean, median

import numpy as np
import pytest

from bourse.operators import backfill, forecast
from bourse.plans import jobs

ANSWERS = ("ticker string, status int, error string, trade_dates array<date>, opens array<double>, highs array<double>, "
           "lows array<double>, closes array<double>, adj_closes array<double>, volumes array<bigint>")


def test_backfill_takes_missing_days_of_usable_answers(spark):
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 3, 4)]
    closes = [1.0, 2.0, 3.0, 3.5, None]

    def answer(ticker, status=200, dates=days, closes=closes, volumes=5):
        n = len(closes)
        return (ticker, status, None, dates, [1.0] * n, [1.0] * n, [1.0] * n, closes, closes, volumes and [7] * volumes)
    # Made-up answers.
    answers = spark.createDataFrame([
        answer("A.BO"), answer("SHORT.BO", volumes=4), answer("NULL.BO", volumes=None), answer("GONE.BO", status=404),
        answer("LATE.BO", status=None), answer("EMPTY.BO", dates=[], closes=[], volumes=None)[:-1] + ([],), answer("OTHER.BO")], ANSWERS)
    universe = spark.createDataFrame([(t,) for t in (" a.bo", "A.BO", "SHORT.BO", "NULL.BO", "GONE.BO", "LATE.BO", "EMPTY.BO", "SILENT.BO")], "ticker string")
    landed = spark.createDataFrame([("A.BO", days[1])] * 2 + [("B.BO", days[0])], "ticker string, trade_date date")
    checked = backfill.checked_answers(answers, universe)
    assert {r.ticker: r.reason for r in checked.collect()} == {
        "A.BO": None, "EMPTY.BO": None, "SHORT.BO": "lists of unequal length", "NULL.BO": "missing list", "GONE.BO": "refused",
        "LATE.BO": "timeout", "SILENT.BO": "no answer"}
    found = backfill.missing_bars(checked, landed, "2024-01-01", "2024-01-04")
    assert {(r.ticker, r.trade_date, r.close, r.volume) for r in found.collect()} == {("A.BO", days[0], 1.0, 7), ("A.BO", days[2], 3.5, 7)}


def test_backfill_is_complete_after_one_run(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    first = jobs.service_backfill(spark, tables_dir, f"{scratch}/out")
    assert first.count() == first.select("ticker", "trade_date").distinct().count() > 0
    assert jobs.service_backfill(spark, tables_dir, f"{scratch}/out").count() == 0


def test_forecasts_equal_plain_python_and_know_nothing_of_later_days(spark):
    random = np.random.default_rng(2)
    first = dt.date(2023, 11, 1)
    series = {c: [None if random.random() < 0.1 else round(float(v), 6) for v in random.lognormal(0, 1, 120)] for c in "ABC"}
    rows = [(c, first + dt.timedelta(days=i), None if v is None else D(str(v))) for c, values in series.items() for i, v in enumerate(values)]
    rows += [("NULL", first + dt.timedelta(days=i), None) for i in range(120)]
    table = spark.createDataFrame(rows, schema="company string, trade_date date, volatility_pct decimal(38,6)")

    def forecasts(silver):
        found = forecast.volatility_forecast(forecast.volatility_estimates(silver), 2024)
        return {(r.company, r.trade_date): (r.naive, r.forecast) for r in found.collect()}
    found = forecasts(table)

    def estimates(values, i):
        known = {n: [v for v in values[max(0, i - n):i] if v is not None] for n in (10, 20, 40, 80)}
        naive, medians = mean(known[20]), [median(k) for k in known.values()]
        return [naive, *medians, *[(m + naive) / 2 for m in medians[1:]]]
    errors = np.zeros(8)
    for i in range(20, 120):
        day, best = first + dt.timedelta(days=i), int(np.argmin(errors))
        for c, values in series.items():
            if day.year == 2024:
                assert found[c, day] == (pytest.approx(estimates(values, i)[0]), pytest.approx(estimates(values, i)[best]))
        errors += sum(np.abs(np.array(estimates(v, i)) - v[i]) for v in series.values() if v[i] is not None)
    assert found["NULL", dt.date(2024, 1, 5)] == (None, 0.0)
    until = dt.date(2024, 1, 20)
    assert forecasts(table.where(f"trade_date <= date'{until}'")) == {k: v for k, v in found.items() if k[1] <= until}
