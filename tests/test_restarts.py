"""Maintained tables after stops at awkward moments, and single bad values."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from bourse import schema
from bourse.operators.reports import with_portfolio_share
from bourse.plans import panel
from bourse.sources import fetch
from bourse.sources.exports import split_fields, unquote
from bourse.sources.tables import table_path

UTC = dt.timezone.utc


def _bars(spark, days, fetch_id=1, close=10.0):
    """Made-up bars of one company on consecutive days."""
    first = dt.date(2024, 1, 1)
    rows = [{"ticker": "AAA.BO", "trade_date": first + dt.timedelta(days=d), "open": 9.0, "high": 11.0, "low": 8.0,
             "close": close, "adj_close": close, "volume": 100, "fetch_id": fetch_id,
             "fetched_at": dt.datetime(2024, 6, fetch_id, tzinfo=UTC)} for d in days]
    return spark.createDataFrame(rows, schema.BAR_FETCHES_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_malformed_answer_fails_its_ticker_only(spark, scratch):
    def answers(ticker, start, end):
        # Made-up service answers; one lacks the volume.
        frame = pd.DataFrame({"trade_date": [start], "open": 1.0, "high": 2.0, "low": 0.5, "close": 1.5,
                              "adj_close": 1.4, "volume": 10})
        return frame.drop(columns="volume") if ticker == "BAD.BO" else frame
    universe = spark.createDataFrame([("BAD.BO", dt.date(2020, 1, 1)), ("GOOD.BO", dt.date(2020, 1, 1))],
                                     "ticker string, added_on date")
    requests = fetch.fetch_requests(universe, start="2024-01-01", end="2024-02-01")
    bars, log = fetch.land(spark, requests, answers, scratch, run_id="r1", tasks=1)
    assert {r.ticker: r.status for r in log.collect()} == {"BAD.BO": "error", "GOOD.BO": "ok"}
    assert bars.count() == 1


def test_long_open_and_inner_quotes(spark):
    long = "x," * 20_000
    cases = {f'a,"{long}",b': ["a", long, "b"], 'a,"b,c': ["a", '"b,c'], 'a,b"c,d"e,f': ["a", 'b"c,d"e', "f"],
             '"say ""hi"", ok",,1': ['say "hi", ok', "", "1"], "": [""]}
    rows = spark.createDataFrame([(c,) for c in cases], "line string").select(
        "line", unquote(split_fields(F.col("line"))).alias("fields")).collect()
    assert {r.line: r.fields for r in rows} == cases


def test_portfolio_share_is_rounded_once(spark):
    values = spark.createDataFrame([("10.00",), ("19990.01",)], "v string").select(
        F.col("v").cast("decimal(38,2)").alias("present_value"))
    assert sorted(str(r.share_pct) for r in with_portfolio_share(values).collect()) == ["0.0", "100.0"]


def test_a_huge_price_keeps_all_metrics_exact(spark):
    universe = spark.createDataFrame([("AAA.BO",)], "ticker string")
    info = spark.createDataFrame([("AAA.BO", "Steel", 5)], "ticker string, industry string, shares_outstanding long")
    bars = _bars(spark, range(300)).withColumn(
        "close", F.when(F.dayofyear("trade_date") == 10, 1e17).otherwise(F.col("close")))
    rows = panel.silver(bars, universe, info).orderBy("trade_date").collect()
    assert [str(rows[i].high_52w) for i in (8, 9, 260, 261)] == ["10.00", "100000000000000000.00", "100000000000000000.00", "10.00"]
    assert str(rows[9].sma_50) == "10000000000000009.00" and str(rows[59].sma_50) == "10.00" == str(rows[299].sma_200)
    assert str(rows[18].band_sma) == "10000000000000009.000000" and str(rows[19].band_sma) == "10.000000"
