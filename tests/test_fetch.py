"""Fault-isolated fetching with a stub fetcher: one ticker fails, one has no bars."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from bourse.operators.landing import ingest_status, resume_pending
from bourse.sources import fetch


def test_failures_are_isolated_and_logged(spark, scratch):
    # Defined here so that the function is shipped to the Python workers by value.
    def stub_fetcher(ticker, start, end):
        # Made-up service answers for the test.
        if ticker == "BAD.BO":
            raise ConnectionError("service unavailable for BAD.BO")
        if ticker == "NONE.BO":
            return pd.DataFrame(columns=["trade_date", "open", "high", "low", "close", "adj_close", "volume"])
        days = pd.bdate_range(start, end - dt.timedelta(days=1))[:5]
        return pd.DataFrame({"trade_date": days, "open": 1.0, "high": 2.0, "low": 0.5,
                             "close": 1.5, "adj_close": 1.4, "volume": 10})

    universe = spark.createDataFrame(
        [(" good.bo", dt.date(2020, 1, 1)), ("BAD.BO", dt.date(2020, 1, 1)),
         ("NONE.BO\t", dt.date(2020, 1, 1))], "ticker string, added_on date")
    requests = fetch.fetch_requests(universe, start="2024-01-01", end="2024-02-01")
    bars, log = fetch.land(spark, requests, stub_fetcher, scratch, run_id="r1", tasks=2)
    status = {r.ticker: (r.status, r.rows_sent) for r in log.collect()}
    assert status == {"GOOD.BO": ("ok", 5), "BAD.BO": ("error", None), "NONE.BO": ("empty", 0)}
    err = log.where(F.col("status") == "error").first().error
    assert "service unavailable" in err
    assert bars.groupBy("ticker").count().collect()[0]["count"] == 5
    assert bars.select("fetch_id").distinct().count() == 1
    # The log feeds the status report and the next run's requests.
    summary = {r.ticker: r.status for r in ingest_status(universe, log, bars).collect()}
    assert summary == {"GOOD.BO": "ok", "BAD.BO": "failed", "NONE.BO": "empty"}
    pending = {r.ticker: r.resume_from for r in
               resume_pending(universe, log, "2024-01-01", "2024-03-01").collect()}
    assert pending == {"GOOD.BO": dt.date(2024, 2, 1), "NONE.BO": dt.date(2024, 2, 1),
                       "BAD.BO": dt.date(2024, 1, 1)}
