"""Fault-isolated fetching: download bars for every ticker to fetch and land them with a log.

The download itself is a call to a market-data service, so it is the one
step that runs Python on the executors: the fetch requests are spread over
tasks and ``mapInPandas`` calls the caller's ``fetcher(ticker, start, end)``
once per request. A fetcher that raises fails only its ticker: the error
text goes to the fetch log with status 'error' and the other tickers carry
on. No retry is made; a later run asks again for what is still missing
(see :func:`bourse.operators.landing.resume_pending`).

Spark may run a task twice, so bars and log rows are produced in one pass
and written once, partitioned by ``kind``; the two tables are then read from
what was written, never recomputed.
"""

from __future__ import annotations

import datetime as dt
import traceback
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.current import listed_tickers
from bourse.operators.landing import resume_pending
from bourse.plans.workspace import write_parquet

Fetcher = Callable[[str, date, date], pd.DataFrame]

_BAR_FIELDS = ["open", "high", "low", "close", "adj_close"]
LANDED_DDL = (
    "kind string, ticker string, trade_date date, open double, high double, low double, "
    "close double, adj_close double, volume bigint, fetch_id bigint, fetched_at timestamp, "
    "requested_start date, requested_end date, started_at timestamp, finished_at timestamp, "
    "status string, rows_sent bigint, error string"
)
_LANDED_COLUMNS = [c.split()[0] for c in LANDED_DDL.split(", ")]


def fetch_requests(universe: DataFrame, fetch_log: DataFrame | None = None,
                   start: date | str = "2000-01-01", end: date | str = "2024-12-15") -> DataFrame:
    """One request per listed ticker: the range still to fetch (all of it without a log)."""
    if fetch_log is not None:
        pending = resume_pending(universe, fetch_log, start, end)
        return pending.select("ticker", F.col("resume_from").alias("requested_start"),
                              F.col("resume_end").alias("requested_end"))
    return listed_tickers(universe).select(
        "ticker", F.lit(start).cast("date").alias("requested_start"),
        F.lit(end).cast("date").alias("requested_end"))


def _complete(frame: pd.DataFrame) -> pd.DataFrame:
    """All landed columns in order; absent ones are NULL (not float NaN)."""
    for c in _LANDED_COLUMNS:
        if c not in frame.columns:
            frame[c] = pd.Series([None] * len(frame), dtype="object")
    return frame[_LANDED_COLUMNS]


def _run_fetches(fetcher: Fetcher) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            for req in requests.itertuples(index=False):
                started = dt.datetime.now(dt.timezone.utc)
                n, out, error = 0, None, None
                try:
                    bars = fetcher(req.ticker, req.requested_start, req.requested_end)
                    if bars is not None and len(bars):
                        out = _complete(pd.DataFrame({
                            "kind": "bar", "ticker": req.ticker,
                            "trade_date": pd.to_datetime(bars["trade_date"]).dt.date,
                            **{c: bars[c].astype("float64") for c in _BAR_FIELDS},
                            "volume": bars["volume"].astype("Int64"),
                            "fetch_id": req.fetch_id, "fetched_at": started,
                        }))
                        n = len(out)
                except Exception:
                    error = traceback.format_exc()
                finished = dt.datetime.now(dt.timezone.utc)
                if n:
                    yield out
                status = "error" if error else ("ok" if n else "empty")
                yield _complete(pd.DataFrame([{
                    "kind": "log", "ticker": req.ticker, "fetch_id": req.fetch_id,
                    "requested_start": req.requested_start, "requested_end": req.requested_end,
                    "started_at": started, "finished_at": finished, "status": status,
                    "rows_sent": None if error else n, "error": error,
                }]))
    return run


def land(spark: SparkSession, requests: DataFrame, fetcher: Fetcher, out_dir: str,
         run_id: str, tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Run every request through ``fetcher``; returns (landed bars, fetch log).

    ``run_id`` makes fetch ids distinct across runs: a fetch id is a hash of
    the run, the ticker and the requested range. ``tasks`` spreads requests
    over that many tasks (the session's parallelism by default).
    """
    tasks = tasks or spark.sparkContext.defaultParallelism
    with_ids = requests.withColumn(
        "fetch_id", F.xxhash64(F.lit(run_id), "ticker", "requested_start", "requested_end"))
    landed = with_ids.repartition(tasks).mapInPandas(_run_fetches(fetcher), LANDED_DDL)
    path = f"{out_dir.rstrip('/')}/landed"
    write_parquet(landed, path, partition_by=["kind"])
    written = spark.read.parquet(path)
    bars = written.where(F.col("kind") == "bar").select(
        "ticker", "trade_date", *_BAR_FIELDS, "volume", "fetch_id", "fetched_at")
    log = written.where(F.col("kind") == "log").select(
        "fetch_id", "ticker", "requested_start", "requested_end", "started_at", "finished_at",
        "status", "rows_sent", "error")
    return bars, log
