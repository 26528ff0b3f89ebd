"""Streams that judge rows by their ticker's history: breakout alerts and fetch outages.

Every ticker's history is keyed state, cut into blocks of a calendar year or month, so that a new row reads and writes
only the blocks around it. Rows may arrive in any order, so state never expires. After each batch, the results that the
new rows can change are worked out from the history before and after, and only the differences are sent on: results
that are new or changed, and those that no longer hold. Every batch writes its differences to a folder of its own,
which a repeated batch replaces; a restart therefore neither loses nor repeats a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from bourse import schema
from bourse.functions.columns import trade_month, utc_date
from bourse.operators.current import restrict_to_listed
from bourse.operators.valuation import positive
from bourse.plans.workspace import exists, new_run_dir
from bourse.sources import tables
from bourse.streaming.streams import bar_stream, run_batches, table_stream

YEAR_ROWS = 252
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROW = ["at", "fetched", "id", "value"]


class History(StatefulProcessor):
    """A ticker's rows: ``at`` places them in time, ``block`` says where they are stored, ``value`` is what counts.

    Subclasses say which rows are kept, how much earlier history a changed row needs, and what follows from the rows.
    """

    results: list[str] = []  # the first one identifies a result within its ticker

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.blocks = handle.getMapState("blocks", "block int",
                                         "at array<long>, fetched array<long>, id array<long>, value array<double>")

    def close(self) -> None:
        pass

    def kept(self, rows: pd.DataFrame) -> pd.DataFrame:
        """The rows that count, in order of time."""
        raise NotImplementedError

    def reaches_back(self, rows: pd.DataFrame, start: int) -> bool:
        """Whether ``rows`` hold all the history that results from ``start`` on depend on."""
        raise NotImplementedError

    def judge(self, rows: pd.DataFrame, start: int) -> pd.DataFrame:
        """The results that rows from ``start`` on can change."""
        raise NotImplementedError

    def _read(self, blocks: list[int]) -> pd.DataFrame:
        parts = [dict(zip(ROW, self.blocks.getValue((b,)), strict=True), block=b) for b in blocks]
        return pd.concat([pd.DataFrame(p) for p in parts]) if parts else pd.DataFrame(columns=["block", *ROW]).astype("int64")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = None
        for part in rows:  # reduced part by part, however many rows a ticker has
            new = self.kept(part if new is None else pd.concat([new, part]))
        first = int(new["block"].min())
        stored = sorted(k[0] for k in self.blocks.keys())
        before = self._read([b for b in stored if b >= first])
        after = self.kept(pd.concat([before, new]) if len(before) else new)
        changed = pd.concat([before, after])[ROW].astype(float).drop_duplicates(keep=False)
        if changed.empty:
            return
        for block in new["block"].unique():
            rows_of_block = after[after["block"] == block]
            self.blocks.updateValue((int(block),), tuple(rows_of_block[c].tolist() for c in ROW))
        start, earlier = int(changed["at"].min()), [b for b in stored if b < first]
        while earlier and not self.reaches_back(after, start):
            context = self._read([earlier.pop()])
            before, after = pd.concat([context, before]), pd.concat([context, after])
        old, now = (self.judge(h.reset_index(drop=True), start) for h in (before, after))
        both = pd.concat([old.assign(holds=False), now.assign(holds=True)])
        different = both[~both.duplicated(self.results, keep=False)]
        gone = ~different["holds"] & different[self.results[0]].isin(now[self.results[0]])
        if len(different[~gone]):
            yield different[~gone].assign(ticker=key[0])[["ticker", *self.results, "holds"]]


class Breakouts(History):
    """Days on which a close passes the highest of the 252 trade dates before it that had arrived by then."""

    results = ["at", "fetched", "value", "previous_high"]

    def kept(self, rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["at", "fetched", "id"]).drop_duplicates("at")  # the first delivery of each day

    def reaches_back(self, rows: pd.DataFrame, start: int) -> bool:
        judged = rows["at"] >= start
        return (~judged & (rows["fetched"] <= rows.loc[judged, "fetched"].min())).sum() >= YEAR_ROWS

    def judge(self, rows: pd.DataFrame, start: int) -> pd.DataFrame:
        fetched, closes = rows["fetched"].to_numpy(dtype="int64"), rows["value"].to_numpy(dtype="float64")
        high = rows["value"].astype(float).rolling(YEAR_ROWS).max().shift(1).to_numpy(copy=True)
        # Days that arrived after a later day don't count for it.
        for i in np.flatnonzero((fetched < np.maximum.accumulate(fetched)) & (rows["at"] >= start)) if len(rows) else ():
            known = np.flatnonzero(fetched[:i] <= fetched[i])[-YEAR_ROWS:]
            high[i] = closes[known].max() if len(known) == YEAR_ROWS else np.nan
        found = rows.assign(previous_high=high)
        return found.loc[(rows["at"] >= start) & (closes > high), self.results]


class Outages(History):
    """Series of failed fetches (value 1) without an answer (value 0) between them."""

    results = ["id", "at", "last", "failures", "recovered"]

    def kept(self, rows: pd.DataFrame) -> pd.DataFrame:
        return rows.sort_values(["at", "id"]).drop_duplicates(["at", "id"])

    def reaches_back(self, rows: pd.DataFrame, start: int) -> bool:
        return ((rows["at"] < start) & (rows["value"] == 0)).any()

    def judge(self, rows: pd.DataFrame, start: int) -> pd.DataFrame:
        answers = rows["at"].where(rows["value"] == 0).astype("Int64")
        passed = answers.notna().cumsum()
        settled = passed[rows["at"] < start].max()  # outages before the last answer before ``start`` are over
        failed = rows.assign(passed=passed, recovered=answers.bfill())[(rows["value"] == 1) & (passed >= (settled if settled == settled else 0))]
        return failed.groupby("passed").agg(id=("id", "first"), at=("at", "first"), last=("at", "last"),
                                            failures=("at", "size"), recovered=("recovered", "first"))


@contextmanager
def keyed_state(spark: SparkSession):
    """Custom keyed state needs the RocksDB store; the session's own choice comes back afterwards."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKS_DB)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)


def maintain_results(spark: SparkSession, rows: DataFrame, history: History, kinds: str, table: str) -> DataFrame:
    """Run the stream and return the results that hold: ticker and the history's result columns."""
    kinds = f"ticker string, {kinds}, holds boolean"
    changes = f"{table}/changes"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")
    with keyed_state(spark):
        judged = rows.groupBy("ticker").transformWithStateInPandas(history, kinds, "Update", "None")
        run_batches(judged, f"{table}/_checkpoint", write, "update")
    if not exists(spark, changes):
        return spark.createDataFrame([], kinds).drop("holds")
    found = spark.read.schema(f"{kinds}, batch long").parquet(changes)
    newest = found.groupBy("ticker", history.results[0]).agg(F.max(F.struct("batch", *history.results[1:], "holds")).alias("r"))
    return newest.where("r.holds").select("ticker", history.results[0], *[f"r.{c}" for c in history.results[1:]])


def maintain_breakout_alerts(spark: SparkSession, source: DataFrame, table: str, universe: DataFrame) -> DataFrame:
    """Alerts from a landed-bars stream: ticker, trade_date, fetched_at, close, previous_high.

    A day is judged by its first delivery with a close above 0, among the days that had arrived by then.
    """
    rows = restrict_to_listed(source.where(positive("close")), universe).select(
        "ticker", F.year("trade_date").alias("block"), F.unix_date("trade_date").cast("long").alias("at"),
        F.unix_micros("fetched_at").alias("fetched"), F.col("fetch_id").alias("id"), F.col("close").alias("value"))
    found = maintain_results(spark, rows, Breakouts(), "at long, fetched long, value double, previous_high double", table)
    return found.select("ticker", F.date_from_unix_date(F.col("at").cast("int")).alias("trade_date"),
                        F.timestamp_micros("fetched").alias("fetched_at"), F.col("value").alias("close"), "previous_high")


def stream_breakout_alerts(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Every day on which a listed company's close passed its 52-week high, once each."""
    table = table or new_run_dir(spark, "stream_breakout_alerts")
    return maintain_breakout_alerts(spark, bar_stream(spark, tables_dir), table, tables.universe(spark, tables_dir))


def maintain_fetch_outages(spark: SparkSession, source: DataFrame, table: str) -> DataFrame:
    """Outages from a fetch-log stream; ``recovered_at`` is NULL while no answer has followed."""
    at = F.unix_micros("started_at")
    rows = source.where(F.col("status").isin("error", "ok", "empty")).select(
        "ticker", trade_month(utc_date("started_at")).alias("block"), at.alias("at"), at.alias("fetched"),
        F.col("fetch_id").alias("id"), (F.col("status") == "error").cast("double").alias("value"))
    found = maintain_results(spark, rows, Outages(), "id long, at long, last long, failures long, recovered long", table)
    return found.select(F.col("id").alias("first_fetch_id"), "ticker", F.timestamp_micros("at").alias("first_failed_at"),
                        F.timestamp_micros("last").alias("last_failed_at"), "failures",
                        F.timestamp_micros("recovered").alias("recovered_at"))


def stream_fetch_outages(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """When each ticker's fetches began to fail, and when they recovered."""
    table = table or new_run_dir(spark, "stream_fetch_outages")
    return maintain_fetch_outages(spark, table_stream(spark, tables_dir, "fetch_log", schema.FETCH_LOG_SCHEMA), table)
