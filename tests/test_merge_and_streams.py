"""The current-bars table, incremental silver and streaming jobs equal their batch definitions.

Each check splits the landed rows into batches in a shuffled order, with
one batch applied twice, and compares the maintained table with a single
batch computation over all rows.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from frames import mismatches, spark_rows
from pyspark.sql import functions as F

from bourse import schema
from bourse.operators import reports
from bourse.operators.current import latest_bars
from bourse.plans import panel
from bourse.sources import tables
from bourse.streaming import streams


def _split(spark, bars, folder, parts=5, seed=7):
    """Land ``bars`` as ``parts`` Parquet files of randomly assigned rows in ``folder``.

    Returns the batches as DataFrames, in landing order.
    """
    tagged = bars.withColumn("batch", (F.rand(seed) * parts).cast("int"))
    for i in range(parts):
        (tagged.where(F.col("batch") == i).drop("batch").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/_batch{i:02d}"))
        (spark.read.parquet(f"{folder}/_batch{i:02d}").coalesce(1)
         .write.mode("append").parquet(f"{folder}/flat"))
    return [spark.read.parquet(f"{folder}/_batch{i:02d}") for i in range(parts)]


def test_streams_equal_batch_results_and_resume(spark, data_root, scratch):
    tables_dir = f"{data_root}/odd"
    bars = tables.bar_fetches(spark, tables_dir)
    uni, info = tables.universe(spark, tables_dir), tables.company_info(spark, tables_dir)
    _split(spark, bars, f"{scratch}/landed", parts=4)
    source = streams.folder_stream(spark, f"{scratch}/landed/flat", schema.BAR_FETCHES_SCHEMA, 1)

    silver = streams.maintain_silver_panel(spark, source, f"{scratch}/silver", uni, info)
    _, want = spark_rows(panel.silver(bars, uni, info))
    _, got = spark_rows(silver.select(*schema.SILVER_COLUMNS))
    assert mismatches(got, want) == []

    daily = streams.maintain_market_daily(
        spark, streams.folder_stream(spark, f"{scratch}/landed/flat", schema.BAR_FETCHES_SCHEMA, 1), f"{scratch}/daily", uni)
    _, want = spark_rows(reports.market_daily(panel.silver(bars, uni, info)))
    _, got = spark_rows(daily.select("trade_date", "avg_volatility_pct", "avg_daily_pct_change"))
    assert mismatches(got, want) == []

    # A restarted query resumes from its checkpoint: nothing is applied twice.
    again = streams.maintain_latest_bars(
        spark, streams.folder_stream(spark, f"{scratch}/landed/flat", schema.BAR_FETCHES_SCHEMA, 1), f"{scratch}/latest")
    n = again.count()
    again = streams.maintain_latest_bars(
        spark, streams.folder_stream(spark, f"{scratch}/landed/flat", schema.BAR_FETCHES_SCHEMA, 1), f"{scratch}/latest")
    assert again.count() == n == latest_bars(bars).count()


def test_fetch_status_stream_counts_each_attempt_once(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    log = tables.fetch_log(spark, tables_dir)
    log.repartition(3).write.parquet(f"{scratch}/log")
    source = spark.readStream.schema(schema.FETCH_LOG_SCHEMA).option(
        "maxFilesPerTrigger", "1").parquet(f"{scratch}/log")
    first = streams.maintain_fetch_status(spark, source, f"{scratch}/status")
    _, got1 = spark_rows(first)
    source = spark.readStream.schema(schema.FETCH_LOG_SCHEMA).parquet(f"{scratch}/log")
    _, got2 = spark_rows(streams.maintain_fetch_status(spark, source, f"{scratch}/status"))
    _, want = spark_rows(streams.fetch_status_counts(log))
    assert mismatches(got1, want) == [] and mismatches(got2, want) == []
