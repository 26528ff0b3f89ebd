"""Alerts and outages from streams, whatever the order and the batches in which rows arrive."""

from __future__ import annotations

import datetime as dt

from frames import duck, duck_rows, mismatches, spark_rows
from pyspark.sql import functions as F

from bourse import schema
from bourse.plans.oracle import reference_sql
from bourse.sources import tables
from bourse.streaming import histories, streams


def land(rows, folder, parts):
    """One file per batch, rows dealt at random."""
    (rows.withColumn("_batch", (F.rand(3) * parts).cast("int")).repartitionByRange(parts, "_batch").drop("_batch")
     .write.mode("append").parquet(folder))


def test_alerts_in_any_order_and_after_a_restart(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.001"
    bars, uni = tables.bar_fetches(spark, tables_dir), tables.universe(spark, tables_dir)
    half = F.xxhash64("fetch_id") % 2 == 0

    def run():
        source = streams.folder_stream(spark, f"{scratch}/bars", schema.BAR_FETCHES_SCHEMA, 1)
        return histories.maintain_breakout_alerts(spark, source, f"{scratch}/alerts", uni)
    land(bars.where(half), f"{scratch}/bars", 2)
    run()
    land(bars.where(~half), f"{scratch}/bars", 2)
    columns, want = duck_rows(duck(tables_dir), reference_sql()["stream_breakout_alerts"])
    assert want
    for _ in range(2):  # the second run finds nothing new
        _, got = spark_rows(run().select(columns))
        assert mismatches(got, want) == []


def test_outages_in_any_order(spark, data_root, scratch):
    log = tables.fetch_log(spark, f"{data_root}/odd")
    land(log, f"{scratch}/log", 4)
    source = streams.folder_stream(spark, f"{scratch}/log", schema.FETCH_LOG_SCHEMA, 1)
    columns, want = duck_rows(duck(f"{data_root}/odd"), reference_sql()["stream_fetch_outages"])
    _, got = spark_rows(histories.maintain_fetch_outages(spark, source, f"{scratch}/outages").select(columns))
    assert want and mismatches(got, want) == []


def test_an_answer_splits_an_outage(spark, scratch):
    """Made-up attempts: failures on the 1st and 3rd, an answer on the 5th, and one of the 2nd that arrives last."""
    def day(n):
        return dt.datetime(2024, 1, n)

    def outages_with(*attempts):
        rows = [(n, "T", None, None, day(n), None, status, None, None) for n, status in attempts]
        spark.createDataFrame(rows, schema.FETCH_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/log")
        source = streams.folder_stream(spark, f"{scratch}/log", schema.FETCH_LOG_SCHEMA)
        found = histories.maintain_fetch_outages(spark, source, f"{scratch}/outages").orderBy("first_fetch_id")
        return [(r.first_fetch_id, r.last_failed_at, r.failures, r.recovered_at) for r in found.collect()]
    assert outages_with((3, "error"), (1, "error"), (4, "running")) == [(1, day(3), 2, None)]
    assert outages_with((5, "empty")) == [(1, day(3), 2, day(5))]
    assert outages_with((2, "ok")) == [(1, day(1), 1, day(2)), (3, day(3), 1, day(5))]
