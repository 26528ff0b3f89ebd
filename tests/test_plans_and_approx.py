"""Plan shape, the bucketed pooled window, and the approximate reports."""

from __future__ import annotations

import datetime as dt

from frames import mismatches, spark_rows
from pyspark.sql import Window
from pyspark.sql import functions as F

from bourse import schema
from bourse.operators import indicators, reports
from bourse.plans import jobs, panel
from bourse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_no_single_partition_window_or_python(spark, data_root):
    plan = _plan(panel.silver_from_tables(spark, f"{data_root}/sf0.001"))
    assert "SinglePartition" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Rolling metrics and bands share one shuffle by company.
    assert plan.count("Exchange hashpartitioning(company") == 1


def test_date_range_reaches_the_scan(spark, data_root):
    plan = _plan(jobs.price_history(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "bar_fetches" in line]
    assert scan and "trade_date" in scan[0].split("PushedFilters:")[1]
    assert "ReadSchema" in scan[0]


def test_pooled_bands_equal_one_global_frame(spark, data_root):
    silver = panel.silver_from_tables(spark, f"{data_root}/sf0.001")
    got = indicators.pooled_bollinger(silver, bucket_rows=16)
    frame = Window.orderBy("trade_date", "company").rowsBetween(-9, 0)
    spread = F.stddev_samp("close").over(frame)
    centre = F.avg("close").over(frame).cast(schema.RATIO)
    want = silver.select(
        "company", "trade_date", "close", centre.alias("band_sma"),
        F.coalesce(spread, F.lit(0.0)).alias("band_stddev"),
        F.coalesce(centre + 1.5 * spread, F.lit(0.0)).alias("upper_band"),
        F.coalesce(centre - 1.5 * spread, F.lit(0.0)).alias("lower_band"))
    assert mismatches(spark_rows(got)[1], spark_rows(want)[1], rel=1e-9) == []


def test_approx_daily_tickers_bounds(spark, data_root):
    bars = tables.bar_fetches(spark, f"{data_root}/sf0.01")
    got = {r.trade_date: r.tickers for r in reports.approx_daily_tickers(bars).collect()}
    exact = {r.trade_date: r.n for r in
             bars.groupBy("trade_date").agg(F.countDistinct("ticker").alias("n")).collect()}
    assert got == exact  # every count here is below 100, so exact
    # Made-up wide dates: thousands of distinct symbols per day.
    wide = spark.range(0, 60_000).select(
        F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") % 6).cast("int")).alias("trade_date"),
        F.concat(F.lit("T"), (F.col("id") * 7919 % 59_999).cast("string")).alias("ticker"))
    est = reports.approx_daily_tickers(wide).join(
        wide.groupBy("trade_date").agg(F.countDistinct("ticker").alias("n")), "trade_date")
    for r in est.collect():
        assert abs(r.tickers - r.n) <= 0.05 * r.n


def test_quantiles_are_company_values_within_rank_bounds(spark, data_root):
    silver = panel.silver_from_tables(spark, f"{data_root}/sf0.01")
    q = {r.company: r for r in reports.pct_change_quantiles(silver).collect()}
    values = {}
    for r in silver.where(F.col("daily_pct_change").isNotNull()).select(
            "company", "daily_pct_change").collect():
        values.setdefault(r.company, []).append(r.daily_pct_change)
    assert set(q) == set(values)
    for company, vals in values.items():
        vals.sort()
        n = len(vals)
        assert q[company].n == n
        for name, p in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            v = getattr(q[company], name)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1, (company, name)
