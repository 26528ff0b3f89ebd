"""Shuffles and writes carry no more than they need."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bourse import schema
from bourse.operators import landing, signals
from bourse.operators.indicators import silver_from_bronze
from bourse.plans import jobs, panel

AT = dt.datetime(2024, 1, 9, tzinfo=dt.timezone.utc)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def landed(spark, folder: str, *tickers: str) -> str:
    """Tables with two valid bars and one without volume per ticker, all of them listed."""
    bars = [(t, dt.date(2024, 1, d), 1.0, 2.0, 1.0, 1.5, 1.5, None if d == 4 else d, i, AT)
            for i, t in enumerate(tickers) for d in (2, 3, 4)]
    spark.createDataFrame(bars, schema.BAR_FETCHES_SCHEMA).write.parquet(f"{folder}/bar_fetches.parquet")
    spark.createDataFrame([], schema.FETCH_LOG_SCHEMA).write.parquet(f"{folder}/fetch_log.parquet")
    spark.createDataFrame([(t,) for t in tickers], "ticker string").write.parquet(f"{folder}/universe.parquet")
    spark.createDataFrame([(tickers[0], 'Oil, "gas"', 10)], "ticker string, industry string, shares_outstanding long").write.parquet(
        f"{folder}/company_info.parquet")
    return folder


def test_bars_are_shuffled_by_company_as_landed(spark, scratch):
    plan = plan_of(panel.bronze_from_tables(spark, landed(spark, scratch, "A.BO")))
    above, below = plan.split("Exchange hashpartitioning(company")
    assert "market_cap" in above and "market_cap" not in below


def test_silver_metrics_are_not_shuffled(spark):
    bronze = spark.createDataFrame([], schema.BRONZE_SCHEMA)
    above, below = plan_of(silver_from_bronze(bronze)).split("Exchange hashpartitioning(company")
    assert "volatility_pct" in above and "volatility_pct" not in below


def test_runs_are_found_with_one_sort(spark):
    plan = plan_of(signals.price_runs(spark.createDataFrame([], schema.SILVER_SCHEMA)))
    assert "SortAggregate" not in plan and plan.count("Sort [") == 1


def test_exports_are_compared_by_hashes(spark):
    rows = spark.createDataFrame([], schema.BRONZE_SCHEMA)
    plan = plan_of(landing.stale_exports(spark.createDataFrame([], "ticker string"), rows, rows))
    assert "xxhash64" in plan and "struct" not in plan


def test_validated_bars_are_written_apart_without_a_sort(spark, scratch, monkeypatch):
    dealt, write = [], jobs.write_parquet
    monkeypatch.setattr(jobs, "write_parquet", lambda df, path, by=None: (dealt.append(by), write(df, path, by)))
    found = jobs.bar_validation(spark, landed(spark, scratch, "A.BO"), f"{scratch}/out")
    assert [tuple(r) for r in found.collect()] == [(0, "A.BO", dt.date(2024, 1, 4), "missing_volume")]
    assert dealt == [None, None]
    outcomes = spark.read.parquet(f"{scratch}/out/checked_bars").groupBy("outcome").agg(F.count("*")).collect()
    assert {tuple(r) for r in outcomes} == {("valid", 2), ("quarantined", 1)}
