"""The silver job's counts of repaired rows, taken while it writes."""

from __future__ import annotations

from bourse.plans import jobs


def test_counts_taken_while_writing_equal_those_of_a_second_look(spark, data_root, scratch):
    tables_dir = f"{data_root}/sf0.01"
    silver = jobs.silver_panel(spark, tables_dir, scratch)
    counted = spark.read.parquet(f"{scratch}/negative_count").first()
    assert (counted.before, counted.after) == tuple(jobs.negative_count(spark, tables_dir).first())
    assert counted.before > 0 and silver.where("adj_close < 0").count() == counted.after == 0
