"""Readers for the landed tables.

Each table is one Parquet dataset named ``<table>.parquet`` in a tables
folder. Reads are lazy; Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("bar_fetches", "fetch_log", "universe", "company_info", "export_lines")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed table as a DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def bar_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed bars: one row per bar per fetch, repeats and revisions included."""
    return read_table(spark, tables_dir, "bar_fetches")


def fetch_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per fetch attempt with its requested range and outcome."""
    return read_table(spark, tables_dir, "fetch_log")


def universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickers to process, as typed by a person."""
    return read_table(spark, tables_dir, "universe")


def company_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current company snapshot: industry and share count per exact ticker."""
    return read_table(spark, tables_dir, "company_info")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of the per-company CSV export files, one row per line."""
    return read_table(spark, tables_dir, "export_lines")
