"""Build the bronze table and silver panel from the landed tables.

The plan is one lazy DataFrame: the universe semi-join and any trade-date
range run before the newest-delivery aggregation (both are on its grouping
keys, so they are exact there), then metadata, rolling metrics and bands.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from bourse.operators.current import in_date_range, latest_bars, restrict_to_listed
from bourse.operators.enrich import bronze_from_current
from bourse.operators.indicators import silver_from_bronze
from bourse.sources import tables


def listed_current_bars(bars: DataFrame, universe: DataFrame,
                        start: date | str | None = None,
                        end: date | str | None = None) -> DataFrame:
    """Newest delivery of each listed ticker-day within ``[start, end)``."""
    return latest_bars(restrict_to_listed(in_date_range(bars, start, end), universe))


def bronze(bars: DataFrame, universe: DataFrame, company_info: DataFrame,
           start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Typed, enriched current bars of listed companies: the export content."""
    return bronze_from_current(listed_current_bars(bars, universe, start, end), company_info)


def silver(bars: DataFrame, universe: DataFrame, company_info: DataFrame,
           start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """The 22-column silver panel of listed companies."""
    return silver_from_bronze(bronze(bars, universe, company_info, start, end))


def bronze_from_tables(spark: SparkSession, tables_dir: str,
                       start: date | str | None = None,
                       end: date | str | None = None) -> DataFrame:
    return bronze(tables.bar_fetches(spark, tables_dir), tables.universe(spark, tables_dir),
                  tables.company_info(spark, tables_dir), start, end)


def silver_from_tables(spark: SparkSession, tables_dir: str,
                       start: date | str | None = None,
                       end: date | str | None = None) -> DataFrame:
    return silver(tables.bar_fetches(spark, tables_dir), tables.universe(spark, tables_dir),
                  tables.company_info(spark, tables_dir), start, end)
