"""bourse: daily market-price analytics on Spark.

The package turns landed daily price bars into a typed bronze table, an
enriched silver panel and gold reports (buy-and-hold growth, best days,
market-wide daily averages), and audits the landing itself (duplicates,
revisions, late bars, fetch reconciliation).

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes, pushes down and plans it; only sinks and
the job functions in :mod:`bourse.plans` trigger work.
"""

__all__ = ["functions", "operators", "plans", "schema", "sources", "streaming"]
