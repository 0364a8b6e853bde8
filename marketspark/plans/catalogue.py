"""Catalogue jobs and caller SQL over the store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import catalogue as cat
from marketspark.operators import reads
from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.schemas import STORE_TABLES
from marketspark.sources.tables import read_table

# An example of caller SQL: stored bars and factor rows per series and interval,
# with the interval given as a bound parameter.
SERIES_SUMMARY_SQL = """
SELECT p.ticker, p.bar_interval, count(*) AS n_bars, min(p.ts) AS first_ts, max(p.ts) AS last_ts,
       coalesce(max(f.n_factor_rows), 0) AS n_factor_rows
FROM price_volume p
LEFT JOIN (SELECT ticker, bar_interval, count(*) AS n_factor_rows
           FROM factor_values GROUP BY ticker, bar_interval) f
  ON p.ticker = f.ticker AND p.bar_interval = f.bar_interval
WHERE p.bar_interval <> ?
GROUP BY p.ticker, p.bar_interval
"""


def register_builtin_factors(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after adding the missing built-in names (written to a seeded store)."""
    return jobs.register_builtin_factors(Store.scratch(spark, root))


def add_factors(spark: SparkSession, root: str) -> DataFrame:
    """Decisions on the proposed factors; accepted ones join the catalogue."""
    store = Store.scratch(spark, root)
    return jobs.add_factors(store, read_table(spark, root, "factor_proposals"))


def update_factor_sharpe(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue after applying the Sharpe updates by exact name."""
    store = Store.scratch(spark, root)
    return jobs.update_factor_sharpe(store, read_table(spark, root, "sharpe_updates"))


def prune_factors(spark: SparkSession, root: str, min_sharpe: float = 0.0) -> DataFrame:
    """The catalogue rows kept after deleting those with Sharpe below ``min_sharpe``."""
    return jobs.prune_factors(Store.scratch(spark, root), min_sharpe)


def rank_factors(spark: SparkSession, root: str, min_sharpe: float = 0.0) -> DataFrame:
    """Catalogue factors with Sharpe at least ``min_sharpe``, best first."""
    return cat.rank_factors(read_table(spark, root, "factor_master"), min_sharpe)


def list_factors(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` catalogue rows by name."""
    return reads.list_factors(read_table(spark, root, "factor_master"), n)


def sql_query(spark: SparkSession, root: str, query: str = SERIES_SUMMARY_SQL, params=("unknown",)) -> DataFrame:
    """Run parameterised SQL over the five store tables of ``root``."""
    tables = {name: read_table(spark, root, name) for name in STORE_TABLES}
    return reads.sql_query(spark, tables, query, list(params) if params is not None else None)
