"""Listings of the store tables and caller SQL.

The listings are ``orderBy(...).limit(n)``, which Spark plans as a top-k
(``TakeOrderedAndProject``): each task keeps only its best ``n`` rows.
Strings order by their bytes, so upper case sorts before lower case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def top_news_impact(news_impact: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` impact rows by story id, then ticker."""
    return news_impact.orderBy("news_id", "ticker", F.asc_nulls_last("impact")).limit(n)


def latest_news(news_master: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest stored stories."""
    return news_master.orderBy(F.desc("ts"), "news_id").limit(n)


def top_bars(price_volume: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` stored bars by ticker, interval text and newest time."""
    return price_volume.orderBy("ticker", "bar_interval", F.desc("ts"), F.asc_nulls_last("close")).limit(n)


def top_factor_values(factor_values: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` stored factor values by ticker, interval, newest time, name."""
    return factor_values.orderBy("ticker", "bar_interval", F.desc("ts"), "factor_name").limit(n)


def list_factors(factor_master: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` catalogue rows by factor name."""
    return factor_master.orderBy("factor_name").limit(n)


def sql_query(spark: SparkSession, tables: dict[str, DataFrame], query: str, params=None) -> DataFrame:
    """Run ``query`` in Spark SQL with ``tables`` as temporary views.

    ``params`` is a list for ``?`` markers or a dict for ``:name`` markers;
    values are bound by Spark, never pasted into the text.  Spark resolves the
    names at once, so the caller's own views of these names are put back after that.
    """
    own = {name: spark.table(name) for name in tables
           if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
        return spark.sql(query, args=params)
    finally:
        for name in tables:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)
