"""Quantile and correlation reports against exact computations."""

from __future__ import annotations

import math
from datetime import datetime

import duckdb
import numpy as np
import pandas as pd
from marketspark.plans import factors


def test_correlation_matches_pandas(spark, sf001):
    got = factors.factor_next_return_correlation(spark, sf001).toPandas()
    con = duckdb.connect()
    bars = con.execute(f"SELECT DISTINCT * FROM '{sf001}/price_volume.parquet' WHERE open IS NOT NULL AND "
                       "high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL").df()
    values = con.execute(f"SELECT * FROM '{sf001}/factor_values.parquet' WHERE factor_value IS NOT NULL").df()
    bars = bars.sort_values(["ticker", "bar_interval", "ts"])
    nxt = bars.groupby(["ticker", "bar_interval"]).close.shift(-1)
    bars["next_return"] = (nxt / bars.close.where(bars.close != 0)) - 1
    bars = bars[np.isfinite(bars.next_return)]
    pairs = values.merge(bars[["ts", "ticker", "bar_interval", "next_return"]], on=["ts", "ticker", "bar_interval"])
    want = {}
    for (name, interval), g in pairs.groupby(["factor_name", "bar_interval"]):
        if len(g) < 3:
            continue
        flat = g.factor_value.nunique() == 1 or g.next_return.nunique() == 1
        want[(name, interval)] = (len(g), None if flat else g.factor_value.corr(g.next_return))
    have = {(r.factor_name, r.bar_interval): (r.n, r.pearson) for r in got.itertuples()}
    assert set(have) == set(want)
    for key, (n, r) in want.items():
        assert have[key][0] == n
        if r is None or (isinstance(r, float) and math.isnan(r)):
            assert have[key][1] is None or pd.isna(have[key][1])
        else:
            assert abs(have[key][1] - r) < 1e-9


def test_caller_sql_leaves_the_callers_views_alone(spark, sf0001):
    from marketspark.plans import catalogue

    spark.range(3).createOrReplaceTempView("news_master")
    stories = catalogue.sql_query(spark, sf0001, "SELECT count(*) AS n FROM news_master WHERE news_id <> ?", ["x"])
    assert stories.first().n > 3 == spark.table("news_master").count()
    assert not spark.catalog.tableExists("price_volume")
    spark.catalog.dropTempView("news_master")
