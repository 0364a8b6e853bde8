"""Catalogue curation, the store's commits, and loading without duplicates."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.schemas import BAR_LANDING, FACTOR_MASTER, NEWS_IMPACT
from tests.fixtures import minute_bars

T = datetime(2026, 1, 1)


def master(spark):
    return spark.createDataFrame([("a", "f", T, None), ("b", "f", T, 0.0), ("c", "f", T, -0.1),
                                  ("B", "f", T, 1.5)], FACTOR_MASTER)


def test_loading_twice_adds_nothing(spark, tmp_path):
    rows = [(1, 0, 1, "polygon", "abc", "1min", "2026-01-02 09:30:00", "1", "2", "0.5", "1.5", "10", T),
            (2, 0, 1, "polygon", "ABC", "1min", "2026-01-02 09:30:00", "1", "2", "0.5", "1.7", "10", T),
            (2, 1, 1, "polygon", "ABC", "1min", "2026-01-02 09:31:00", "1", "2", "0.5", "x", "10", T)]
    landing = spark.createDataFrame(rows, BAR_LANDING)
    store = Store(spark, str(tmp_path / "store"))
    first = jobs.load_landed_bars(store, landing, slices=3)
    assert first.count == 1 and [r.close for r in first.appended.collect()] == [1.7]
    again = jobs.load_landed_bars(store, landing, run_id="second")
    assert again.count == 0 and store.read("price_volume").count() == 1
    assert [(r.pos, r.reason) for r in store.read("bar_quarantine").collect()] == [(1, "bad_close")]


def test_refresh_keeps_custom_factors_and_other_series(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.append("price_volume", minute_bars(spark, 30, "AAA").unionByName(minute_bars(spark, 30, "BBB")))
    custom = minute_bars(spark, 30, "AAA").select("ts", "ticker", "bar_interval", F.lit("my_factor").alias(
        "factor_name"), F.lit(1.0).alias("factor_value"))
    stale = minute_bars(spark, 30, "CCC").select("ts", "ticker", "bar_interval", F.lit("sma_5").alias(
        "factor_name"), F.lit(7.0).alias("factor_value"))
    store.append("factor_values", custom.unionByName(stale))
    jobs.refresh_factors(store, spark.createDataFrame([("AAA", "1min")], "ticker string, bar_interval string"))
    table = store.read("factor_values")
    assert table.where("factor_name = 'my_factor'").count() == 30
    assert table.where("ticker = 'CCC'").count() == 30
    assert table.where("ticker = 'BBB'").count() == 0
    assert table.where("ticker = 'AAA' AND factor_name = 'sma_5'").count() == 26


def _files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_named_batch_is_added_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    batch = spark.createDataFrame([("n1", "A", 1), ("n1", "A", 1), ("n2", "A", 5)], NEWS_IMPACT)
    for _ in range(2):
        assert jobs.append_news_impact(store, batch, "2026-01-02").count() == 2
    assert store.read("impact_rejects").count() == 1
    assert jobs.append_news_impact(store, batch).count() == 4


def test_raw_appends_keep_the_tables_rules(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    jobs.append_rows(store, "factor_master", master(spark), "first")
    assert jobs.append_rows(store, "factor_master", master(spark), "first").count() == 4
    for names in (["a"], ["new", "new"], [None]):
        rows = spark.createDataFrame([(n, "f", T, None) for n in names], FACTOR_MASTER)
        with pytest.raises(ValueError, match="factor_master refuses"):
            jobs.append_rows(store, "factor_master", rows)
    with pytest.raises(ValueError, match="news_impact refuses 2"):
        jobs.append_rows(store, "news_impact", spark.createDataFrame([("n", "A", 2)], NEWS_IMPACT))
    assert store.read("factor_master").count() == 4 and store.read("news_impact").count() == 0


def test_a_resumed_load_reports_the_whole_run(spark, tmp_path):
    rows = [(1, i, 1, "polygon", "ABC", "1min", f"2026-01-02 09:{i:02d}:00", "1", "2", "0.5", "1.5", "10", T)
            for i in range(20)]
    landing = spark.createDataFrame(rows, BAR_LANDING)
    store = Store(spark, str(tmp_path / "store"))

    def stop(slice_number):
        raise InterruptedError

    for _ in range(2):  # every run gets one slice further
        with pytest.raises(InterruptedError):
            jobs.load_landed_bars(store, landing, slices=3, run_id="r", on_slice=stop)
    result = jobs.load_landed_bars(store, landing, slices=3, run_id="r")
    assert result.count == result.appended.count() == store.read("price_volume").count() == 20
    assert store.read("load_progress").agg(F.sum("appended")).first()[0] == 20
