"""Refreshes that go on from stored state, loads that read one month, and stores from before bars had an interval."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.schemas import PRICE_VOLUME
from tests.test_plans import plan_text


@pytest.fixture(scope="module")
def history(spark):
    """Three busy days of one series a month apart, a short series and one of daily bars; all prices are made up."""
    rng = random.Random(3)
    times = [(datetime(2026, m, d, 9, 30) + timedelta(minutes=i), "AAA", "1min") for m, d in ((1, 30), (2, 2), (3, 3)) for i in range(390)]
    times += [(datetime(2026, 3, 2, 10, i), "NEW", "1min") for i in range(20)]
    times += [(datetime(2025, 12, 1) + timedelta(days=i), "AAA", "1day") for i in range(93)]
    rows, price = [], 50.0
    for key in times:
        price += rng.uniform(-1, 1)
        rows.append((*key, price, price + rng.random(), price - rng.random(), price + rng.uniform(-0.5, 0.5), rng.randrange(1000)))
    return spark.createDataFrame(rows, PRICE_VOLUME).persist()


def factors(rows) -> dict:
    return {tuple(r)[:4]: r.factor_value for r in rows.collect()}


def same(got: dict, want: dict) -> bool:
    return got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-9, abs_tol=1e-9) for k in want)


def test_a_new_day_and_a_late_bar_go_on_from_the_state_before(spark, tmp_path, history):
    whole = Store(spark, str(tmp_path / "whole"))
    whole.append("price_volume", history)
    want = factors(jobs.refresh_factors(whole))

    store = Store(spark, str(tmp_path / "store"))
    late = F.col("ts") == "2026-02-02 12:00:00"
    last_day = (F.to_date("ts") == "2026-03-03") & (F.col("bar_interval") == "1min")
    store.append("price_volume", history.where(~late & ~last_day))
    jobs.refresh_factors(store)
    old = {p: p.stat().st_mtime_ns for p in (tmp_path / "store" / "factor_values").rglob("*.parquet")}

    day = jobs.append_new_bars(store, history.where(last_day).withColumns({"seq": F.lit(1), "pos": F.lit(1)}))
    computed = factors(jobs.refresh_factors(store, changes=day))
    assert {k[0].date() for k in computed} == {datetime(2026, 3, 3).date()} and {k[1:3] for k in computed} == {("AAA", "1min")}
    changed = {p for p, time in old.items() if not p.exists() or p.stat().st_mtime_ns != time}
    assert changed and all("of_interval=1min/month=2026-03" in str(p) for p in changed)

    added = jobs.append_new_bars(store, history.where(late).withColumns({"seq": F.lit(2), "pos": F.lit(1)}))
    assert min(k[0] for k in factors(jobs.refresh_factors(store, changes=added))).date() == datetime(2026, 2, 2).date()
    assert same(factors(store.read("factor_values")), want)
    states = {(r.ticker, r.bar_interval, r.day): r.n_bars for r in store.read("factor_state").collect()}
    assert states == {(r.ticker, r.bar_interval, r.day): r.n_bars for r in whole.read("factor_state").collect()}


def test_a_one_day_load_reads_one_month(spark, tmp_path, history):
    store = Store(spark, str(tmp_path / "store"))
    store.append("price_volume", history)
    day = history.where("to_date(ts) = '2026-03-03' and bar_interval = '1min'")
    read = store.read("price_volume", store.near("price_volume", day))
    assert read.count() == 410
    filters = re.search(r"PartitionFilters: (.*)", plan_text(read)).group(1)
    assert "month" in filters and "of_interval" in filters
    assert jobs.unseen_bars(store, day.unionByName(day.withColumn("ticker", F.lit("aaa")))).count() == 390


def test_an_older_store_is_read_under_unknown_by_every_job(spark, tmp_path, history):
    old = history.where("bar_interval = '1day'").drop("bar_interval")
    old.write.parquet(f"{tmp_path}/seed/price_volume.parquet")
    store = Store(spark, str(tmp_path / "store"), seed=str(tmp_path / "seed"))
    assert {r.bar_interval for r in store.read("price_volume").collect()} == {"unknown"}
    computed = jobs.refresh_factors(store)
    assert {r.bar_interval for r in computed.collect()} == {"unknown"} and computed.where("factor_name = 'sma_50'").count() == 44
    tables = {r.table_name: r.n_rows for r in jobs.ensure_tables(store).collect()}
    assert tables["price_volume"] == 93 and tables["news_master"] == 0
    assert store.read("price_volume").where("bar_interval = 'unknown'").count() == 93
    assert all("of_interval=unknown" in f for f in store.read("price_volume").inputFiles())  # now written in its current form
    jobs.ensure_tables(store)
    assert store.table_dir("price_volume").endswith("00001")  # and left alone from then on


def test_more_bars_are_written_by_more_tasks(spark, tmp_path, monkeypatch):
    """One day of many tickers isn't left to one task, whose memory would grow with the table."""
    monkeypatch.setattr(jobs, "BARS_PER_TASK", 50, raising=False)
    rows = [(datetime(2026, 1, 2, 10, i), f"T{t}", "1min", 1.0, 2.0, 0.5, 1.5, 10) for t in range(40) for i in range(10)]
    store = Store(spark, str(tmp_path / "store"))
    store.append("price_volume", spark.createDataFrame(rows, PRICE_VOLUME))
    jobs.refresh_factors(store)
    files = store.own_rows("factor_values").groupBy(F.input_file_name()).agg(F.count_distinct("ticker").alias("n")).collect()
    assert len(files) >= 3 and sum(f.n for f in files) == 40


def test_tasks_write_factors_of_equally_many_bars(spark, tmp_path, monkeypatch):
    """Days of different size are cut into equal stretches, so that no task's memory grows with the table."""
    monkeypatch.setattr(jobs, "BARS_PER_TASK", 100)
    rows = [(datetime(2026, 1, day, 10, i), f"T{t}", "1min", 1.0, 2.0, 0.5, 1.5, 10)
            for day in range(1, 29) for t in range(100 if day == 9 else 10) for i in range(10)]
    store = Store(spark, str(tmp_path / "store"))
    store.append("price_volume", spark.createDataFrame(rows, PRICE_VOLUME))
    jobs.refresh_factors(store)
    bars = store.own_rows("factor_values").where("factor_name = 'hl_spread_pct'").groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in bars) == len(rows) and max(f["count"] for f in bars) <= 200
