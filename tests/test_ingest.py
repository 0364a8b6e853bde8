"""End-to-end bar and story ingest on small built inputs."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.schemas import PAYLOADS, PRICE_VOLUME, REQUESTS

NOW = datetime(2026, 1, 9, 12, 0)


def test_no_rows_at_all(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    report = jobs.ingest_bars(store, spark.createDataFrame([], REQUESTS), spark.createDataFrame([], PAYLOADS))
    assert report.count() == 0
    assert report.columns == ["ticker", "bar_interval", "request_id", "status", "derived", "inserted", "factor_rows"]
    assert store.read("price_volume").count() == 0
    assert jobs.ingest_news(store, spark.createDataFrame([], PAYLOADS)).count() == 0


def test_requests_are_served_from_store_first(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    day = datetime(2026, 1, 6, 9, 30)
    stored = [(day + timedelta(minutes=i), "ABC", "1min", 10.0 + i, 11.0 + i, 9.0 + i, 10.5 + i, 100)
              for i in range(30) if not 10 <= i < 20]
    store.append("price_volume", spark.createDataFrame(stored, PRICE_VOLUME))
    requests = spark.createDataFrame([
        (1, "price", "polygon", "abc", "1min", "2026-01-06 09:25", "2026-01-06 09:59", None, NOW),
        (2, "price", "polygon", "ABC", "1day", "2026-01-06", "2026-01-06", None, NOW),
    ], REQUESTS)
    # An invented vendor response: bars before the stored ones, inside the hole, and after the window.
    times = [day - timedelta(minutes=3), day + timedelta(minutes=12), day + timedelta(minutes=40)]
    body = {"results": [{"t": int((t - datetime(1970, 1, 1)).total_seconds() * 1000), "o": 1, "h": 2, "l": 0.5,
                         "c": 1.5, "v": 7} for t in times]}
    payloads = spark.createDataFrame([(1, 1, "price", "polygon", "ABC", "1min", datetime(2026, 1, 6),
                                       datetime(2026, 1, 6, 23, 59), None, NOW, 200, json.dumps(body))], PAYLOADS)
    report = {r.request_id: r for r in jobs.ingest_bars(store, requests, payloads).collect()}
    bars = store.read("price_volume")
    minutes = sorted(r.ts for r in bars.where("bar_interval = '1min'").collect())
    assert day - timedelta(minutes=3) in minutes          # head gap filled
    assert day + timedelta(minutes=12) not in minutes     # interior hole is not a gap
    assert day + timedelta(minutes=40) not in minutes     # outside the request window
    daily = bars.where("bar_interval = '1day'").collect()
    assert len(daily) == 1 and daily[0].ts == datetime(2026, 1, 6) and daily[0].open == 1.0
    assert report[2].derived == 1 and report[1].inserted == 1
    assert store.read("factor_values").where("ticker = 'ABC' AND bar_interval = '1min'").count() > 0
    assert store.read("factor_master").where("factor_name = 'macd'").count() == 1
