"""Older stores: what a refresh skips and keeps, and what a migration appends.  All prices are made up."""

from __future__ import annotations

from datetime import datetime, timedelta

from marketspark.operators.factors import factor_rows
from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.schemas import PRICE_VOLUME

DAY = datetime(2026, 1, 5)


def old_store(spark, folder) -> str:
    bars = [(DAY + timedelta(days=i), "AAA", 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, 10) for i in range(30)]
    bars += [bars[3], (*bars[7][:5], 99.0, 10), (DAY, "BBB", None, 1.0, 1.0, 1.0, 1)]  # a copy, a contradiction, no price
    values = [(DAY, "AAA", "sma_5", 7.0), (DAY, "AAA", "own", None), (DAY, "AAA", "own", None), (DAY, "BBB", "sma_5", 7.0)]
    spark.createDataFrame(bars, "ts timestamp_ntz, ticker string, open double, high double, low double, close double, volume bigint"
                          ).write.parquet(f"{folder}/old_price_volume.parquet")
    spark.createDataFrame(values, "ts timestamp_ntz, ticker string, factor_name string, factor_value double"
                          ).write.parquet(f"{folder}/old_factor_values.parquet")
    return str(folder)


def test_an_older_store_is_refreshed_as_it_lies(spark, tmp_path):
    names = {"price_volume": "old_price_volume", "factor_values": "old_factor_values"}
    store = Store(spark, str(tmp_path / "store"), old_store(spark, tmp_path / "old"), names)
    got = jobs.refresh_unambiguous_factors(store).collect()
    assert [(r.ts, r.ticker, r.n) for r in store.read("skipped_bars").collect()] == [(DAY + timedelta(days=7), "AAA", 2)]
    left = [(DAY + timedelta(days=i), "AAA", "unknown", 1.0 + i, 2.0 + i, 0.5 + i, 1.5 + i, 10) for i in range(30) if i != 7]
    want = [tuple(r) for r in factor_rows(spark.createDataFrame(left, PRICE_VOLUME)).collect()]
    want += [(DAY, "AAA", "unknown", "own", None)] * 2 + [(DAY, "BBB", "unknown", "sma_5", 7.0)]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert sorted(map(repr, jobs.refresh_unambiguous_factors(store).collect())) == sorted(map(repr, got))


def test_a_second_migration_or_repair_changes_nothing(spark, sf0001):
    from marketspark.sources.tables import read_table

    store = Store.scratch(spark, sf0001)
    old = [read_table(spark, sf0001, name) for name in ("old_price_volume", "old_factor_values")]
    before = store.read("price_volume").count(), store.read("factor_values").count()
    appended = jobs.migrate_old_store(store, *old).where("outcome = 'appended'").count()
    after = store.read("price_volume").count(), store.read("factor_values").count()
    assert appended and after[0] == before[0] + appended and after[1] > before[1]
    assert jobs.migrate_old_store(store, *old).where("outcome = 'appended'").count() == 0
    assert (store.read("price_volume").count(), store.read("factor_values").count()) == after

    landing = read_table(spark, sf0001, "bar_landing")
    bars = sorted(map(tuple, jobs.repair_stored_bars(store, landing).drop("source").collect()))
    assert store.read("skipped_bars").count() > 0
    assert sorted(map(tuple, jobs.repair_stored_bars(store, landing).drop("source").collect())) == bars
