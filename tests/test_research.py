"""Story batches against taking them one by one, and the edges of the research reports."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import pytest
from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.schemas import  NEWS_MASTER, PRICE_VOLUME, STORY_BATCHES
from marketspark.sources.tables import read_table

T = datetime(2026, 1, 5)


def one_by_one(stored: set, batches: dict[int, list]) -> dict[int, tuple]:
    out = {}
    for batch_id in sorted(batches):
        ids = batches[batch_id]
        times = Counter(i for i in ids if i is not None)
        counts = (ids.count(None), sum(n for n in times.values() if n > 1), sum(i in stored for i in ids if i is not None))
        out[batch_id] = (len(ids), not any(counts), *counts)
        if not any(counts):
            stored = stored | set(ids)
    return out


def _batches(spark, batches: dict[int, list]):
    rows = [(k, b, i, T, "", f"text {k}") for k, (b, i) in enumerate((b, i) for b, ids in batches.items() for i in ids)]
    return spark.createDataFrame(rows, STORY_BATCHES)


@pytest.mark.parametrize("batches", [
    # Each batch resends a story of the one before it, so every second one is refused.
    {b: [f"x_{b}", f"x_{b + 1}"] for b in range(7)},
    {1: ["x_a", None], 2: ["x_a", "x_b", "x_b"], 3: ["x_a"], 4: ["x_old", "x_c"], 5: ["x_c", "x_A"], 6: ["x_a", "x_d"], 7: ["x_d"]},
    {},
])
def test_batches_are_taken_in_order(spark, tmp_path, batches):
    store = Store(spark, str(tmp_path / "store"))
    store.append("news_master", spark.createDataFrame([("x_old", T, "", "")], NEWS_MASTER))
    got = {r[0]: tuple(r[1:]) for r in jobs.append_story_batches(store, _batches(spark, batches)).collect()}
    want = one_by_one({"x_old"}, batches)
    assert got == want
    added = [i for b, row in want.items() if row[1] for i in batches[b]]
    assert sorted(r.news_id for r in store.read("news_master").collect()) == sorted(["x_old", *added])


def test_sample_batches_and_a_second_run(spark, tmp_path, sf001):
    batches, stored = read_table(spark, sf001, "story_batches"), read_table(spark, sf001, "news_master")
    ids: dict[int, list] = {}
    for row in batches.collect():
        ids.setdefault(row.batch_id, []).append(row.news_id)
    store = Store(spark, str(tmp_path / "store"), seed=sf001)
    got = {r[0]: tuple(r[1:]) for r in jobs.append_story_batches(store, batches).collect()}
    assert got == one_by_one({r.news_id for r in stored.select("news_id").collect()}, ids)
    n = store.read("news_master").count()
    jobs.append_story_batches(store, batches)
    assert store.read("news_master").count() == n > stored.count()


def _bars(spark, closes: list, interval: str = "1day", ticker: str = "ABC"):
    return spark.createDataFrame(
        [(T + timedelta(days=k), ticker, interval, c, c, c, c, 1) for k, c in enumerate(closes)], PRICE_VOLUME)
