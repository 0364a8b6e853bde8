"""Threads of stories that re-send a text, connected components, and impacts that vendors send."""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import combinations

from marketspark.operators.graph import connected_components
from marketspark.operators.similarity import story_threads
from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.schemas import NEWS_IMPACT, NEWS_MASTER, PAYLOADS
from marketspark.sources.tables import read_table

T = datetime(2026, 1, 5)


def test_components_with_hubs(spark):
    star = [(0, k) for k in range(1, 400)] + [(5000, k) for k in range(1000, 1300)]  # the smallest and the largest as centre
    chain = [(k, k + 1) for k in range(6000, 6040)]
    edges = [*star, *chain, (399, 2000), (1, 1), (7, None)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    want = {k: 0 for k in [*range(400), 2000]} | {k: 1000 for k in [*range(1000, 1300), 5000]} | {k: 6000 for k in range(6000, 6041)}
    assert got == want


def test_threads_connect_through_others(spark):
    words = [f"w{k}" for k in range(60)]

    def text(first: int, last: int) -> str:  # 5 words changed at one end leave a similarity of 0.84, at both ends 0.70
        return "Provider: x\n\n" + "  ".join([*["new"] * first, *words[first:60 - last], *["new"] * last])

    stories = [("v_b", 3, text(0, 0)), ("v_a", 3, text(0, 0).upper()), ("v_c", 2, text(5, 0)), ("v_d", 1, text(5, 5)), ("v_e", 1, text(20, 20)),
               ("v_f", 1, "Provider: x\n\nfour words are few"), ("v_g", 1, "Provider: x\n\nfour words are few"), ("v_h", 1, None)]
    frame = spark.createDataFrame([(i, T + timedelta(days=d), "", t) for i, d, t in stories], NEWS_MASTER)
    got = {r.news_id: (r.thread_id, r.n_stories) for r in story_threads(frame).collect()}
    assert got == {**{i: ("v_d", 4) for i in ("v_a", "v_b", "v_c", "v_d")}, **{i: (i, 1) for i in ("v_e", "v_f", "v_g", "v_h")}}


def test_sample_threads_equal_all_pairs(spark, sf001):
    stories = Store.scratch(spark, sf001)
    jobs.append_story_batches(stories, read_table(spark, sf001, "story_batches"))
    rows = stories.read("news_master").collect()
    shingles = {}
    for r in rows:
        words = (r.full_text or "").partition("\n\n")[2].lower().split()
        shingles[r.news_id] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    thread = {r.news_id: {r.news_id} for r in rows}
    for a, b in combinations(shingles, 2):
        common = len(shingles[a] & shingles[b])
        if common and common >= 0.8 * len(shingles[a] | shingles[b]) and thread[a] is not thread[b]:
            thread[a] |= thread[b]
            for story in thread[b]:
                thread[story] = thread[a]
    at = {r.news_id: (r.ts, r.news_id) for r in rows}
    want = {i: (min(at[x] for x in members)[1], len(members)) for i, members in thread.items()}
    got = {r.news_id: (r.thread_id, r.n_stories) for r in story_threads(stories.read("news_master")).collect()}
    assert got == want and max(n for _, n in want.values()) > 1


def test_vendor_impacts_are_added_once(spark, tmp_path):
    def feed(seq: int, ticker: str, *labels, **more):
        items = [{"title": "t", "url": "u", "time_published": "20260105T093000", "summary": "s", "overall_sentiment_label": label,
                  **more} for label in labels]
        return (seq, seq, "news", "alpha_vantage", ticker, None, T, T, 50, T, 200, json.dumps({"feed": items}))

    payloads = spark.createDataFrame([
        feed(1, " abc", "Bullish", " somewhat-BEARISH\n", None),
        feed(2, "ABC", "unheard of", ticker_sentiment=[{"ticker": "old"}, {"ticker": "xyz "}, {"score": 1}], related="q, ,R",
             entities=[{"symbol": "E"}]),
    ], PAYLOADS)
    store = Store(spark, str(tmp_path / "store"))
    found = {r.news_id for r in jobs.decoded_stories(payloads).collect()}
    (story,) = found
    store.append("news_impact", spark.createDataFrame([(story, "Old ", None)], NEWS_IMPACT))
    got = {tuple(r) for r in jobs.append_vendor_impacts(store, payloads).collect()}
    assert got == {(story, "ABC", -1), *[(story, t, None) for t in ("XYZ", "Q", "R", "E")]}
    assert jobs.append_vendor_impacts(store, payloads).isEmpty() and store.read("news_impact").count() == 6
