"""Story reports and the near-duplicate search against exhaustive pair checks."""

from __future__ import annotations

import itertools
import random
from datetime import datetime

from marketspark.operators.news import daily_news_impact, syndicated_stories
from marketspark.operators.similarity import bucket_pairs, near_duplicate_pairs
from marketspark.schemas import NEWS_IMPACT, NEWS_MASTER

WORDS = ("shares orders revenue guidance margin plan board sector demand supply chain growth outlook "
         "capital debt filing pricing market volume review quarter segment contracts region").split()


def packed(url, body):
    return f"Provider: Finnhub\nTitle: t\nSource: s\nURL: {url}\n\n{body}"


def shingles(body):
    w = " ".join(body.lower().split()).split(" ")
    return {" ".join(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else None


def test_near_duplicates_match_exhaustive_search(spark):
    rng = random.Random(5)
    docs = []
    for i in range(40):
        base = [rng.choice(WORDS) for _ in range(rng.randint(30, 120))]
        docs.append((f"id{i:03d}", base))
        for j in range(rng.randint(0, 3)):  # near copies: a few words changed or added
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            if j == 2:
                copy = copy + ["tail"]
            docs.append((f"id{i:03d}c{j}", copy))
    docs.append(("short", ["only", "four", "words", "here"]))
    docs.append(("dupA", docs[0][1]))  # an exact copy under another id
    rows = [(nid, datetime(2026, 1, 2), "", packed("u", "  ".join(w).upper())) for nid, w in docs]
    df = spark.createDataFrame(rows, NEWS_MASTER)
    got = {(r.news_id_a, r.news_id_b): r.jaccard for r in near_duplicate_pairs(df).collect()}
    sets = {nid: shingles(" ".join(w)) for nid, w in docs}
    want = {}
    for a, b in itertools.combinations(sorted(k for k, v in sets.items() if v), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert want, "the test input should hold near copies"
    assert set(got) <= set(want)
    assert len(got) >= 0.95 * len(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in got)


def test_large_buckets_give_every_pair_once(spark):
    rows = [(f"id{k:02d}", 0, 7) for k in range(20)] + [("id00", 1, 9), ("id01", 1, 9), ("id02", 1, 8)]
    got = [tuple(r) for r in bucket_pairs(spark.createDataFrame(rows, "rep string, band int, key bigint"), block=3).collect()]
    assert sorted(got) == list(itertools.combinations([f"id{k:02d}" for k in range(20)], 2))


def test_daily_impact_and_syndication(spark):
    stories = spark.createDataFrame([
        ("n1", datetime(2026, 1, 2, 9), "", packed("https://x/a", "b")),
        ("n2", datetime(2026, 1, 2, 15), "", packed("https://x/a ", "b")),
        ("n3", datetime(2026, 1, 3, 9), "", packed("", "b")),
    ], NEWS_MASTER)
    impacts = spark.createDataFrame([("n1", "abc", 1), ("n1", "ABC ", 1), ("n2", "abc", -1), ("n2", "abc", 1),
                                     ("n3", "abc", None), ("gone", "abc", 1)], NEWS_IMPACT)
    got = {(r.ticker, str(r.day)): (r.n_stories, r.net_impact, r.n_bullish, r.n_bearish)
           for r in daily_news_impact(stories, impacts).collect()}
    assert got == {("ABC", "2026-01-02"): (2, 1, 2, 1), ("ABC", "2026-01-03"): (1, 0, 0, 0)}
    links = [(r.url, r.n, list(r.news_ids)) for r in syndicated_stories(stories).collect()]
    assert links == [("https://x/a", 2, ["n1", "n2"])]
