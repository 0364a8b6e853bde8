"""Stories: normalisation, loading without duplicates, and story reports.

Decoded news items carry ``news_id``, ``ts`` and ``full_text`` (see
:mod:`marketspark.sources.payloads`).  A stored story has no ticker; the
impact table links stories to tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import trimmed
from marketspark.schemas import NEWS_MASTER

STORY_COLUMNS = [f.name for f in NEWS_MASTER.fields]


def _stories(items: DataFrame) -> DataFrame:
    return items.where(F.col("news_id").isNotNull() & F.col("ts").isNotNull()).select(
        "news_id", "ts", F.lit("").alias("summary"), F.coalesce(F.col("full_text"), F.lit("")).alias("full_text"),
        "seq", "pos")


ARRIVAL = ("seq", "pos")
# Across responses the latest arrival; inside one response the latest story time.
RESPONSE_THEN_TIME = ("seq", "ts", "pos")


def pick_stories(items: DataFrame, order=ARRIVAL) -> DataFrame:
    """One story per id: the item greatest in ``order`` (a partial aggregate)."""
    winner = F.max_by(F.struct("ts", "summary", "full_text"), F.struct(*order)).alias("w")
    return _stories(items).groupBy("news_id").agg(winner).select(
        "news_id", "w.ts", "w.summary", "w.full_text")


def normalize_news(items: DataFrame) -> DataFrame:
    """One story per id, the one with the latest time (ties to the latest arrival)."""
    return pick_stories(items, ("ts", "seq", "pos"))


def new_stories(stored: DataFrame, items: DataFrame, order=ARRIVAL) -> DataFrame:
    """Stories of a batch whose id is not stored yet; inside the batch the latest arrival wins."""
    return pick_stories(items, order).join(stored.select("news_id"), "news_id", "left_anti").select(*STORY_COLUMNS)


def story_body(full_text) -> F.Column:
    """The body of a packed story: the text after its first blank line."""
    return F.regexp_extract(full_text, r"(?s)^.*?\n\n(.*)$", 1)


def story_url(full_text) -> F.Column:
    """The link on the story's first ``URL: `` line, trimmed; NULL when empty."""
    url = F.regexp_replace(F.regexp_extract(full_text, r"(?m)^URL: (.*)$", 1), r"^\s+|\s+$", "")
    return F.when(url != "", url)


def daily_news_impact(news_master: DataFrame, news_impact: DataFrame) -> DataFrame:
    """Net impact per (ticker, story day).

    Impact rows join stored stories on id (unknown ids drop out), tickers
    are upper-cased and trimmed, and identical (story, ticker, impact) rows
    count once.  Grouping by day spreads a busy ticker over its days.
    """
    impacts = news_impact.select("news_id", F.upper(F.trim("ticker")).alias("ticker"), "impact").distinct()
    days = news_master.select("news_id", F.to_date("ts").alias("day"))
    joined = impacts.join(days, "news_id")
    return joined.groupBy("ticker", "day").agg(
        F.count_distinct("news_id").alias("n_stories"),
        F.coalesce(F.sum("impact"), F.lit(0)).cast("bigint").alias("net_impact"),
        F.count(F.when(F.col("impact") == 1, 1)).alias("n_bullish"),
        F.count(F.when(F.col("impact") == -1, 1)).alias("n_bearish"),
    )


def syndicated_stories(news_master: DataFrame) -> DataFrame:
    """Links held by at least two story ids: the count and the sorted ids."""
    links = news_master.select(story_url(F.col("full_text")).alias("url"), "news_id").where(
        F.col("url").isNotNull()).distinct()
    grouped = links.groupBy("url").agg(F.count(F.lit(1)).alias("n"), F.collect_list("news_id").alias("ids"))
    return grouped.where(F.col("n") >= 2).select("url", "n", F.array_sort("ids").alias("news_ids"))


def ticker_news_coverage(price_volume: DataFrame, news_master: DataFrame, news_impact: DataFrame) -> DataFrame:
    """Per ticker and day the distinct bars and the stored stories that name the ticker.

    Tickers are trimmed and upper-cased.  Weekly bars are left out: their label is no trading day.
    """
    ticker = F.upper(F.trim("ticker")).alias("ticker")
    bars = price_volume.where(F.col("bar_interval") != "1week").select(
        ticker, F.to_date("ts").alias("day"), "bar_interval", "ts").distinct().groupBy("ticker", "day").agg(
        F.count("*").alias("n_bars"))
    stories = news_impact.select(ticker, "news_id").distinct().join(
        news_master.select("news_id", F.to_date("ts").alias("day")).distinct(), "news_id").groupBy("ticker", "day").agg(
        F.count_distinct("news_id").alias("n_stories"))
    return bars.join(stories, ["ticker", "day"], "full").select(
        "ticker", "day", *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_bars", "n_stories")])


def new_impacts(news_impact: DataFrame, found: DataFrame) -> DataFrame:
    """``found`` impacts (``seq, pos, news_id, ticker, impact``) of stories and tickers not stored yet, one row per pair.

    The latest arrival that has an impact counts.  A stored pair stays as it is, even without an impact.
    """
    stored = news_impact.select("news_id", F.upper(trimmed(F.col("ticker"))).alias("ticker"))
    arrival = F.when(F.col("impact").isNotNull(), F.struct("seq", "pos"))
    return found.groupBy("news_id", "ticker").agg(F.max_by("impact", arrival).alias("impact")).join(
        stored, ["news_id", "ticker"], "left_anti").select("news_id", "ticker", "impact")
