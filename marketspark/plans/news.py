"""Story jobs: loading, impact curation and story reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import news, reads, research, similarity
from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.sources.tables import read_table


def append_new_news(spark: SparkSession, root: str) -> DataFrame:
    """Decoded stories not yet stored, appended to a seeded store; the rows appended."""
    store = Store.scratch(spark, root)
    return jobs.append_new_news(store, jobs.decoded_stories(read_table(spark, root, "payloads")))


def ingest_news(spark: SparkSession, root: str) -> DataFrame:
    """Decode news responses and append unseen stories; the stories written."""
    store = Store.scratch(spark, root)
    return jobs.ingest_news(store, read_table(spark, root, "payloads"))


def append_news_impact(spark: SparkSession, root: str) -> DataFrame:
    """The impact table after appending the valid submitted rows."""
    store = Store.scratch(spark, root)
    return jobs.append_news_impact(store, read_table(spark, root, "impact_submissions"))


def news_impact_from_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Impacts from the tickers and sentiment labels in news responses, appended to a seeded store; the rows added."""
    return jobs.append_vendor_impacts(Store.scratch(spark, root), read_table(spark, root, "payloads"))


def append_story_batches(spark: SparkSession, root: str) -> DataFrame:
    """The decision on every raw story batch; accepted ones are appended to a seeded store."""
    return jobs.append_story_batches(Store.scratch(spark, root), read_table(spark, root, "story_batches"))


def news_return_study(spark: SparkSession, root: str) -> DataFrame:
    """How prices moved after stories, per vendor and impact, to see whose impacts foretell returns."""
    return research.news_return_study(*[read_table(spark, root, t) for t in ("news_master", "news_impact", "price_volume")])


def daily_news_impact(spark: SparkSession, root: str) -> DataFrame:
    """Net story impact per ticker and story day."""
    return news.daily_news_impact(read_table(spark, root, "news_master"), read_table(spark, root, "news_impact"))


def ticker_news_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and day, stored bars and linked stories: which trading days lack news."""
    return news.ticker_news_coverage(*[read_table(spark, root, t) for t in ("price_volume", "news_master", "news_impact")])


def syndicated_stories(spark: SparkSession, root: str) -> DataFrame:
    """Links shared by several story ids."""
    return news.syndicated_stories(read_table(spark, root, "news_master"))


def near_duplicate_stories(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stored stories whose bodies are nearly the same text."""
    return similarity.near_duplicate_pairs(read_table(spark, root, "news_master"))


def story_threads(spark: SparkSession, root: str) -> DataFrame:
    """Stored and newly appended stories grouped by text, so that news sent again counts once."""
    store = Store.scratch(spark, root)
    jobs.append_story_batches(store, read_table(spark, root, "story_batches"))
    return similarity.story_threads(store.read("news_master"))


def top_news_impact(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` impact rows by story id, then ticker."""
    return reads.top_news_impact(read_table(spark, root, "news_impact"), n)


def latest_news(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` newest stored stories."""
    return reads.latest_news(read_table(spark, root, "news_master"), n)
