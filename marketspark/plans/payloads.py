"""Jobs over raw vendor responses: triage, decoding and story building."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import quality
from marketspark.sources import payloads as vendor
from marketspark.plans.store import Store
from marketspark.sources.tables import read_table


def triage_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Each response labelled ok, empty or error, with the message."""
    return vendor.triage_payloads(read_table(spark, root, "payloads"))


def payload_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per vendor, kind, arrival day and triage status."""
    return quality.payload_error_summary(read_table(spark, root, "payloads"))


def decode_payload_bars(spark: SparkSession, root: str) -> DataFrame:
    """One raw bar row per bar of every ok price response, values as text.

    The ok responses that give no rows are written to ``empty_payloads`` in
    a store seeded from ``root``.
    """
    payloads = read_table(spark, root, "payloads")
    store = Store.scratch(spark, root)
    decoded = store.replace("decoded_bars", vendor.decode_payload_bars(payloads, keep_empty=True, carry=("request_id",)))
    store.replace("empty_payloads", decoded.where(F.col("pos").isNull()))
    return decoded.where(F.col("pos").isNotNull()).select(*vendor.RAW_BAR_COLUMNS)


def empty_price_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Ok price responses that decode to no rows."""
    return vendor.payloads_without_rows(read_table(spark, root, "payloads"))


def _ok(spark: SparkSession, root: str, kind: str, provider: str) -> DataFrame:
    return vendor.ok_payloads(read_table(spark, root, "payloads"), kind).where(F.col("provider") == provider)


def decode_alpha_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of ok Alpha Vantage price responses: the interval's series map."""
    return vendor.decode_bars(_ok(spark, root, "price", "alpha_vantage"))


def decode_twelve_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of ok Twelve Data price responses: ``values[]``."""
    return vendor.decode_bars(_ok(spark, root, "price", "twelve_data"))


def decode_finnhub_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of ok Finnhub price responses: parallel arrays zipped to the shortest."""
    return vendor.decode_bars(_ok(spark, root, "price", "finnhub"))


def decode_polygon_bars(spark: SparkSession, root: str) -> DataFrame:
    """Bars of ok Polygon price responses: ``results[]``."""
    return vendor.decode_bars(_ok(spark, root, "price", "polygon"))


def decode_alpha_news(spark: SparkSession, root: str) -> DataFrame:
    """Items of ok Alpha Vantage news responses: ``feed[]``."""
    return vendor.decode_news(_ok(spark, root, "news", "alpha_vantage"))


def decode_finnhub_news(spark: SparkSession, root: str) -> DataFrame:
    """Items of ok Finnhub news responses: the first ``max_items`` of the list."""
    return vendor.decode_news(_ok(spark, root, "news", "finnhub"))


def decode_marketaux_news(spark: SparkSession, root: str) -> DataFrame:
    """Items of ok Marketaux news responses: ``data[]``."""
    return vendor.decode_news(_ok(spark, root, "news", "marketaux"))


def decode_newsapi_news(spark: SparkSession, root: str) -> DataFrame:
    """Items of ok NewsAPI responses: ``articles[]``."""
    return vendor.decode_news(_ok(spark, root, "news", "newsapi"))


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every ok response sent to its vendor's decoder: rows decoded per response."""
    return vendor.count_payload_rows(read_table(spark, root, "payloads"))


def normalize_news(spark: SparkSession, root: str) -> DataFrame:
    """Decoded stories, one per id: the latest story time wins."""
    from marketspark.operators.news import normalize_news as pick
    from marketspark.plans.jobs import decoded_stories

    return pick(decoded_stories(read_table(spark, root, "payloads")))


def decode_payload_news(spark: SparkSession, root: str) -> DataFrame:
    """One story row per item of every ok news response."""
    return vendor.decode_payload_news(read_table(spark, root, "payloads"))


def assign_news_ids(spark: SparkSession, root: str) -> DataFrame:
    """The story id of every item of every ok news response."""
    items = vendor.news_ids(vendor.decode_payload_news(read_table(spark, root, "payloads")))
    return items.select("seq", "pos", "provider", "news_id")


def pack_news_text(spark: SparkSession, root: str) -> DataFrame:
    """The packed full text of every item of every ok news response."""
    items = vendor.pack_news(vendor.news_ids(vendor.decode_payload_news(read_table(spark, root, "payloads"))))
    return items.select("seq", "pos", "provider", "news_id", "full_text")
