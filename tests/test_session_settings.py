"""Results do not depend on the session time zone or on ANSI mode."""

from __future__ import annotations

import pytest

from marketspark.plans import bars, factors, payloads

QUERIES = [bars.normalize_timestamps, payloads.decode_payload_news, bars.resolve_requests, bars.resample_weekly,
           payloads.assign_news_ids, factors.ema_macd_factors]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_same_result_in_another_zone_without_ansi(spark, sf0001, query):
    def rows():
        return sorted(str(tuple(r)) for r in query(spark, sf0001).collect())

    zone, ansi = spark.conf.get("spark.sql.session.timeZone"), spark.conf.get("spark.sql.ansi.enabled")
    first = rows()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert rows() == first
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
        spark.conf.set("spark.sql.ansi.enabled", ansi)
