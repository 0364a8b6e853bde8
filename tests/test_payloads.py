"""Vendor response triage and decoding, on small invented responses."""

from __future__ import annotations

import json
from datetime import datetime

from marketspark.plans import bars
from marketspark.plans import payloads as queries
from marketspark.plans.jobs import decoded_stories, vendor_bars
from marketspark.schemas import PAYLOADS
from marketspark.sources.payloads import (
    count_payload_rows, decode_payload_bars, decode_payload_news, payloads_without_rows, triage_payloads,
)

T0, T1 = datetime(2026, 1, 1), datetime(2026, 1, 3)

# Invented vendor responses, shaped like each vendor's format.
ALPHA_BARS = {"Time Series (Daily)": {"2026-01-02": {"1. open": "10", "2. high": "12", "3. low": "9",
                                                      "4. close": "11", "5. volume": "500"}}}
TWELVE_BARS = {"values": [{"datetime": "2026-01-02 09:30:00", "open": "10", "high": "12", "low": "9",
                           "close": "11", "volume": "500"}]}
FINNHUB_BARS = {"s": "ok", "t": [1767346200, 1767346260, 1767346320], "o": [10, 10, 10], "h": [12, 12, 12],
                "l": [9, 9, 9], "c": [11, 11, 11], "v": [500, 600]}
POLYGON_BARS = {"results": [{"t": 1767346200000, "o": 10, "h": 12, "l": 9, "c": 11, "v": 500}]}
ALPHA_NEWS = {"feed": [{"title": "Title A", "url": "https://example.com/a", "time_published": "20260102T093000",
                        "summary": "", "overall_sentiment_label": "Neutral", "source": "Wire"}]}
FINNHUB_NEWS = [{"id": 7, "datetime": 1767346200, "headline": "Title A", "url": "https://example.com/a",
                 "summary": "Body", "source": "Wire"},
                {"id": 0, "datetime": 1767346200, "headline": "Title B", "url": "", "summary": "", "source": "W"}]
MARKETAUX_NEWS = {"data": [{"uuid": "u1", "title": "Title A", "url": "https://example.com/a",
                            "published_at": "2026-01-02T09:30:00.000000Z", "description": None,
                            "snippet": "Body", "source": "Wire"}]}
NEWSAPI_NEWS = {"status": "ok", "articles": [{"title": "Title A", "url": "https://example.com/a",
                                              "publishedAt": "2026-01-02T09:30:00Z", "description": "Body",
                                              "content": "More", "source": {"name": "Wire"}}]}


def payloads(spark, rows):
    out = []
    for seq, (provider, kind, interval, status, body) in enumerate(rows):
        text = body if isinstance(body, str) or body is None else json.dumps(body)
        out.append((seq, 100 + seq, kind, provider, "ABC", interval, T0, T1, 10 if kind == "news" else None,
                    T1, status, text))
    return spark.createDataFrame(out, PAYLOADS)


def test_triage_rules(spark):
    rows = [
        ("alpha_vantage", "price", "1day", 200, ALPHA_BARS),
        ("alpha_vantage", "price", "1min", 200, {"Note": "Call frequency exceeded"}),
        ("alpha_vantage", "price", "1min", 200, {"Information": "use outputsize=full for more"}),
        ("alpha_vantage", "price", "1min", 200, {"Meta Data": {}}),
        ("twelve_data", "price", "1min", 429, "Too many requests"),
        ("twelve_data", "price", "1min", 200, {"code": 401, "message": "bad key"}),
        ("twelve_data", "price", "1min", 200, {"values": []}),
        ("finnhub", "price", "1min", 200, {"s": "no_data"}),
        ("finnhub", "price", "1min", 200, {"s": "bad"}),
        ("finnhub", "news", None, 200, {"error": "no access"}),
        ("finnhub", "news", None, 200, {"unexpected": 1}),
        ("polygon", "price", "1min", 200, {"status": "NOT_AUTHORIZED", "message": "Unknown API Key"}),
        ("polygon", "price", "1min", 200, '{"results": [1, 2'),
        ("polygon", "price", "1min", 200, [1, 2]),
        ("marketaux", "news", None, 200, {"error": {"code": "limit"}}),
        ("newsapi", "news", None, 200, {"status": "error", "message": "rate limited"}),
        ("newsapi", "news", None, 500, None),
        ("newsapi", "news", None, 200, NEWSAPI_NEWS),
    ]
    got = {r.seq: (r.status, r.message, r.retryable) for r in triage_payloads(payloads(spark, rows)).collect()}
    assert got[0] == ("ok", "", False)
    assert got[1] == ("error", "Call frequency exceeded", False)
    assert got[2][0] == "error" and got[2][2] is True
    assert got[3][:2] == ("error", "Alpha Vantage response did not include Time Series (1min).")
    assert got[4] == ("error", "Too many requests", False)
    assert got[5][:2] == ("error", "bad key")
    assert got[6][0] == "empty"
    assert got[7][0] == "empty"
    assert got[8][:2] == ("error", "Finnhub candle status: bad")
    assert got[9][:2] == ("error", "no access")
    assert got[10][0] == "empty"
    assert got[11][:2] == ("error", "Unknown API Key")
    assert got[12][:2] == ("error", '{"results": [1, 2')
    assert got[13][:2] == ("error", "Polygon returned a non-object response.")
    assert got[14][0] == "error"
    assert got[15][:2] == ("error", "rate limited")
    assert got[16] == ("error", "", False)
    assert got[17][0] == "ok"


def test_bar_shapes(spark):
    rows = [("alpha_vantage", "price", "1day", 200, ALPHA_BARS), ("twelve_data", "price", "1min", 200, TWELVE_BARS),
            ("finnhub", "price", "1min", 200, FINNHUB_BARS), ("polygon", "price", "1min", 200, POLYGON_BARS)]
    got = sorted((r.seq, r.pos, r.ts, r.open, r.volume) for r in decode_payload_bars(payloads(spark, rows)).collect())
    assert got == [
        (0, 0, "2026-01-02", "10", "500"),
        (1, 0, "2026-01-02 09:30:00", "10", "500"),
        (2, 0, "2026-01-02 09:30:00", "10", "500"),
        (2, 1, "2026-01-02 09:31:00", "10", "600"),
        (3, 0, "2026-01-02 09:30:00", "10", "500"),
    ]


def test_news_shapes_ids_and_text(spark):
    rows = [("alpha_vantage", "news", None, 200, ALPHA_NEWS), ("finnhub", "news", None, 200, FINNHUB_NEWS),
            ("marketaux", "news", None, 200, MARKETAUX_NEWS), ("newsapi", "news", None, 200, NEWSAPI_NEWS)]
    df = payloads(spark, rows)
    items = {(r.seq, r.pos): r for r in decode_payload_news(df).collect()}
    assert items[(0, 0)].body == "Neutral" and items[(2, 0)].body == "Body" and items[(3, 0)].source == "Wire"
    stories = {(r.seq, r.pos): r for r in decoded_stories(df).collect()}
    assert stories[(0, 0)].news_id == "alpha_e9bb93622aa80b96bb18928a"
    assert stories[(0, 0)].full_text == (
        "Provider: Alpha Vantage\nTitle: Title A\nSource: Wire\nURL: https://example.com/a\n\nNeutral")
    assert stories[(1, 1)].full_text.endswith("URL:")
    assert stories[(1, 0)].ts == datetime(2026, 1, 2, 9, 30)
    assert stories[(2, 0)].ts == datetime(2026, 1, 2, 9, 30)


def test_finnhub_zero_id_equals_missing_id(spark):
    base = {"datetime": 1767346200, "headline": "H", "url": "u", "summary": "", "source": "S"}
    rows = [("finnhub", "news", None, 200, [dict(base, id=0)]), ("finnhub", "news", None, 200, [base])]
    ids = {r.news_id for r in decoded_stories(payloads(spark, rows)).collect()}
    assert len(ids) == 1


def test_numbers_keep_a_plain_form(spark):
    body = {"results": [{"t": 1767346200000, "o": 10.25, "h": 12, "l": 9.5, "c": 11.0, "v": 12345678.0}]}
    row = decode_payload_bars(payloads(spark, [("polygon", "price", "1day", 200, body)])).first()
    assert (row.open, row.high, row.low, row.close, row.volume) == ("10.25", "12", "9.5", "11.0", "12345678.0")


def test_empty_ok_responses_are_kept_on_request(spark):
    # Made-up broken response: its items are not bar objects, so it is ok yet gives no bar.
    rows = [("polygon", "price", "1min", 200, POLYGON_BARS), ("polygon", "price", "1min", 200, {"results": [1, 2]})]
    df = payloads(spark, rows)
    kept = decode_payload_bars(df, keep_empty=True).collect()
    assert sorted((r.seq, r.pos) for r in kept) == [(0, 0), (1, None)]
    assert [(r.seq, r.pos) for r in decode_payload_bars(df).collect()] == [(0, 0)]


def test_each_query_scans_the_responses_once(spark, sf0001):
    for query in (queries.decode_payload_news, queries.decode_payloads, queries.empty_price_payloads, bars.clip_bars):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan parquet") == 1 and "Join" not in plan, query.__name__


def test_responses_without_bars_are_reported_with_their_request(spark):
    # Made-up broken response: its items are not bar objects, so it is ok yet gives no bar.
    rows = [("polygon", "price", "1min", 200, POLYGON_BARS), ("polygon", "price", "1min", 200, {"results": [1, 2]})]
    df = payloads(spark, rows)
    assert [(r.seq, r.request_id) for r in payloads_without_rows(df).collect()] == [(1, 101)]
    kept = decode_payload_bars(df, keep_empty=True, carry=("request_id",)).where("pos IS NULL").collect()
    assert [(r.seq, r.request_id) for r in kept] == [(1, 101)]


def test_rows_per_response_and_the_cut_of_bare_lists(spark):
    # Invented stories: more than the request asked for.
    many = [dict(FINNHUB_NEWS[0], id=i) for i in range(1, 13)]
    df = payloads(spark, [("finnhub", "news", None, 200, many), ("finnhub", "price", "1min", 200, FINNHUB_BARS),
                          ("newsapi", "news", None, 200, NEWSAPI_NEWS), ("polygon", "price", "1min", 500, None)])
    assert {r.seq: r.rows for r in count_payload_rows(df).collect()} == {0: 10, 1: 2, 2: 1}
    assert [r.item_id for r in decode_payload_news(df).where("seq = 0").orderBy("pos").collect()] == [
        str(i) for i in range(1, 11)]


def test_bars_are_clipped_to_the_requested_window(spark):
    days = ["2025-12-31", "2026-01-01", "2026-01-03", "2026-01-04"]
    bar = {"open": "1", "high": "2", "low": "0.5", "close": "1.5", "volume": "7"}
    body = {"values": [{"datetime": d, **bar} for d in days]}
    got = vendor_bars(payloads(spark, [("twelve_data", "price", "1day", 200, body)])).collect()
    assert sorted((r.ts, r.request_id) for r in got) == [(T0, 100), (T1, 100)]
