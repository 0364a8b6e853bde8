"""Texts that are close to a valid number, id or JSON body but aren't one, and numbers of many digits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from marketspark.functions.numbers import parse_number
from marketspark.functions.text import nonzero, story_id
from marketspark.schemas import PAYLOADS
from marketspark.sources.payloads import decode_bars, triage_payloads

NOW = datetime(2026, 1, 2)


def _response(spark, provider: str, kind: str, body: str):
    known = {"seq": 1, "request_id": 1, "kind": kind, "provider": provider, "ticker": "ABC", "bar_interval": "1day",
             "window_start": NOW, "window_end": NOW, "received_at": NOW, "http_status": 200, "body": body}
    return spark.createDataFrame([tuple(known.get(f.name) for f in PAYLOADS.fields)], PAYLOADS)


def test_only_decimal_and_exponent_text_is_a_number(spark):
    texts = {"10d": None, "10f": None, "0x1p3": None, "NaN": None, "": None, "1e400": None,
             " 12.5 ": 12.5, "-.5": -0.5, "7.": 7.0, "1E3": 1000.0}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_number(F.col("t"))).collect()
    assert dict(map(tuple, rows)) == texts


def test_long_json_numbers_keep_every_digit(spark):
    body = '{"results":[{"t":1767312000000,"o":12345678.912345678,"h":1.5,"l":1,"c":123456789012.25,"v":20000000}]}'
    row = decode_bars(_response(spark, "polygon", "price", body)).first()
    assert (row["open"], row["high"], row["close"]) == ("12345678.912345678", "1.5", "123456789012.25")
    assert float(row["volume"]) == 2e7


def test_text_after_the_json_body_is_an_error(spark):
    body = '{"status":"ok","articles":[{"title":"a"}]}'
    status = {tail: triage_payloads(_response(spark, "newsapi", "news", body + tail)).first()["status"]
              for tail in ("", " \n", " trailing", "{}", ',"x":1')}
    assert status == {"": "ok", " \n": "ok", " trailing": "error", "{}": "error", ',"x":1': "error"}


def test_zero_is_no_id_but_a_title(spark):
    row = spark.range(1).select(
        (story_id("a", F.lit("0")) == story_id("a", F.lit(""))).alias("title"),
        (story_id("a", nonzero(F.lit("0"))) == story_id("a", F.lit(""))).alias("number")).first()
    assert (row["title"], row["number"]) == (False, True)
