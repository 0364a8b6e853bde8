"""Vendor responses: triage and decoding into landed bars and news items.

Every vendor sends one JSON shape.  Triage labels each response ``ok``,
``empty`` or ``error`` by that vendor's rules; decoding turns ``ok``
responses into one row per bar or story, keeping values as the vendor's
text so that one bad number never loses a response.  ``(seq, pos)`` is the
arrival order: ``seq`` numbers responses, ``pos`` the item inside one.

All of it is JSON and array functions on the ``body`` column: no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import nonzero, pack_story_text, story_id, trimmed
from marketspark.functions.timestamps import epoch_to_ntz, format_ntz, parse_vendor_time

MESSAGE_CHARS = 300

# Alpha Vantage series key per bar interval.
ALPHA_SERIES_KEYS = {
    "1min": "Time Series (1min)",
    "5min": "Time Series (5min)",
    "15min": "Time Series (15min)",
    "30min": "Time Series (30min)",
    "60min": "Time Series (60min)",
    "1day": "Time Series (Daily)",
    "1week": "Weekly Time Series",
}
ALPHA_ERROR_KEYS = ["Error Message", "Note", "Information"]
# Display names of the vendors, used in messages and in the packed story text.
VENDOR_LABELS = {
    "alpha_vantage": "Alpha Vantage",
    "twelve_data": "Twelve Data",
    "finnhub": "Finnhub",
    "polygon": "Polygon",
    "marketaux": "Marketaux",
    "newsapi": "NewsAPI",
}
# Where each vendor puts its list of news items.
NEWS_ITEMS_KEY = {"alpha_vantage": "feed", "marketaux": "data", "newsapi": "articles"}

TRIAGE_COLUMNS = ["seq", "request_id", "provider", "kind", "status", "message", "retryable"]
RAW_BAR_COLUMNS = ["seq", "pos", "provider", "ticker", "bar_interval",
                   "ts", "open", "high", "low", "close", "volume"]


def _path(key: str) -> str:
    return "$['" + key + "']"


def _get(body: Column, key: str) -> Column:
    return F.get_json_object(body, _path(key))


def _alpha_series(body: Column) -> Column:
    """The raw JSON of the Alpha Vantage series for the payload's interval."""
    out = None
    for interval, key in ALPHA_SERIES_KEYS.items():
        cond = F.col("bar_interval") == interval
        out = F.when(cond, _get(body, key)) if out is None else out.when(cond, _get(body, key))
    return out


# Top-level fields triage looks at, read as raw JSON text in one parse.
_TOP_FIELDS = [*ALPHA_ERROR_KEYS, *ALPHA_SERIES_KEYS.values(), "error", "s", "status", "message", "code",
               "values", "feed", "results", "data", "articles", *"tohlcv"]
_TOP_SCHEMA = "struct<" + ", ".join(f"`{k}`: string" for k in _TOP_FIELDS) + ">"


def _truthy(value: Column) -> Column:
    """JSON truthiness of a raw JSON value."""
    return value.isNotNull() & ~value.isin("", "false", "0", "0.0", "[]", "{}", "null", '""')


def _count(value: Column) -> Column:
    return F.coalesce(F.json_array_length(value), F.lit(0))


def _is_whole(body: Column) -> Column:
    """Whether nothing follows the JSON value: the JSON functions stop reading at its end.

    Put inside an object before another key, a value with a tail breaks the object or adds a key.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"body":'), body, F.lit(',"end":0}')))
    return F.coalesce(keys == F.array(F.lit("body"), F.lit("end")), F.lit(False))


def with_triage(payloads: DataFrame) -> DataFrame:
    """``payloads`` plus ``status`` (ok, empty or error), ``message`` and ``retryable``.

    An HTTP status other than 200, a NULL body or invalid JSON is an error
    for every vendor, and so is a body that is not an object, except for
    Finnhub.  Then each vendor's own error keys, then ``empty`` when there
    are no items, else ``ok``.  Each body is parsed once for its top-level
    fields; row-local expressions only, so triage never shuffles bodies.
    """
    b = F.col("body")
    parsed = payloads.select(
        "*", F.from_json(b, _TOP_SCHEMA).alias("_j"), F.json_object_keys(b).alias("_keys"),
        F.json_array_length(b).alias("_len"), _is_whole(b).alias("_whole"))
    j = F.col("_j")
    keys = F.col("_keys")

    def has(k: str) -> Column:
        return F.coalesce(F.array_contains(keys, k), F.lit(False))

    def field(k: str) -> Column:
        return j[k]

    provider, kind = F.col("provider"), F.col("kind")
    is_obj = keys.isNotNull()
    valid = (is_obj | F.col("_len").isNotNull() | F.try_parse_json(b).isNotNull()) & F.col("_whole")
    head = F.substring(F.coalesce(b, F.lit("")), 1, MESSAGE_CHARS)
    label = F.lit(None).cast("string")
    for name, text in VENDOR_LABELS.items():
        label = F.when(provider == name, F.lit(text)).otherwise(label)
    alpha_err = F.coalesce(*[F.when(has(k), F.substring(F.coalesce(field(k), F.lit("None")), 1, MESSAGE_CHARS))
                             for k in ALPHA_ERROR_KEYS])
    series = None
    for interval, key in ALPHA_SERIES_KEYS.items():
        cond = F.col("bar_interval") == interval
        series = F.when(cond, field(key)) if series is None else series.when(cond, field(key))
    series_key = None
    for interval, key in ALPHA_SERIES_KEYS.items():
        cond = F.col("bar_interval") == interval
        series_key = F.when(cond, F.lit(key)) if series_key is None else series_key.when(cond, F.lit(key))
    staged = parsed.select(
        "*", F.when(F.json_object_keys(series).isNull(), F.lit(-1))
        .otherwise(F.size(F.json_object_keys(series))).alias("_series_n"),
        F.coalesce(field("s"), F.lit("None")).alias("_s"))
    s_value = F.col("_s")
    error = (
        F.when(F.col("http_status") != 200, head)
        .when(b.isNull() | ~valid, head)
        .when(~is_obj & (provider != "finnhub"), F.concat(F.coalesce(label, provider),
                                                           F.lit(" returned a non-object response.")))
        .when((provider == "alpha_vantage") & alpha_err.isNotNull(), alpha_err)
        .when((provider == "alpha_vantage") & (kind == "price") & (F.col("_series_n") < 0),
              F.concat(F.lit("Alpha Vantage response did not include "),
                       F.coalesce(series_key, F.lit("its series")), F.lit(".")))
        .when((provider == "finnhub") & is_obj & _truthy(field("error")), field("error"))
        .when((provider == "finnhub") & (kind == "price") & ~s_value.isin("ok", "no_data"),
              F.concat(F.lit("Finnhub candle status: "), s_value))
        .when((provider == "polygon")
              & (F.upper(F.coalesce(field("status"), F.lit(""))).isin("ERROR", "NOT_AUTHORIZED", "AUTH_ERROR")
                 | _truthy(field("error"))),
              F.coalesce(F.when(_truthy(field("error")), field("error")),
                         F.when(_truthy(field("message")), field("message")), b))
        .when((provider == "twelve_data") & (field("status") == "error"),
              F.coalesce(field("message"), F.lit("Twelve Data error")))
        .when((provider == "twelve_data") & has("code") & has("message") & ~has("values"),
              F.coalesce(field("message"), F.lit("None")))
        .when((provider == "marketaux") & _truthy(field("error")), field("error"))
        .when((provider == "newsapi") & (field("status") == "error"),
              F.coalesce(field("message"), F.lit("NewsAPI error")))
    )
    items = (
        F.when((provider == "alpha_vantage") & (kind == "price"), F.col("_series_n"))
        .when(provider == "alpha_vantage", _count(field("feed")))
        .when((provider == "finnhub") & (kind == "price"),
              F.when(s_value == "ok", F.least(*[_count(field(k)) for k in "tohlcv"])).otherwise(F.lit(0)))
        .when(provider == "finnhub", F.coalesce(F.col("_len"), F.lit(0)))
        .when(provider == "polygon", _count(field("results")))
        .when(provider == "twelve_data", _count(field("values")))
        .when(provider == "marketaux", _count(field("data")))
        .when(provider == "newsapi", _count(field("articles")))
        .otherwise(F.lit(0))
    )
    judged = staged.select(*payloads.columns, error.alias("_error"), items.alias("_n"))
    err = F.col("_error")
    status = F.when(err.isNotNull(), F.lit("error")).when(F.col("_n") > 0, F.lit("ok")).otherwise(F.lit("empty"))
    retryable = err.isNotNull() & (F.col("provider") == "alpha_vantage") & err.contains("outputsize=full")
    return judged.select(*payloads.columns, status.alias("status"), F.coalesce(err, F.lit("")).alias("message"),
                         F.coalesce(retryable, F.lit(False)).alias("retryable"))


def triage_payloads(payloads: DataFrame) -> DataFrame:
    """One row per response: ``status`` ok, empty or error, ``message`` and ``retryable``."""
    return with_triage(payloads).select(*TRIAGE_COLUMNS)


def ok_payloads(payloads: DataFrame, kind: str) -> DataFrame:
    """Responses of ``kind`` that triage labels ok (a filter, no join)."""
    return with_triage(payloads.where(F.col("kind") == kind)).where(F.col("status") == "ok").select(
        *payloads.columns)


# ---------------------------------------------------------------------------
# Bars
# ---------------------------------------------------------------------------
_ALPHA_FIELDS = {"open": "1. open", "high": "2. high", "low": "3. low", "close": "4. close", "volume": "5. volume"}
_SHORT_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}


# Spark renders JSON numbers with Java's Double.toString: 12345678.0 becomes
# 1.2345678E7.  Positive exponents are written back in plain decimal form; a
# double from 1e7 up has at most 9 decimals, so none is lost.
JAVA_BIG_NUMBER = r"^-?\d+(\.\d+)?E\d+$"


def number_text(value: Column) -> Column:
    """A JSON number as read by Spark, shown in plain decimal form; quotes removed."""
    plain = F.regexp_replace(value.try_cast("decimal(38,10)").cast("string"), r"0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    unquoted = F.regexp_replace(value, r'^"|"$', "")
    return F.when(value.rlike(JAVA_BIG_NUMBER) & plain.isNotNull(), plain).otherwise(unquoted)


def _by_vendor(choices: dict[str, Column]) -> Column:
    """The choice of the row's vendor; NULL for any other."""
    return F.coalesce(*[F.when(F.col("provider") == name, value) for name, value in choices.items()])


def _bars_from_maps(items: Column, time: str, fields: dict[str, str]) -> Column:
    """Bars as structs of text, from an array of JSON objects."""
    return F.transform(items, lambda v: F.struct(v[time].alias("ts"), *[v[k].alias(c) for c, k in fields.items()]))


def _alpha_bars(body: Column) -> Column:
    """Entries of the interval's series map; the key is the time text."""
    series = F.map_entries(F.from_json(_alpha_series(body), "map<string, map<string, string>>"))
    return F.transform(series, lambda e: F.struct(
        e["key"].alias("ts"), *[e["value"][k].alias(c) for c, k in _ALPHA_FIELDS.items()]))


def _twelve_bars(body: Column) -> Column:
    """Items of ``values[]`` with datetime, open, high, low, close, volume."""
    values = F.from_json(body, "struct<values: array<map<string, string>>>")["values"]
    return _bars_from_maps(values, "datetime", {c: c for c in _ALPHA_FIELDS})


def _finnhub_bars(body: Column) -> Column:
    """Parallel arrays ``t o h l c v`` zipped up to the shortest; ``t`` in epoch seconds."""
    arrays = F.from_json(body, "struct<" + ", ".join(f"{k}: array<string>" for k in "tohlcv") + ">")
    shortest = F.least(*[F.coalesce(F.size(arrays[k]), F.lit(0)) for k in "tohlcv"])
    return F.arrays_zip(*[F.slice(F.coalesce(arrays[k], F.array()), 1, shortest).alias(c)
                          for c, k in {"ts": "t", **_SHORT_FIELDS}.items()])


def _polygon_bars(body: Column) -> Column:
    """Items of ``results[]``; ``t`` in epoch milliseconds."""
    results = F.from_json(body, "struct<results: array<map<string, string>>>")["results"]
    return _bars_from_maps(results, "t", _SHORT_FIELDS)


BAR_READERS = {
    "alpha_vantage": _alpha_bars,
    "twelve_data": _twelve_bars,
    "finnhub": _finnhub_bars,
    "polygon": _polygon_bars,
}


def _bar_items() -> Column:
    return _by_vendor({name: read(F.col("body")) for name, read in BAR_READERS.items()})


def decode_bars(responses: DataFrame, keep_empty: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per bar of each price response, values as text, plus the response's ``carry`` columns.

    Each response is read once, by its own vendor's rule.  With ``keep_empty`` a
    response without bars also gives one row, with ``pos`` NULL.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    columns = ["seq", "provider", "ticker", "bar_interval", *carry]
    v = responses.select(*columns, _bar_items().alias("_bars")).select(*columns, explode("_bars").alias("pos", "_v"))
    clock = F.col("_v.ts")
    epoch = F.floor(clock.try_cast("double"))
    ts = (F.when(F.col("provider") == "finnhub", format_ntz(epoch_to_ntz(epoch, "SECOND")))
          .when(F.col("provider") == "polygon", format_ntz(epoch_to_ntz(epoch, "MILLISECOND"))).otherwise(clock))
    as_number = F.col("provider").isin("finnhub", "polygon")
    values = [F.when(as_number, number_text(F.col(f"_v.{c}"))).otherwise(F.col(f"_v.{c}")).alias(c)
              for c in _ALPHA_FIELDS]
    return v.select("seq", "pos", "provider", "ticker", "bar_interval", ts.alias("ts"), *values, *carry)


def decode_payload_bars(payloads: DataFrame, keep_empty: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Raw bar rows of every ok price response; see :func:`decode_bars`."""
    return decode_bars(ok_payloads(payloads, "price"), keep_empty, carry)


def payloads_without_rows(payloads: DataFrame) -> DataFrame:
    """Ok price responses that decode to no rows, for reporting."""
    return ok_payloads(payloads, "price").where(F.coalesce(F.size(_bar_items()), F.lit(0)) <= 0).select(
        "seq", "request_id", "provider", "ticker", "bar_interval")


# ---------------------------------------------------------------------------
# News
# ---------------------------------------------------------------------------
# Where each vendor's items keep a story's parts; the first body key that isn't blank counts.
NEWS_FIELDS = {
    "alpha_vantage": {"title": "title", "time": "time_published", "body": ["summary", "overall_sentiment_label"]},
    "finnhub": {"item_id": "id", "title": "headline", "time": "datetime", "body": ["summary"]},
    "marketaux": {"item_id": "uuid", "title": "title", "time": "published_at", "body": ["description", "snippet"]},
    "newsapi": {"title": "title", "time": "publishedAt", "body": ["description", "content"]},
}


def _source(raw: Column) -> Column:
    """A source given as text or as an object with a ``name``."""
    return F.when(F.ltrim(raw).startswith("{"), F.get_json_object(raw, "$.name")).otherwise(raw)


def _nonblank(*cols: Column) -> Column:
    return F.coalesce(*[F.when(c != "", c) for c in cols], F.lit(""))


def _news_items() -> Column:
    """The response's story objects; Finnhub sends a bare list, cut to ``max_items``."""
    body = F.col("body")
    lists = {name: F.get_json_object(body, f"$.{key}") for name, key in NEWS_ITEMS_KEY.items()}
    items = F.from_json(_by_vendor({**lists, "finnhub": body}), "array<map<string, string>>")
    cut = (F.col("provider") == "finnhub") & F.col("max_items").isNotNull()
    return F.when(cut, F.slice(items, 1, F.greatest(F.col("max_items"), F.lit(0)))).otherwise(items)


def decode_news(responses: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per story of each news response, read once by its own vendor's rule.

    ``fields`` names further keys of the story objects, added under their own names as the vendor's text.

    ``time_text`` is the vendor's time text; for Finnhub it is the epoch
    shown as a UTC ``yyyy-MM-dd HH:mm:ss``.
    """
    columns = ["seq", "request_id", "provider", "ticker", "received_at"]
    rows = responses.select(*columns, _news_items().alias("_items")).select(
        *columns, F.posexplode("_items").alias("pos", "_v"))
    v = F.col("_v")

    def part(name: str) -> Column:
        return _by_vendor({vendor: v[keys[name]] for vendor, keys in NEWS_FIELDS.items() if name in keys})

    clock = part("time")
    shown = format_ntz(epoch_to_ntz(F.floor(clock.try_cast("double")), "SECOND"))
    return rows.select(
        "seq", "pos", "request_id", "provider", "ticker", part("item_id").alias("item_id"),
        part("title").alias("title"),
        _by_vendor({vendor: _nonblank(*[v[k] for k in keys["body"]]) for vendor, keys in NEWS_FIELDS.items()})
        .alias("body"),
        v["url"].alias("url"), _source(v["source"]).alias("source"),
        F.when(F.col("provider") == "finnhub", shown).otherwise(clock).alias("time_text"), "received_at",
        *[v[name].alias(name) for name in fields])


def decode_payload_news(payloads: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """One row per story of every ok news response; see :func:`decode_news`."""
    return decode_news(ok_payloads(payloads, "news"), fields)


def count_payload_rows(payloads: DataFrame) -> DataFrame:
    """Every ok response with the number of bars or stories that it decodes to."""
    ok = with_triage(payloads).where(F.col("status") == "ok")
    items = F.when(F.col("kind") == "price", F.size(_bar_items())).when(F.col("kind") == "news", F.size(_news_items()))
    return ok.select("seq", "provider", "kind", F.greatest(F.coalesce(items, F.lit(0)), F.lit(0)).cast("bigint")
                     .alias("rows"))


# Story id prefix and the parts hashed, per vendor.
def news_ids(items: DataFrame) -> DataFrame:
    """Add ``news_id`` and the story ``ts`` to decoded news items."""
    provider = F.col("provider")
    parsed = parse_vendor_time(F.col("time_text"))
    shown = F.coalesce(format_ntz(parsed), F.lit(""))
    news_id = (
        F.when(provider == "alpha_vantage", story_id("alpha", F.col("url"), shown, F.col("title")))
        .when(provider == "finnhub", story_id("finnhub", nonzero(F.col("item_id")), F.col("url"),
                                              F.col("time_text"), F.col("title")))
        .when(provider == "marketaux", story_id("marketaux", F.col("item_id"), F.col("url"),
                                                F.col("time_text"), F.col("title")))
        .when(provider == "newsapi", story_id("newsapi", F.col("url"), F.col("time_text"), F.col("title")))
    )
    return items.withColumn("news_id", news_id).withColumn("ts", parsed)


def pack_news(items: DataFrame) -> DataFrame:
    """Add ``full_text``: provider, title, source and link lines, a blank line, the body."""
    text = None
    for name, label in VENDOR_LABELS.items():
        if name not in NEWS_FIELDS:
            continue
        packed = pack_story_text(label, F.col("title"), F.col("body"), F.col("url"), F.col("source"))
        text = F.when(F.col("provider") == name, packed) if text is None else text.when(
            F.col("provider") == name, packed)
    return items.withColumn("full_text", text)


#: A story's impact by the vendor's sentiment label.
SENTIMENT_IMPACT = {"bullish": 1, "somewhat-bullish": 1, "neutral": 0, "somewhat-bearish": -1, "bearish": -1}


def vendor_impacts(payloads: DataFrame) -> DataFrame:
    """``seq, pos, news_id, ticker, impact`` for every ticker that a news item names, with its response's own.

    Tickers are trimmed and upper-cased.  The impact is that of the item's sentiment label, NULL without a known one.
    """
    items = news_ids(decode_payload_news(
        payloads, ("ticker_sentiment", "entities", "related", "overall_sentiment_label")))

    def named(column: str, key: str) -> Column:
        return F.transform(F.from_json(column, "array<map<string, string>>"), lambda item: item[key])

    none = F.array().cast("array<string>")
    tickers = F.concat(F.array("ticker"), *[F.coalesce(found, none) for found in (
        named("ticker_sentiment", "ticker"), named("entities", "symbol"), F.split("related", ","))])
    label = F.lower(trimmed(F.col("overall_sentiment_label")))
    impact = F.coalesce(*[F.when(label == name, F.lit(value)) for name, value in SENTIMENT_IMPACT.items()])
    return items.select("seq", "pos", "news_id", impact.alias("impact"), F.explode(tickers).alias("ticker")).withColumn(
        "ticker", F.upper(trimmed(F.col("ticker")))).where("ticker <> ''")
