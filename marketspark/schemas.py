"""Table schemas, bar intervals and the built-in factor catalogue.

Every operator in the package reads and writes DataFrames with these
schemas.  Times are ``timestamp_ntz``: vendor wall clocks are stored as
given, never converted between zones.
"""

from __future__ import annotations

from pyspark.sql import types as T

SERIES_KEY = ["ticker", "bar_interval"]
BAR_KEY = ["ts", "ticker", "bar_interval"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_COLUMNS = ["ts", "ticker", "bar_interval", "open", "high", "low", "close", "volume"]

PRICE_VOLUME = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

FACTOR_VALUES = T.StructType([
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("factor_name", T.StringType()),
    T.StructField("factor_value", T.DoubleType()),
])

FACTOR_MASTER = T.StructType([
    T.StructField("factor_name", T.StringType()),
    T.StructField("factor_formula", T.StringType()),
    T.StructField("generation_time", T.TimestampNTZType()),
    T.StructField("historical_sharpe", T.DoubleType()),
])

NEWS_MASTER = T.StructType([
    T.StructField("news_id", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("summary", T.StringType()),
    T.StructField("full_text", T.StringType()),
])

NEWS_IMPACT = T.StructType([
    T.StructField("news_id", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("impact", T.IntegerType()),
])

BAR_LANDING = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("ts", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("start_text", T.StringType()),
    T.StructField("end_text", T.StringType()),
    T.StructField("max_items", T.IntegerType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
])

PAYLOADS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("max_items", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

IMPACT_SUBMISSIONS = NEWS_IMPACT

SHARPE_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("factor_name", T.StringType()),
    T.StructField("new_sharpe", T.DoubleType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

FACTOR_PROPOSALS = T.StructType([
    T.StructField("proposal_id", T.LongType()),
    T.StructField("factor_name", T.StringType()),
    T.StructField("factor_formula", T.StringType()),
    T.StructField("generation_time", T.TimestampNTZType()),
    T.StructField("historical_sharpe", T.DoubleType()),
])

STORY_BATCHES = T.StructType([T.StructField("row_id", T.LongType()), T.StructField("batch_id", T.LongType()),
                              *NEWS_MASTER.fields])

QUARANTINE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("reason", T.StringType()),
])

# The five tables of the store, and the input tables that feed it.
STORE_TABLES = {
    "price_volume": PRICE_VOLUME,
    "factor_values": FACTOR_VALUES,
    "factor_master": FACTOR_MASTER,
    "news_master": NEWS_MASTER,
    "news_impact": NEWS_IMPACT,
}

INPUT_TABLES = {
    "bar_landing": BAR_LANDING,
    "requests": REQUESTS,
    "payloads": PAYLOADS,
    "impact_submissions": IMPACT_SUBMISSIONS,
    "sharpe_updates": SHARPE_UPDATES,
    "factor_proposals": FACTOR_PROPOSALS,
    "story_batches": STORY_BATCHES,
}

# Tables the jobs keep beside the store: rejected rows, triage results and progress.
TRIAGE = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("retryable", T.BooleanType()),
])
IMPACT_REJECTS = T.StructType([*NEWS_IMPACT.fields, T.StructField("reason", T.StringType())])
FACTOR_DECISIONS = T.StructType([
    T.StructField("proposal_id", T.LongType()),
    T.StructField("factor_name", T.StringType()),
    T.StructField("accepted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
])
STORY_BATCH_DECISIONS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("accepted", T.BooleanType()),
    *[T.StructField(c, T.LongType()) for c in ("n_null", "n_repeated", "n_stored")],
])
LOAD_PROGRESS = T.StructType([T.StructField("run_id", T.StringType()), T.StructField("slice", T.IntegerType()),
                              T.StructField("appended", T.LongType())])
EMPTY_PAYLOADS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("request_id", T.LongType()),
    T.StructField("provider", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("bar_interval", T.StringType()),
])
RAW_BARS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("provider", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in ("ticker", "bar_interval", "ts", "open", "high", "low",
                                                  "close", "volume")],
    T.StructField("request_id", T.LongType()),
])
#: Where a series' factors stand after the last bar of a day, from which later bars go on.
FACTOR_STATE = T.StructType([
    *[T.StructField(c, T.StringType()) for c in SERIES_KEY],
    T.StructField("day", T.DateType()),
    T.StructField("n_bars", T.LongType()),
    T.StructField("since", T.TimestampNTZType()),
    *[T.StructField(c, T.DoubleType()) for c in ("ema_fast", "ema_slow", "ema_sig", "obv_local")],
])
SIDE_TABLES = {
    "skipped_bars": T.StructType([*[f for f in PRICE_VOLUME if f.name in BAR_KEY], T.StructField("n", T.LongType())]),
    "migrated_bars": T.StructType([*PRICE_VOLUME.fields[:3], T.StructField("outcome", T.StringType()), *PRICE_VOLUME.fields[3:]]),
    "factor_state": FACTOR_STATE,
    "empty_payloads": EMPTY_PAYLOADS,
    "decoded_bars": RAW_BARS,
    "bar_quarantine": QUARANTINE,
    "payload_triage": TRIAGE,
    "impact_rejects": IMPACT_REJECTS,
    "factor_decisions": FACTOR_DECISIONS,
    "story_batch_decisions": STORY_BATCH_DECISIONS,
    "load_progress": LOAD_PROGRESS,
}

ALL_TABLES = {**STORE_TABLES, **INPUT_TABLES, **SIDE_TABLES}

# Bar interval labels and their length in minutes, finest first.
INTERVAL_MINUTES = {
    "1min": 1,
    "5min": 5,
    "15min": 15,
    "30min": 30,
    "60min": 60,
    "1day": 1440,
    "1week": 10080,
}
INTRADAY_INTERVALS = ["1min", "5min", "15min", "30min", "60min"]

BAR_VENDORS = ["alpha_vantage", "twelve_data", "finnhub", "polygon"]
NEWS_VENDORS = ["alpha_vantage", "finnhub", "marketaux", "newsapi"]

# The built-in factors, in catalogue order; ``operators.factors`` defines them.
BUILTIN_FACTORS = [
    "return_1", "log_return_1", "rolling_return_5", "rolling_return_10", "rolling_return_20",
    "volatility_5", "volatility_10", "volatility_20", "sma_5", "sma_10", "sma_20", "sma_50",
    "ema_12", "ema_26", "macd", "macd_signal", "macd_hist", "rsi_14", "kdj_k", "kdj_d", "kdj_j",
    "atr_14", "boll_mid_20", "boll_upper_20", "boll_lower_20", "boll_width_20", "obv",
    "volume_sma_20", "volume_ratio_20", "hl_spread_pct", "close_position_in_range", "momentum_10",
    "roc_10", "williams_r_14", "cci_20", "zscore_20",
]

# Tables of a store from before bars had an interval, in their upgraded form.
ALL_TABLES |= {"old_price_volume": PRICE_VOLUME, "old_factor_values": FACTOR_VALUES}
