"""The 36 built-in technical factors, for all series at once.

A *series* is the bars of one (ticker, bar_interval), identical rows once,
rows missing any price skipped, in time order.  Windows count bars, not
time, and end at the current bar.  A rolling mean or deviation over ``k``
bars needs ``k`` values.  Divisions by zero give no value, and only
defined, finite values are kept in the long form.

How the work is spread
----------------------
A window over a whole series would put each series in one task, and one
series may hold a large share of all bars.  Instead:

1. Bars are numbered inside their (series, day) block, and the block sizes
   are summed into block offsets over a small per-day table.  That gives
   every bar its exact 0-based index ``i`` in its series without ordering
   a whole series in one place.
2. Series are cut into chunks of ``CHUNK_ROWS`` bars.  The last
   ``LOOKBACK`` bars of each chunk are copied into the next chunk as
   context, so lags and rolling windows of up to 50 bars are exact inside
   a chunk.  All lag and rolling windows are partitioned by
   (series, chunk): one shuffle, one sort.
3. The two running quantities that reach back to the first bar, on-balance
   volume and the exponential means, are computed chunk-locally and then
   carried across chunks through a per-chunk table (one row per chunk),
   joined back on (series, chunk).

Exponential means
-----------------
``ema(x, s)``: ``y0 = x0`` and ``yi = (1 - a)·y(i-1) + a·xi`` with
``a = 2/(s + 1)``.  With ``r = 1 - a``, ``u0 = x0`` and ``ui = a·xi``, it is
``yi = sum(uk·r^(i-k))``.  Inside a chunk starting at bar ``s`` the local
part ``r^j · sum(uk·r^-jk)`` (``j = i - s``) is a running sum; the rest is
``r^(j+1)·y(s-1)``.  The chunk size is picked so ``r^CHUNK`` is below 1e-10,
which makes ``y(s-1) = L(c-1) + R·L(c-2) + R²·L(c-3)`` (``L`` the local
value at a chunk's last bar, ``R = r^CHUNK``) exact to double precision,
while ``r^-CHUNK`` stays far from overflow.

Going on from a day
-------------------
The state after a series' last bar of a day is its number of bars, the time
from which ``LOOKBACK`` bars lead up to it, and the running quantities.  Given
the bars from that time on, the state takes the place of the chunk before the
first one, and only later bars get factors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.numbers import finite_or_null
from marketspark.plans.store import materialize
from marketspark.schemas import BUILTIN_FACTORS, PRICE_COLUMNS, SERIES_KEY

# The factors each report groups, in catalogue order.
FACTOR_GROUPS = {
    "return_factors": ["return_1", "log_return_1", "rolling_return_5", "rolling_return_10",
                       "rolling_return_20", "momentum_10", "roc_10"],
    "volatility_factors": ["volatility_5", "volatility_10", "volatility_20"],
    "moving_average_factors": ["sma_5", "sma_10", "sma_20", "sma_50", "boll_mid_20",
                               "boll_upper_20", "boll_lower_20", "boll_width_20", "zscore_20"],
    "ema_macd_factors": ["ema_12", "ema_26", "macd", "macd_signal", "macd_hist"],
    "rsi_14": ["rsi_14"],
    "kdj_factors": ["kdj_k", "kdj_d", "kdj_j"],
    "atr_14": ["atr_14"],
    "volume_factors": ["obv", "volume_sma_20", "volume_ratio_20"],
    "bar_shape_factors": ["hl_spread_pct", "close_position_in_range"],
    "oscillator_factors": ["williams_r_14", "cci_20"],
}

EMA_SPANS = {"fast": 12, "slow": 26, "signal": 9}
# Longest look back of any factor: sma_50 uses the 49 bars before the current one.
LOOKBACK = 49
EMA_FACTORS = {"ema_12", "ema_26", "macd", "macd_signal", "macd_hist"}


def chunk_rows(spans=tuple(EMA_SPANS.values()), lookback: int = LOOKBACK) -> int:
    """A power-of-two chunk length that suits every EMA span.

    It must make ``r^B`` negligible (``B·-ln r >= 24``) and keep ``r^-B``
    finite with room to spare (``B·-ln r <= 500``).
    """
    rates = [-math.log(1 - 2 / (s + 1)) for s in spans if s > 1]
    low = max([24 / k for k in rates] + [4 * lookback])
    high = min([500 / k for k in rates], default=float("inf"))
    size = 1 << math.ceil(math.log2(low))
    while size * 2 <= high and size < 2048:
        size *= 2
    if size > high:
        raise ValueError(f"EMA spans {spans} need different chunk lengths")
    return size


CHUNK_ROWS = chunk_rows()


# ---------------------------------------------------------------------------
# Series preparation
# ---------------------------------------------------------------------------
def series_bars(price_volume: DataFrame) -> DataFrame:
    """Bars usable for factors: every price present; missing volume is 0."""
    usable = F.col("ts").isNotNull()
    for c in PRICE_COLUMNS:
        usable = usable & F.col(c).isNotNull()
    return price_volume.where(usable).select(
        "ts", "ticker", "bar_interval", *PRICE_COLUMNS,
        F.coalesce(F.col("volume"), F.lit(0)).cast("bigint").alias("volume"),
    )


def number_bars(bars: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Drop identical rows and add ``i``, the 0-based index of a bar in its series.

    Work is spread over (series, day) blocks: each block numbers its own
    bars, and each block's offset is the running sum of the block sizes
    before it, computed over a table with one row per block.  ``seen`` is the
    number of bars up to the series' ``state``, if it has one.
    """
    values = ["ts", *PRICE_COLUMNS, "volume"]
    block = [*SERIES_KEY, "day"]
    in_block = Window.partitionBy(*block).orderBy(*values)
    with_day = bars.withColumn("day", F.to_date("ts"))
    previous = F.lag(F.struct(*values)).over(in_block)
    distinct = materialize(
        with_day.withColumn("_prev", previous)
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.struct(*values)))
        .drop("_prev")
        .withColumn("_rn", F.row_number().over(in_block))
    )
    sizes = distinct.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*SERIES_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    seen = F.lit(0)
    if state is not None:
        sizes_before = F.sum(F.when(F.col("day") <= F.col("_until"), F.col("_n"))).over(Window.partitionBy(*SERIES_KEY))
        offsets = offsets.join(state.select(*SERIES_KEY, "n_bars", F.col("day").alias("_until")), SERIES_KEY, "left").withColumn(
            "_offset", F.col("_offset") + F.coalesce(F.col("n_bars") - sizes_before, F.lit(0)))
        seen = F.coalesce("n_bars", F.lit(0))
    offsets = offsets.select(*block, "_offset", seen.cast("bigint").alias("seen"))
    return (
        distinct.join(offsets, block)
        .select("ts", "ticker", "bar_interval", *PRICE_COLUMNS, "volume",
                (F.col("_offset") + F.col("_rn") - 1).alias("i"), "seen")
    )


def chunk_with_context(numbered: DataFrame, size: int = CHUNK_ROWS, lookback: int = LOOKBACK) -> DataFrame:
    """Assign chunks; copy each chunk's last ``lookback`` bars into the next one.

    Copies carry ``ctx = true``: they serve as look back and give no output.
    Bars that were ``seen`` already are only copied.
    """
    new = F.col("i") - F.col("seen")
    chunk = F.floor(new / size)
    j = new - chunk * size
    shifts = F.when(j >= size - lookback, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return (
        numbered.withColumn("_shift", F.explode(shifts))
        .withColumn("chunk", chunk + F.col("_shift"))
        .withColumn("ctx", F.col("_shift") == 1)
        .withColumn("j", F.col("i") - F.col("seen") - F.col("chunk") * size)
        .where("chunk >= 0").drop("_shift", "seen")
    )


# ---------------------------------------------------------------------------
# Window helpers
# ---------------------------------------------------------------------------
CHUNK_KEY = [*SERIES_KEY, "chunk"]


def _in_chunk():
    return Window.partitionBy(*CHUNK_KEY).orderBy("i")


def _running():
    return _in_chunk().rowsBetween(Window.unboundedPreceding, 0)


def _by_chunk():
    return Window.partitionBy(*SERIES_KEY).orderBy("chunk")


def _trailing(n: int):
    return _in_chunk().rowsBetween(-(n - 1), 0)


def roll(fn, x: Column, n: int) -> Column:
    """``fn`` over the last ``n`` bars, only when all ``n`` have a value."""
    return F.when(F.count(x).over(_trailing(n)) == n, fn(x).over(_trailing(n)))


def roll_full(fn, x: Column, n: int, first_missing: int = 0) -> Column:
    """``roll`` for an input that has a value on every bar after the first ``first_missing``.

    The window then holds ``n`` values exactly from bar ``n - 1 + first_missing``
    on, so no count over the window is needed.
    """
    return F.when(F.col("i") >= n - 1 + first_missing, fn(x).over(_trailing(n)))


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a, b)


def _lag(col: str, k: int) -> Column:
    return F.lag(col, k).over(_in_chunk())


def _rate(span: int) -> float:
    return 1.0 - 2.0 / (span + 1)


def _ema_local(x: Column, span: int, first: Column) -> Column:
    """Chunk-local EMA part ``r^j · sum(u·r^-j)``; context rows add nothing."""
    r = _rate(span)
    if r == 0.0:
        return x
    a = 1.0 - r
    u = F.when(F.col("ctx"), F.lit(0.0)).when(first, x).otherwise(x * a)
    scaled = F.sum(u * F.pow(F.lit(r), -F.col("j"))).over(_running())
    return F.pow(F.lit(r), F.col("j")) * scaled


def _carry(df: DataFrame, locals_: dict[str, int], sums: list[str], size: int, state: DataFrame | None) -> DataFrame:
    """Per chunk: the EMA value before the chunk and the sums of earlier chunks.

    ``locals_`` maps local EMA columns to their span, ``sums`` names chunk
    running sums.  Returns one row per (series, chunk).
    """
    last = [F.max_by(F.col(c), F.col("i")).alias(c) for c in [*locals_, *sums]]
    ends = df.groupBy(*CHUNK_KEY).agg(*last)
    if state is not None:
        ends = ends.unionByName(state.select(*SERIES_KEY, F.lit(-1).cast("bigint").alias("chunk"), *locals_, *sums))
    out = [*CHUNK_KEY]
    for c, span in locals_.items():
        big_r = _rate(span) ** size
        lags = [F.coalesce(F.lag(c, k).over(_by_chunk()), F.lit(0.0)) for k in (1, 2, 3)]
        out.append((lags[0] + lags[1] * big_r + lags[2] * big_r * big_r).alias(f"{c}_carry"))
    before = _by_chunk().rowsBetween(Window.unboundedPreceding, -1)
    for c in sums:
        out.append(F.coalesce(F.sum(c).over(before), F.lit(0.0)).alias(f"{c}_carry"))
    return ends.select(*out)


def _apply_carry(x_local: str, span: int) -> Column:
    r = _rate(span)
    return F.col(x_local) + F.pow(F.lit(r), F.col("j") + 1) * F.col(f"{x_local}_carry")


# ---------------------------------------------------------------------------
# The factors
# ---------------------------------------------------------------------------
# Factors that are one function of one input over the last bars: function, input, bars.
ROLLING = {
    **{f"volatility_{n}": ("stddev_samp", "ret1", n) for n in (5, 10, 20)},
    **{f"sma_{n}": ("avg", "close", n) for n in (5, 10, 20, 50)},
    "atr_14": ("avg", "tr", 14),
    "volume_sma_20": ("avg", "vol", 20),
}
# Factors of a single bar, which need no window.
BAR_SHAPE = {"hl_spread_pct", "close_position_in_range"}


def _signal(mean: str, span: int) -> Column:
    """The signal-span mean of the close's ``span`` mean, from that mean and the signal-span mean of the close.

    Two exponential means in a row, with rates ``r`` and ``q`` and the same first value, are a weighted
    difference of the two single ones, so the second mean needs no pass of its own.
    """
    r, q = _rate(span), _rate(EMA_SPANS["signal"])
    return ((1 - q) * r * F.col(mean) - (1 - r) * q * F.col("ema_close_signal")) / (r - q)


def definitions() -> dict[str, Column]:
    """Every built-in factor as an expression over a bar's prices and windows."""
    c, h, lo = F.col("close"), F.col("high"), F.col("low")
    sd, sma20, ratio = F.col("sd_20"), F.col("sma_20"), _div(F.col("close"), F.col("c1"))
    return {
        "return_1": F.col("ret1"),
        "log_return_1": F.when(ratio > 0, F.log(ratio)),
        "rolling_return_5": _div(c, F.col("c5")) - 1,
        "rolling_return_10": _div(c, F.col("c10")) - 1,
        "rolling_return_20": _div(c, F.col("c20")) - 1,
        "rsi_14": 100 - 100 / (1 + _div(F.col("avg_gain"), F.col("avg_loss"))),
        "kdj_k": F.col("kdj_k"),
        "kdj_d": F.col("kdj_d"),
        "kdj_j": 3 * F.col("kdj_k") - 2 * F.col("kdj_d"),
        "boll_mid_20": sma20,
        "boll_upper_20": sma20 + 2 * sd,
        "boll_lower_20": sma20 - 2 * sd,
        "boll_width_20": _div((sma20 + 2 * sd) - (sma20 - 2 * sd), sma20),
        "volume_ratio_20": _div(F.col("vol"), F.col("volume_sma_20")),
        "hl_spread_pct": _div(h - lo, c),
        "close_position_in_range": _div(c - lo, h - lo),
        "momentum_10": c - F.col("c10"),
        "roc_10": 100 * (_div(c, F.col("c10")) - 1),
        "williams_r_14": -100 * _div(F.col("hi14") - c, F.col("hi14") - F.col("lo14")),
        "cci_20": F.when(~F.col("flat_tp20"),
                         _div(F.col("tp") - F.col("tp_mean"), 0.015 * F.col("tp_mad"))),
        "zscore_20": F.when(~F.col("flat_c20"), _div(c - sma20, sd)),
        **{name: F.col(name) for name in ROLLING},
        "obv": F.col("obv_local") + F.col("obv_local_carry"),
        "ema_12": _apply_carry("ema_fast", EMA_SPANS["fast"]),
        "ema_26": _apply_carry("ema_slow", EMA_SPANS["slow"]),
        "macd": F.col("ema_12") - F.col("ema_26"),
        "macd_signal": _signal("ema_12", EMA_SPANS["fast"]) - _signal("ema_26", EMA_SPANS["slow"]),
        "macd_hist": F.col("macd") - F.col("macd_signal"),
    }


def formula_texts() -> dict[str, str]:
    """The catalogue's text for each built-in factor, written out from its definition."""
    texts = {name: str(value).removeprefix("Column<'").removesuffix("'>") for name, value in definitions().items()}
    texts |= {name: f"{function}({column}) over {bars} bars" for name, (function, column, bars) in ROLLING.items()}
    return {name: texts[name] for name in BUILTIN_FACTORS}


def with_factors(price_volume: DataFrame, names=BUILTIN_FACTORS, size: int = CHUNK_ROWS) -> DataFrame:
    """One row per usable bar with the requested factor columns (wide form).

    Only the factors named are built; the EMA and OBV carry steps run only
    when a requested factor needs them.
    """
    names = list(names)
    return _computed(price_volume, names, size).select("ts", "ticker", "bar_interval", *names)


def factors_and_state(price_volume: DataFrame, state: DataFrame | None = None,
                      size: int = CHUNK_ROWS) -> tuple[DataFrame, DataFrame]:
    """All factors in wide form, and each series' state after every day with the number of bars that got factors.

    ``state`` has one state for some series.  Of those, ``price_volume`` must hold the
    bars from ``since`` on, and only bars after the state's day get factors.
    """
    computed = _computed(price_volume, list(BUILTIN_FACTORS), size, state)
    running = {"ema_fast": "ema_12", "ema_slow": "ema_26", "ema_sig": "ema_close_signal", "obv_local": "obv"}
    last = F.max_by(F.struct((F.col("i") + 1).alias("n_bars"), "since", *[F.col(c).alias(n) for n, c in running.items()]), "i")
    states = computed.groupBy(*SERIES_KEY, F.to_date("ts").alias("day")).agg(
        last.alias("s"), F.count(F.lit(1)).alias("day_bars"))
    return (computed.select("ts", "ticker", "bar_interval", *BUILTIN_FACTORS),
            states.select(*SERIES_KEY, "day", "s.*", "day_bars"))


def _computed(price_volume: DataFrame, names: list[str], size: int, state: DataFrame | None = None) -> DataFrame:
    """The named factors, with ``i`` and what else the state needs if all are named."""
    unknown = set(names) - set(BUILTIN_FACTORS)
    if unknown:
        raise ValueError(f"unknown factors: {sorted(unknown)}")
    want = set(names)
    need_ema = bool(want & EMA_FACTORS)
    need_obv = "obv" in want

    if want <= BAR_SHAPE:
        defined = definitions()
        return series_bars(price_volume).select("ts", "ticker", "bar_interval", *[defined[n].alias(n) for n in names])

    bars = chunk_with_context(number_bars(series_bars(price_volume), state), size)
    c, h, lo, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume").cast("double")
    first = F.col("i") == 0

    # Stage 1: lags and per-bar inputs.
    s1 = bars.select(
        "*",
        _lag("close", 1).alias("c1"), _lag("close", 5).alias("c5"),
        _lag("close", 10).alias("c10"), _lag("close", 20).alias("c20"),
        F.coalesce(_lag("ts", LOOKBACK - 1), F.first("ts").over(_running())).alias("since"),
    )
    diff = F.col("close") - F.col("c1")
    s1 = s1.select(
        "*",
        (_div(c, F.col("c1")) - 1).alias("ret1"),
        F.when(diff > 0, diff).when(diff.isNotNull(), F.lit(0.0)).alias("gain"),
        F.when(diff < 0, -diff).when(diff.isNotNull(), F.lit(0.0)).alias("loss"),
        F.greatest(h - lo, F.abs(h - F.col("c1")), F.abs(lo - F.col("c1"))).alias("tr"),
        ((h + lo + c) / 3).alias("tp"),
        F.when(F.col("ctx"), F.lit(0.0)).otherwise(F.coalesce(F.signum(diff), F.lit(0.0)) * v).alias("obv_step"),
        v.alias("vol"),
    )

    # Stage 2: rolling windows and the chunk-local running parts.
    w20 = _trailing(20)
    s2_cols = [
        # Only returns can be missing inside a series.
        *[(roll if column == "ret1" else roll_full)(getattr(F, function), F.col(column), n).alias(name)
          for name, (function, column, n) in ROLLING.items()],
        roll_full(F.stddev_samp, c, 20).alias("sd_20"),
        (F.max(c).over(w20) == F.min(c).over(w20)).alias("flat_c20"),
        roll_full(F.avg, F.col("gain"), 14, first_missing=1).alias("avg_gain"),
        roll_full(F.avg, F.col("loss"), 14, first_missing=1).alias("avg_loss"),
        roll_full(F.min, lo, 9).alias("lo9"), roll_full(F.max, h, 9).alias("hi9"),
        roll_full(F.min, lo, 14).alias("lo14"), roll_full(F.max, h, 14).alias("hi14"),
        roll_full(F.avg, F.col("tp"), 20).alias("tp_mean"),
        F.collect_list("tp").over(w20).alias("tp_window"),
        (F.max("tp").over(w20) == F.min("tp").over(w20)).alias("flat_tp20"),
    ]
    if need_ema:
        s2_cols += [_ema_local(c, EMA_SPANS["fast"], first).alias("ema_fast"),
                    _ema_local(c, EMA_SPANS["slow"], first).alias("ema_slow"),
                    _ema_local(c, EMA_SPANS["signal"], first).alias("ema_sig")]
    if need_obv:
        s2_cols.append(F.sum("obv_step").over(_running()).alias("obv_local"))
    s2 = s1.select("*", *s2_cols)

    # Stage 3: factors built on stage-2 windows; context rows leave here.
    kdj_k = 100 * _div(c - F.col("lo9"), F.col("hi9") - F.col("lo9"))
    mad = F.aggregate("tp_window", F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("tp_mean"))) / 20
    s3 = s2.select("*", kdj_k.alias("kdj_k"), mad.alias("tp_mad")).select(
        "*", roll(F.avg, F.col("kdj_k"), 3).alias("kdj_d")
    ).where(~F.col("ctx"))

    defined = definitions()
    carried = EMA_FACTORS | {"obv"}
    direct = {n: value for n, value in defined.items() if n not in carried}
    keys = ["ts", "ticker", "bar_interval"]
    out = s3.select(*keys, *[direct[n].cast("double").alias(n) for n in names if n in direct],
                    *((["chunk", "i", "j", "since"] + (["ema_fast", "ema_slow", "ema_sig"] if need_ema else [])
                       + (["obv_local"] if need_obv else [])) if need_ema or need_obv else []))
    if not (need_ema or need_obv):
        return out

    # Stage 4: carry the running parts across chunks.  The table feeds a
    # per-chunk summary and the join back to it, so it is materialised once.
    out = materialize(out)
    spans = {"ema_fast": EMA_SPANS["fast"], "ema_slow": EMA_SPANS["slow"], "ema_sig": EMA_SPANS["signal"]} if need_ema else {}
    out = out.join(_carry(out, spans, ["obv_local"] if need_obv else [], size, state), CHUNK_KEY)
    if need_obv:
        out = out.withColumn("obv", defined["obv"])
    if need_ema:
        out = out.select("*", defined["ema_12"].alias("ema_12"), defined["ema_26"].alias("ema_26"),
                         _apply_carry("ema_sig", EMA_SPANS["signal"]).alias("ema_close_signal"))
        out = out.select("*", defined["macd"].alias("macd"), defined["macd_signal"].alias("macd_signal"))
        out = out.withColumn("macd_hist", defined["macd_hist"])
    return out.withColumns({n: F.col(n).cast("double") for n in names})


def factors_long(wide: DataFrame, names=None) -> DataFrame:
    """Wide factor columns to (factor_name, factor_value) rows.

    Missing, NaN and infinite values are dropped.
    """
    names = list(names) if names is not None else [c for c in wide.columns if c in BUILTIN_FACTORS]
    long = wide.unpivot(["ts", "ticker", "bar_interval"], names, "factor_name", "factor_value")
    return long.select("ts", "ticker", "bar_interval", "factor_name",
                       finite_or_null(F.col("factor_value")).alias("factor_value")).where(
        F.col("factor_value").isNotNull()
    )


def factor_rows(price_volume: DataFrame, names=BUILTIN_FACTORS) -> DataFrame:
    """Long-form factor rows of every series for the named factors."""
    return factors_long(with_factors(price_volume, names), names)
