"""Factor jobs: the built-in factor reports, refreshing the store and factor research."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import portfolio, quality, reads, research
from marketspark.operators.factors import FACTOR_GROUPS, factor_rows
from marketspark.plans import jobs
from marketspark.plans.store import Store
from marketspark.sources.tables import read_table


def _group(spark: SparkSession, root: str, group: str) -> DataFrame:
    return factor_rows(read_table(spark, root, "price_volume"), FACTOR_GROUPS[group])


def single_factor(name: str):
    """A query for one built-in factor: its rows for every stored series."""

    def query(spark: SparkSession, root: str) -> DataFrame:
        return factor_rows(read_table(spark, root, "price_volume"), [name])

    query.__name__ = name
    query.__doc__ = f"The built-in factor {name} of every stored series, in long form."
    return query


# One query per built-in factor, in catalogue order.
return_1 = single_factor("return_1")
log_return_1 = single_factor("log_return_1")
rolling_return_5 = single_factor("rolling_return_5")
rolling_return_10 = single_factor("rolling_return_10")
rolling_return_20 = single_factor("rolling_return_20")
volatility_5 = single_factor("volatility_5")
volatility_10 = single_factor("volatility_10")
volatility_20 = single_factor("volatility_20")
sma_5 = single_factor("sma_5")
sma_10 = single_factor("sma_10")
sma_20 = single_factor("sma_20")
sma_50 = single_factor("sma_50")
ema_12 = single_factor("ema_12")
ema_26 = single_factor("ema_26")
macd = single_factor("macd")
macd_signal = single_factor("macd_signal")
macd_hist = single_factor("macd_hist")
kdj_k = single_factor("kdj_k")
kdj_d = single_factor("kdj_d")
kdj_j = single_factor("kdj_j")
boll_mid_20 = single_factor("boll_mid_20")
boll_upper_20 = single_factor("boll_upper_20")
boll_lower_20 = single_factor("boll_lower_20")
boll_width_20 = single_factor("boll_width_20")
obv = single_factor("obv")
volume_sma_20 = single_factor("volume_sma_20")
volume_ratio_20 = single_factor("volume_ratio_20")
hl_spread_pct = single_factor("hl_spread_pct")
close_position_in_range = single_factor("close_position_in_range")
momentum_10 = single_factor("momentum_10")
roc_10 = single_factor("roc_10")
williams_r_14 = single_factor("williams_r_14")
cci_20 = single_factor("cci_20")
zscore_20 = single_factor("zscore_20")


def return_factors(spark: SparkSession, root: str) -> DataFrame:
    """Returns, rolling returns, momentum and rate of change of every stored series."""
    return _group(spark, root, "return_factors")


def volatility_factors(spark: SparkSession, root: str) -> DataFrame:
    """Rolling deviation of one-bar returns over 5, 10 and 20 bars."""
    return _group(spark, root, "volatility_factors")


def moving_average_factors(spark: SparkSession, root: str) -> DataFrame:
    """Simple moving averages, Bollinger bands and close z-score."""
    return _group(spark, root, "moving_average_factors")


def ema_macd_factors(spark: SparkSession, root: str) -> DataFrame:
    """Exponential means of 12 and 26 bars and MACD with its signal."""
    return _group(spark, root, "ema_macd_factors")


def rsi_14(spark: SparkSession, root: str) -> DataFrame:
    """Relative strength index from simple mean gains and losses."""
    return _group(spark, root, "rsi_14")


def kdj_factors(spark: SparkSession, root: str) -> DataFrame:
    """Raw stochastic K, its 3-bar mean D and J = 3K - 2D."""
    return _group(spark, root, "kdj_factors")


def atr_14(spark: SparkSession, root: str) -> DataFrame:
    """Average true range as a 14-bar simple mean."""
    return _group(spark, root, "atr_14")


def volume_factors(spark: SparkSession, root: str) -> DataFrame:
    """On-balance volume, 20-bar mean volume and volume ratio."""
    return _group(spark, root, "volume_factors")


def bar_shape_factors(spark: SparkSession, root: str) -> DataFrame:
    """Range over close and close position within the bar."""
    return _group(spark, root, "bar_shape_factors")


def oscillator_factors(spark: SparkSession, root: str) -> DataFrame:
    """Williams %R and commodity channel index."""
    return _group(spark, root, "oscillator_factors")


def factors_long(spark: SparkSession, root: str) -> DataFrame:
    """All 36 built-in factors of every stored series, written to a seeded store.

    The built-in rows of each refreshed series replace the stored ones;
    custom factors and other series stay.  Returns the rows written.
    """
    store = Store.scratch(spark, root)
    return jobs.refresh_factors(store)


def refresh_factors(spark: SparkSession, root: str) -> DataFrame:
    """Register missing built-in names, then recompute and replace every series' factors.

    Returns the factor table after the job.
    """
    store = Store.scratch(spark, root)
    jobs.register_builtin_factors(store)
    jobs.refresh_factors(store)
    return store.read("factor_values")


def stale_factor_series(spark: SparkSession, root: str) -> DataFrame:
    """Stored factors whose values stop before their series' last bar."""
    return quality.stale_factor_series(read_table(spark, root, "factor_values"),
                                       read_table(spark, root, "price_volume"))


def orphan_factor_values(spark: SparkSession, root: str) -> DataFrame:
    """Stored factor values whose name is missing from the catalogue."""
    return quality.orphan_factor_values(read_table(spark, root, "factor_values"),
                                        read_table(spark, root, "factor_master"))


def factor_next_return_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each stored factor with the next-bar return, per interval."""
    return quality.factor_next_return_correlation(read_table(spark, root, "factor_values"),
                                                  read_table(spark, root, "price_volume"))


def factor_redundancy(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of every two stored factors, to find factors that repeat each other."""
    return research.factor_redundancy(read_table(spark, root, "factor_values"))


def factor_sharpe_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Every catalogue factor's Sharpe ratio from its stored values; fills the gaps in a seeded store's catalogue."""
    return jobs.backfill_factor_sharpe(Store.scratch(spark, root))


def factor_portfolio_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Every factor as a daily long-short portfolio over all tickers, with equity, drawdown and the market's return."""
    return portfolio.factor_portfolio_backtest(read_table(spark, root, "price_volume"), read_table(spark, root, "factor_values"))


def research_panel(spark: SparkSession, root: str) -> DataFrame:
    """Every stored bar with its factors, recent news and next return: the frame for testing strategies."""
    return research.research_panel(*[
        read_table(spark, root, t) for t in ("price_volume", "factor_values", "news_master", "news_impact")])


def top_factor_values(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored factor values by ticker, interval, newest time, name."""
    return reads.top_factor_values(read_table(spark, root, "factor_values"), n)

