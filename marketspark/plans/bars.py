"""Bar jobs over a folder of tables: cleaning, loading, coverage and resampling.

Every function takes a Spark session and ``root``, the folder holding the
``<table>.parquet`` datasets, and returns a DataFrame.  Jobs that write do
so in a new store seeded from ``root`` in the session's shared folder
(:meth:`Store.scratch`), so the input folder itself is never changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.timestamps import parse_vendor_time
from marketspark.operators import clean, coverage, portfolio, quality, reads, repair, resample
from marketspark.plans import jobs
from marketspark.plans.store import Store, materialize
from marketspark.sources.tables import read_table


def normalize_bars(spark: SparkSession, root: str) -> DataFrame:
    """Typed landed bars that have a time and all four prices (rejects quarantined)."""
    landing = read_table(spark, root, "bar_landing")
    Store.scratch(spark, root).replace("bar_quarantine", clean.quarantine_bars(landing))
    return clean.normalize_bars(landing)


def quarantine_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Every landed bar that cleaning rejects, with the first reason."""
    return clean.quarantine_bars(read_table(spark, root, "bar_landing"))


def dedupe_bars(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned landed bar per key: the latest arrival."""
    return clean.dedupe_bars(clean.normalize_bars(read_table(spark, root, "bar_landing")))


def clip_bars(spark: SparkSession, root: str) -> DataFrame:
    """Decoded payload bars inside their response's requested window."""
    return jobs.vendor_bars(read_table(spark, root, "payloads")).select(*clean.TYPED_BAR_COLUMNS)


def normalize_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landed time text and the timestamp it reads as (NULL if none)."""
    texts = read_table(spark, root, "bar_landing").select(F.col("ts").alias("ts_text")).where(
        F.col("ts_text").isNotNull()).distinct()
    return texts.select("ts_text", parse_vendor_time(F.col("ts_text")).alias("ts"))


def load_landed_bars(spark: SparkSession, root: str) -> DataFrame:
    """Clean, deduplicate and append landed bars to a store seeded from ``root``; the rows appended."""
    store = Store.scratch(spark, root)
    result = jobs.load_landed_bars(store, read_table(spark, root, "bar_landing"))
    return result.appended


def ensure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Make sure a store seeded from ``root`` has all five tables; their row counts."""
    return jobs.ensure_tables(Store.scratch(spark, root))


def append_new_bars(spark: SparkSession, root: str) -> DataFrame:
    """Append the clipped bars of every ok price response to a seeded store; the rows added."""
    store = Store.scratch(spark, root)
    return jobs.append_new_bars(store, jobs.vendor_bars(read_table(spark, root, "payloads")))


def vendor_bar_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Landed closes against stored closes of the same bar key."""
    return quality.vendor_bar_disagreement(read_table(spark, root, "bar_landing"),
                                           read_table(spark, root, "price_volume"))


def series_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Per stored series: rows, distinct times, first and last bar time."""
    return quality.series_inventory(read_table(spark, root, "price_volume"))


def volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate volume quantiles per stored series."""
    return quality.volume_quantiles(read_table(spark, root, "price_volume"))


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    """Resolved requests, written once: every range join below uses them in several branches."""
    return materialize(coverage.resolve_requests(read_table(spark, root, "requests")))


def resolve_requests(spark: SparkSession, root: str) -> DataFrame:
    """A concrete fetch window and status per request."""
    return _resolved(spark, root)


def bar_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars inside each ok price request's window: count, first, last."""
    return coverage.bar_coverage(_resolved(spark, root), read_table(spark, root, "price_volume"))


def missing_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Head and tail ranges of each ok price request not yet covered."""
    return coverage.missing_ranges(_resolved(spark, root), read_table(spark, root, "price_volume"))


def scan_series(spark: SparkSession, root: str) -> DataFrame:
    """Stored bars of each ok price request inside its window, in time order."""
    return coverage.scan_series(_resolved(spark, root), read_table(spark, root, "price_volume"))


def pick_source_interval(spark: SparkSession, root: str) -> DataFrame:
    """Finest stored interval near the window of each daily or weekly request."""
    return resample.pick_source_interval(_resolved(spark, root), read_table(spark, root, "price_volume"))


def resample_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's finest intraday series rolled up to daily bars."""
    return resample.resample_daily(read_table(spark, root, "price_volume"))


def resample_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Every ticker's finest series below a week rolled up to Monday-labelled weeks."""
    return resample.resample_weekly(read_table(spark, root, "price_volume"))


def derive_bars(spark: SparkSession, root: str) -> DataFrame:
    """Coarse bars derived for daily and weekly requests, appended to a seeded store."""
    store = Store.scratch(spark, root)
    return store.append("price_volume", resample.derive_bars(_resolved(spark, root), store.read("price_volume")))


def ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Serve every price request: derive, fill missing ranges from vendors, refresh factors."""
    store = Store.scratch(spark, root)
    return jobs.ingest_bars(store, read_table(spark, root, "requests"), read_table(spark, root, "payloads"))


def bar_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Interior holes of every stored series, with the bars and weekdays they miss."""
    return coverage.bar_gaps(read_table(spark, root, "price_volume"))


def top_bars(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` stored bars by ticker, interval and newest time."""
    return reads.top_bars(read_table(spark, root, "price_volume"), n)


def add_missing_column(spark: SparkSession, root: str) -> DataFrame:
    """The bar and factor tables of an older store, brought up to the current schema.

    Both were written before bars had an interval and get ``bar_interval =
    'unknown'``; a table that has the column stays unwritten.  Returns the
    rows of both, with their table's name.
    """
    store = Store.scratch(spark, root)
    tables = []
    for name in ("old_price_volume", "old_factor_values"):
        store.upgrade(name)
        tables.append(store.read(name).select(F.lit(name).alias("table_name"), "*"))
    return tables[0].unionByName(tables[1], allowMissingColumns=True)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the derived daily bars to the bar table by column position; the rows appended."""
    store = Store.scratch(spark, root)
    daily = resample.resample_daily(store.read("price_volume"))
    return jobs.append_rows(store, "price_volume", daily)


def refresh_old_store(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the factors of an older store as it lies, without its interval column; its factor values afterwards."""
    names = {"price_volume": "old_price_volume", "factor_values": "old_factor_values"}
    return jobs.refresh_unambiguous_factors(Store.scratch(spark, root, names))


def migrate_old_store(spark: SparkSession, root: str) -> DataFrame:
    """Move an older store's bars and factor values into a seeded store under their real interval; every bar's outcome."""
    return jobs.migrate_old_store(Store.scratch(spark, root), read_table(spark, root, "old_price_volume"),
                                  read_table(spark, root, "old_factor_values"))


def repair_stored_bars(spark: SparkSession, root: str) -> DataFrame:
    """The bar table of a seeded store after its unusable rows are mended from landed bars, or dropped."""
    return jobs.repair_stored_bars(Store.scratch(spark, root), read_table(spark, root, "bar_landing"))


def merge_vendor_bars(spark: SparkSession, root: str) -> DataFrame:
    """All vendors' landed bars merged into one series on the exchange's clock."""
    return repair.merge_vendor_bars(read_table(spark, root, "bar_landing"))


def peer_tickers(spark: SparkSession, root: str) -> DataFrame:
    """For every ticker the ten others whose daily returns move most like its own."""
    return portfolio.peer_tickers(read_table(spark, root, "price_volume"))
