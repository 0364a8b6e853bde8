"""Jobs that change the store: loading bars and stories, refreshing factors, curating.

Each job reads the current tables from a :class:`Store`, computes the rows
to add or the next content with the operators, and commits the result.
Bars, stories and catalogue rows are appended by anti joins against what is
stored, and replacements are whole new commits, so a rerun after a crash adds
nothing twice.  Impacts and raw rows may repeat; for them the caller names the
batch, and a batch is added once.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.operators import catalogue as cat
from marketspark.operators.clean import clip_bars, dedupe_bars, normalize_bars, quarantine_bars
from marketspark.operators.coverage import missing_ranges, resolve_requests
from marketspark.operators.factors import factors_and_state, factors_long
from marketspark.operators.news import ARRIVAL, RESPONSE_THEN_TIME, new_impacts, new_stories
from marketspark.operators.repair import legacy_copies, migrated_bars, migrated_factors, repaired_bars, with_conflicts
from marketspark.operators.research import factor_sharpe
from marketspark.operators.resample import derive_bars
from marketspark.operators.story_batches import review_story_batches
from marketspark.plans.store import Store, materialize
from marketspark.schemas import BAR_COLUMNS, BAR_KEY, BUILTIN_FACTORS, INTRADAY_INTERVALS, SERIES_KEY
from marketspark.sources.payloads import decode_payload_bars, decode_payload_news, news_ids, pack_news, vendor_impacts

#: Bars whose factors one task writes; each has up to 36 of them.
BARS_PER_TASK = 25_000


# ---------------------------------------------------------------------------
# Bars
# ---------------------------------------------------------------------------
def unseen_bars(store: Store, bars: DataFrame, batch: str | None = None) -> DataFrame:
    """``bars`` whose (ts, ticker, bar_interval) is not stored yet, the rows of ``batch`` left aside.

    Only the months and intervals of ``bars`` are read.  The stored side is then
    cut down to the (series, day) pairs of ``bars``, a small key set that
    Spark can broadcast once it has measured it, so a load does not shuffle
    whole months.  ``bars`` is evaluated more than once.
    """
    day = F.to_date("ts").alias("day")
    stored = store.read("price_volume", store.near("price_volume", bars), besides=batch)
    keys = bars.select(*SERIES_KEY, day).distinct()
    near = stored.select(*BAR_KEY, day).join(keys, [*SERIES_KEY, "day"], "left_semi").select(*BAR_KEY)
    return bars.join(near, BAR_KEY, "left_anti")


@dataclass
class LoadResult:
    appended: DataFrame
    quarantined: DataFrame
    count: int


def load_landed_bars(store: Store, landing: DataFrame, slices: int = 1, run_id: str | None = None,
                     on_slice=None) -> LoadResult:
    """Clean, deduplicate and append landed bars; stored bars never change.

    Cleaning rejects go to ``bar_quarantine`` with their first reason.  The
    work is cut into ``slices`` by a hash of the bar key, so all copies of a
    key fall in one slice and the latest arrival still wins over the whole
    landing.  Each slice is one named batch, listed in ``load_progress``; a
    rerun with the same ``run_id`` takes the finished ones as they are, so its
    result covers the whole run.  ``on_slice`` is called after each new slice.
    """
    run_id = run_id or uuid.uuid4().hex
    store.replace("bar_quarantine", quarantine_bars(landing))
    winners = materialize(dedupe_bars(normalize_bars(landing)))
    parts, total = [], 0
    for s in range(slices):
        batch = f"{run_id}: slice {s} of {slices}"
        written = store.committed("price_volume", batch)
        new = written is None
        if new:
            part = winners.where(F.pmod(F.hash(*BAR_KEY), F.lit(slices)) == s) if slices > 1 else winners
            written = store.append("price_volume", unseen_bars(store, part, batch), batch)
        n = written.count()
        store.append("load_progress", store.spark.createDataFrame(
            [(run_id, s, n)], "run_id string, slice int, appended long"), batch)
        parts.append(written)
        total += n
        if new and on_slice is not None:
            on_slice(s)
    return LoadResult(appended=reduce(DataFrame.unionByName, parts), quarantined=store.read("bar_quarantine"), count=total)


def ensure_tables(store: Store) -> DataFrame:
    """Create every store table that does not exist yet, empty, and upgrade old ones; returns table and row counts."""
    from marketspark.schemas import STORE_TABLES
    from marketspark.sources.tables import empty_frame

    out = []
    for name, schema in STORE_TABLES.items():
        store.upgrade(name)
        table = store.read(name)
        if not store.exists(name):
            store.replace(name, empty_frame(store.spark, schema))
        out.append((name, table.count()))
    return store.spark.createDataFrame(out, "table_name string, n_rows long")


def append_new_bars(store: Store, bars: DataFrame) -> DataFrame:
    """Append a batch of typed bars: null keys dropped, the last arrival per key, unseen keys only; returns them."""
    keyed = bars.where(F.col("ts").isNotNull() & F.col("ticker").isNotNull() & F.col("bar_interval").isNotNull())
    return store.append("price_volume", unseen_bars(store, materialize(dedupe_bars(keyed))))


def _states_before(store: Store, changes: DataFrame) -> DataFrame:
    """Every series of ``changes`` with its factor state before the day of its first change, nulls if it has none."""
    first = changes.groupBy(*SERIES_KEY).agg(F.min(F.to_date("ts")).alias("first_day"))
    values = [f for f in store.schema("factor_state").names if f not in SERIES_KEY]
    before = store.read("factor_state").join(first, SERIES_KEY).where(F.col("day") < F.col("first_day")).groupBy(
        *SERIES_KEY).agg(F.max_by(F.struct(*values), "day").alias("s"))
    return materialize(first.join(before, SERIES_KEY, "left").select(*SERIES_KEY, *[F.col(f"s.{v}").alias(v) for v in values]))


def _months_from(states: DataFrame) -> Column:
    """The folders of the bar table that hold the look-back and all later bars of the series."""
    month = F.expr("left(cast(since as string), 7)")
    spans = states.groupBy("bar_interval").agg(F.min(F.coalesce(month, F.lit("")))).collect()  # one row per interval
    needed = F.lit(False)
    for interval, earliest in spans:
        needed |= (F.col("of_interval") == interval) & (F.coalesce("month", F.lit("")) >= earliest)
    return needed


def _in_even_tasks(rows: DataFrame, by_day: DataFrame, per_task: int) -> DataFrame:
    """``rows`` in tasks of about ``per_task`` rows each, with neighbouring days together, so that a folder gets few files.

    ``by_day`` has the number ``n`` of rows per ``bar_interval`` and ``day``.  All rows lie in one line by interval and day,
    and by a hash of the ticker inside a day, and each task takes an equal stretch of it.
    """
    start, total = F.lit(0), 0
    for interval, n in by_day.groupBy("bar_interval").agg(F.sum("n")).collect():  # one row per interval
        start = F.when(F.col("bar_interval").eqNullSafe(F.lit(interval)), F.lit(total)).otherwise(start)
        total += n
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, -(-total // per_task))
    earlier = Window.partitionBy("bar_interval").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = by_day.select("bar_interval", "day", "n", (start + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("before"))
    inside = F.pmod(F.xxhash64("ticker"), F.lit(10_000)) / 10_000
    task = F.floor((F.col("before") + F.col("n") * inside) * tasks / max(total, 1)).cast("int")
    # The days are few, whatever the number of bars.
    placed = rows.withColumn("day", F.to_date("ts")).join(F.broadcast(days), ["bar_interval", "day"], "left")
    return placed.repartitionById(tasks, task).select(*rows.columns)


def refresh_factors(store: Store, series: DataFrame | None = None, changes: DataFrame | None = None,
                    bars: DataFrame | None = None) -> DataFrame:
    """Compute the built-in factors of ``series`` (default: all) and replace their stored rows.

    With ``changes``, bars that were just added or revised, only the days from each
    series' first change on are computed, going on from the state that earlier refreshes left in
    ``factor_state``.  A series without one is computed from its first bar.

    ``bars`` stands in for the stored bars, if some of them must not count.

    Custom factors and other series stay, and so do series without usable bars.
    The folders (interval and month) that the new rows fall in are written
    anew; the first refresh of a store with built-in rows from elsewhere writes the whole table.
    Returns the new built-in rows as written.
    """
    states = _states_before(store, changes) if changes is not None else None
    if bars is None:
        bars = store.read("price_volume", _months_from(states) if states is not None else None)
    if states is not None:
        bars = bars.join(states.select(*SERIES_KEY, "since"), SERIES_KEY).where("since is null or ts >= since").drop("since")
        states = states.where("n_bars is not null")
    elif series is not None:
        bars = bars.join(series.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
    wide, after = factors_and_state(bars, states)
    after = materialize(after)
    # Where each touched series starts to have new rows.
    begins = materialize(after.groupBy(*SERIES_KEY).agg(F.min("day").alias("begin")))

    def untouched(rows: DataFrame, day: Column) -> DataFrame:
        return rows.join(begins, SERIES_KEY, "left").where(F.col("begin").isNull() | (day < F.col("begin"))).drop("begin")

    folders = store.near("factor_state", after)
    old_states = untouched(store.read("factor_state", folders), F.col("day"))
    builtin = F.col("factor_name").isin(*BUILTIN_FACTORS)
    # Bars are dealt out to tasks while they are one row each, not one per factor.  Each task sorts its factors by
    # folder as it writes them, so tasks get equal numbers of bars.
    fresh = factors_long(_in_even_tasks(wide, after.groupBy("bar_interval", "day").agg(F.sum("day_bars").alias("n")), BARS_PER_TASK),
                         BUILTIN_FACTORS)

    def dealt(rows: DataFrame) -> DataFrame:
        by_day = rows.groupBy("bar_interval", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
        return _in_even_tasks(rows, materialize(by_day), BARS_PER_TASK * len(BUILTIN_FACTORS))

    if store.only_computed("factor_values"):
        kept = untouched(store.own_rows("factor_values", folders & (F.col("builtin") == "true")), F.to_date("ts"))
        store.recompute("factor_values", dealt(kept.select(*fresh.columns)).unionByName(fresh), spread=False)
    else:
        current = store.read("factor_values")
        kept = current.where(~builtin | builtin.isNull()).unionByName(untouched(current.where(builtin), F.to_date("ts")))
        store.replace("factor_values", dealt(kept).unionByName(fresh), spread=False)
    store.recompute("factor_state", old_states.unionByName(after.drop("day_bars")))
    written = store.own_rows("factor_values", folders & (F.col("builtin") == "true"))
    return written.join(begins, SERIES_KEY).where(F.to_date("ts") >= F.col("begin")).select(*fresh.columns)


def refresh_unambiguous_factors(store: Store) -> DataFrame:
    """Refresh all built-in factors without the bars that contradict another of their key; returns the factor table.

    Those bars are listed in ``skipped_bars``.
    """
    found = materialize(with_conflicts(store.read("price_volume")))
    store.replace("skipped_bars", found.where("n > 1"))
    refresh_factors(store, bars=found.where("n = 1"))
    return store.read("factor_values")


def migrate_old_store(store: Store, old_bars: DataFrame, old_values: DataFrame) -> DataFrame:
    """Move an older store's bars and factor values into the tables, under their real interval; returns every bar's outcome.

    The outcomes, conflicts among them, are kept in ``migrated_bars``.
    """
    outcomes = store.replace("migrated_bars", migrated_bars(old_bars, store.read("price_volume")))
    values = materialize(migrated_factors(old_values, old_bars, store.read("factor_values")))
    store.append("price_volume", outcomes.where("outcome = 'appended'"))
    store.append("factor_values", values)
    return outcomes


def repair_stored_bars(store: Store, landing: DataFrame) -> DataFrame:
    """Make the bar table one usable bar per key; returns it with each bar's source.

    Keys without a usable bar and legacy copies of daily bars are dropped and listed in ``skipped_bars``.
    """
    found = materialize(repaired_bars(store.read("price_volume"), dedupe_bars(normalize_bars(landing))))
    usable = found.where("source is not null")
    copies = legacy_copies(usable)
    store.replace("skipped_bars", found.where("source is null").select(*BAR_KEY).unionByName(copies).withColumn("n", F.lit(0)))
    repaired = materialize(usable.join(copies, BAR_KEY, "left_anti"))
    store.replace("price_volume", repaired)
    return repaired


def register_builtin_factors(store: Store, now: datetime | None = None) -> DataFrame:
    """Add the built-in names the catalogue lacks; returns the whole catalogue."""
    now = now or datetime.now()
    master = store.read("factor_master")
    missing = cat.builtin_catalogue(store.spark, now).join(master.select("factor_name"), "factor_name", "left_anti")
    if missing.isEmpty():
        return master
    store.append("factor_master", missing)
    return store.read("factor_master")


def vendor_bars(payloads: DataFrame) -> DataFrame:
    """Typed bars of every ok price response, clipped to its window, with request ids."""
    carried = ("request_id", "window_start", "window_end")
    return clip_bars(normalize_bars(decode_payload_bars(payloads, carry=carried), carried))


def _fill_gaps(store: Store, resolved: DataFrame, bars: DataFrame, intervals: list[str]) -> DataFrame:
    """Append the vendor bars that fill missing ranges of requests; returns them with the request they serve."""
    reqs = resolved.where(F.col("bar_interval").isin(*intervals))
    gaps = missing_ranges(reqs, store.read("price_volume"))
    inside = bars.join(gaps, "request_id").where(F.col("ts").between(F.col("range_start"), F.col("range_end")))
    wanted = materialize(dedupe_bars(inside, ("request_id",)))
    new = materialize(unseen_bars(store, wanted))
    store.append("price_volume", new)
    return new


def ingest_bars(store: Store, requests: DataFrame, payloads: DataFrame, now: datetime | None = None) -> DataFrame:
    """Serve every price request from stored data first, from vendor bars second.

    Intraday gaps are filled first, so that daily and weekly requests can
    be derived from them; then coarse bars are derived from finer stored
    bars; then vendor bars fill only the ranges still missing.  Finally the
    built-in factors of the requested series are brought up to date.

    Returns one row per price request with the bars that were derived and
    inserted for it and the factor rows written for its series.  A bar that
    serves several requests counts once: where its values come from.
    """
    resolved = materialize(resolve_requests(requests).where(F.col("kind") == "price"))
    bars = materialize(vendor_bars(payloads))
    fine = _fill_gaps(store, resolved, bars, INTRADAY_INTERVALS)
    derived = materialize(derive_bars(resolved, store.read("price_volume")))
    store.append("price_volume", derived)
    inserted = fine.unionByName(_fill_gaps(store, resolved, bars, ["1day", "1week"]))
    register_builtin_factors(store, now)

    series = resolved.where(F.col("status") == "ok").select(*SERIES_KEY).distinct()
    never_computed = series.join(store.read("factor_state"), SERIES_KEY, "left_anti")
    changes = never_computed.withColumn("ts", F.lit(None).cast("timestamp_ntz")).unionByName(
        inserted.unionByName(derived).select(*SERIES_KEY, "ts"))
    factors = refresh_factors(store, changes=changes)

    report = resolved.select("request_id", *SERIES_KEY, "status")
    for rows, key, name in ((derived, ["request_id"], "derived"), (inserted, ["request_id"], "inserted"),
                            (factors, SERIES_KEY, "factor_rows")):
        counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
        report = report.join(counts, key, "left").withColumn(name, F.coalesce(F.col(name), F.lit(0)))
    return report.select(*SERIES_KEY, "request_id", "status", "derived", "inserted", "factor_rows")


# ---------------------------------------------------------------------------
# News
# ---------------------------------------------------------------------------
def decoded_stories(payloads: DataFrame) -> DataFrame:
    """Every news item of every ok news response, with id, time and packed text."""
    return pack_news(news_ids(decode_payload_news(payloads)))


def append_new_news(store: Store, items: DataFrame, order=ARRIVAL) -> DataFrame:
    """Append stories whose id is not stored; the latest arrival wins in the batch."""
    return store.append("news_master", new_stories(store.read("news_master"), items, order))


def ingest_news(store: Store, payloads: DataFrame) -> DataFrame:
    """Decode news responses and append unseen stories; returns the stories written.

    Inside one response the latest story time wins, across responses the
    latest arrival.
    """
    return append_new_news(store, decoded_stories(payloads), RESPONSE_THEN_TIME)


def append_story_batches(store: Store, batches: DataFrame) -> DataFrame:
    """Append each raw batch whole, or refuse it for its ids; returns the decision on every batch.

    Decisions are kept in ``story_batch_decisions``.  Running the job again adds nothing: the ids are stored then.
    """
    decisions = store.append("story_batch_decisions", review_story_batches(store.read("news_master"), batches))
    store.append("news_master", batches.join(decisions.where("accepted"), "batch_id", "left_semi"))
    return decisions


def append_news_impact(store: Store, impacts: DataFrame, batch: str | None = None) -> DataFrame:
    """Append valid impact rows, once per ``batch`` if named; rejected ones go to ``impact_rejects``.

    Returns the impact table after the job.
    """
    checked = cat.check_impacts(impacts)
    store.append("impact_rejects", cat.rejected_impacts(checked), batch)
    store.append("news_impact", cat.valid_impacts(checked), batch)
    return store.read("news_impact")


def append_vendor_impacts(store: Store, payloads: DataFrame) -> DataFrame:
    """Append the impacts that vendors send with their stories, for pairs of story and ticker not stored yet; the rows added."""
    return store.append("news_impact", materialize(new_impacts(store.read("news_impact"), vendor_impacts(payloads))))


# ---------------------------------------------------------------------------
# Catalogue
# ---------------------------------------------------------------------------
def add_factors(store: Store, proposals: DataFrame) -> DataFrame:
    """Review proposals, append accepted ones to the catalogue; returns the decisions."""
    decisions = store.append("factor_decisions", cat.review_proposals(store.read("factor_master"), proposals))
    accepted = cat.review_proposals(store.read("factor_master"), proposals).where(F.col("accepted"))
    store.append("factor_master", accepted.select(*cat.CATALOGUE_COLUMNS))
    return decisions


def update_factor_sharpe(store: Store, updates: DataFrame) -> DataFrame:
    return store.replace("factor_master", cat.update_factor_sharpe(store.read("factor_master"), updates))


def backfill_factor_sharpe(store: Store) -> DataFrame:
    """Give catalogue factors without a Sharpe ratio that of their stored values; returns every factor's figures."""
    ratios = factor_sharpe(store.read("factor_values"), store.read("price_volume"))
    filled = materialize(store.read("factor_master").join(ratios, "factor_name", "left").withColumn(
        "historical_sharpe", F.coalesce("historical_sharpe", "sharpe")))
    store.replace("factor_master", filled)
    return filled.select("factor_name", F.coalesce("n_days", F.lit(0)).alias("n_days"), "sharpe", "historical_sharpe")


def prune_factors(store: Store, min_sharpe: float = 0.0) -> DataFrame:
    return store.replace("factor_master", cat.prune_factors(store.read("factor_master"), min_sharpe))


def append_rows(store: Store, table: str, rows: DataFrame, batch: str | None = None) -> DataFrame:
    """Append ``rows`` to ``table`` by column position, without cleaning; returns them.

    The table's own rules hold: story ids and factor names are present and unique,
    impacts are -1, 0, 1 or NULL.  If a row breaks them, nothing is appended and a
    ``ValueError`` names some of the values.  A named ``batch`` is added once.
    """
    before = store.committed(table, batch)
    if before is not None:
        return before
    named = cat.append_by_position(rows, store.schema(table))
    refused = cat.refused_values(table, named, store.read(table)).limit(5).collect()
    if refused:
        raise ValueError(f"{table} refuses {', '.join(str(r[0]) for r in refused)}")
    return store.append(table, named, batch)
