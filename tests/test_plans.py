"""Physical plans stay on the JVM, partition every window and push filters to the scan."""

from __future__ import annotations

import re

import pytest

from marketspark.plans import bars, catalogue, factors, news, payloads

QUERIES = {
    "return_factors": factors.return_factors,
    "ema_macd_factors": factors.ema_macd_factors,
    "oscillator_factors": factors.oscillator_factors,
    "bar_coverage": bars.bar_coverage,
    "missing_ranges": bars.missing_ranges,
    "scan_series": bars.scan_series,
    "pick_source_interval": bars.pick_source_interval,
    "resample_weekly": bars.resample_weekly,
    "dedupe_bars": bars.dedupe_bars,
    "vendor_bar_disagreement": bars.vendor_bar_disagreement,
    "decode_payload_news": payloads.decode_payload_news,
    "daily_news_impact": news.daily_news_impact,
    "near_duplicate_stories": news.near_duplicate_stories,
    "stale_factor_series": factors.stale_factor_series,
    "factor_next_return_correlation": factors.factor_next_return_correlation,
    "rank_factors": catalogue.rank_factors,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(QUERIES[name](spark, sf0001))
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                   "FlatMapGroupsInPandas", "MapInPandas"):
        assert banned not in plan, f"{name} plans {banned}"
    for line in re.findall(r"Window \[.*", plan):
        # A window line ends with its partition keys and its order, each in brackets.
        assert len(re.findall(r", \[[^\[\]]+\]", line)) >= 2, f"{name} has a window over one partition: {line[-200:]}"


def broadcast_parts(plan: str) -> list[str]:
    """The part of the plan below each broadcast, by its indentation."""
    lines, parts = plan.splitlines(), []
    depth = [len(re.match(r"[\s:+*()\d-]*", line)[0]) for line in lines]
    for at, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((i for i in range(at + 1, len(lines)) if depth[i] <= depth[at]), len(lines))
            parts.append("\n".join(lines[at:end]))
    return parts


@pytest.mark.parametrize("query", [bars.bar_coverage, bars.missing_ranges, bars.scan_series])
def test_days_of_windows_are_not_broadcast(spark, sf0001, query):
    """Spark takes exploded rows for as few as before, so their broadcast could fill the driver."""
    assert not [part for part in broadcast_parts(plan_text(query(spark, sf0001))) if "Generate explode" in part]


@pytest.mark.parametrize("query", [bars.bar_coverage, bars.missing_ranges, bars.pick_source_interval])
def test_requests_are_not_broadcast(spark, sf0001, query):
    """A table with a row per request or more grows with the requests, and so would the driver's memory."""
    assert not re.findall(r"BroadcastExchange HashedRelationBroadcastMode\(List\(input\[0, (?:bigint|struct).*", plan_text(query(spark, sf0001)))


def test_price_payload_filter_reaches_the_scan(spark, sf0001):
    from marketspark.sources.payloads import decode_payload_bars
    from marketspark.sources.tables import read_table

    plan = plan_text(decode_payload_bars(read_table(spark, sf0001, "payloads")))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(kind,price\)", plan)


@pytest.mark.parametrize("query,columns", [
    (bars.series_inventory, {"ts", "ticker", "bar_interval"}),
    (bars.volume_quantiles, {"ticker", "bar_interval", "volume"}),
    (factors.orphan_factor_values, {"ticker", "bar_interval", "factor_name"}),
])
def test_scans_read_only_needed_columns(spark, sf0001, query, columns):
    plan = plan_text(query(spark, sf0001))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        assert set(f.split(":")[0] for f in schema.split(",")) <= columns
