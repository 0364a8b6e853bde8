WITH last_value AS (
    SELECT ticker, bar_interval, factor_name, max(ts) AS last_value_ts
    FROM factor_values GROUP BY ticker, bar_interval, factor_name
), last_bar AS (
    SELECT ticker, bar_interval, max(ts) AS last_bar_ts FROM price_volume GROUP BY ticker, bar_interval
)
SELECT v.ticker, v.bar_interval, v.factor_name, v.last_value_ts, b.last_bar_ts,
       (SELECT count(DISTINCT p.ts) FROM price_volume p
        WHERE p.ticker = v.ticker AND p.bar_interval = v.bar_interval AND p.ts > v.last_value_ts) AS bars_behind
FROM last_value v JOIN last_bar b ON v.ticker = b.ticker AND v.bar_interval = b.bar_interval
WHERE v.last_value_ts < b.last_bar_ts
