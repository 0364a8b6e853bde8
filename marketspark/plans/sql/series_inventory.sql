SELECT ticker, bar_interval, count(*) AS n_rows, count(DISTINCT ts) AS n_ts,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM price_volume
GROUP BY ticker, bar_interval
