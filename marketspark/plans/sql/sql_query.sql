SELECT p.ticker, p.bar_interval, count(*) AS n_bars, min(p.ts) AS first_ts, max(p.ts) AS last_ts,
       coalesce(max(f.n_factor_rows), 0) AS n_factor_rows
FROM price_volume p
LEFT JOIN (SELECT ticker, bar_interval, count(*) AS n_factor_rows
           FROM factor_values GROUP BY ticker, bar_interval) f
  ON p.ticker = f.ticker AND p.bar_interval = f.bar_interval
WHERE p.bar_interval <> 'unknown'
GROUP BY p.ticker, p.bar_interval
