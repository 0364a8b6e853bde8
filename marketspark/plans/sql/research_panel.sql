WITH series AS (
  SELECT *, lead(close) OVER (PARTITION BY ticker, bar_interval ORDER BY ts) / nullif(close, 0) - 1 AS gain
  FROM (SELECT DISTINCT ts, ticker, bar_interval, open, high, low, close, coalesce(volume, 0) AS volume FROM price_volume
        WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)),
linked AS (
  SELECT DISTINCT i.news_id, upper(trim(i.ticker)) AS ticker, i.impact, m.ts
  FROM news_impact i JOIN news_master m ON i.news_id = m.news_id),
found AS (
  SELECT ts, ticker, bar_interval, list({'factor_name': factor_name, 'factor_value': factor_value} ORDER BY factor_name) AS factors
  FROM factor_values WHERE factor_value IS NOT NULL GROUP BY ALL),
news AS (
  SELECT s.ts, s.ticker, s.bar_interval, count(DISTINCT l.news_id) AS n_stories, coalesce(sum(l.impact), 0) AS net_impact
  FROM series s JOIN linked l ON upper(trim(s.ticker)) = l.ticker AND l.ts > s.ts - INTERVAL 7 DAY AND l.ts <= s.ts
  GROUP BY ALL)
SELECT s.ts, s.ticker, s.bar_interval, s.close, coalesce(f.factors, []) AS factors, coalesce(n.n_stories, 0) AS n_stories,
       coalesce(n.net_impact, 0) AS net_impact, CASE WHEN isfinite(s.gain) THEN s.gain END AS next_return
FROM series s
LEFT JOIN found f ON s.ts = f.ts AND s.ticker = f.ticker AND s.bar_interval = f.bar_interval
LEFT JOIN news n ON s.ts = n.ts AND s.ticker = n.ticker AND s.bar_interval = n.bar_interval
