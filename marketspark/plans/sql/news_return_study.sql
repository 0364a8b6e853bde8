WITH bars AS (
  SELECT ticker, ts, close, row_number() OVER (PARTITION BY ticker ORDER BY ts) AS i
  FROM (SELECT DISTINCT * FROM price_volume WHERE bar_interval = '1day'
        AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)),
events AS (
  SELECT DISTINCT i.news_id, upper(trim(i.ticker)) AS ticker, i.impact, m.ts::DATE AS day
  FROM news_impact i JOIN news_master m ON i.news_id = m.news_id),
based AS (
  SELECT e.news_id, e.ticker, e.impact, max(b.i) AS i
  FROM events e JOIN bars b ON e.ticker = b.ticker AND b.ts::DATE <= e.day GROUP BY ALL),
gains AS (
  SELECT split_part(e.news_id, '_', 1) AS provider, e.impact, h.horizon, later.close / nullif(base.close, 0) - 1 AS gain
  FROM based e CROSS JOIN (VALUES (1), (5), (20)) h(horizon)
  JOIN bars base ON base.ticker = e.ticker AND base.i = e.i
  JOIN bars later ON later.ticker = e.ticker AND later.i = e.i + h.horizon)
SELECT provider, impact, horizon, count(*) AS n, avg(gain) AS mean_return, avg((gain > 0)::INT) AS share_up
FROM gains WHERE isfinite(gain) GROUP BY ALL
