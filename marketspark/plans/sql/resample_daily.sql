WITH bars AS (
    SELECT DISTINCT * FROM price_volume WHERE bar_interval IN ('1min', '5min', '15min', '30min', '60min')
), ranked AS (
    SELECT *, CASE bar_interval WHEN '1min' THEN 0 WHEN '5min' THEN 1 WHEN '15min' THEN 2 WHEN '30min' THEN 3 WHEN '60min' THEN 4 END AS r FROM bars
), source AS (
    SELECT ticker, min(r) AS r FROM ranked GROUP BY ticker
), b AS (
    SELECT ranked.* FROM ranked JOIN source ON ranked.ticker = source.ticker AND ranked.r = source.r
)
SELECT CAST(CAST(b.ts AS DATE) AS TIMESTAMP) AS ts, b.ticker, '1day' AS bar_interval,
       arg_min(b.open, b.ts) FILTER (WHERE b.open IS NOT NULL) AS open,
       max(b.high) AS high,
       min(b.low) AS low,
       arg_max(b.close, b.ts) FILTER (WHERE b.close IS NOT NULL) AS close,
       CAST(coalesce(sum(b.volume), 0) AS BIGINT) AS volume
FROM b
GROUP BY 1, 2
