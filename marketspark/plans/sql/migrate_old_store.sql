WITH old AS (
    SELECT * REPLACE (upper(ticker) AS ticker) FROM old_price_volume
), placed AS (
    SELECT DISTINCT ts, ticker, open, high, low, close, coalesce(volume, 0) AS volume,
           CASE WHEN EXISTS (SELECT 1 FROM old n WHERE n.ticker = old.ticker
                             AND n.ts IN (old.ts - INTERVAL 1 HOUR, old.ts + INTERVAL 1 HOUR)) THEN '60min' ELSE '1day' END AS bar_interval
    FROM old
    WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY ts, ticker, bar_interval) AS n FROM placed
)
SELECT DISTINCT ts, ticker, bar_interval,
       CASE WHEN n > 1 THEN 'conflict'
            WHEN EXISTS (SELECT 1 FROM price_volume p WHERE p.ts = k.ts AND p.ticker = k.ticker AND p.bar_interval = k.bar_interval)
            THEN 'stored' ELSE 'appended' END AS outcome,
       CASE WHEN n = 1 THEN open END AS open, CASE WHEN n = 1 THEN high END AS high, CASE WHEN n = 1 THEN low END AS low,
       CASE WHEN n = 1 THEN close END AS close, CASE WHEN n = 1 THEN volume END AS volume
FROM keyed k
