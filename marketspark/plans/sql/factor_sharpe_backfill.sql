WITH series AS (
  SELECT *, lead(close) OVER (PARTITION BY ticker, bar_interval ORDER BY ts) / nullif(close, 0) - 1 AS gain
  FROM (SELECT DISTINCT ts, ticker, bar_interval, open, high, low, close, coalesce(volume, 0) AS volume FROM price_volume
        WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)),
seen AS (
  SELECT f.*, s.gain, avg(f.factor_value) OVER (PARTITION BY f.ticker, f.bar_interval, f.factor_name ORDER BY f.ts
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usual
  FROM factor_values f JOIN series s ON s.ts = f.ts AND s.ticker = f.ticker AND s.bar_interval = f.bar_interval
  WHERE isfinite(f.factor_value)),
by_series AS (
  SELECT factor_name, ticker, bar_interval, ts::DATE AS day,
         sum(gain * CASE WHEN abs(factor_value - usual) <= 1e-9 * greatest(abs(factor_value), abs(usual)) THEN 0
                         ELSE sign(factor_value - usual) END) AS day_return
  FROM seen WHERE usual IS NOT NULL AND isfinite(gain) GROUP BY ALL),
by_day AS (SELECT factor_name, day, avg(day_return) AS day_return FROM by_series GROUP BY ALL),
ratio AS (
  SELECT factor_name, count(*) AS n_days,
         CASE WHEN min(day_return) < max(day_return) THEN sqrt(252) * avg(day_return) / stddev_samp(day_return) END AS sharpe
  FROM by_day GROUP BY factor_name)
SELECT m.factor_name, coalesce(r.n_days, 0) AS n_days, r.sharpe, coalesce(m.historical_sharpe, r.sharpe) AS historical_sharpe
FROM factor_master m LEFT JOIN ratio r ON m.factor_name = r.factor_name
