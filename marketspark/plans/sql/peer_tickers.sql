WITH bars AS (
    SELECT DISTINCT ts, ticker, open, high, low, close, volume FROM price_volume
    WHERE bar_interval = '1day' AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), gains AS (
    SELECT ticker, ts, CAST(ts AS DATE) AS day,
        close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY ts), 0) - 1 AS gain
    FROM bars
    QUALIFY row_number() OVER (PARTITION BY ticker, CAST(ts AS DATE) ORDER BY ts DESC) = 1
), pairs AS (
    SELECT a.ticker, b.ticker AS peer, corr(a.gain, b.gain) AS correlation, count(*) AS n_days
    FROM gains a JOIN gains b ON a.day = b.day AND a.ticker <> b.ticker
    WHERE isfinite(a.gain) AND isfinite(b.gain)
    GROUP BY a.ticker, b.ticker
    HAVING count(*) >= 60 AND min(a.gain) < max(a.gain) AND min(b.gain) < max(b.gain)
)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) AS INTEGER) AS rank,
    peer, correlation, n_days
FROM pairs
QUALIFY rank <= 10
