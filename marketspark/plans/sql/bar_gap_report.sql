WITH bars AS (
    SELECT DISTINCT ticker, bar_interval, ts FROM price_volume
), pairs AS (
    SELECT *, lead(ts) OVER (PARTITION BY ticker, bar_interval ORDER BY ts) AS gap_end FROM bars
), lengths(bar_interval, minutes) AS (
    VALUES ('1min', 1), ('5min', 5), ('15min', 15), ('30min', 30), ('60min', 60), ('1day', 1440), ('1week', 10080)
)
SELECT ticker, bar_interval, ts AS gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) // (minutes * CAST(60000000 AS BIGINT)) - 1 AS missing_bars,
       len(list_filter(generate_series(date_trunc('day', ts) + INTERVAL 1 DAY,
                                       date_trunc('day', gap_end) - INTERVAL 1 DAY, INTERVAL 1 DAY),
                       lambda x: isodow(x) <= 5)) AS weekdays_between
FROM pairs JOIN lengths USING (bar_interval)
WHERE epoch_us(gap_end) - epoch_us(ts) > minutes * CAST(60000000 AS BIGINT)
