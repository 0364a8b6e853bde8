SELECT ts, ticker, bar_interval, open, high, low, close, volume
FROM price_volume
ORDER BY ticker, bar_interval, ts DESC, close NULLS LAST
LIMIT 20
