SELECT ts, ticker, bar_interval, factor_name, factor_value
FROM factor_values
ORDER BY ticker, bar_interval, ts DESC, factor_name
LIMIT 20
