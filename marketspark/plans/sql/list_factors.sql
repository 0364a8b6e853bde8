SELECT factor_name, factor_formula, generation_time, historical_sharpe
FROM factor_master
ORDER BY factor_name
LIMIT 50
