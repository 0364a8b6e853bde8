SELECT factor_name, factor_formula, generation_time, historical_sharpe
FROM factor_master
WHERE historical_sharpe >= 0.0
ORDER BY historical_sharpe DESC, factor_name
