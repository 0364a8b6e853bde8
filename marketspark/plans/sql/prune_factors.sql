SELECT factor_name, factor_formula, generation_time, historical_sharpe
FROM factor_master
WHERE historical_sharpe IS NULL OR historical_sharpe >= 0.0
