SELECT f.factor_name, count(*) AS n, count(DISTINCT (f.ticker, f.bar_interval)) AS n_series
FROM factor_values f
WHERE NOT EXISTS (SELECT 1 FROM factor_master m WHERE m.factor_name = f.factor_name)
GROUP BY f.factor_name
