WITH latest AS (
    SELECT factor_name, new_sharpe
    FROM (SELECT factor_name, new_sharpe,
                 row_number() OVER (PARTITION BY factor_name ORDER BY updated_at DESC, update_id DESC) AS rn
          FROM sharpe_updates)
    WHERE rn = 1
)
SELECT m.factor_name, m.factor_formula, m.generation_time,
       CASE WHEN l.factor_name IS NOT NULL THEN l.new_sharpe ELSE m.historical_sharpe END AS historical_sharpe
FROM factor_master m LEFT JOIN latest l ON m.factor_name = l.factor_name
