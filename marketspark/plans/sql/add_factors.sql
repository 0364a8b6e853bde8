SELECT p.proposal_id, p.factor_name,
       (p.factor_name IS NOT NULL AND m.factor_name IS NULL AND p.rn = 1) AS accepted,
       CASE WHEN p.factor_name IS NULL THEN 'null_name'
            WHEN m.factor_name IS NOT NULL OR p.rn > 1 THEN 'duplicate_name' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY factor_name ORDER BY proposal_id) AS rn
      FROM factor_proposals) p
LEFT JOIN (SELECT DISTINCT factor_name FROM factor_master) m ON p.factor_name = m.factor_name
