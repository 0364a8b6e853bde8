SELECT ts_text, CASE WHEN regexp_full_match(ts_text, '\d{8}T\d{6}') THEN try_strptime(ts_text, '%Y%m%dT%H%M%S')
         WHEN regexp_full_match(ts_text, '\d{8}T\d{4}') THEN try_strptime(ts_text, '%Y%m%dT%H%M')
         WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ts_text, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}') THEN try_strptime(ts_text, '%Y-%m-%d')
         WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
              THEN TRY_CAST(regexp_replace(ts_text, '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) END AS ts
FROM (SELECT DISTINCT ts AS ts_text FROM bar_landing WHERE ts IS NOT NULL)
