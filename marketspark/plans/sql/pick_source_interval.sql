WITH resolved_input AS (
    SELECT *, trim(start_text) AS s, trim(end_text) AS e FROM requests
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(s, '\d{4}[-/]\d{2}[-/]\d{2}')
                  THEN try_strptime(replace(s, '/', '-') || ' 00:00:00', '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(s, '\d{4}[-/]\d{2}[-/]\d{2}[ T]\d{2}:\d{2}')
                  THEN try_strptime(replace(replace(s, '/', '-'), 'T', ' ') || ':00', '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(s, '\d{4}[-/]\d{2}[-/]\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(replace(s, '/', '-'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS st,
        CASE WHEN regexp_full_match(e, '\d{4}[-/]\d{2}[-/]\d{2}')
                  THEN try_strptime(replace(e, '/', '-') || ' 23:59:59', '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(e, '\d{4}[-/]\d{2}[-/]\d{2}[ T]\d{2}:\d{2}')
                  THEN try_strptime(replace(replace(e, '/', '-'), 'T', ' ') || ':00', '%Y-%m-%d %H:%M:%S')
             WHEN regexp_full_match(e, '\d{4}[-/]\d{2}[-/]\d{2}[ T]\d{2}:\d{2}:\d{2}')
                  THEN try_strptime(replace(replace(e, '/', '-'), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS et,
        CASE WHEN kind = 'news' THEN -7 * 1440
             WHEN bar_interval = '1min' THEN -400
             WHEN bar_interval = '5min' THEN -400 * 5
             WHEN bar_interval = '15min' THEN -400 * 15
             WHEN bar_interval = '30min' THEN -400 * 30
             WHEN bar_interval = '60min' THEN -400 * 60
             WHEN bar_interval = '1day' THEN CASE WHEN provider = 'alpha_vantage' THEN -100 * 1440 ELSE -400 * 1440 END
             WHEN bar_interval = '1week' THEN -400 * 10080 END AS back
    FROM resolved_input
), drafted AS (
    SELECT *, ((s <> '' AND st IS NULL) OR (e <> '' AND et IS NULL)) AS bad,
           coalesce(et, submitted_at) AS end0
    FROM parsed
), started AS (
    SELECT *, coalesce(st, end0 + to_minutes(back)) AS start0, (NOT bad AND back IS NOT NULL) AS ok FROM drafted
), resolved AS (
    SELECT request_id, kind, provider, upper(trim(ticker)) AS ticker, bar_interval,
           CASE WHEN ok THEN CASE WHEN start0 >= end0 THEN submitted_at + to_minutes(back) ELSE start0 END END AS start_ts,
           CASE WHEN ok THEN CASE WHEN start0 >= end0 THEN submitted_at ELSE end0 END END AS end_ts,
           max_items, CASE WHEN ok THEN 'ok' ELSE 'invalid' END AS status
    FROM started
), coarse AS (
    SELECT request_id, ticker, bar_interval, start_ts, end_ts FROM resolved
    WHERE kind = 'price' AND status = 'ok' AND bar_interval IN ('1day', '1week')
), candidates AS (
    SELECT c.request_id, c.ticker, c.start_ts, c.end_ts, x.rank, x.name
    FROM coarse c, (VALUES (0, '1min'), (1, '5min'), (2, '15min'), (3, '30min'), (4, '60min'), (5, '1day')) x(rank, name)
    WHERE x.rank < 5 OR c.bar_interval = '1week'
), found AS (
    SELECT k.request_id, min(k.rank) AS rank FROM candidates k
    WHERE EXISTS (SELECT 1 FROM price_volume p WHERE p.ticker = k.ticker AND p.bar_interval = k.name
                  AND p.ts BETWEEN k.start_ts - INTERVAL 7 DAY AND k.end_ts + INTERVAL 7 DAY)
    GROUP BY k.request_id
)
SELECT c.request_id,
       CASE f.rank WHEN 0 THEN '1min' WHEN 1 THEN '5min' WHEN 2 THEN '15min' WHEN 3 THEN '30min'
                   WHEN 4 THEN '60min' WHEN 5 THEN '1day' END AS source_interval
FROM coarse c LEFT JOIN found f USING (request_id)
