WITH typed AS (
    SELECT seq, pos,
           CASE WHEN regexp_full_match(ts, '\d{8}T\d{6}') THEN try_strptime(ts, '%Y%m%dT%H%M%S')
         WHEN regexp_full_match(ts, '\d{8}T\d{4}') THEN try_strptime(ts, '%Y%m%dT%H%M')
         WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime(ts, '%Y-%m-%d %H:%M:%S')
         WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}') THEN try_strptime(ts, '%Y-%m-%d')
         WHEN regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?')
              THEN TRY_CAST(regexp_replace(ts, '(Z|[+-]\d{2}(:?\d{2})?)$', '') AS TIMESTAMP) END AS ts,
           upper(ticker) AS ticker, bar_interval,
           CASE WHEN isfinite(TRY_CAST(open AS DOUBLE)) THEN TRY_CAST(open AS DOUBLE) END AS open, CASE WHEN isfinite(TRY_CAST(high AS DOUBLE)) THEN TRY_CAST(high AS DOUBLE) END AS high, CASE WHEN isfinite(TRY_CAST(low AS DOUBLE)) THEN TRY_CAST(low AS DOUBLE) END AS low, CASE WHEN isfinite(TRY_CAST(close AS DOUBLE)) THEN TRY_CAST(close AS DOUBLE) END AS close,
           coalesce(TRY_CAST(round_even(CASE WHEN isfinite(TRY_CAST(volume AS DOUBLE)) THEN TRY_CAST(volume AS DOUBLE) END, 0) AS BIGINT), 0) AS volume
    FROM bar_landing
), cleaned AS (
    SELECT * FROM typed
    WHERE ts IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
), latest AS (
    SELECT ts, ticker, bar_interval, open, high, low, close, volume
    FROM (SELECT *, row_number() OVER (PARTITION BY ts, ticker, bar_interval ORDER BY seq DESC, pos DESC) AS rn
          FROM cleaned)
    WHERE rn = 1
)
SELECT * FROM latest
