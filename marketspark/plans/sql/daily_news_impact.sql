WITH i AS (
    SELECT DISTINCT news_id, upper(trim(ticker)) AS ticker, impact FROM news_impact
)
SELECT i.ticker, CAST(m.ts AS DATE) AS day,
       count(DISTINCT i.news_id) AS n_stories,
       CAST(coalesce(sum(i.impact), 0) AS BIGINT) AS net_impact,
       count(*) FILTER (WHERE i.impact = 1) AS n_bullish,
       count(*) FILTER (WHERE i.impact = -1) AS n_bearish
FROM i JOIN news_master m ON i.news_id = m.news_id
GROUP BY i.ticker, CAST(m.ts AS DATE)
