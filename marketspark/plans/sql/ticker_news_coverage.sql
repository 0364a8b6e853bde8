WITH bars AS (
    SELECT upper(trim(ticker)) AS ticker, CAST(ts AS DATE) AS day, count(DISTINCT (bar_interval, ts)) AS n_bars
    FROM price_volume WHERE bar_interval <> '1week' GROUP BY ALL
), stories AS (
    SELECT upper(trim(i.ticker)) AS ticker, CAST(m.ts AS DATE) AS day, count(DISTINCT i.news_id) AS n_stories
    FROM news_impact i JOIN news_master m USING (news_id) GROUP BY ALL
)
SELECT ticker, day, coalesce(n_bars, 0) AS n_bars, coalesce(n_stories, 0) AS n_stories
FROM bars FULL JOIN stories USING (ticker, day)
