SELECT news_id, ticker, impact
FROM news_impact
ORDER BY news_id, ticker, impact NULLS LAST
LIMIT 20
