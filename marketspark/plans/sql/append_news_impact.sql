SELECT news_id, ticker, impact FROM news_impact
UNION ALL
SELECT news_id, ticker, impact FROM impact_submissions
WHERE impact IS NULL OR impact IN (-1, 0, 1)
