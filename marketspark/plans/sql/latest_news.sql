SELECT news_id, ts, summary, full_text
FROM news_master
ORDER BY ts DESC, news_id
LIMIT 20
