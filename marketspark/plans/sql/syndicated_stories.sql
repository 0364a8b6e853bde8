WITH links AS (
    SELECT DISTINCT url, news_id
    FROM (SELECT news_id,
                 regexp_replace(regexp_extract(full_text, '(?m)^URL: (.*)$', 1), '^\s+|\s+$', '', 'g') AS url
          FROM news_master)
    WHERE url <> ''
)
SELECT url, count(*) AS n, list_sort(list(news_id)) AS news_ids
FROM links
GROUP BY url
HAVING count(*) >= 2
