SELECT source, id, url, title, update_date, author_url, text, seen_on
FROM (SELECT 'live' AS source, * FROM articles UNION ALL SELECT 'historic' AS source, * FROM historic_articles)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY source, seen_on NULLS FIRST, id) = 1
