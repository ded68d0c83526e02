-- Distinct URLs of both article stores, where they occur and how often.
SELECT url, bool_or(source = 'live') AS in_live, bool_or(source = 'historic') AS in_historic, count(*) AS copies
FROM (SELECT url, 'live' AS source FROM articles UNION ALL SELECT url, 'historic' FROM historic_articles)
GROUP BY url
