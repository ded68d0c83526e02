-- Live and historic row counts and distinct URLs per author_url.
SELECT author_url,
       count(*) FILTER (WHERE source = 'live') AS live,
       count(*) FILTER (WHERE source = 'historic') AS historic,
       count(DISTINCT url) AS distinct_urls
FROM (SELECT author_url, url, 'live' AS source FROM articles
      UNION ALL SELECT author_url, url, 'historic' FROM historic_articles)
GROUP BY author_url
