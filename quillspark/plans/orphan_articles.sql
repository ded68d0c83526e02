-- Stored articles whose author_url matches no stored author.
SELECT source, id, url, author_url
FROM (SELECT 'live' AS source, id, url, author_url FROM articles
      UNION ALL SELECT 'historic', id, url, author_url FROM historic_articles)
WHERE author_url NOT IN (SELECT url FROM authors WHERE url IS NOT NULL)
