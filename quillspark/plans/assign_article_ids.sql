-- Stored id and SHA-256 of the URL of every stored article.
SELECT 'live' AS source, id AS stored_id, url, sha256(url) AS url_id FROM articles
UNION ALL
SELECT 'historic', id, url, sha256(url) FROM historic_articles
