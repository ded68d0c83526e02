-- URLs stored more than once in the author and live article stores.
SELECT 'authors' AS table_name, url, count(*) AS copies,
       count(DISTINCT (name, followers, picture, since, description, firm_name)) > 1 AS differ
FROM authors GROUP BY url HAVING count(*) > 1
UNION ALL
SELECT 'articles', url, count(*),
       count(DISTINCT (title, update_date, author_url, text, seen_on)) > 1
FROM articles GROUP BY url HAVING count(*) > 1
