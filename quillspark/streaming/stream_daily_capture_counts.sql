-- Distinct page_ids and URLs per UTC fetch day and page kind over the whole stream.
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
       CASE WHEN contains(url, '/leaders/') THEN 'listing'
            WHEN contains(url, '/author/') THEN 'profile'
            WHEN contains(url, '/article/') THEN 'story' ELSE 'other' END AS kind,
       count(DISTINCT page_id) AS pages, count(DISTINCT url) AS urls
FROM captures
GROUP BY ALL
