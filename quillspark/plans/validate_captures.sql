-- Quarantined captures: one row per failing page_id with the first failed check.
SELECT page_id, url, reason, count(*) AS deliveries
FROM (
  SELECT page_id, url,
         CASE WHEN html IS NULL THEN 'null_html'
              WHEN regexp_matches(html, '^\s*$') THEN 'empty_html'
              WHEN fetched_at IS NULL THEN 'null_fetched_at'
              WHEN NOT starts_with(url, 'https://news.example.com/') THEN 'foreign_url' END AS reason
  FROM captures)
WHERE reason IS NOT NULL
GROUP BY ALL
