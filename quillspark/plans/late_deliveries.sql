-- Captures fetched more than a day before the latest fetch of any smaller page_id.
WITH pages AS (
  SELECT DISTINCT page_id, url, fetched_at FROM captures WHERE fetched_at IS NOT NULL
), prior AS (
  SELECT *, max(fetched_at) OVER (ORDER BY page_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM pages
)
SELECT page_id, url, fetched_at, floor(epoch(prior_max) - epoch(fetched_at))::BIGINT AS lag_seconds
FROM prior
WHERE epoch(prior_max) - epoch(fetched_at) > 86400
