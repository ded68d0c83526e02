-- The capture each URL's jobs parse: latest fetched_at (NULL lowest), then highest page_id.
WITH pages AS (
  SELECT DISTINCT page_id, url, fetched_at, html IS NOT NULL AND html <> '' AS has_html FROM captures
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, page_id DESC) AS rn,
         count(*) OVER (PARTITION BY url) AS captures
  FROM pages
)
SELECT url, page_id, fetched_at, has_html, captures FROM ranked WHERE rn = 1
