-- Every page_id once, with its capture columns (copies of a page_id are identical).
SELECT DISTINCT page_id, url, html, fetched_at FROM captures
