-- page_ids delivered more than once.
SELECT page_id, any_value(url) AS url, count(*) AS deliveries
FROM captures GROUP BY page_id HAVING count(*) > 1
