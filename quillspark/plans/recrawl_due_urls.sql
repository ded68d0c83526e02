-- URLs whose newest usable capture is older than its kind's limit at 2020-01-04 00:00 UTC
-- (listing 1 day, profile 7, story 365); URLs with no usable capture are always due.
WITH per_url AS (
  SELECT url,
         CASE WHEN contains(url, '/leaders/') THEN 'listing'
              WHEN contains(url, '/author/') THEN 'profile'
              WHEN contains(url, '/article/') THEN 'story' END AS kind,
         max(CASE WHEN html IS NOT NULL AND html <> '' THEN fetched_at END) AS last
  FROM captures GROUP BY ALL
), aged AS (
  SELECT *, epoch(TIMESTAMPTZ '2020-01-04 00:00:00+00') - epoch(last) AS age_s,
         CASE kind WHEN 'listing' THEN 1 WHEN 'profile' THEN 7 ELSE 365 END AS max_days
  FROM per_url WHERE kind IS NOT NULL
)
SELECT url, kind, last, floor(age_s / 86400)::INTEGER AS age_days
FROM aged
WHERE last IS NULL OR age_s > max_days * 86400
