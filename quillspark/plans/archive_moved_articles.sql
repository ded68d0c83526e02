-- Live articles an archive run moves in calendar mode (as_of 2019-07-01, 30 days):
-- valid 'Ddd, Mmm. d' label whose inferred publication date is before the cutoff.
WITH parsed AS (
  SELECT a.*,
         regexp_matches(update_date, '(?i)^(mon|tue|wed|thu|fri|sat|sun),[\s\p{Z}\x0B\x1C-\x1F\x{85}]+(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\.[\s\p{Z}\x0B\x1C-\x1F\x{85}]+([0-9]{1,2})$') AS matched,
         (strpos('janfebmaraprmayjunjulaugsepoctnovdec',
                 lower(regexp_extract(update_date, '(?i)^(mon|tue|wed|thu|fri|sat|sun),[\s\p{Z}\x0B\x1C-\x1F\x{85}]+(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\.[\s\p{Z}\x0B\x1C-\x1F\x{85}]+([0-9]{1,2})$', 2))) + 2) // 3 AS m,
         try_cast(regexp_extract(update_date, '(?i)^(mon|tue|wed|thu|fri|sat|sun),[\s\p{Z}\x0B\x1C-\x1F\x{85}]+(jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)\.[\s\p{Z}\x0B\x1C-\x1F\x{85}]+([0-9]{1,2})$', 3) AS INTEGER) AS d,
         coalesce(seen_on + 1, DATE '2019-07-01') AS ref
  FROM articles a
), dated AS (
  SELECT *,
         CASE WHEN matched AND try_cast(printf('2000-%02d-%02d', m, d) AS DATE) IS NOT NULL THEN
           list_max(list_filter([try_cast(printf('%04d-%02d-%02d', y, m, d) AS DATE) FOR y IN range(year(ref) - 8, year(ref) + 1)],
                                lambda x: x <= ref))
         END AS published_on
  FROM parsed
)
SELECT id, url, title, update_date, author_url, text, seen_on, published_on
FROM dated
WHERE published_on < DATE '2019-07-01' - INTERVAL 30 DAY
