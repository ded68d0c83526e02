-- First CSV field of every non-empty start-list line, exactly as written.
SELECT line_id,
       CASE WHEN starts_with(line, '"')
            THEN replace(regexp_extract(line, '^"((?:[^"]|"")*)"?([^,]*)', 1), '""', '"')
                 || regexp_extract(line, '^"((?:[^"]|"")*)"?([^,]*)', 2)
            ELSE regexp_extract(line, '^([^,]*)', 1) END AS url
FROM start_pages
WHERE line <> ''
