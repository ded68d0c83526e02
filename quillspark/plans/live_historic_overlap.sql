-- Ids in both article stores and whether the two rows are identical.
SELECT l.id, l.url AS url_live, h.url AS url_historic,
       (l.url IS NOT DISTINCT FROM h.url AND l.title IS NOT DISTINCT FROM h.title
        AND l.update_date IS NOT DISTINCT FROM h.update_date AND l.author_url IS NOT DISTINCT FROM h.author_url
        AND l.text IS NOT DISTINCT FROM h.text AND l.seen_on IS NOT DISTINCT FROM h.seen_on) AS same_row
FROM articles l JOIN historic_articles h ON l.id = h.id
