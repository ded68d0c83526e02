WITH texts AS (
  SELECT author_url, text FROM articles UNION SELECT author_url, text FROM historic_articles
), uses AS (
  SELECT author_url, lower(term) AS term, count(*) AS uses
  FROM (SELECT author_url, unnest(regexp_extract_all(text, '[A-Za-z]{3,}')) AS term FROM texts)
  GROUP BY ALL
), scored AS (
  SELECT *, uses * ln((SELECT count(DISTINCT author_url) FROM texts) / authors) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY term) AS authors FROM uses)
)
SELECT author_url, row_number() OVER (PARTITION BY author_url ORDER BY round(score, 9) DESC, term) AS rank,
  term, uses, authors, score
FROM scored
QUALIFY rank <= 10
