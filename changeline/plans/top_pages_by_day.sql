-- The ten most changed (title, title_url) pairs of each processing day.
WITH counts AS (
  SELECT ts, title, title_url, count(*) AS changes
  FROM landed_changes WHERE title IS NOT NULL
  GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ts ORDER BY changes DESC, title ASC, title_url ASC NULLS FIRST) AS rnk
  FROM counts
)
SELECT ts, CAST(rnk AS INTEGER) AS rank, title, title_url, changes FROM ranked WHERE rnk <= 10
