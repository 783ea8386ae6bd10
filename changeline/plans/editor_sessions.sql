-- Sessions of each user: runs of changes with at most 30 minutes between neighbours.
WITH src AS (
  SELECT "user", meta_id, title_url,
         CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim("timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs
  FROM landed_changes
  WHERE "user" IS NOT NULL
), spaced AS (
  SELECT *, secs - lag(secs) OVER (PARTITION BY "user" ORDER BY secs) AS gap
  FROM src
  WHERE secs BETWEEN -62135596800 AND 253402300799
), numbered AS (
  SELECT *, count(*) FILTER (WHERE gap IS NULL OR gap > 1800)
              OVER (PARTITION BY "user" ORDER BY secs RANGE UNBOUNDED PRECEDING) AS session
  FROM spaced
)
SELECT "user", make_timestamp(min(secs) * 1000000) AS session_start, make_timestamp(max(secs) * 1000000) AS session_end,
       count(DISTINCT meta_id) AS events, count(DISTINCT title_url) AS pages
FROM numbered
GROUP BY "user", session
