-- Day 20260303's fresh rollup compared with the history's rows of that day.
WITH src AS (
  SELECT title, title_url, comment, ts,
         CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim("timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs,
         CASE WHEN bot = 'false' THEN '0' ELSE '1' END AS is_bot
  FROM landed_changes l
  WHERE ts = '20260303'
), fresh AS (
  SELECT title, title_url,
         CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END
           AS formatted_timestamp,
         is_bot,
         CAST(count(DISTINCT comment) AS INTEGER) AS count_comments,
         CAST(strptime(ts, '%Y%m%d') AS TIMESTAMPTZ) AS ts
  FROM src
  GROUP BY ALL
), old AS (
  SELECT * FROM rollup_history WHERE ts = TIMESTAMPTZ '2026-03-03 00:00:00+00'
)
SELECT CASE WHEN n.count_comments IS NOT NULL THEN n.title ELSE o.title END AS title,
       CASE WHEN n.count_comments IS NOT NULL THEN n.title_url ELSE o.title_url END AS title_url,
       CASE WHEN n.count_comments IS NOT NULL THEN n.formatted_timestamp ELSE o.formatted_timestamp END AS formatted_timestamp,
       CASE WHEN n.count_comments IS NOT NULL THEN n.is_bot ELSE o.is_bot END AS is_bot,
       CASE WHEN n.count_comments IS NOT NULL THEN n.ts ELSE o.ts END AS ts,
       o.count_comments AS old_count, n.count_comments AS new_count,
       CASE WHEN o.count_comments IS NULL THEN 'added' WHEN n.count_comments IS NULL THEN 'removed'
            WHEN n.count_comments = o.count_comments THEN 'same' ELSE 'changed' END AS change
FROM fresh n FULL OUTER JOIN old o
  ON n.title IS NOT DISTINCT FROM o.title AND n.title_url IS NOT DISTINCT FROM o.title_url
 AND n.formatted_timestamp IS NOT DISTINCT FROM o.formatted_timestamp
 AND n.is_bot IS NOT DISTINCT FROM o.is_bot AND n.ts IS NOT DISTINCT FROM o.ts
