-- Distinct comments per page, event second and bot flag for processing day 20260303.
WITH src AS (
  SELECT title, title_url, comment, ts,
         CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim("timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs,
         CASE WHEN bot = 'false' THEN '0' ELSE '1' END AS is_bot
  FROM landed_changes
  WHERE ts = '20260303'
)
SELECT title, title_url,
       CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END
         AS formatted_timestamp,
       is_bot,
       CAST(count(DISTINCT comment) AS INTEGER) AS count_comments,
       strptime(ts, '%Y%m%d') AS ts
FROM src
GROUP BY ALL
