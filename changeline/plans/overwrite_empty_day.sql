-- The rollup history with day 20260225, which has no landed rows, cleared.
WITH src AS (
  SELECT title, title_url, comment, ts,
         CASE WHEN regexp_full_match(trim("timestamp"), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim("timestamp"), '^[+-]?[0-9]+') AS BIGINT) END AS secs,
         CASE WHEN bot = 'false' THEN '0' ELSE '1' END AS is_bot
  FROM landed_changes l
  WHERE ts = '20260225'
), fresh AS (
  SELECT title, title_url,
         CASE WHEN secs BETWEEN -62135596800 AND 253402300799 THEN make_timestamp(secs * 1000000) END
           AS formatted_timestamp,
         is_bot,
         CAST(count(DISTINCT comment) AS INTEGER) AS count_comments,
         CAST(strptime(ts, '%Y%m%d') AS TIMESTAMPTZ) AS ts
  FROM src
  GROUP BY ALL
)
SELECT title, title_url, formatted_timestamp, is_bot, count_comments, ts FROM rollup_history WHERE ts <> TIMESTAMPTZ '2026-02-25 00:00:00+00'
UNION ALL
SELECT title, title_url, formatted_timestamp, is_bot, count_comments, ts FROM fresh
